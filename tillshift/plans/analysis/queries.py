"""The whole analysis: rebuild the clean table, then store the 21 standard reports from it."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshift.jobs.rebuild import rebuild_clean_table
from tillshift.jobs.reporting import publish_reports, stored_row_counts
from tillshift.jobs.tables import clean_table
from tillshift.plans.exploration import queries as exploration
from tillshift.plans.impact import queries as impact
from tillshift.plans.inputs import read_raw_sales
from tillshift.sources.inputs import fingerprint
from tillshift.sources.schemas import CLEAN_WEEKLY_SALES, WEEKLY_SALES
from tillshift.sources.warehouse import Warehouse
from tillshift.streaming.feeds import ingest_new_files

CLEANSING = "cleansing"

REPORTS = {
    "exploration": (
        exploration.weekdays_used,
        exploration.missing_weeks,
        exploration.transactions_by_year,
        exploration.sales_by_region_month,
        exploration.transactions_by_platform,
        exploration.platform_share_by_month,
        exploration.demographic_share_by_year,
        exploration.top_retail_contributor,
        exploration.transaction_size_by_platform,
    ),
    "before_after": (
        impact.event_week_rows,
        impact.before_after_4w_all_years,
        impact.before_after_12w_all_years,
        impact.yoy_before_all_years,
        impact.yoy_after_all_years,
        impact.before_after_12w_2019,
        impact.before_after_12w_2018,
    ),
    "impact": (
        impact.impact_by_region,
        impact.impact_by_platform,
        impact.impact_by_age_band,
        impact.impact_by_demographic,
        impact.impact_by_customer_type,
    ),
}

SECTIONS = (CLEANSING, *REPORTS)


def run_full_analysis(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    sections: Collection[str] = SECTIONS,
    resume: bool = True,
) -> DataFrame:
    """Store the clean table and every standard report, and list the outputs with their row counts.

    Without the section 'cleansing', the reports are made from the clean table already in the warehouse.
    With `resume`, an output that was finished from the same input is kept, so a stopped run goes on
    where it left off. Without it, everything is made anew.
    """
    if not sections or not set(sections) <= set(SECTIONS):
        raise ValueError(f"sections must be some of {', '.join(SECTIONS)}.")
    warehouse = warehouse or Warehouse.scratch(spark)
    outputs = []
    if CLEANSING in sections:
        _refresh_clean_table(spark, data_dir, warehouse, resume)
        outputs.append((CLEAN_WEEKLY_SALES, CLEANSING))
    chosen = {
        report: section
        for section in REPORTS
        if section in sections
        for report in REPORTS[section]
    }
    publish_reports(chosen, warehouse, resume)
    outputs += [(report.__name__, section) for report, section in chosen.items()]
    return stored_row_counts(warehouse, outputs)


def refresh_analysis_from_feeds(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Take new reported rows, uploads and corrections into the clean table, and store every report from it anew.

    Uploads outrank reported rows and corrections outrank both, whichever came first. Given the same warehouse
    again, it reads only new files and resumes after a stop. Returns the five impact reports, one below the other.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    ingest_new_files(data_dir, warehouse)
    publish_reports(
        [report for reports in REPORTS.values() for report in reports], warehouse
    )

    def labelled(name: str) -> DataFrame:
        rows = warehouse.table(name).read()
        return rows.withColumnRenamed(rows.columns[0], "value").select(
            F.lit(name).alias("report_name"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        (labelled(report.__name__) for report in REPORTS["impact"]),
    )


def _refresh_clean_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, resume: bool
) -> None:
    source = fingerprint(spark, data_dir, WEEKLY_SALES)
    table = clean_table(warehouse)
    if resume and table.source == source:
        table.register()
    else:
        rebuild_clean_table(read_raw_sales(spark, data_dir), warehouse, source=source)
