"""Streaming jobs that run until all available files in the data directory are processed.

When rerun against the same warehouse, a job resumes and reads only new files. If `every` is set to a
trigger interval, such as '10 minutes', the job instead polls for new files until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from tillshift.business import TWELVE_WEEKS
from tillshift.jobs.tables import corrections_table
from tillshift.sources.inputs import stream_input
from tillshift.sources.schemas import (
    CHECKOUTS,
    CLEAN_COLUMNS,
    SALES_CHANGES,
    WEEKLY_KEY,
    WEEKLY_SALES,
)
from tillshift.sources.warehouse import Warehouse
from tillshift.streaming import sales
from tillshift.streaming.checkouts import (
    CHECKOUT_TOTALS_TABLE,
    start_weekly_checkout_totals,
)
from tillshift.streaming.corrections import start_tracking_corrections
from tillshift.streaming.feeds import stream_reported_rows


def stream_clean_weekly_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean raw rows as their files arrive and append each to the clean table exactly once."""
    return (
        stream_reported_rows(data_dir, warehouse or Warehouse.scratch(spark), every)
        .read()
        .select(*CLEAN_COLUMNS)
    )


def stream_impact_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the before/after sales impact by region and platform as weekly data arrives."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_df = stream_input(spark, data_dir, WEEKLY_SALES)
    sales.start_impact_monitor(
        raw_df, warehouse, TWELVE_WEEKS, every=every
    ).awaitTermination()
    return warehouse.table(sales.IMPACT_MONITOR_TABLE).read()


def stream_sales_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain active alerts for weeks when a region's sales fell over 20% below its trailing four-week baseline."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_df = stream_input(spark, data_dir, WEEKLY_SALES)
    sales.start_drop_alerts(
        raw_df, warehouse, baseline_weeks=4, drop_percent=20, every=every
    ).awaitTermination()
    return warehouse.table(sales.DROP_ALERTS_TABLE).read().drop("month")


def stream_apply_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest correction per weekly key from a change feed with out-of-order and duplicate records."""
    warehouse = warehouse or Warehouse.scratch(spark)
    changes_df = stream_input(spark, data_dir, SALES_CHANGES)
    start_tracking_corrections(changes_df, warehouse, every=every).awaitTermination()
    return (
        corrections_table(warehouse)
        .read()
        .select(*WEEKLY_KEY, "change_id", "is_deleted", "transactions", "sales")
    )


def stream_checkouts_to_weeks(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate deduplicated purchases by week, region and platform, with separate totals for late arrivals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    checkouts_df = stream_input(spark, data_dir, CHECKOUTS)
    start_weekly_checkout_totals(
        checkouts_df, warehouse, every=every
    ).awaitTermination()
    return warehouse.table(CHECKOUT_TOTALS_TABLE).read()
