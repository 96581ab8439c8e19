"""Validation, cleaning and correction of the weekly report."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillshift.business import EXPECTATIONS, TWELVE_WEEKS
from tillshift.jobs.corrections import merge_changes, record_changes, update_history
from tillshift.jobs.precedence import apply_stored_overrides
from tillshift.jobs.rebuild import rebuild_clean_table, validate
from tillshift.jobs.tables import clean_table
from tillshift.jobs.uploads import apply_uploads, load_lines, record_uploads
from tillshift.operators import cleansing
from tillshift.operators.checkouts import build_weekly_report
from tillshift.operators.corrections import (
    get_latest_corrections,
    compute_restated_impact,
    get_valid_corrections,
)
from tillshift.operators.quality import find_spelling_variants, repeated_keys
from tillshift.operators.uploads import summarize_files, parse_lines
from tillshift.plans.inputs import read_clean_sales, read_raw_sales
from tillshift.sources.inputs import read_input
from tillshift.sources.schemas import (
    CHECKOUTS,
    CLEAN_COLUMNS,
    SALES_CHANGES,
    UPLOAD_LINES,
    WEEKLY_SALES,
)
from tillshift.sources.scratch import temporary_results
from tillshift.sources.warehouse import SCRATCH_NAMESPACE, StoredTable, Warehouse


def clean_weekly_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the stored clean table from the raw report, and read it back."""
    warehouse = warehouse or Warehouse.scratch(spark, SCRATCH_NAMESPACE)
    return rebuild_clean_table(
        read_raw_sales(spark, data_dir), warehouse, strict
    ).read()


def validate_weekly_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the raw rows that fail each expectation, and quarantine those that cannot be fully cleaned."""
    return validate(
        read_raw_sales(spark, data_dir),
        warehouse or Warehouse.scratch(spark),
        EXPECTATIONS,
    )


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate weekly keys and how much exact duplicate rows inflate their sales."""
    return repeated_keys(read_clean_sales(spark, data_dir))


def region_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales for region names that differ from a more common spelling only in case or surrounding spaces."""
    return find_spelling_variants(read_raw_sales(spark, data_dir), "region")


def upload_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each uploaded file's valid and invalid lines, dates and sales so its sender can diagnose errors."""
    return summarize_files(parse_lines(read_input(spark, data_dir, UPLOAD_LINES)))


def load_upload_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load valid uploaded CSV lines, quarantine invalid ones, and return every line with its status."""
    return load_lines(
        read_input(spark, data_dir, UPLOAD_LINES), warehouse or Warehouse.scratch(spark)
    )


def replace_uploaded_weeks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite each uploaded region and date with its latest upload, and return the updated clean table."""
    table = _apply_feed(
        data_dir,
        UPLOAD_LINES,
        warehouse or Warehouse.scratch(spark),
        apply_uploads,
        record_uploads,
    )
    return table.read().select(*CLEAN_COLUMNS, "file_id")


def merge_sales_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the latest correction for each weekly key into the clean table, and return the result."""
    table = _apply_feed(
        data_dir,
        SALES_CHANGES,
        warehouse or Warehouse.scratch(spark),
        merge_changes,
        record_changes,
    )
    return table.read().select(*CLEAN_COLUMNS, "change_id")


def sales_correction_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain an audit table of every version of each corrected weekly record, with its validity period and delta."""
    reported_df = cleansing.clean_weekly_sales(read_raw_sales(spark, data_dir))
    table = update_history(
        reported_df,
        read_input(spark, data_dir, SALES_CHANGES),
        warehouse or Warehouse.scratch(spark),
    )
    return table.read().drop(*table.partition_by)


def restated_impact_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's published 12-week sales change with its restated value after corrections."""
    corrections_df = get_latest_corrections(
        get_valid_corrections(read_input(spark, data_dir, SALES_CHANGES))
    )
    return compute_restated_impact(
        read_clean_sales(spark, data_dir), corrections_df, TWELVE_WEEKS, ["region"]
    )


def weekly_sales_from_checkouts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate checkouts into a raw weekly report in the warehouse, so it can be cleaned like any other input."""
    report_df = build_weekly_report(read_input(spark, data_dir, CHECKOUTS))
    return (
        (warehouse or Warehouse.scratch(spark))
        .table(WEEKLY_SALES)
        .replace(report_df)
        .read()
    )


@temporary_results()
def _apply_feed(
    data_dir: str, feed: str, warehouse: Warehouse, apply: Callable, record: Callable
) -> StoredTable:
    """Apply a feed to the clean table. On initial load, record the feed first so the table is written only once."""
    feed_df = read_input(warehouse.spark, data_dir, feed)
    table = clean_table(warehouse)
    if table.exists:
        return apply(feed_df, warehouse)
    record(feed_df, warehouse)
    return table.replace(
        apply_stored_overrides(
            cleansing.clean_weekly_sales(read_raw_sales(warehouse.spark, data_dir)),
            warehouse,
        )
    )
