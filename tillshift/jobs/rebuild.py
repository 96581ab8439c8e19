"""Validate the raw weekly report and rebuild the clean table from it."""

from pyspark.sql import DataFrame

from tillshift.jobs.tables import clean_table
from tillshift.operators.cleansing import clean_weekly_sales, validate_dates
from tillshift.operators.quality import (
    Expectations,
    drop_fatal_rows,
    get_fatal_rows,
    get_invalid_rows,
    summarize_rule_violations,
)
from tillshift.sources.inputs import conform_to_schema
from tillshift.sources.schemas import WEEKLY_SALES
from tillshift.sources.scratch import materialize
from tillshift.sources.warehouse import StoredTable, Warehouse

ACCEPTED_TABLE = "accepted_weekly_sales"
QUARANTINE_TABLE = "quarantined_weekly_sales"


def validate(
    raw_df: DataFrame, warehouse: Warehouse, expectations: Expectations
) -> DataFrame:
    """Write each raw row to the accepted or quarantine table, and return the violation count for each rule."""
    raw_df = conform_to_schema(raw_df, WEEKLY_SALES)
    invalid_df = materialize(get_invalid_rows(raw_df, expectations).hint("rebalance"))
    warehouse.table(QUARANTINE_TABLE).replace(get_fatal_rows(invalid_df))
    warehouse.table(ACCEPTED_TABLE).replace(drop_fatal_rows(raw_df, expectations))
    return summarize_rule_violations(invalid_df, expectations)


def rebuild_clean_table(
    raw_df: DataFrame,
    warehouse: Warehouse,
    strict: bool = False,
    source: str | None = None,
) -> StoredTable:
    """Overwrite the clean table. With `strict`, an unparseable date raises and leaves the existing table intact."""
    raw_df = conform_to_schema(raw_df, WEEKLY_SALES)
    if strict:
        validate_dates(raw_df)
    return clean_table(warehouse).replace(clean_weekly_sales(raw_df), source=source)
