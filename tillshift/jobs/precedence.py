"""Source precedence in the clean table: uploads override reported rows, and corrections override both.

Uploads and corrections are stored in their own tables. Whenever lower-precedence rows arrive, those tables are
reapplied to the affected weeks, so the result does not depend on arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillshift.jobs.tables import WEEK_PARTITION_COLS, corrections_table, uploads_table
from tillshift.operators.cleansing import date_calendar
from tillshift.operators.corrections import apply_corrections
from tillshift.operators.joins import split_by_keys
from tillshift.operators.uploads import UPLOAD_KEY, replace_weeks
from tillshift.sources.schemas import WEEKLY_KEY
from tillshift.sources.warehouse import StoredTable, Warehouse


def apply_stored_overrides(
    clean_df: DataFrame, warehouse: Warehouse, weeks_of: DataFrame | None = None
) -> DataFrame:
    """Apply stored uploads and corrections to clean rows, limited to the weeks in `weeks_of` if it is given.

    Only rows that may match an override key are joined. The rest, most of the table, avoid a shuffle.
    """
    sources_by_precedence = (
        (uploads_table(warehouse), UPLOAD_KEY, replace_weeks),
        (corrections_table(warehouse), WEEKLY_KEY, apply_corrections),
    )
    overrides = [
        (_read_weeks(table, weeks_of), key, apply_fn)
        for table, key, apply_fn in sources_by_precedence
        if table.exists
    ]
    if not overrides:
        return clean_df
    affected_df, unaffected_df = split_by_keys(
        clean_df, *(override_df.select(*key) for override_df, key, _ in overrides)
    )
    for override_df, _, apply_fn in overrides:
        affected_df = apply_fn(affected_df, override_df)
    return affected_df.unionByName(unaffected_df, allowMissingColumns=True)


def _read_weeks(table: StoredTable, weeks_of: DataFrame | None) -> DataFrame:
    """Read the given weeks, scanning only overlapping month partitions. The calendar bounds the broadcast size."""
    if weeks_of is None:
        return table.read()
    weeks_df = F.broadcast(weeks_of.select(*WEEK_PARTITION_COLS).distinct())
    dates_df = date_calendar(weeks_of.sparkSession).join(
        weeks_df, list(WEEK_PARTITION_COLS), "left_semi"
    )
    return table.read(table.partitions_of(dates_df)).join(
        weeks_df, list(WEEK_PARTITION_COLS), "left_semi"
    )
