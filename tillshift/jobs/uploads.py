"""Load uploaded CSV lines and refresh the clean table from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillshift.jobs.precedence import apply_stored_overrides
from tillshift.jobs.tables import MONTH_PARTITION_COLS, clean_table, uploads_table
from tillshift.operators.uploads import (
    BAD_STATUSES,
    STATUS_OK,
    parse_lines,
    replace_weeks,
    extract_uploaded_sales,
)
from tillshift.sources.schemas import RAW_COLUMNS, UPLOAD_LINES
from tillshift.sources.scratch import materialize, temporary_results
from tillshift.sources.warehouse import StoredTable, Warehouse

LOADED_TABLE = "uploaded_weekly_sales"
QUARANTINE_TABLE = "quarantined_upload_lines"

# File ids increase in arrival order, so a load touches only the last few partitions of the quarantine table.
_FILES_PER_PARTITION = 10_000


def load_lines(
    lines: DataFrame, warehouse: Warehouse, numbered_by: str = UPLOAD_LINES
) -> DataFrame:
    """Load valid lines into the typed table, quarantine invalid ones, and return all lines with their status.

    Lines are upserted on `line_id`, so reloading them adds no rows. `numbered_by` names the source that assigned
    the file ids. Ids from different sources are not comparable, so a warehouse rejects a second source.
    """
    return _select_statuses(_load(lines, warehouse, numbered_by))


def load_and_apply_lines(
    lines: DataFrame, warehouse: Warehouse, numbered_by: str = UPLOAD_LINES
) -> DataFrame:
    """Load as in `load_lines`, then replace the clean rows for each date and region with those of the latest file.

    Only the uploaded weeks are rewritten, and existing corrections are preserved.
    """
    target_table = clean_table(warehouse).require()
    parsed_df = record_uploads(lines, warehouse, numbered_by)
    target_table.merge(
        extract_uploaded_sales(parsed_df),
        lambda stored_df, uploaded_df: apply_stored_overrides(
            stored_df, warehouse, weeks_of=uploaded_df
        ),
    )
    return _select_statuses(parsed_df)


@temporary_results()
def apply_uploads(lines: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Run `load_and_apply_lines` and return the updated clean table."""
    load_and_apply_lines(lines, warehouse)
    return clean_table(warehouse)


def record_uploads(
    lines: DataFrame, warehouse: Warehouse, numbered_by: str = UPLOAD_LINES
) -> DataFrame:
    """Load the lines, merge them into the uploads table that overrides reported rows, and return them parsed."""
    parsed_df = _load(lines, warehouse, numbered_by)
    uploads_table(warehouse).merge(extract_uploaded_sales(parsed_df), replace_weeks)
    return parsed_df


def _load(lines: DataFrame, warehouse: Warehouse, numbered_by: str) -> DataFrame:
    loaded_table = warehouse.table(LOADED_TABLE, MONTH_PARTITION_COLS)
    if loaded_table.source not in (None, numbered_by):
        raise ValueError(
            f"This warehouse takes uploads from {loaded_table.source}, and cannot also take {numbered_by}."
        )
    is_invalid = F.col("status").isin(*BAD_STATUSES)
    parsed_df = materialize(
        parse_lines(lines).withColumn(
            "line_text", F.when(is_invalid, F.col("line_text"))
        )
    )
    valid_df = parsed_df.filter(F.col("status") == STATUS_OK).select(
        "line_id", "file_id", *RAW_COLUMNS, *MONTH_PARTITION_COLS
    )
    loaded_table.upsert(valid_df, "line_id", numbered_by)

    file_group_expr = f"file_id div {_FILES_PER_PARTITION} AS file_group"
    invalid_df = parsed_df.filter(is_invalid).selectExpr(
        "line_id", "file_id", "line_no", "line_text", "status", file_group_expr
    )
    warehouse.table(QUARANTINE_TABLE, ["file_group"]).upsert(invalid_df, "line_id")
    return parsed_df


def _select_statuses(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.select("line_id", "file_id", "status", *RAW_COLUMNS)
