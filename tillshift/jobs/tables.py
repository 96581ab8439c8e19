"""Stored tables shared by multiple jobs."""

from tillshift.operators.cleansing import with_customer_columns
from tillshift.sources.schemas import CLEAN_WEEKLY_SALES
from tillshift.sources.warehouse import StoredTable, Warehouse

# Reports filter on these columns, and corrections and uploads each touch only a few of their partitions.
WEEK_PARTITION_COLS = ("year", "week_number")

# Tables much smaller than the sales table use fewer, coarser partitions.
MONTH_PARTITION_COLS = ("year", "month_number")


def clean_table(warehouse: Warehouse) -> StoredTable:
    """Return the clean weekly sales table."""
    return warehouse.table(
        CLEAN_WEEKLY_SALES, WEEK_PARTITION_COLS, derive=with_customer_columns
    )


def corrections_table(warehouse: Warehouse) -> StoredTable:
    """Return the table holding the latest correction for each corrected weekly key, including deletes."""
    return warehouse.table("current_corrections", MONTH_PARTITION_COLS)


def uploads_table(warehouse: Warehouse) -> StoredTable:
    """The uploaded rows that have been applied, cleaned and with their `file_id`."""
    return warehouse.table("current_uploads", MONTH_PARTITION_COLS)
