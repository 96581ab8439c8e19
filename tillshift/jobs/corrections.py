"""Merge a feed of corrections into the stored clean table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillshift.jobs.tables import MONTH_PARTITION_COLS, clean_table, corrections_table
from tillshift.operators.corrections import (
    apply_corrections,
    get_rejected_changes,
    get_latest_corrections,
    get_valid_corrections,
)
from tillshift.operators.history import build_correction_history, extract_corrections
from tillshift.operators.joins import join_null_safe, split_by_keys
from tillshift.sources.schemas import WEEKLY_KEY
from tillshift.sources.scratch import materialize, temporary_results
from tillshift.sources.warehouse import StoredTable, Warehouse

QUARANTINE_TABLE = "quarantined_changes"
HISTORY_TABLE = "sales_correction_history"


def keep_latest(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge stored and incoming corrections, keeping the latest per key. Idempotent and order-independent."""
    return get_latest_corrections(stored.unionByName(arrived))


@temporary_results()
def merge_changes(changes: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Apply a change feed to the clean table, rewriting only the affected week partitions.

    The feed is first merged into the current corrections table, and its keys are then corrected from
    there. A correction older than one merged in an earlier run is therefore superseded, as within a single feed.
    """

    def apply_latest_corrections(stored: DataFrame, latest_df: DataFrame) -> DataFrame:
        affected_df, unaffected_df = split_by_keys(
            stored, latest_df.select(*WEEKLY_KEY)
        )
        return apply_corrections(affected_df, latest_df).unionByName(
            unaffected_df, allowMissingColumns=True
        )

    target_table = clean_table(warehouse).require()
    return target_table.merge(
        record_changes(changes, warehouse), apply_latest_corrections
    )


def record_changes(changes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine invalid changes, store the rest, and return the current correction for each key in the feed."""
    rejected_df = get_rejected_changes(changes).withColumn(
        "changed_month", F.trunc(F.col("changed_at").cast("date"), "month")
    )
    warehouse.table(QUARANTINE_TABLE, ["changed_month"]).upsert(
        rejected_df, "change_id"
    )

    latest_df = materialize(get_latest_corrections(get_valid_corrections(changes)))
    table = corrections_table(warehouse)
    if table.exists:
        existing_df = join_null_safe(
            table.read(table.partitions_of(latest_df)),
            latest_df,
            WEEKLY_KEY,
            "left_semi",
        )
        latest_df = materialize(keep_latest(existing_df, latest_df))
    table.merge(latest_df, keep_latest)
    return latest_df


@temporary_results()
def update_history(
    reported: DataFrame, changes: DataFrame, warehouse: Warehouse
) -> StoredTable:
    """Add a feed to the audit table, renumbering versions in the affected months so late changes fall in order."""
    table = warehouse.table(HISTORY_TABLE, MONTH_PARTITION_COLS)
    corrections_df = materialize(get_valid_corrections(changes))
    month_partitions = table.partitions_of(corrections_df)
    if table.exists:
        corrections_df = corrections_df.unionByName(
            extract_corrections(table.read(month_partitions))
        )
    return table.replace(
        build_correction_history(reported, corrections_df), month_partitions
    )
