"""Version history of corrected weekly sales records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillshift.functions.columns import sum_columns
from tillshift.operators.corrections import DELETE, UPSERT
from tillshift.operators.joins import broadcast_if_small, join_null_safe, split_by_keys
from tillshift.operators.ranking import with_row_index
from tillshift.sources.schemas import WEEKLY_KEY
from tillshift.sources.scratch import materialize

REPORTED = "reported"

# Maximum number of versions per window partition, excluding one overlapping row on each side.
VERSIONS_PER_BLOCK = 20_000


def build_correction_history(reported: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build the version history of each corrected key, with validity intervals and sales deltas.

    Version 0 holds the originally reported values, if any, and corrections are numbered from 1. Versions are
    sorted globally and windowed in fixed-size blocks, so frequently corrected keys do not cause skew.
    Reported rows are prefiltered with a Bloom filter and shuffled only if their key may have been corrected.
    """
    key = F.struct(*WEEKLY_KEY).alias("key")
    change_type = (
        F.when(F.col("is_deleted"), DELETE).otherwise(UPSERT).alias("change_type")
    )
    valid_from = F.col("changed_at").alias("valid_from")
    changes = corrections.select(
        key, "change_id", change_type, valid_from, "transactions", "sales"
    ).distinct()
    corrected_keys = materialize(corrections.select(*WEEKLY_KEY).distinct())
    candidates, _ = split_by_keys(reported, corrected_keys)
    initial_versions = (
        join_null_safe(candidates, corrected_keys, WEEKLY_KEY, "left_semi")
        .groupBy(*WEEKLY_KEY)
        .agg(*sum_columns("transactions", "sales"))
        .select(key, F.lit(REPORTED).alias("change_type"), "transactions", "sales")
    )
    versions = changes.unionByName(initial_versions, allowMissingColumns=True)
    versions = with_row_index(versions, ["key", "valid_from", "change_id"], "position")

    first_change_position = F.min(
        F.when(F.col("change_type") != REPORTED, F.col("position"))
    )
    # A key can span multiple blocks only if it appears in the first row of a block.
    boundary_keys = versions.filter(F.col("position") % VERSIONS_PER_BLOCK == 0).select(
        "key"
    )
    boundary_versions = versions.join(
        broadcast_if_small(boundary_keys), "key", "left_semi"
    )
    key_offsets = materialize(
        boundary_versions.groupBy("key").agg((first_change_position - 1).alias("zero"))
    )
    block_ids = F.array(
        *(
            F.expr(f"(position + {offset}) div {VERSIONS_PER_BLOCK}")
            for offset in (-1, 0, 1)
        )
    )
    ordered_window = Window.partitionBy("block", "key").orderBy("position")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "zero": F.coalesce("zero", first_change_position.over(unbounded_window) - 1),
        "earlier_sales": F.lag("sales").over(ordered_window),
        "valid_to": F.lead("valid_from").over(ordered_window),
    }
    sales_change = F.when(
        F.col("change_type") != REPORTED,
        F.zeroifnull("sales") - F.zeroifnull("earlier_sales"),
    )
    return (
        versions.join(broadcast_if_small(key_offsets), "key", "left")
        .withColumn("block", F.explode(F.array_distinct(block_ids)))
        # Keep adjacent rows in the same partition for better shuffle compression.
        .repartition("block")
        .withColumns(window_columns)
        .filter(f"block = position div {VERSIONS_PER_BLOCK}")
        .select(
            "key.*",
            (F.col("position") - F.col("zero")).cast("int").alias("version"),
            *(
                "change_id",
                "change_type",
                "valid_from",
                "valid_to",
                "transactions",
                "sales",
            ),
            sales_change.alias("sales_change"),
            F.year("key.week_date").alias("year"),
            F.month("key.week_date").alias("month_number"),
        )
    )


def extract_corrections(history: DataFrame) -> DataFrame:
    """Reconstruct the correction records from a version history."""
    return history.filter(F.col("change_type") != REPORTED).select(
        *WEEKLY_KEY,
        *("year", "month_number", "change_id", "transactions", "sales"),
        F.weekofyear("week_date").alias("week_number"),
        F.col("valid_from").alias("changed_at"),
        (F.col("change_type") == DELETE).alias("is_deleted"),
    )
