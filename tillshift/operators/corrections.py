"""Apply corrections to the weekly report. Each is a full-row upsert or a delete for one weekly key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillshift.functions.arithmetic import percent_change
from tillshift.functions.columns import not_null, sum_columns
from tillshift.functions.segments import clean_segment
from tillshift.operators.cleansing import (
    clean_dated_sales,
    with_calendar_columns,
    restore_raw_date,
)
from tillshift.operators.joins import join_null_safe, split_by_keys
from tillshift.operators.periods import EventWindow, period_sums
from tillshift.sources.schemas import WEEKLY_KEY
from tillshift.sources.scratch import materialize

UPSERT = "upsert"
DELETE = "delete"

# The weekly key plus the calendar columns derived from its date.
_DATED_KEY = (*WEEKLY_KEY, "week_number", "month_number", "year")

# Non-key correction columns. Order matters: the first two determine the latest correction for a key.
_CORRECTION_COLUMNS = ("changed_at", "change_id", "is_deleted", "transactions", "sales")


def get_valid_corrections(changes: DataFrame) -> DataFrame:
    """Return upserts and deletes that have a valid date, with cleaned keys. Supports streaming input."""
    is_deleted = F.col("change_type") == DELETE
    return (
        with_calendar_columns(changes)
        .filter(_is_valid_correction())
        .withColumns(
            {
                "segment": clean_segment("segment"),
                "is_deleted": is_deleted,
                "transactions": F.when(~is_deleted, F.col("transactions")),
                "sales": F.when(~is_deleted, F.col("sales")),
            }
        )
        .select(*_DATED_KEY, *_CORRECTION_COLUMNS)
    )


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return invalid changes in their raw form, with a rejection `reason`."""
    reason = F.when(F.isnull("week_date"), "bad_date").otherwise("bad_change_type")
    rejected = (
        with_calendar_columns(changes)
        .filter(~_is_valid_correction())
        .withColumn("reason", reason)
    )
    return restore_raw_date(rejected).select(*changes.columns, "reason")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each key by `changed_at`, breaking ties by `change_id`.

    Deletes are kept as tombstones, so an older upsert that arrives late cannot restore a deleted key.
    """
    latest = corrections.groupBy(*_DATED_KEY).agg(
        F.max(F.struct(*_CORRECTION_COLUMNS)).alias("latest")
    )
    return latest.select(*_DATED_KEY, "latest.*")


def apply_corrections(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Remove all rows for each corrected key, then add one row per upsert with its `change_id`."""
    unchanged = join_null_safe(
        clean, latest.select(*WEEKLY_KEY), WEEKLY_KEY, "left_anti"
    )
    upserted = clean_dated_sales(latest.filter("NOT is_deleted"), "change_id")
    return unchanged.unionByName(upserted, allowMissingColumns=True)


def compute_restated_impact(
    clean: DataFrame, latest: DataFrame, window: EventWindow, by: Sequence[str]
) -> DataFrame:
    """Compute each group's reported and restated sales change. `by` must be a subset of the weekly key.

    Only reported rows that may match a correction are unioned with the corrections and aggregated by weekly key,
    so hot keys are partially aggregated before the shuffle. Unmatched rows go directly into the group totals,
    and the full restated table is never built.
    """
    reported = window.rows(clean).selectExpr(
        *WEEKLY_KEY, "week_offset", "sales AS reported", "true AS has_row"
    )
    corrections = window.rows(latest).selectExpr(
        *WEEKLY_KEY,
        "week_offset",
        "sales AS corrected",
        "NOT is_deleted AS has_row",
        "true AS is_corrected",
    )
    corrections = materialize(corrections)
    candidates, unmatched = split_by_keys(reported, corrections.select(*WEEKLY_KEY))
    restated = F.when(F.bool_or("is_corrected"), F.sum("corrected")).otherwise(
        F.sum("reported")
    )
    totals = (
        candidates.unionByName(corrections, allowMissingColumns=True)
        .groupBy(*WEEKLY_KEY, "week_offset")
        .agg(
            *sum_columns("reported"),
            restated.alias("restated"),
            F.bool_or("has_row").alias("has_row"),
        )
        .unionByName(unmatched.withColumn("restated", F.col("reported")))
        .filter(F.col("has_row") & not_null(*by))
        .groupBy(*by)
        .agg(*period_sums("reported"), *period_sums("restated"))
    )

    def build_impact_columns(prefix: str) -> list[Column | str]:
        before = f"{prefix}_before"
        after = f"{prefix}_after"
        return [before, after, percent_change(before, after).alias(f"{prefix}_percent")]

    return totals.select(
        *by, *build_impact_columns("reported"), *build_impact_columns("restated")
    )


def _is_valid_correction() -> Column:
    is_valid_type = F.coalesce(F.col("change_type").isin(UPSERT, DELETE), F.lit(False))
    return F.isnotnull("week_date") & is_valid_type
