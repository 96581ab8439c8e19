"""Streaming queries over the weekly sales report. Rows can arrive months late, so no watermarks are used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillshift.functions.arithmetic import percent_change, to_wide_decimal
from tillshift.functions.columns import ColumnOrName, not_null, sum_columns
from tillshift.functions.dates import add_weeks
from tillshift.jobs.precedence import apply_stored_overrides
from tillshift.jobs.tables import clean_table
from tillshift.operators.cleansing import clean_weekly_sales
from tillshift.operators.periods import (
    EventWindow,
    when_after,
    when_before,
    period_sums,
)
from tillshift.operators.series import detect_sales_drops, compute_weekly_totals
from tillshift.sources.scratch import temporary_results
from tillshift.sources.warehouse import Warehouse
from tillshift.streaming.runner import cached, merge_batch_idempotently, start

IMPACT_MONITOR_TABLE = "impact_monitor"
REGION_TOTALS_TABLE = "region_weekly_totals"
DROP_ALERTS_TABLE = "sales_drop_alerts"


def start_cleaning(
    raw_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that adds cleaned rows to the shared clean table. Uploads and corrections take precedence.

    Writes are idempotent: the batch ID is committed atomically with its rows and is preserved across uploads
    and corrections. A rebuild may include files the stream has not processed, so after a rebuild the stream
    starts from a new checkpoint and its first batch overwrites the rebuilt rows.
    """
    table = clean_table(warehouse)
    if table.last_batch:
        checkpoint_name = table.last_batch.split()[0]
    else:
        checkpoint_name = (
            f"{table.name}_after_{table.manifest.version}"
            if table.exists
            else table.name
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch == f"{checkpoint_name} {batch_id}":
            return
        with temporary_results():
            clean_df = clean_weekly_sales(batch_df)
            if table.last_batch is None:
                output_df, week_partitions = (
                    apply_stored_overrides(clean_df, warehouse),
                    None,
                )
            else:
                week_partitions = table.partitions_of(clean_df)
                output_df = table.read(week_partitions).unionByName(
                    clean_df, allowMissingColumns=True
                )
                output_df = apply_stored_overrides(
                    output_df, warehouse, weeks_of=clean_df
                )
            table.replace(
                output_df, week_partitions, batch=f"{checkpoint_name} {batch_id}"
            )

    return start(
        raw_df.writeStream.foreachBatch(write_batch), warehouse, checkpoint_name, every
    )


def compute_running_impact(clean_df: DataFrame, window: EventWindow) -> DataFrame:
    """Compare average weekly sales before and after the event, per region and platform.

    Accepts batch or streaming input. Averaging keeps the periods comparable while weeks are still missing.
    Observed weeks are tracked in a bitmask, which keeps each group's state at a fixed size.
    """
    if window.weeks > 32:
        raise ValueError(
            "The weeks of a running comparison must fit in 64 bits, so 32 on each side are the most."
        )
    bit_index = F.col("week_offset") + window.weeks
    week_bit = F.when(
        F.isnotnull("sales"),
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index),
    )
    totals_df = (
        window.rows(clean_df)
        .filter(not_null("region", "platform"))
        .groupBy("region", "platform")
        .agg(
            F.bit_count(F.zeroifnull(F.bit_or(when_before(week_bit)))).alias(
                "weeks_before"
            ),
            F.bit_count(F.zeroifnull(F.bit_or(when_after(week_bit)))).alias(
                "weeks_after"
            ),
            *period_sums(),
        )
    )
    # Cross-multiplying compares the two averages without rounding either.
    scaled_before = to_wide_decimal("sales_before") * F.col("weeks_after")
    scaled_after = to_wide_decimal("sales_after") * F.col("weeks_before")
    return totals_df.withColumn(
        "weekly_percent_change", percent_change(scaled_before, scaled_after)
    )


def start_impact_monitor(
    raw_df: DataFrame,
    warehouse: Warehouse,
    window: EventWindow,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that writes the result of `compute_running_impact` to the impact monitor table.

    Each batch overwrites the whole table, since a weekly report changes nearly every row.
    """
    table = warehouse.table(IMPACT_MONITOR_TABLE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_df, source=f"batch {batch_id}")

    impact_df = compute_running_impact(clean_weekly_sales(raw_df), window)
    return start(
        impact_df.writeStream.outputMode("complete").foreachBatch(write_batch),
        warehouse,
        IMPACT_MONITOR_TABLE,
        every,
    )


def start_drop_alerts(
    raw_df: DataFrame,
    warehouse: Warehouse,
    baseline_weeks: int,
    drop_percent: int,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that flags weeks when a region's sales fell more than `drop_percent` below its trailing average.

    Each batch is merged into a weekly totals table. Alerts are then recomputed for every month the batch
    affects, directly or through a baseline window, which may insert, update or delete alerts.
    """
    totals_table = warehouse.table(REGION_TOTALS_TABLE, ["month"])
    alerts_table = warehouse.table(DROP_ALERTS_TABLE, ["month"])

    def update_totals_and_alerts(batch_df: DataFrame, batch_id: int) -> None:
        weekly_df = compute_weekly_totals(
            clean_weekly_sales(batch_df), ["region"]
        ).withColumn("month", _truncate_to_month("week_start"))
        with cached(weekly_df) as batch_totals_df:
            merge_batch_idempotently(
                totals_table, batch_totals_df, batch_id, _merge_totals
            )
            affected_months_df = _get_spanned_months(
                batch_totals_df,
                F.col("week_start"),
                add_weeks("week_start", baseline_weeks),
            )
            required_months_df = _get_spanned_months(
                affected_months_df, add_weeks("month", -baseline_weeks), F.col("month")
            )
            drops_df = detect_sales_drops(
                totals_table.read(totals_table.partitions_of(required_months_df)),
                ["region"],
                baseline_weeks,
                drop_percent,
            )
            # Safe to broadcast: at most one row per calendar month.
            alerts_df = drops_df.join(
                F.broadcast(affected_months_df), "month", "left_semi"
            ).select(*drops_df.columns)
            alerts_table.replace(
                alerts_df, alerts_table.partitions_of(affected_months_df)
            )

    return start(
        raw_df.writeStream.foreachBatch(update_totals_and_alerts),
        warehouse,
        DROP_ALERTS_TABLE,
        every,
    )


def _merge_totals(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    merged_df = (
        stored.unionByName(arrived)
        .groupBy("region", "week_start", "month")
        .agg(*sum_columns("total_sales"))
    )
    return merged_df.select(*stored.columns)


def _truncate_to_month(date_col: ColumnOrName) -> Column:
    return F.trunc(date_col, "month")


def _get_spanned_months(
    df: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Return each distinct `month` that overlaps any row's inclusive range from `start_date` to `end_date`."""
    ranges_df = df.select(
        _truncate_to_month(start_date).alias("first"),
        _truncate_to_month(end_date).alias("last"),
    ).distinct()
    return ranges_df.select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias(
            "month"
        )
    ).distinct()
