"""Aggregate weekly totals from a purchase stream that may contain late or duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillshift.functions.columns import not_null, sum_columns
from tillshift.functions.dates import week_start
from tillshift.sources.warehouse import Warehouse
from tillshift.streaming.runner import cached, merge_batch_idempotently, start

CHECKOUT_TOTALS_TABLE = "checkout_weekly_totals"

# Days from a week's Monday to its late-arrival cutoff, the start of Thursday in the following week.
ALLOWED_LATENESS_DAYS = 10

_NUM_SALT_BUCKETS = 256
_KEY_COLUMNS = ("week_start", "region", "platform")
_MEASURE_COLUMNS = ("transactions", "total_cents", "late_transactions", "late_cents")


def start_weekly_checkout_totals(
    checkouts_df: DataFrame,
    warehouse: Warehouse,
    allowed_lateness_days: int = ALLOWED_LATENESS_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain on-time and late totals of deduplicated purchases by week, region and platform."""
    table = warehouse.table(CHECKOUT_TOTALS_TABLE, ["week_start"])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_sum_measures(_with_measures(batch_df))) as totals_df:
            merge_batch_idempotently(
                table,
                totals_df,
                batch_id,
                lambda existing_df, new_df: _sum_measures(
                    existing_df.unionByName(new_df)
                ),
            )

    return start(
        deduplicate_purchases(
            checkouts_df, allowed_lateness_days
        ).writeStream.foreachBatch(merge_batch),
        warehouse,
        CHECKOUT_TOTALS_TABLE,
        every,
    )


def deduplicate_purchases(
    checkouts_df: DataFrame, allowed_lateness_days: int = ALLOWED_LATENESS_DAYS
) -> DataFrame:
    """Deduplicate purchases by `checkout_id`, keeping the first record seen.

    Duplicates can arrive arbitrarily far apart, so there is no watermark; only the keys are kept in state.
    A salted deduplication runs first so that all duplicates of a hot key are not shuffled to one task.
    """
    week_start_date = week_start("paid_at")
    purchase_columns = [
        F.col("checkout_id"),
        week_start_date.alias("week_start"),
        F.col("region"),
        F.col("platform"),
        (
            F.datediff(F.col("sent_at").cast("date"), week_start_date)
            >= allowed_lateness_days
        ).alias("is_late"),
        F.zeroifnull("amount_cents").alias("cents"),
    ]
    return (
        checkouts_df.filter(not_null("paid_at"))
        .select(
            *purchase_columns,
            (F.spark_partition_id() % _NUM_SALT_BUCKETS).alias("salt")
        )
        .dropDuplicates(["checkout_id", "salt"])
        .dropDuplicates(["checkout_id"])
        .drop("salt")
    )


def _with_measures(purchases_df: DataFrame) -> DataFrame:
    late = F.col("is_late").cast("bigint")
    on_time, cents = 1 - late, F.col("cents")
    return purchases_df.withColumns(
        dict(zip(_MEASURE_COLUMNS, (on_time, on_time * cents, late, late * cents)))
    )


def _sum_measures(df: DataFrame) -> DataFrame:
    return df.groupBy(*_KEY_COLUMNS).agg(*sum_columns(*_MEASURE_COLUMNS))
