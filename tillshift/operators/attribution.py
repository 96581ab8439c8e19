"""Attribute changes in sales to business dimensions and drivers."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillshift.functions.arithmetic import (
    percent,
    percent_change,
    rounded_integer_ratio,
    to_wide_decimal,
)
from tillshift.functions.columns import not_null, sum_columns
from tillshift.operators.comparison import before_after, compare_periods
from tillshift.operators.periods import EventWindow, period_sums
from tillshift.operators.ranking import with_running_totals, with_rank
from tillshift.operators.series import aggregate_observed_weeks
from tillshift.sources.schemas import SERIES_KEY
from tillshift.sources.scratch import materialize


def rank_impact(
    sales_df: DataFrame, window: EventWindow, dimensions: Sequence[str]
) -> DataFrame:
    """Rank the values within each dimension by percent change in sales, lowest first, using a single scan."""
    unpivoted_df = window.rows(sales_df).unpivot(
        ["week_offset", "sales"], list(dimensions), "dimension", "value"
    )
    changes_df = materialize(compare_periods(unpivoted_df, ["dimension", "value"]))
    ranked_df = with_rank(
        changes_df, "percent_change", "impact_rank", within=["dimension"]
    )
    return ranked_df.withColumn("impact_rank", F.col("impact_rank").cast("int"))


def decompose_volume_and_size(
    sales_df: DataFrame, window: EventWindow, by: Sequence[str]
) -> DataFrame:
    """Decompose each group's sales change into a transaction volume effect and a residual transaction size effect.

    The volume effect is the change in transaction count times the pre-event average transaction size.
    """
    totals_df = _sum_sales_and_transactions(sales_df, window, by)
    transaction_change = to_wide_decimal("transactions_after") - F.col(
        "transactions_before"
    )
    size_effect = (
        to_wide_decimal("sales_after") - F.col("sales_before") - F.col("volume_effect")
    )
    volume_effect = rounded_integer_ratio(
        transaction_change * F.col("sales_before"), "transactions_before"
    )
    return totals_df.withColumn("volume_effect", volume_effect).withColumn(
        "size_effect", size_effect.cast("bigint")
    )


def decompose_mix_and_rate(
    sales_df: DataFrame, window: EventWindow, by: Sequence[str], mix: str
) -> DataFrame:
    """Decompose the change in each group's average transaction size into mix and rate effects.

    `mix_effect` comes from transactions shifting between values of the `mix` dimension at pre-event sizes.
    `rate_effect` comes from changes in those sizes. Values need positive transaction counts in both periods.
    """
    totals_df = _sum_sales_and_transactions(sales_df, window, [*by, mix])
    sales_at_baseline_size = (
        F.col("sales_before")
        / F.col("transactions_before")
        * F.col("transactions_after")
    )
    size_before = F.sum("sales_before") / F.sum("transactions_before")
    size_after = F.sum("sales_after") / F.sum("transactions_after")
    mix_adjusted_size = F.sum(sales_at_baseline_size) / F.sum("transactions_after")
    return totals_df.groupBy(*by).agg(
        size_before.alias("size_before"),
        size_after.alias("size_after"),
        (mix_adjusted_size - size_before).alias("mix_effect"),
        (size_after - mix_adjusted_size).alias("rate_effect"),
    )


def _sum_sales_and_transactions(
    sales_df: DataFrame, window: EventWindow, by: Sequence[str]
) -> DataFrame:
    """Sum sales and transactions per period where both are non-null, keeping groups with transactions in both periods."""
    return (
        window.rows(sales_df)
        .filter(not_null(*by, "transactions", "sales"))
        .groupBy(*by)
        .agg(*period_sums("transactions"), *period_sums("sales"))
        .filter("transactions_before > 0 AND transactions_after > 0")
    )


def compare_like_for_like(
    sales_df: DataFrame,
    window: EventWindow,
    by: Sequence[str],
    series_key: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Compute the sales change using only series with positive sales in every week of the window.

    `by` must be a subset of `series_key`.
    """
    complete_series_df = (
        aggregate_observed_weeks(sales_df, window, series_key)
        .filter("total_sales > 0")
        .withColumnRenamed("total_sales", "sales")
        .groupBy(*series_key)
        .agg(F.count("*").alias("weeks"), *period_sums())
        .filter(F.col("weeks") == 2 * window.weeks)
    )
    totals_df = complete_series_df.groupBy(*by).agg(
        F.count("*").alias("series_count"), *sum_columns("sales_before", "sales_after")
    )
    return totals_df.withColumn(
        "percent_change", percent_change("sales_before", "sales_after")
    )


def find_worst_slices(
    sales_df: DataFrame,
    window: EventWindow,
    dimensions: Sequence[str],
    max_fixed: int,
    count: int,
) -> DataFrame:
    """Return the `count` slices with the largest sales losses, plus any ties.

    A slice fixes up to `max_fixed` dimensions to non-null values; the others are null in its row.
    """
    base_totals_df = window.rows(sales_df).groupBy(*dimensions).agg(*period_sums())
    grouping_sets = [
        list(subset)
        for size in range(1, max_fixed + 1)
        for subset in combinations(dimensions, size)
    ]
    null_count = sum(F.isnull(dimension).cast("int") for dimension in dimensions)
    losses_df = materialize(
        base_totals_df.groupingSets(grouping_sets, *dimensions)
        .agg(
            F.bit_count(F.grouping_id()).alias("unfixed"),
            *sum_columns("sales_before", "sales_after")
        )
        .filter(null_count == F.col("unfixed"))
        .withColumn("change", F.col("sales_after") - F.col("sales_before"))
        .filter("change < 0")
    )
    top_losses_df = (
        losses_df.orderBy("change")
        .limit(count)
        .agg(F.sort_array(F.collect_list("change")).alias("changes"))
    )
    # Small enough to broadcast: at most `count` rows, regardless of ties.
    ranks_df = top_losses_df.withColumn(
        "change", F.explode(F.array_distinct("changes"))
    ).select(
        "change",
        F.array_position("changes", F.col("change")).cast("int").alias("loss_rank"),
    )
    ranked_df = losses_df.join(F.broadcast(ranks_df), "change")
    return ranked_df.select(
        *dimensions, "sales_before", "sales_after", "change", "loss_rank"
    )


def loss_concentration(
    sales_df: DataFrame, window: EventWindow, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Rank declining series by loss, largest first, and add their cumulative share of total losses."""
    declining_df = before_after(sales_df, window, series_key).filter("change < 0")
    losses_df = materialize(
        declining_df.select(*series_key, (-F.col("change")).alias("loss"))
    )
    loss_groups_df = losses_df.groupBy("loss").agg(
        F.count("*").alias("ties"), F.sum("loss").alias("lost")
    )
    ranks_df = with_running_totals(
        loss_groups_df, "loss", ["ties", "lost"], descending=True
    ).select(
        "loss",
        (F.col("running_ties") - F.col("ties") + 1).alias("loss_rank"),
        F.col("running_lost").alias("cumulative_loss"),
        percent("running_lost", "overall_lost").alias("cumulative_percent"),
    )
    return losses_df.join(ranks_df, "loss").select(*series_key, *ranks_df.columns)
