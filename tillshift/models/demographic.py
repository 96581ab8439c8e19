"""Classify sales rows as families or couples based on average transaction size.

Families spend more per transaction by a roughly constant factor, while baseline spend varies by platform,
customer type and region. The model is a linear discriminant on log transaction size with a per-group
midpoint. Its sufficient statistics are all sums, so training takes a single pass over the sales data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillshift.functions.columns import sum_columns
from tillshift.functions.segments import DEMOGRAPHICS
from tillshift.sources.scratch import materialize

COUPLES = DEMOGRAPHICS["C"]
FAMILIES = DEMOGRAPHICS["F"]

_CHANNEL_COLUMNS = ["platform", "customer_type"]
_MARKET_COLUMNS = ["region", *_CHANNEL_COLUMNS]

# Prior weights, in rows, for shrinking a group's midpoint and family share towards its parent group's.
_MIDPOINT_PRIOR_ROWS = 2
_SHARE_PRIOR_ROWS = 20

# Log sizes are scaled by this factor and rounded to integers so that their sums are order-independent.
_QUANTIZATION_SCALE = 1000

# One pseudo-observation with a 20% deviation from its mean keeps the variance positive.
_PRIOR_DEVIATION = 0.2 * _QUANTIZATION_SCALE


def predict_family_probability(
    sales_df: DataFrame, training_years: Sequence[int], scoring_year: int
) -> DataFrame:
    """Return the rows of `scoring_year` with a `families_probability`, regardless of their existing segment.

    Only rows with positive transactions and sales are used. A market (region, platform, customer type) unseen
    in training falls back to its channel (platform, customer type), and an unseen channel to the global parameters.
    """
    features_df = sales_df.filter("transactions > 0 AND sales > 0").withColumn(
        "size",
        F.rint(F.log(F.col("sales") / F.col("transactions")) * _QUANTIZATION_SCALE),
    )
    is_training_row = F.col("year").isin(*training_years) & F.col("demographic").isin(
        COUPLES, FAMILIES
    )
    market_stats_df = materialize(
        _aggregate_market_stats(features_df.filter(is_training_row))
    )
    mean_diff, variance, global_midpoint, global_share = _fit_global_params(
        market_stats_df
    )

    channel_params_df = materialize(
        market_stats_df.groupBy(*_CHANNEL_COLUMNS)
        .agg(*sum_columns("families", "couples", "family_sizes", "couple_sizes"))
        .select(
            *_CHANNEL_COLUMNS,
            *_fit_group_params(
                "channel", mean_diff, F.lit(global_midpoint), F.lit(global_share)
            ),
        )
    )
    market_params_df = materialize(
        market_stats_df.join(channel_params_df, _CHANNEL_COLUMNS).select(
            *_MARKET_COLUMNS,
            *_fit_group_params(
                "market", mean_diff, F.col("channel_midpoint"), F.col("channel_share")
            ),
        )
    )

    midpoint = F.coalesce("market_midpoint", "channel_midpoint", F.lit(global_midpoint))
    family_share = F.coalesce("market_share", "channel_share", F.lit(global_share))
    log_odds = F.log(family_share / (1 - family_share)) + (F.col("size") - midpoint) * (
        mean_diff / variance
    )
    return (
        features_df.filter(F.col("year") == scoring_year)
        .join(channel_params_df, _CHANNEL_COLUMNS, "left")
        .join(market_params_df, _MARKET_COLUMNS, "left")
        .select(
            *sales_df.columns,
            (1 / (1 + F.exp(-log_odds))).alias("families_probability"),
        )
    )


def _aggregate_market_stats(training: DataFrame) -> DataFrame:
    is_family = F.col("demographic") == FAMILIES
    log_size = F.col("size")
    return training.groupBy(*_MARKET_COLUMNS).agg(
        F.count_if(is_family).cast("double").alias("families"),
        F.count_if(~is_family).cast("double").alias("couples"),
        F.sum(F.when(is_family, log_size).otherwise(0)).alias("family_sizes"),
        F.sum(F.when(is_family, 0).otherwise(log_size)).alias("couple_sizes"),
        F.sum(log_size * log_size).alias("squares"),
    )


def _fit_global_params(market_stats_df: DataFrame) -> tuple[float, float, float, float]:
    """Return the within-market difference in class means, the pooled variance, the midpoint and the family share."""
    totals = (
        market_stats_df.selectExpr(
            "families",
            "couples",
            "family_sizes + couple_sizes AS sizes",
            "(family_sizes * couples - couple_sizes * families) / (families + couples) AS weighted_gap",
            "families * couples / (families + couples) AS gap_weight",
            "squares - pow(family_sizes, 2) / greatest(families, 1) - pow(couple_sizes, 2) / greatest(couples, 1)",
        )
        .groupBy()
        .sum()
        .first()
    )
    n_families, n_couples, size_sum, weighted_diff, total_weight, within_sum_squares = (
        total or 0.0 for total in totals
    )
    n_rows = n_families + n_couples
    # Round so that floating-point summation order does not affect the scores.
    mean_diff = round(weighted_diff / total_weight, 3) if total_weight else 0.0
    variance = round((within_sum_squares + _PRIOR_DEVIATION**2) / (n_rows + 1), 3)
    midpoint = (size_sum - (n_families - n_couples) * mean_diff / 2) / max(n_rows, 1)
    return mean_diff, variance, midpoint, (n_families + 1) / (n_rows + 2)


def _fit_group_params(
    level: str, mean_diff: float, prior_midpoint: Column, prior_share: Column
) -> list[Column]:
    """Return a group's midpoint and family share columns, each shrunk towards the parent group's value."""
    n_families = F.col("families")
    n_couples = F.col("couples")
    centred_sum = (
        F.col("family_sizes")
        + F.col("couple_sizes")
        - (n_families - n_couples) * (mean_diff / 2)
    )
    midpoint = (centred_sum + prior_midpoint * _MIDPOINT_PRIOR_ROWS) / (
        n_families + n_couples + _MIDPOINT_PRIOR_ROWS
    )
    family_share = (n_families + prior_share * _SHARE_PRIOR_ROWS) / (
        n_families + n_couples + _SHARE_PRIOR_ROWS
    )
    return [midpoint.alias(f"{level}_midpoint"), family_share.alias(f"{level}_share")]
