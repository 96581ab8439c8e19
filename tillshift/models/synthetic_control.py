"""Estimate each pilot's effect against a weighted combination of similar untreated regions.

This is the synthetic control method (Abadie, Diamond and Hainmueller, 2010) on log sales, with an
intercept per pilot. Weighting every region for every pilot would require a cross join. Instead, regions
are grouped into a fixed number of cohorts by peak month and growth, and each pilot's weights are fitted
over the cohorts. Every region outside the rollout belongs to exactly one donor cohort.

A pilot may be more seasonal than any cohort's average. A ridge correction (Ben-Michael, Feller and
Rothstein, 2021) therefore allows limited extrapolation beyond the cohorts where the history supports it.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillshift.functions.arithmetic import clamp
from tillshift.functions.dates import MONTH_NAMES
from tillshift.operators.events import get_enrolled_regions, get_started_pilots
from tillshift.operators.series import compute_weekly_totals
from tillshift.sources.scratch import materialize, release

# Weights are fitted on all observed pre-treatment weeks; at least this many are required.
MIN_HISTORY_WEEKS = 4

# A cohort's ID is its index in this list. Peak and growth are relative to the whole business.
COHORTS = [
    f"{month} peak, {growth} growth"
    for month in MONTH_NAMES
    for growth in ("slower", "faster")
]

# Approximate number of pilots fitted together in one task.
PILOTS_PER_BLOCK = 1000

_DAYS_PER_YEAR = 365.25
_PILOT_KEY = ["event_id", "region"]

# Huber loss threshold: weeks with a larger absolute log residual are downweighted.
_RESIDUAL_SCALE = 0.1

# Higher values keep the synthetic control closer to a convex combination of the cohorts.
_RIDGE_PENALTY = 0.1
_SOLVER_ITERATIONS = 100

_FIT_SCHEMA = (
    "event_id bigint, region string, history_weeks int, fit_error double, leading_cohort int, "
    "leading_weight double, weeks_after int, sales_after bigint, synthetic_sales double"
)


def fit_synthetic_control(
    sales_df: DataFrame,
    events_df: DataFrame,
    rollouts_df: DataFrame,
    block_size: int = PILOTS_PER_BLOCK,
    max_log_deviation: float = 1.0,
) -> DataFrame:
    """Return one row per started pilot, with its actual and synthetic sales over the post-event window.

    Only weeks with positive sales are used, so an outage is not mistaken for an effect. `fit_error` is the
    median absolute relative error before treatment, and indicates the reliability of `sales_effect` and
    `percent_effect`. These are null for pilots with insufficient data. Each region's deviation is clamped to
    `max_log_deviation` in log space, limiting the influence of spikes and outages on its cohort.
    """
    weekly_df = _assign_cohorts(sales_df, max_log_deviation)
    pilots_df = get_started_pilots(events_df, rollouts_df)
    block_counts_df = pilots_df.groupBy("event_id").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    pilots_df = materialize(
        pilots_df.join(block_counts_df, "event_id").withColumn(
            "block", F.pmod(F.xxhash64("region"), "blocks")
        )
    )

    week_offset = (F.datediff("week_start", "start_week") / 7).cast("int")
    pilot_weeks_df = (
        pilots_df.join(weekly_df, "region")
        .where(week_offset < F.col("width_weeks"))
        .select(
            *_PILOT_KEY, "block", "day", week_offset.alias("week_offset"), "total_sales"
        )
    )
    cohort_weeks_df = _build_cohort_series(
        weekly_df, pilots_df, get_enrolled_regions(rollouts_df)
    )
    fits_df = (
        pilot_weeks_df.groupBy("event_id", "block")
        .cogroup(cohort_weeks_df.groupBy("for_event", "for_block"))
        .applyInPandas(_fit_block, _FIT_SCHEMA)
    )
    effect = F.col("sales_after") - F.col("synthetic_sales")
    return (
        pilots_df.select(*_PILOT_KEY, "start_date")
        .join(fits_df, _PILOT_KEY, "left")
        .withColumn("leading_cohort", F.get(F.lit(COHORTS), "leading_cohort"))
        .withColumns(
            {
                "sales_effect": effect,
                "percent_effect": F.try_divide(100 * effect, "synthetic_sales"),
            }
        )
    )


def _assign_cohorts(sales_df: DataFrame, max_log_deviation: float) -> DataFrame:
    """Return positive weekly totals with the region's `cohort` and its mean-centred log sales, `relative`.

    Cohorts are assigned from the phase of the region's annual cycle and from its growth trend, both
    measured relative to the whole business.
    """
    region_window = Window.partitionBy("region")
    log_sales = F.log("total_sales")
    weekly_df = materialize(
        compute_weekly_totals(sales_df, ["region"])
        .where("total_sales > 0")
        .withColumns(
            {
                "day": F.unix_date("week_start"),
                "relative": log_sales - F.avg(log_sales).over(region_window),
            }
        )
    )
    # Small enough to broadcast: one row per calendar week.
    global_means_df = F.broadcast(
        weekly_df.groupBy("day").agg(F.avg("relative").alias("common"))
    )
    deviation = clamp(F.col("relative") - F.col("common"), max_log_deviation)
    angle = F.col("day") * (math.tau / _DAYS_PER_YEAR)
    phase = F.atan2(
        F.covar_pop(deviation, F.sin(angle)).over(region_window),
        F.covar_pop(deviation, F.cos(angle)).over(region_window),
    )
    peak_month = F.pmod(
        F.floor(phase * (len(MONTH_NAMES) / math.tau)), F.lit(len(MONTH_NAMES))
    )
    grows_faster = (F.covar_pop(deviation, "day").over(region_window) > 0).cast("int")
    cohort_columns = {
        "cohort": (2 * peak_month + grows_faster).cast("int"),
        "relative": F.col("common") + deviation,
    }
    with_cohorts_df = materialize(
        weekly_df.join(global_means_df, "day")
        .withColumns(cohort_columns)
        .drop("common")
    )
    release(weekly_df)
    return with_cohorts_df


def _build_cohort_series(
    weekly_df: DataFrame, pilots_df: DataFrame, enrolled_df: DataFrame
) -> DataFrame:
    """Return weekly cohort means for each block of pilots, excluding regions enrolled in the block's event.

    The means are derived by subtracting the enrolled regions' totals from the totals over all regions.
    """

    def build_sum_and_count(prefix: str) -> tuple[Column, Column]:
        return F.sum("relative").alias(f"{prefix}_total"), F.count("*").alias(
            f"{prefix}_regions"
        )

    join_keys = ["event_id", "cohort", "day"]
    overall_totals_df = weekly_df.groupBy("cohort", "day").agg(
        *build_sum_and_count("all")
    )
    enrolled_totals_df = (
        weekly_df.join(enrolled_df, "region")
        .groupBy(*join_keys)
        .agg(*build_sum_and_count("enrolled"))
    )

    first_day, last_day = weekly_df.agg(
        F.zeroifnull(F.min("day")), F.zeroifnull(F.max("day"))
    ).first()
    week_starts = F.explode(F.sequence(F.lit(first_day), F.lit(last_day), F.lit(7)))
    date_spine_df = (
        pilots_df.select("event_id", "block").distinct().withColumn("day", week_starts)
    )

    n_donors = F.col("all_regions") - F.zeroifnull("enrolled_regions")
    return (
        date_spine_df.join(overall_totals_df, "day")
        .join(enrolled_totals_df, join_keys, "left")
        .where(n_donors > 0)
        .withColumn(
            "relative", (F.col("all_total") - F.zeroifnull("enrolled_total")) / n_donors
        )
        .selectExpr(
            "event_id AS for_event", "block AS for_block", "cohort", "day", "relative"
        )
    )


def _fit_block(pilot_weeks: pd.DataFrame, cohort_weeks: pd.DataFrame) -> pd.DataFrame:
    """Fit all pilots in a block at once. Matrices have shape (pilots, weeks); `donors` is (weeks, cohorts)."""
    pilot_weeks = pilot_weeks[pilot_weeks["day"].isin(cohort_weeks["day"])]
    history_weeks = (
        (pilot_weeks["week_offset"] < 0).groupby(pilot_weeks["region"]).transform("sum")
    )
    pilot_weeks = pilot_weeks[history_weeks >= MIN_HISTORY_WEEKS]
    if pilot_weeks.empty:
        return pd.DataFrame()

    cohorts = cohort_weeks.pivot(index="day", columns="cohort", values="relative")
    weekly_mean = cohorts.mean(axis=1)
    donors = cohorts.sub(weekly_mean, axis=0).fillna(0).to_numpy()
    sales, offsets = (
        pilot_weeks.pivot(index="region", columns="day", values=name).reindex(
            columns=cohorts.index
        )
        for name in ("total_sales", "week_offset")
    )
    is_before = (offsets < 0).to_numpy()
    is_after = (offsets >= 0).to_numpy()
    target = (np.log(sales) - weekly_mean).fillna(0).to_numpy()

    weights, fitted = _fit_donor_weights(target, donors, is_before * 1.0)
    huber_weights = (
        is_before
        * _RESIDUAL_SCALE
        / np.maximum(np.abs(target - fitted), _RESIDUAL_SCALE)
    )
    weights, fitted = _fit_donor_weights(target, donors, huber_weights)

    has_weeks_after = is_after.any(axis=1)
    return pd.DataFrame(
        {
            "event_id": pilot_weeks["event_id"].iloc[0],
            "history_weeks": is_before.sum(axis=1),
            "fit_error": np.nanmedian(
                np.where(is_before, np.abs(np.expm1(fitted - target)), np.nan), axis=1
            ),
            "leading_cohort": cohorts.columns[weights.argmax(axis=1)],
            "leading_weight": weights.max(axis=1),
            "weeks_after": is_after.sum(axis=1),
            "sales_after": sales.where(is_after)
            .sum(axis=1, min_count=1)
            .astype("Int64"),
            "synthetic_sales": np.where(
                has_weeks_after,
                (np.exp(fitted + weekly_mean.to_numpy()) * is_after).sum(axis=1),
                np.nan,
            ),
        },
        index=sales.index,
    ).reset_index()


def _fit_donor_weights(
    target: np.ndarray, donors: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pilot's least-squares donor weights and fitted series, weighting weeks by `sample_weights`."""
    total_weight = sample_weights.sum(axis=1, keepdims=True)
    target_mean = (sample_weights * target).sum(axis=1, keepdims=True) / total_weight
    donor_means = sample_weights @ donors / total_weight
    cross_products = np.tensordot(
        sample_weights, donors[:, :, None] * donors[:, None, :], axes=1
    )
    gram = (
        cross_products
        - (total_weight * donor_means)[:, :, None] * donor_means[:, None, :]
    )
    rhs = (sample_weights * (target - target_mean)) @ donors

    weights = _solve_convex_weights(gram, rhs)
    residuals = rhs - np.einsum("pij,pj->pi", gram, weights)
    weights += np.linalg.solve(
        gram + _RIDGE_PENALTY * np.eye(donors.shape[1]), residuals[:, :, None]
    )[:, :, 0]
    return weights, target_mean + weights @ donors.T - (weights * donor_means).sum(
        axis=1, keepdims=True
    )


def _solve_convex_weights(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve for non-negative least-squares weights that sum to 1, using accelerated projected gradient descent."""
    step_size = 1 / (np.linalg.norm(gram, axis=(1, 2))[:, None] + _RIDGE_PENALTY)
    weights = lookahead = np.full(rhs.shape, 1 / rhs.shape[1])
    for iteration in range(_SOLVER_ITERATIONS):
        next_weights = _project_onto_simplex(
            lookahead + step_size * (rhs - np.einsum("pij,pj->pi", gram, lookahead))
        )
        weights, lookahead = next_weights, next_weights + iteration / (
            iteration + 3
        ) * (next_weights - weights)
    return weights


def _project_onto_simplex(points: np.ndarray) -> np.ndarray:
    """Project each row onto the probability simplex (non-negative values that sum to 1)."""
    descending = -np.sort(-points, axis=1)
    threshold = (
        (descending.cumsum(axis=1) - 1) / np.arange(1, points.shape[1] + 1)
    ).max(axis=1, keepdims=True)
    return np.maximum(points - threshold, 0)
