"""Significance tests and change point detection for sales changes."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillshift.functions.arithmetic import percent_change, to_wide_decimal
from tillshift.functions.columns import not_null
from tillshift.operators.periods import EventWindow, when_after, when_before
from tillshift.operators.ranking import with_running_totals
from tillshift.operators.series import (
    build_week_range_window,
    aggregate_observed_weeks,
    compute_weekly_totals,
)
from tillshift.sources.scratch import materialize

# Split scores within this relative tolerance are compared again using exact arithmetic.
_TIE_TOLERANCE = 1e-12

# The midpoint rule with this many steps gives p-values to about three significant digits.
_INTEGRATION_STEPS = 200


def run_placebo_tests(clean: DataFrame, by: Sequence[str], weeks: int) -> DataFrame:
    """Repeat the before/after comparison at every Monday that has `weeks` reported weeks on each side.

    `drop_rank` ranks a group's dates by ascending percent change, so a real drop should rank near the top.
    """
    before_window = build_week_range_window(by, -weeks, -1)
    after_window = build_week_range_window(by, 0, weeks - 1)
    comparisons = compute_weekly_totals(clean, by).select(
        *by,
        F.col("week_start").alias("event_week"),
        F.sum("total_sales").over(before_window).alias("sales_before"),
        F.sum("total_sales").over(after_window).alias("sales_after"),
        (
            F.count("total_sales").over(before_window)
            + F.count("total_sales").over(after_window)
        ).alias("reported"),
    )
    rank_window = Window.partitionBy(*by).orderBy(F.asc_nulls_last("percent_change"))
    return (
        comparisons.filter(F.col("reported") == 2 * weeks)
        .drop("reported")
        .withColumn("percent_change", percent_change("sales_before", "sales_after"))
        .withColumn("drop_rank", F.rank().over(rank_window))
    )


def run_welch_test(
    clean: DataFrame, window: EventWindow, by: Sequence[str]
) -> DataFrame:
    """Run Welch's t-test on each group's post-event versus pre-event weekly sales.

    A group needs at least two observed weeks per period. The statistic is null if both variances are zero.
    """
    # Subtract the group minimum before casting to double to preserve small differences between large totals.
    shifted_sales = (
        to_wide_decimal("total_sales")
        - F.min("total_sales").over(Window.partitionBy(*by))
    ).cast("double")
    sample_stats = (
        aggregate_observed_weeks(clean, window, by)
        .withColumn("excess", shifted_sales)
        .groupBy(*by)
        .agg(
            F.count(when_before("excess")).cast("int").alias("weeks_before"),
            F.count(when_after("excess")).cast("int").alias("weeks_after"),
            F.avg(when_before("total_sales")).alias("mean_before"),
            F.avg(when_after("total_sales")).alias("mean_after"),
            (F.avg(when_after("excess")) - F.avg(when_before("excess"))).alias("shift"),
            F.var_samp(when_before("excess")).alias("variance_before"),
            F.var_samp(when_after("excess")).alias("variance_after"),
        )
        .filter("weeks_before >= 2 AND weeks_after >= 2")
    )
    weeks_before = F.col("weeks_before")
    weeks_after = F.col("weeks_after")
    se_sq_before = F.col("variance_before") / weeks_before
    se_sq_after = F.col("variance_after") / weeks_after
    se_sq = se_sq_before + se_sq_after
    dof_denom = se_sq_before**2 / (weeks_before - 1) + se_sq_after**2 / (
        weeks_after - 1
    )
    return sample_stats.withColumns(
        {
            "t_statistic": F.try_divide("shift", F.sqrt(se_sq)),
            "degrees_of_freedom": F.try_divide(se_sq**2, dof_denom),
        }
    ).drop("shift", "variance_before", "variance_after")


def apply_fdr_correction(
    test_results: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Add a two-sided `p_value` and `is_discovery` to `run_welch_test` results, dropping null statistics.

    Testing thousands of groups produces many false positives. The Benjamini-Hochberg procedure flags as
    many discoveries as possible while controlling the false discovery rate at the given level.
    """
    p_values = materialize(
        test_results.filter(not_null("t_statistic")).withColumn(
            "p_value", _two_sided_p_value()
        )
    )
    # P-values cluster near 0. Taking the log preserves their order and reduces skew across tasks.
    log_p = F.log(F.greatest("p_value", F.lit(sys.float_info.min))).alias("log_p")
    counts = p_values.groupBy(log_p).agg(
        F.max("p_value").alias("p_value"), F.count("*").alias("count")
    )
    ranked = with_running_totals(counts, "log_p", ["count"])
    significant = ranked.filter(
        F.col("p_value") * F.col("overall_count")
        <= F.col("running_count") * false_discovery_rate
    )
    threshold = significant.agg(F.max("p_value")).scalar()
    return p_values.withColumn(
        "is_discovery", F.coalesce(F.col("p_value") <= threshold, F.lit(False))
    )


def _two_sided_p_value() -> Column:
    """Compute the two-sided p-value by numerical integration, since Spark has no t-distribution function.

    Substituting t = sqrt(dof) / tan(a) makes the density proportional to sin(a)^(dof - 1).
    """
    dof = F.col("degrees_of_freedom")

    def integrate_to(angle: Column) -> Column:
        step_size = angle / _INTEGRATION_STEPS
        steps = F.sequence(F.lit(1), F.lit(_INTEGRATION_STEPS))
        return step_size * F.reduce(
            steps,
            F.lit(0.0),
            lambda acc, i: acc + F.sin(step_size * (i - 0.5)) ** (dof - 1),
        )

    return integrate_to(F.atan2(F.sqrt(dof), F.abs("t_statistic"))) / integrate_to(
        F.pi() / 2
    )


def break_week(
    clean: DataFrame, window: EventWindow, by: Sequence[str], min_weeks: int = 3
) -> DataFrame:
    """Find the week that best splits each group's series into two segments of at least `min_weeks` observed weeks.

    The best split minimizes the squared error around the segment means. Ties go to the earliest week.
    """
    ordered_window = Window.partitionBy(*by).orderBy("week_offset")
    before_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    week_count = F.count("*")
    sales_sum = F.sum(to_wide_decimal("total_sales"))
    splits = aggregate_observed_weeks(clean, window, by).withColumns(
        {
            "weeks_before": week_count.over(before_window),
            "weeks_after": week_count.over(full_window)
            - week_count.over(before_window),
            "sales_before": sales_sum.over(before_window),
            "sales_after": sales_sum.over(full_window) - sales_sum.over(before_window),
        }
    )
    weeks_before = F.col("weeks_before")
    weeks_after = F.col("weeks_after")
    sales_before = F.col("sales_before")
    sales_after = F.col("sales_after")
    split_stats = F.struct(
        "week_offset",
        (sales_before * weeks_after - sales_after * weeks_before).alias("gap"),
        (weeks_before * weeks_after).alias("weight"),
        (sales_before.cast("double") / weeks_before).alias("mean_before"),
        (sales_after.cast("double") / weeks_after).alias("mean_after"),
    )
    candidates = (
        splits.filter(F.least(weeks_before, weeks_after) >= min_weeks)
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list(split_stats)).alias("splits"))
    )
    best_splits = candidates.select(
        *by, F.reduce("splits", F.col("splits")[0], _choose_better_split).alias("best")
    )
    week_number = window.week_number_at(F.col("best.week_offset"))
    return best_splits.select(
        *by, week_number.alias("break_week"), "best.mean_before", "best.mean_after"
    )


def _choose_better_split(best: Column, other: Column) -> Column:
    """Return the split that reduces squared error more (proportional to gap^2 / weight). Ties keep `best`."""
    best_score, other_score = (
        split["gap"].cast("double") ** 2 / split["weight"] for split in (best, other)
    )
    is_better_exact = (
        other["gap"] * other["gap"] * best["weight"]
        > best["gap"] * best["gap"] * other["weight"]
    )
    scores_differ = F.abs(other_score - best_score) > _TIE_TOLERANCE * best_score
    return F.when(
        F.when(scores_differ, other_score > best_score).otherwise(is_better_exact),
        other,
    ).otherwise(best)
