"""Weekly sales time series: trends, gap filling and drop detection.

Rows are aggregated by week before any window function is applied, so each window partition holds at most
one row per calendar week regardless of region size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillshift.functions.arithmetic import (
    percent_change,
    rounded_integer_ratio,
    to_wide_decimal,
)
from tillshift.functions.columns import not_null
from tillshift.functions.dates import week_start
from tillshift.operators.periods import EventWindow, Years, when_after, when_before
from tillshift.operators.totals import compute_totals


def compute_weekly_totals(clean: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `total_sales` per group and `week_start`, excluding rows with a null date or key."""
    with_week_start = clean.filter(not_null(*by, "week_date")).withColumn(
        "week_start", week_start("week_date")
    )
    return compute_totals(with_week_start, [*by, "week_start"])


def aggregate_observed_weeks(
    clean: DataFrame, window: EventWindow, by: Sequence[str], years: Years = None
) -> DataFrame:
    """Compute `total_sales` per group, `year` and `week_offset` for event window weeks with non-null sales."""
    return compute_totals(
        window.rows(clean, years).filter(not_null(*by, "sales")),
        [*by, "year", "week_offset"],
    )


def build_week_range_window(by: Sequence[str], start: int, end: int) -> WindowSpec:
    """Build a range frame from `start` to `end` weeks relative to `week_start`. Missing weeks do not shift it."""
    return (
        Window.partitionBy(*by)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(7 * start, 7 * end)
    )


def compute_weekly_trend(clean: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute weekly sales with 1-week and 52-week lags, plus rolling four-week and year-to-date totals."""
    sales_sum = F.sum("total_sales")
    ytd_window = Window.partitionBy(*by, F.year("week_start")).orderBy("week_start")
    trend = compute_weekly_totals(clean, by).withColumns(
        {
            "previous_week_sales": sales_sum.over(build_week_range_window(by, -1, -1)),
            "last_year_sales": sales_sum.over(build_week_range_window(by, -52, -52)),
            "four_week_sales": sales_sum.over(build_week_range_window(by, -3, 0)),
            "year_to_date_sales": sales_sum.over(ytd_window),
        }
    )
    return trend.withColumn(
        "percent_vs_last_year", percent_change("last_year_sales", "total_sales")
    )


def fill_gaps(clean: DataFrame, window: EventWindow, by: Sequence[str]) -> DataFrame:
    """Fill missing weeks for each group seen in the event window, so outages are not mistaken for event impact.

    Gaps between observed weeks are linearly interpolated. Leading gaps are backfilled and trailing gaps
    are forward-filled.
    """
    offset = F.col("week_offset")
    sales = F.col("total_sales")
    ordered_window = Window.partitionBy(*by).orderBy(offset)
    observed = aggregate_observed_weeks(clean, window, by).withColumns(
        {
            "from_offset": F.when(
                F.lag(offset).over(ordered_window).isNull(), -window.weeks
            ).otherwise(offset),
            "next_offset": F.lead(offset, default=window.weeks).over(ordered_window),
            "next_sales": F.coalesce(F.lead(sales).over(ordered_window), sales),
        }
    )
    target_offset = F.col("target")
    next_offset = F.col("next_offset")
    all_weeks = observed.withColumn(
        "target", F.explode(F.sequence("from_offset", next_offset - 1))
    )
    weighted_sum = to_wide_decimal(sales) * (
        next_offset - target_offset
    ) + to_wide_decimal("next_sales") * (target_offset - offset)
    return all_weeks.select(
        *by,
        window.week_number_at(target_offset).alias("week_number"),
        F.when(target_offset <= offset, sales)
        .otherwise(rounded_integer_ratio(weighted_sum, next_offset - offset))
        .alias("filled_sales"),
        (target_offset != offset).alias("is_filled"),
    )


def compute_recovery(
    clean: DataFrame, window: EventWindow, by: Sequence[str]
) -> DataFrame:
    """Compute each group's largest drop from its pre-event weekly average and the week it recovered.

    `lowest_week` is the post-event week with the lowest sales, taking the earliest on ties. `recovered_week` is
    the first subsequent week at or above the average. It is null if the group did not recover within the window
    or never dropped below the average (`fell` is false).
    """
    group_window = Window.partitionBy(*by)
    offset = F.col("week_offset")
    sales = F.col("total_sales")
    weekly_totals = aggregate_observed_weeks(clean, window, by).withColumns(
        {
            # Scale both the baseline and weekly sales by the pre-event week count to avoid rounding the average.
            "usual": F.sum(when_before(to_wide_decimal(sales))).over(group_window),
            "scaled": to_wide_decimal(sales)
            * F.count(when_before(sales)).over(group_window),
            "lowest": F.min(when_after(F.struct(sales, offset))).over(group_window)[
                "week_offset"
            ],
        }
    )
    trough_offset = F.col("lowest")
    meets_baseline = F.col("scaled") >= F.col("usual")
    has_dropped = ~F.bool_and(meets_baseline)
    return (
        weekly_totals.filter((F.col("usual") > 0) & (offset >= trough_offset))
        .groupBy(*by)
        .agg(
            window.week_number_at(F.min(offset)).alias("lowest_week"),
            percent_change(F.min("usual"), F.min("scaled")).alias("lowest_percent"),
            has_dropped.alias("fell"),
            window.week_number_at(
                F.when(has_dropped, F.min(F.when(meets_baseline, offset)))
            ).alias("recovered_week"),
        )
    )


def detect_sales_drops(
    weekly_totals: DataFrame, by: Sequence[str], baseline_weeks: int, drop_percent: int
) -> DataFrame:
    """Return weekly totals more than `drop_percent` below the average of the preceding `baseline_weeks` weeks.

    Every baseline week must have a non-null total, and their sum, `baseline_sales`, must be positive.
    """
    baseline_window = build_week_range_window(by, -baseline_weeks, -1)
    with_baseline = weekly_totals.withColumns(
        {
            "baseline_sales": F.sum("total_sales").over(baseline_window),
            "weeks": F.count("total_sales").over(baseline_window),
        }
    )
    has_baseline = (F.col("weeks") == baseline_weeks) & (F.col("baseline_sales") > 0)
    has_dropped = to_wide_decimal("total_sales") * (
        100 * baseline_weeks
    ) < to_wide_decimal("baseline_sales") * (100 - drop_percent)
    return with_baseline.filter(has_baseline & has_dropped).drop("weeks")
