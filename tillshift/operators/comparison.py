"""Compare sales before and after an event, and against the same weeks of other years.

Each comparison uses one scan and one conditional aggregation. Partial aggregation runs before the
shuffle, so skewed groups add no extra cost.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillshift.functions.arithmetic import (
    percent,
    percent_change,
    rounded_integer_ratio,
    to_wide_decimal,
)
from tillshift.functions.columns import add_columns, not_null
from tillshift.operators.periods import (
    ALL_YEARS,
    EventWindow,
    Years,
    when_after,
    when_before,
    in_both_periods,
    period_name,
    period_sums,
)
from tillshift.operators.series import aggregate_observed_weeks


def with_change(totals: DataFrame, measure: str = "sales") -> DataFrame:
    """Add `change` and `percent_change` to rows with `<measure>_before` and `<measure>_after`."""
    return add_columns(totals, _change_columns, measure)


def _change_columns(measure: str) -> dict[str, Column]:
    before = F.col(f"{measure}_before")
    after = F.col(f"{measure}_after")
    return {"change": after - before, "percent_change": percent_change(before, after)}


def compare_periods(
    df: DataFrame, by: Sequence[str], measure: str = "sales"
) -> DataFrame:
    """Run the `before_after` comparison on rows that already have a `week_offset`."""
    if not by:
        return with_change(df.agg(*period_sums(measure)), measure)
    totals = (
        df.filter(not_null(*by))
        .groupBy(*by)
        .agg(*period_sums(measure), in_both_periods().alias("in_both"))
    )
    return with_change(totals.filter("in_both").drop("in_both"), measure)


def before_after(
    clean: DataFrame,
    window: EventWindow,
    by: Sequence[str] = (),
    years: Years = None,
    measure: str = "sales",
) -> DataFrame:
    """Sum a measure before and after the event, and compute the absolute and percentage change.

    Without `by`, the result always has one row. Otherwise, groups with a null key or with rows in only
    one period are excluded. Missing totals stay null and are never replaced with 0.
    """
    return compare_periods(window.rows(clean, years), by, measure)


def build_before_after_grid(
    clean: DataFrame, event_date: date, widths: Sequence[int], years: Sequence[int]
) -> DataFrame:
    """Compute the overall comparison for each window width and year, including years with no sales."""

    def build_cell(weeks: int, year: int) -> Column:
        in_window = (F.col("year") == year) & F.col("week_offset").between(
            -weeks, weeks - 1
        )
        sales = F.when(in_window, F.col("sales"))
        return F.struct(
            F.lit(weeks).alias("weeks"),
            F.lit(year).alias("year"),
            F.sum(when_before(sales)).alias("sales_before"),
            F.sum(when_after(sales)).alias("sales_after"),
        )

    window_rows = EventWindow(event_date, max(widths)).rows(clean, years)
    cells = window_rows.agg(
        F.array(*(build_cell(weeks, year) for weeks in widths for year in years)).alias(
            "cells"
        )
    )
    return with_change(cells.select(F.inline("cells")))


def year_over_year(
    clean: DataFrame,
    window: EventWindow,
    by: Sequence[str],
    baseline_years: Sequence[int],
    pool_all_years: bool = False,
) -> DataFrame:
    """Compare each `period` ('before', 'after') of the event year with the same period in earlier years.

    Returns `sales_<year>` for the event year and each baseline year, plus `percent_change_since_<year>`.
    Only groups with rows in all of these years are included. With `pool_all_years`, the event year's
    column holds total sales across all years, including the baseline years.
    """
    window_rows = window.rows(
        clean, ALL_YEARS if pool_all_years else [window.year, *baseline_years]
    )
    year_filters = {
        year: F.col("year") == year
        for year in (window.year, *sorted(baseline_years, reverse=True))
    }
    if pool_all_years:
        year_filters[window.year] = F.lit(True)
    sums = [
        F.sum(F.when(in_year, F.col("sales"))).alias(f"sales_{year}")
        for year, in_year in year_filters.items()
    ]
    in_every_year = F.least(*(F.bool_or(in_year) for in_year in year_filters.values()))
    totals = (
        window_rows.filter(not_null(*by))
        .withColumn("period", period_name())
        .groupBy("period", *by)
        .agg(*sums, in_every_year.alias("in_every_year"))
    )
    change_columns = {
        f"percent_change_since_{year}": percent_change(
            f"sales_{year}", f"sales_{window.year}"
        )
        for year in sorted(baseline_years)
    }
    return (
        totals.filter("in_every_year").drop("in_every_year").withColumns(change_columns)
    )


def compute_event_study(
    clean: DataFrame,
    window: EventWindow,
    by: Sequence[str],
    control_years: Sequence[int],
) -> DataFrame:
    """Compute indexed weekly sales around the event for the event year and the control years.

    Each series is indexed to its pre-event weekly average (100), so divergence shows the event's effect.
    """
    weekly_totals = (
        _split_event_and_control_sales(clean, window, by, control_years)
        .groupBy(*by, "week_offset")
        .agg(
            F.sum("sales").alias("event_sales"), F.sum("control").alias("control_sales")
        )
    )
    group_window = Window.partitionBy(*by)

    def compute_index(name: str) -> Column:
        return percent(
            to_wide_decimal(name) * window.weeks,
            F.sum(when_before(to_wide_decimal(name))).over(group_window),
        )

    return weekly_totals.withColumns(
        {
            "event_index": compute_index("event_sales"),
            "control_index": compute_index("control_sales"),
        }
    )


def compute_seasonally_adjusted_impact(
    clean: DataFrame,
    window: EventWindow,
    by: Sequence[str],
    control_years: Sequence[int],
) -> DataFrame:
    """Compare actual sales with the sales expected from the control years' change over the same weeks.

    Only groups whose four totals (event and control, before and after) are all positive can be adjusted.
    """
    totals = (
        _split_event_and_control_sales(clean, window, by, control_years)
        .groupBy(*by)
        .agg(*period_sums("sales"), *period_sums("control"))
        .filter(
            "sales_before > 0 AND sales_after > 0 AND control_before > 0 AND control_after > 0"
        )
    )
    expected = rounded_integer_ratio(
        to_wide_decimal("sales_before") * F.col("control_after"), "control_before"
    )
    return (
        totals.withColumn("expected_after", expected)
        .withColumn("sales_effect", F.col("sales_after") - F.col("expected_after"))
        .withColumn("percent_effect", percent("sales_effect", "expected_after"))
    )


def estimate_pre_event_drift(
    clean: DataFrame,
    window: EventWindow,
    by: Sequence[str],
    control_years: Sequence[int],
) -> DataFrame:
    """Estimate each group's pre-event sales trend relative to its control years.

    Seasonal adjustment assumes parallel trends. `percent_per_week` is the relative trend, fitted over at
    least three `weeks` with positive sales in the event year and every control year. `percent_bias` is
    the spurious effect this trend would produce if it continued after the event.
    """
    years = [window.year, *control_years]
    in_event_year = F.col("year") == window.year
    sales = F.col("total_sales")
    log_ratio = F.log(F.sum(F.when(in_event_year, sales))) - F.log(
        F.sum(F.when(~in_event_year, sales))
    )
    slope = F.regr_slope("gap", "week_offset")
    return (
        aggregate_observed_weeks(clean, window, by, years)
        .filter("week_offset < 0 AND total_sales > 0")
        .groupBy(*by, "week_offset")
        .agg(log_ratio.alias("gap"), F.count("*").alias("years"))
        .filter(F.col("years") == len(years))
        .groupBy(*by)
        .agg(
            F.count("*").alias("weeks"),
            (100 * F.expm1(slope)).alias("percent_per_week"),
            (100 * F.expm1(slope * window.weeks)).alias("percent_bias"),
        )
        .filter("weeks >= 3")
    )


def _split_event_and_control_sales(
    clean: DataFrame,
    window: EventWindow,
    by: Sequence[str],
    control_years: Sequence[int],
) -> DataFrame:
    """Return the window's rows with event-year sales in `sales` and control-year sales in `control`."""
    in_event_year = F.col("year") == window.year
    sales = F.col("sales")
    window_rows = window.rows(clean, [window.year, *control_years]).filter(
        not_null(*by)
    )
    return window_rows.withColumns(
        {
            "sales": F.when(in_event_year, sales),
            "control": F.when(~in_event_year, sales),
        }
    )
