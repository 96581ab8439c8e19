"""Counterfactual forecasts of each region's sales, had the event not occurred.

A forecast is the region's current level times a seasonal factor. The factor combines global seasonality
from the same weeks of all prior years with the region's deviation from it, which is smoothed over
neighbouring weeks and shrunk when history is sparse. The model works in log space and estimates levels
with medians, so that spikes and outages do not propagate into the forecast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillshift.functions.arithmetic import clamp
from tillshift.functions.columns import not_null, sum_columns
from tillshift.operators.periods import ALL_YEARS, EventWindow, when_before
from tillshift.operators.series import aggregate_observed_weeks
from tillshift.sources.scratch import materialize

# Regional deviations are smoothed with a rolling median over this many weeks on each side.
_SMOOTHING_WEEKS = 2

# Prior weight of the global seasonality, in weeks of regional history.
_PRIOR_WEEKS = 0.5


def forecast_counterfactual(
    sales_df: DataFrame,
    window: EventWindow,
    years: Sequence[int],
    max_log_deviation: float = 0.5,
) -> DataFrame:
    """Forecast sales from the event week onwards in each of `years`, using only data from before that week.

    A year without the event serves as a backtest. A region needs totals for at least half of the pre-event weeks.
    `baseline_sales`, the pre-event mean, is a naive forecast for comparison. Each region's contribution to the
    global seasonality is clamped to `max_log_deviation` in log space.
    """
    history_df = aggregate_observed_weeks(
        sales_df, window, ["region"], ALL_YEARS
    ).filter(F.col("year") <= max(years))
    features_df = materialize(_build_forecast_features(history_df, window, years))

    clamped_seasonality = clamp("past_shape", max_log_deviation)
    # Decimal sums are order-independent. The result has one row per forecast year and week offset.
    global_seasonality_df = (
        features_df.filter(not_null("past_shape"))
        .groupBy("year", "week_offset")
        .agg(
            F.avg(clamped_seasonality.cast("decimal(7,6)"))
            .cast("double")
            .alias("common")
        )
    )

    ordered_window = Window.partitionBy("region", "year").orderBy("week_offset")
    rolling_window = ordered_window.rowsBetween(-_SMOOTHING_WEEKS, _SMOOTHING_WEEKS)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deviations = F.collect_list(F.col("past_shape") - F.col("common")).over(
        rolling_window
    )
    regional_deviation = (
        _median("departures")
        * F.size("departures")
        / (F.size("departures") + _PRIOR_WEEKS)
    )
    levels = F.collect_list(when_before(F.log("actual_sales") - F.col("season"))).over(
        full_window
    )
    return (
        features_df.join(
            F.broadcast(global_seasonality_df), ["year", "week_offset"], "left"
        )
        .withColumn("departures", F.sort_array(deviations))
        .withColumn("season", F.zeroifnull("common") + F.zeroifnull(regional_deviation))
        .withColumns(
            {
                "levels": F.sort_array(levels),
                "baseline_sales": F.avg(when_before("actual_sales")).over(full_window),
                "weeks_known": F.count(when_before("actual_sales")).over(full_window),
            }
        )
        .filter(
            (F.col("week_offset") >= 0) & (F.col("weeks_known") * 2 >= window.weeks)
        )
        .select(
            "region",
            "year",
            window.week_number_at(F.col("week_offset")).alias("week_number"),
            "actual_sales",
            "baseline_sales",
            F.zeroifnull(F.exp(_median("levels") + F.col("season"))).alias(
                "predicted_sales"
            ),
        )
    )


def compute_forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Return actual and predicted sales per year and week, with the forecast and baseline errors.

    Errors are weighted absolute percentage errors (WAPE) across regions. `percent_gap` measures
    forecast bias in a backtest year and the event's effect in the event year.
    """
    actual = F.col("actual_sales")
    wape_columns = [
        (100 * F.sum(F.abs(F.col(f"{name}_sales") - actual)) / F.sum(actual)).alias(
            f"{name}_percent_miss"
        )
        for name in ("predicted", "baseline")
    ]
    percent_gap = (
        100 * (F.try_divide(F.sum(actual), F.sum("predicted_sales")) - 1)
    ).alias("percent_gap")
    return (
        forecast_df.filter(actual > 0)
        .groupBy("year", "week_number")
        .agg(
            F.count("*").alias("region_count"),
            *sum_columns("actual_sales", "predicted_sales"),
            percent_gap,
            *wape_columns,
        )
    )


def _build_forecast_features(
    history_df: DataFrame, window: EventWindow, years: Sequence[int]
) -> DataFrame:
    """Return `actual_sales` and `past_shape` for every week of the window, per region and forecast year.

    `past_shape` is the week's log sales minus the pre-event median, averaged over prior years.
    """
    log_sales = F.log("total_sales")
    pre_event_level = F.median(when_before(log_sales)).over(
        Window.partitionBy("region", "year")
    )
    centred_df = history_df.repartition("region").withColumn(
        "shape", log_sales - pre_event_level
    )
    year_lag = F.col("forecast_year") - F.col("year")
    features_df = (
        centred_df.withColumn("forecast_year", F.explode(F.lit(list(years))))
        .filter(year_lag >= 0)
        .groupBy("region", "forecast_year", "week_offset")
        .agg(
            F.max(F.when(year_lag == 0, F.col("total_sales"))).alias("actual_sales"),
            F.avg(F.when(year_lag > 0, F.col("shape"))).alias("past_shape"),
        )
    )
    by_offset = F.map_from_entries(
        F.collect_list(F.struct("week_offset", F.struct("actual_sales", "past_shape")))
    )
    return (
        features_df.groupBy("region", F.col("forecast_year").alias("year"))
        .agg(by_offset.alias("known"))
        .withColumn(
            "week_offset",
            F.explode(F.sequence(F.lit(-window.weeks), F.lit(window.weeks - 1))),
        )
        .withColumn("week", F.try_element_at("known", "week_offset"))
        .select("region", "year", "week_offset", "week.*")
    )


def _median(sorted_values: str) -> Column:
    """Return the median of a sorted array column, or null if the array is empty."""
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
