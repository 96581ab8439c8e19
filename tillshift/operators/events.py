"""Before/after comparisons for multiple business events and their regional pilots.

Periods are whole weeks, so each is exploded into week start dates and equi-joined to weekly totals.
This avoids both range joins and the fan-out of joining each pilot to every control region.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillshift.functions.arithmetic import (
    percent_change,
    rounded_integer_ratio,
    to_wide_decimal,
)
from tillshift.functions.columns import not_null, sum_columns
from tillshift.functions.dates import add_weeks, week_start
from tillshift.operators.cleansing import MIN_DATE, MAX_DATE
from tillshift.operators.comparison import compare_periods
from tillshift.operators.joins import broadcast_if_small
from tillshift.operators.periods import filter_to_weeks, period_sums
from tillshift.operators.series import compute_weekly_totals
from tillshift.sources.scratch import materialize


def explode_window_weeks(periods: DataFrame, start_column: str) -> DataFrame:
    """Explode each row into `width_weeks` weeks on either side of a date, adding `week_offset` and `week_start`.

    Weeks are clamped to the supported date range, which bounds the row count for any width.
    """
    monday = week_start(start_column)
    width = F.col("width_weeks")

    def get_week_offset(day: date) -> Column:
        return F.floor(F.datediff(F.lit(day), monday) / 7)

    first = F.greatest(-width, get_week_offset(MIN_DATE))
    last = F.least(width - 1, get_week_offset(MAX_DATE))
    return (
        periods.filter(F.isnotnull(start_column) & (width >= 1))
        .withColumn(
            "week_offset", F.explode(F.when(first <= last, F.sequence(first, last)))
        )
        .withColumn("week_start", add_weeks(monday, F.col("week_offset")))
    )


def filter_to_matching_weeks(clean: DataFrame, weeks: DataFrame) -> DataFrame:
    """Filter `clean` to the weeks in `weeks.week_start`. The calendar range bounds the size of the collect."""
    return filter_to_weeks(
        clean, (monday for (monday,) in weeks.select("week_start").distinct().collect())
    )


def compute_event_impacts(
    clean: DataFrame, events: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compare before/after sales per event and group in one scan, using each event's date, width and platform."""
    event_weeks = explode_window_weeks(events, "event_date").select(
        "event_id",
        "week_start",
        "week_offset",
        F.col("platform").alias("event_platform"),
    )
    sales = (
        filter_to_matching_weeks(clean, event_weeks)
        .filter(not_null(*by))
        .withColumn("week_start", week_start("week_date"))
    )
    weekly_totals = sales.groupBy(*dict.fromkeys([*by, "platform", "week_start"])).agg(
        *sum_columns("sales")
    )
    event_sales = weekly_totals.join(
        broadcast_if_small(event_weeks), "week_start"
    ).filter("event_platform IS NULL OR event_platform = platform")
    return compare_periods(event_sales, ["event_id", *by]).drop("change")


def get_started_pilots(events: DataFrame, rollouts: DataFrame) -> DataFrame:
    """Return each region's earliest `start_date` and its `start_week`, for events with a positive `width_weeks`."""
    pilot_starts = (
        rollouts.filter(not_null("region", "start_date"))
        .groupBy("event_id", "region")
        .agg(F.min("start_date").alias("start_date"))
        .withColumn("start_week", week_start("start_date"))
    )
    return pilot_starts.join(
        events.filter("width_weeks >= 1").select("event_id", "width_weeks"), "event_id"
    )


def get_enrolled_regions(rollouts: DataFrame) -> DataFrame:
    """Return the regions in each event's rollout, started or planned. These are excluded from its controls."""
    return rollouts.filter(not_null("region")).select("event_id", "region").distinct()


def compare_pilots_to_controls(
    clean: DataFrame, events: DataFrame, rollouts: DataFrame
) -> DataFrame:
    """Compare each pilot's sales change around its start week with that of all regions outside the rollout."""
    weekly_totals = materialize(
        compute_weekly_totals(clean.filter(not_null("sales")), ["region"])
    )
    pilots = materialize(get_started_pilots(events, rollouts))
    pilot_totals = (
        pilots.join(weekly_totals, "region")
        .withColumn("week_offset", F.datediff("week_start", "start_week") / 7)
        .filter("week_offset >= -width_weeks AND week_offset < width_weeks")
        .withColumnRenamed("total_sales", "sales")
        .groupBy("event_id", "region")
        .agg(*period_sums())
    )
    control_totals = _compute_control_totals(
        weekly_totals, pilots, get_enrolled_regions(rollouts)
    )
    return (
        pilots.join(pilot_totals, ["event_id", "region"], "left")
        .join(control_totals, ["event_id", "start_week"], "left")
        .select(
            "event_id",
            "region",
            "start_date",
            "sales_before",
            "sales_after",
            percent_change("sales_before", "sales_after").alias("percent_change"),
            "control_before",
            "control_after",
            percent_change("control_before", "control_after").alias("control_percent"),
        )
    )


def estimate_pooled_pilot_effects(comparisons: DataFrame) -> DataFrame:
    """Estimate each event's pooled difference-in-differences effect from `compare_pilots_to_controls` output.

    Assumes parallel trends between pilots and controls. A pilot is included only if all four totals are positive.
    """
    expected = rounded_integer_ratio(
        to_wide_decimal("sales_before") * F.col("control_after"), "control_before"
    )
    effect = F.col("sales_after") - F.col("expected_after")
    return (
        comparisons.filter(
            "sales_before > 0 AND sales_after > 0 AND control_before > 0 AND control_after > 0"
        )
        .withColumn("expected_after", expected)
        .groupBy("event_id")
        .agg(
            F.count("*").alias("pilot_count"),
            F.count_if(effect < 0).alias("pilots_hurt"),
            *sum_columns("sales_after", "expected_after"),
        )
        .withColumns(
            {
                "sales_effect": effect,
                "percent_effect": percent_change("expected_after", "sales_after"),
            }
        )
    )


def _compute_control_totals(
    weekly_totals: DataFrame, pilots: DataFrame, enrolled: DataFrame
) -> DataFrame:
    """Compute control sales per event and start week by subtracting enrolled regions from the overall total."""

    def build_aggs(prefix: str) -> tuple[Column, Column]:
        return F.sum(to_wide_decimal("total_sales")).alias(f"{prefix}_sales"), F.count(
            "*"
        ).alias(f"{prefix}_regions")

    overall_totals = weekly_totals.groupBy("week_start").agg(*build_aggs("all"))
    enrolled_totals = (
        weekly_totals.join(enrolled, "region")
        .groupBy("event_id", "week_start")
        .agg(*build_aggs("enrolled"))
    )
    pilot_starts = pilots.select("event_id", "start_week", "width_weeks").distinct()
    return (
        explode_window_weeks(pilot_starts, "start_week")
        .join(overall_totals, "week_start")
        .join(enrolled_totals, ["event_id", "week_start"], "left")
        .filter(F.col("all_regions") > F.zeroifnull("enrolled_regions"))
        .withColumn(
            "control",
            (F.col("all_sales") - F.zeroifnull("enrolled_sales")).cast("bigint"),
        )
        .groupBy("event_id", "start_week")
        .agg(*period_sums("control"))
    )
