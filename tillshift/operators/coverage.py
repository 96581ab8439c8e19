"""Check the report's date coverage and find missing weeks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillshift.functions.columns import not_null
from tillshift.functions.dates import add_weeks, day_name, day_of_week, week_start

# Week 53 exists only in some years, so it is never reported as missing.
WEEKS_IN_YEAR = 52


def weekdays_used(clean: DataFrame) -> DataFrame:
    """Return the distinct weekdays of `week_date`, including a null row if any date is null."""
    weekday = day_of_week("week_date").alias("day_of_week")
    return clean.groupBy(weekday).agg(day_name(F.min("week_date")).alias("day_name"))


def find_missing_weeks(
    clean: DataFrame, by: Sequence[str] = (), only_certain: bool = False
) -> DataFrame:
    """Return the week numbers for which a group has no rows in any year.

    Rows with a null date are ignored. With `only_certain`, groups containing such a row are excluded, since
    it could belong to any week. Each group's weeks are aggregated into a bitmask, with bit 0 for null dates.
    """
    week_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.zeroifnull("week_number")
    )
    week_masks = (
        clean.filter(not_null(*by))
        .groupBy(*by)
        .agg(F.zeroifnull(F.bit_or(week_bit)).alias("seen"))
    )
    if only_certain:
        week_masks = week_masks.filter(F.bit_get("seen", F.lit(0)) == 0)
    return (
        week_masks.withColumn(
            "week_number", F.explode(F.sequence(F.lit(1), F.lit(WEEKS_IN_YEAR)))
        )
        .filter(F.bit_get("seen", "week_number") == 0)
        .drop("seen")
    )


def find_missing_week_ranges(
    clean: DataFrame, by: Sequence[str], first_monday: date, last_monday: date
) -> DataFrame:
    """Return each group's contiguous ranges of missing weeks between two Mondays, inclusive.

    Groups with no rows in that interval are excluded.
    """
    reported_weeks = (
        clean.filter(not_null(*by))
        .select(*by, week_start("week_date").alias("week"))
        .filter(F.col("week").between(first_monday, last_monday))
        .distinct()
    )
    window = Window.partitionBy(*by).orderBy("week")
    neighbours = reported_weeks.withColumns(
        {"previous": F.lag("week").over(window), "next": F.lead("week").over(window)}
    )
    leading_gap = F.when(
        F.isnull("previous"),
        _make_week_range(F.lit(first_monday), add_weeks("week", -1)),
    )
    following_gap = _make_week_range(
        add_weeks("week", 1), F.coalesce(add_weeks("next", -1), F.lit(last_monday))
    )
    return (
        neighbours.select(*by, F.inline(F.array(leading_gap, following_gap)))
        .filter("first_week <= last_week")
        .withColumn(
            "weeks_missing", (F.datediff("last_week", "first_week") / 7 + 1).cast("int")
        )
    )


def _make_week_range(first_week: Column, last_week: Column) -> Column:
    return F.struct(first_week.alias("first_week"), last_week.alias("last_week"))
