"""Pre- and post-event periods, and the corresponding periods in other years."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillshift.functions.columns import ColumnOrName, as_column
from tillshift.functions.dates import add_weeks
from tillshift.operators.cleansing import MIN_DATE, MAX_DATE

ALL_YEARS = "all"

# Years to pool in a comparison: None for the event year, a list of years, or ALL_YEARS.
Years = Sequence[int] | Literal["all"] | None

# Wider windows would overlap in consecutive years. The limit does not apply to single-year windows.
MAX_POOLED_WEEKS = 26


@dataclass(frozen=True)
class EventWindow:
    """A window of `weeks` full weeks on each side of an event. The event week starts the post-event period."""

    event_date: date
    weeks: int

    def __post_init__(self):
        if self.weeks < 1:
            raise ValueError(f"weeks must be at least 1, not {self.weeks}.")

    @property
    def year(self) -> int:
        """The ISO week-numbering year of the event."""
        return self.event_date.isocalendar().year

    @property
    def week_number(self) -> int:
        """The ISO week of the event."""
        return self.event_date.isocalendar().week

    def monday(self, week_offset: int = 0) -> date:
        """Return the Monday of the event week, shifted by `week_offset` weeks."""
        return self.event_date + timedelta(
            weeks=week_offset, days=-self.event_date.weekday()
        )

    def week_number_at(self, week_offset: Column) -> Column:
        """Return the ISO week number at `week_offset` weeks from the event week."""
        return F.weekofyear(add_weeks(F.lit(self.monday()), week_offset))

    def rows(self, clean: DataFrame, years: Years = None) -> DataFrame:
        """Filter clean rows to the window and add a `week_offset` from -weeks to weeks - 1.

        Other years are aligned by ISO week. If the window crosses a year boundary, `year` is overwritten with
        the year of the row's window. Filters use the stored columns to allow partition pruning.
        """
        years = [self.year] if years is None else years
        first_week = self.week_number - self.weeks
        last_week = self.week_number + self.weeks - 1
        if first_week > 1 and last_week < 52:
            week = F.col("week_number")
            filtered = clean.filter(week.between(first_week, last_week)).withColumn(
                "week_offset", week - self.week_number
            )
        else:
            filtered = self._across_new_year(clean, years)
        return (
            filtered
            if years == ALL_YEARS
            else filtered.filter(F.col("year").isin(*years))
        )

    def _across_new_year(self, clean: DataFrame, years: Years) -> DataFrame:
        """Filter rows and compute week offsets for a window that may cross a year boundary.

        A single year uses date differences. For multiple years, dates are shifted so the event falls mid-year.
        """
        if years != ALL_YEARS:
            clean = filter_to_weeks(
                clean, (monday for year in years for monday in self._mondays(year))
            )
            if len(years) == 1:
                offset = F.floor(
                    F.datediff("week_date", F.lit(self._opening(years[0]))) / 7
                ).cast("int")
                return clean.withColumns(
                    {"year": F.lit(years[0]), "week_offset": offset}
                )
        if self.weeks > MAX_POOLED_WEEKS:
            raise ValueError(
                f"weeks must be at most {MAX_POOLED_WEEKS} for several years, not {self.weeks}."
            )
        midyear_week = MAX_POOLED_WEEKS + 1
        shifted_date = add_weeks("week_date", midyear_week - self.week_number)
        aligned = clean.withColumns(
            {
                "year": F.extract(F.lit("yearofweek"), shifted_date),
                "week_offset": F.weekofyear(shifted_date) - midyear_week,
            }
        )
        return aligned.filter(F.col("week_offset").between(-self.weeks, self.weeks - 1))

    def _opening(self, year: int) -> date:
        """Return the Monday of the event's ISO week number in the given year."""
        return date.fromisocalendar(year, 1, 1) + timedelta(weeks=self.week_number - 1)

    def _mondays(self, year: int) -> list[date]:
        """Return the Monday of each week in the given year's window that overlaps the supported date range."""
        event_monday = self._opening(year)
        min_offset, max_offset = (
            (day - event_monday).days // 7 for day in (MIN_DATE, MAX_DATE)
        )
        return [
            event_monday + timedelta(weeks=offset)
            for offset in range(
                max(-self.weeks, min_offset), min(self.weeks, max_offset + 1)
            )
        ]


def filter_to_weeks(clean: DataFrame, mondays: Iterable[date]) -> DataFrame:
    """Filter clean rows to the weeks starting on `mondays`, with partition pruning for stored tables."""
    weeks_by_year = defaultdict(set)
    date_literals = set()
    for monday in mondays:
        date_literals.add(f"DATE '{monday}'")
        for day in (monday, monday + timedelta(days=6)):
            weeks_by_year[day.year].add(day.isocalendar().week)
    if not date_literals:
        return clean.filter("false")
    partition_filters = (
        f"year = {year} AND week_number IN ({', '.join(map(str, sorted(weeks)))})"
        for year, weeks in weeks_by_year.items()
    )
    # The first and last days of a calendar year can share a week number, so also filter by date.
    return clean.filter(" OR ".join(partition_filters)).filter(
        f"next_day(week_date - 7, 'MO') IN ({', '.join(sorted(date_literals))})"
    )


def when_before(value: ColumnOrName) -> Column:
    """Return `value` for rows before the event week and null otherwise, for conditional aggregation."""
    return F.when(F.col("week_offset") < 0, as_column(value))


def when_after(value: ColumnOrName) -> Column:
    """Return `value` for rows in or after the event week and null otherwise."""
    return F.when(F.col("week_offset") >= 0, as_column(value))


def period_name() -> Column:
    """Label each row 'before' or 'after' based on its week offset."""
    return when_before(F.lit("before")).otherwise("after")


def period_sums(measure: str = "sales") -> list[Column]:
    """Return the sum expressions `<measure>_before` and `<measure>_after`."""
    return [
        F.sum(when_before(measure)).alias(f"{measure}_before"),
        F.sum(when_after(measure)).alias(f"{measure}_after"),
    ]


def in_both_periods() -> Column:
    """Return an aggregate that is true if a group has rows in both periods, regardless of their measure values."""
    return (F.min("week_offset") < 0) & (F.max("week_offset") >= 0)
