"""Date expressions for the weeks, weekdays and month names used in reports. Weeks run Monday to Sunday."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillshift.functions.columns import ColumnOrName, as_column

# English names, in calendar order.
DAY_NAMES = "sunday monday tuesday wednesday thursday friday saturday".split()
MONTH_NAMES = "january february march april may june july august september october november december".split()

# Names are padded to the length of the longest ones ("wednesday", "september") so that they align.
NAME_WIDTH = 9


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date or a timestamp without a time zone."""
    return F.trunc(as_column(date).cast("date"), "week")


def add_weeks(date: ColumnOrName, weeks: Column | int) -> Column:
    """Add a number of weeks to a date, or subtract them if `weeks` is negative."""
    return F.date_add(date, F.lit(weeks * 7).cast("int"))


def week_from_new_year(date: ColumnOrName) -> Column:
    """Return the week number in seven-day blocks: 1 for 1-7 January, 2 for 8-14 January, up to 53."""
    return F.ceil(F.dayofyear(date) / 7).cast("int")


def day_of_week(date: ColumnOrName) -> Column:
    """Return the weekday index, from 0 for Sunday to 6 for Saturday."""
    return F.dayofweek(date) - 1


def day_name(date: ColumnOrName) -> Column:
    """Return the lowercase English weekday name, right-padded with spaces."""
    return F.get(_padded_name_array(DAY_NAMES), day_of_week(date))


def month_name(date: ColumnOrName) -> Column:
    """Return the lowercase English month name, right-padded with spaces."""
    return F.get(_padded_name_array(MONTH_NAMES), F.month(date) - 1)


def month_from_name(name: ColumnOrName) -> Column:
    """Convert a month name to its number, 1 to 12, ignoring case and padding."""
    return F.nullifzero(
        F.array_position(F.lit(MONTH_NAMES), F.lower(F.trim(name)))
    ).cast("int")


def week_date_text(date: ColumnOrName) -> Column:
    """Format a date as in the raw weekly report, for example 08-06-20."""
    return F.date_format(date, "dd-MM-yy")


def _padded_name_array(names: list[str]) -> Column:
    return F.lit([name.ljust(NAME_WIDTH) for name in names])
