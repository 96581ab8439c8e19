"""Clean the raw weekly report into typed rows with calendar and customer columns."""

from datetime import date
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshift.functions.arithmetic import ratio
from tillshift.functions.columns import add_columns
from tillshift.functions.segments import age_band, clean_segment, demographic
from tillshift.sources.schemas import CLEAN_COLUMNS

# The date range representable with a two-digit year: 70-99 map to 19xx and 00-69 map to 20xx.
MIN_DATE = date(1970, 1, 1)
MAX_DATE = date(2069, 12, 31)


class DateParseError(ValueError):
    """Raised when a non-null week date cannot be parsed as a day, month and two-digit year."""


@lru_cache(maxsize=4)
def date_calendar(spark: SparkSession) -> DataFrame:
    """Build a lookup table mapping each dash-separated day-month-year string to its calendar columns.

    The size is fixed: 36,525 days with at most four formats each (8-6-20, 08-6-20, 8-06-20, 08-06-20).
    """
    day_count = (MAX_DATE - MIN_DATE).days + 1
    dates = spark.range(0, day_count, numPartitions=4).select(
        F.date_add(F.lit(MIN_DATE), F.col("id").cast("int")).alias("week_date")
    )
    day, month, year = (
        extract("week_date").cast("string") for extract in (F.day, F.month, F.year)
    )
    short_year = F.substring(year, 3, 2)
    date_strings = [
        F.concat_ws("-", day_text, month_text, short_year)
        for day_text in (day, F.lpad(day, 2, "0"))
        for month_text in (month, F.lpad(month, 2, "0"))
    ]
    return dates.select(
        F.explode(F.array_distinct(F.array(*date_strings))).alias("spelling"),
        "week_date",
        F.weekofyear("week_date").alias("week_number"),
        F.month("week_date").alias("month_number"),
        F.year("week_date").alias("year"),
    )


def with_calendar_columns(raw: DataFrame) -> DataFrame:
    """Convert the `week_date` string to a date, and add its ISO week, month and calendar year.

    Surrounding spaces are trimmed, and each separator may be '-', '/' or '.'. Malformed strings and
    invalid dates produce nulls. The original string is preserved in `week_date_text`.

    Uses a broadcast join to the calendar lookup table instead of parsing each row. This is about three
    times as fast, and Spark pushes later year or week filters down to the calendar side of the join.
    """
    # Keep the join key non-nullable, or Spark would evaluate it a second time for the null check.
    normalized_date = F.trim(F.coalesce("week_date_text", F.lit("")))
    for separator in "/.":
        normalized_date = F.replace(normalized_date, F.lit(separator), F.lit("-"))
    # A 64-bit join key is much faster to look up than a string. The check for hash collisions uses
    # `between`, because Spark would add an equality predicate to the join key.
    join_condition = F.expr(
        "xxhash64(dashed) = xxhash64(spelling) AND dashed BETWEEN spelling AND spelling"
    )
    return (
        raw.withColumnRenamed("week_date", "week_date_text")
        .withColumn("dashed", normalized_date)
        .join(F.broadcast(date_calendar(raw.sparkSession)), join_condition, "left")
        .drop("dashed", "spelling")
    )


def restore_raw_date(df: DataFrame) -> DataFrame:
    """Restore the original `week_date` string, for rows that must be kept in their raw form."""
    return df.withColumn("week_date", F.col("week_date_text"))


def with_customer_columns(raw: DataFrame) -> DataFrame:
    """Clean the segment, and add the age band, demographic and sales per transaction."""
    return add_columns(raw, _customer_columns)


def _customer_columns() -> dict[str, Column]:
    return {
        "age_band": age_band("segment"),
        "demographic": demographic("segment"),
        "segment": clean_segment("segment"),
        "avg_transactions": ratio("sales", "transactions").cast(
            CLEAN_COLUMNS["avg_transactions"]
        ),
    }


def clean_dated_sales(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Finish cleaning rows that already have calendar columns."""
    return with_customer_columns(df).select(*CLEAN_COLUMNS, *extra_columns)


def clean_weekly_sales(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one cleaned row per raw row, with `extra_columns` appended to the clean schema.

    No rows are shuffled or dropped, and `raw` may be a streaming DataFrame.
    """
    return clean_dated_sales(with_calendar_columns(raw), *extra_columns)


def validate_dates(raw: DataFrame) -> None:
    """Raise `DateParseError` if any non-null date cannot be parsed. Only the date column is read."""
    invalid_rows = with_calendar_columns(raw).filter(
        "week_date IS NULL AND week_date_text IS NOT NULL"
    )
    example = invalid_rows.select("week_date_text").first()
    if example is not None:
        raise DateParseError(f"Cannot read the week date {example.week_date_text!r}.")
