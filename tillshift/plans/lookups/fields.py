"""Queries that show the inputs and output of a single cleaning step or derived column.

Use them to debug how a row's values were derived.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshift.functions import dates, segments
from tillshift.functions.arithmetic import ratio, truncated_ratio
from tillshift.operators.cleansing import with_calendar_columns
from tillshift.plans.inputs import read_clean_sales, read_raw_sales, read_undated_sales


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date string with its parsed date."""
    return with_calendar_columns(read_raw_sales(spark, data_dir)).select(
        "week_date_text", "week_date"
    )


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's date with its ISO week, month and calendar year."""
    return read_clean_sales(spark, data_dir).select(
        "week_date", "week_number", "month_number", "year"
    )


def cleaned_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw segment with its cleaned value."""
    return _raw_segments(spark, data_dir).withColumn(
        "segment", segments.clean_segment("raw_segment")
    )


def segment_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw segment with its derived age band."""
    return _raw_segments(spark, data_dir).withColumn(
        "age_band", segments.age_band("raw_segment")
    )


def segment_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw segment with its derived demographic."""
    return _raw_segments(spark, data_dir).withColumn(
        "demographic", segments.demographic("raw_segment")
    )


def row_transaction_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's sales and transactions, with the average transaction size to two decimal places."""
    return read_undated_sales(spark, data_dir).select(
        "sales", "transactions", "avg_transactions"
    )


def row_whole_unit_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's sales and transactions, with the average transaction size truncated to whole units."""
    truncated_size = truncated_ratio("sales", "transactions").alias("whole_units")
    return read_undated_sales(spark, data_dir).select(
        "sales", "transactions", truncated_size
    )


def row_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's weekly sales, with the daily average to two decimal places."""
    sales_per_day = ratio("sales", F.lit(7)).cast("double").alias("sales_per_day")
    return read_undated_sales(spark, data_dir).select("sales", sales_per_day)


def date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date string with its parsed date and row count."""
    date_counts_df = (
        read_raw_sales(spark, data_dir)
        .groupBy("week_date")
        .agg(F.count("*").alias("row_count"))
    )
    return with_calendar_columns(date_counts_df).select(
        "week_date_text", "week_date", "row_count"
    )


def segment_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw segment code with its cleaned value, age band, demographic and row count."""
    segment_counts_df = (
        _raw_segments(spark, data_dir)
        .groupBy("raw_segment")
        .agg(F.count("*").alias("row_count"))
    )
    return segment_counts_df.select(
        "raw_segment",
        segments.clean_segment("raw_segment").alias("segment"),
        segments.age_band("raw_segment").alias("age_band"),
        segments.demographic("raw_segment").alias("demographic"),
        "row_count",
    )


def rows_by_household_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by the first character of the raw segment, which determines the demographic."""
    first_char = F.left("raw_segment", F.lit(1)).alias("first_character")
    return (
        _raw_segments(spark, data_dir)
        .groupBy(first_char)
        .agg(F.count("*").alias("row_count"))
    )


def rows_by_age_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by the last character of the raw segment, which determines the age band."""
    last_char = F.right("raw_segment", F.lit(1)).alias("last_character")
    return (
        _raw_segments(spark, data_dir)
        .groupBy(last_char)
        .agg(F.count("*").alias("row_count"))
    )


def date_iso_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISO week of each distinct date."""
    return (
        read_clean_sales(spark, data_dir).select("week_date", "week_number").distinct()
    )


def date_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month number of each distinct date."""
    return (
        read_clean_sales(spark, data_dir).select("week_date", "month_number").distinct()
    )


def date_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar year of each distinct date."""
    return read_clean_sales(spark, data_dir).select("week_date", "year").distinct()


def date_weekday_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday number of each distinct date (Sunday = 0)."""
    return _reported_dates(spark, data_dir).withColumn(
        "day_of_week", dates.day_of_week("week_date")
    )


def date_weekday_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday name of each distinct date."""
    return _reported_dates(spark, data_dir).withColumn(
        "day_name", dates.day_name("week_date")
    )


def date_month_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month name of each distinct date."""
    return _reported_dates(spark, data_dir).withColumn(
        "month", dates.month_name("week_date")
    )


def month_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct month names used in reports, with the month number as a sort key."""
    months_df = date_month_names(spark, data_dir).select("month").distinct()
    return months_df.withColumn("month_number", dates.month_from_name("month"))


def _raw_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_sales(spark, data_dir).select(F.col("segment").alias("raw_segment"))


def _reported_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clean_sales(spark, data_dir).select("week_date").distinct()
