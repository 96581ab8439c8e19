"""Row-level extracts of report data for drill-down and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshift.business import CHANGE_DATE, FOUR_WEEKS, RETAIL, TWELVE_WEEKS
from tillshift.functions.segments import AGE_BANDS, DEMOGRAPHICS, UNKNOWN
from tillshift.operators.periods import ALL_YEARS
from tillshift.plans.inputs import read_clean_sales, read_raw_sales
from tillshift.sources.warehouse import SCRATCH_NAMESPACE, Warehouse


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full raw weekly report after schema validation."""
    return read_raw_sales(spark, data_dir)


def sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows with descriptive column names for consumers outside the team."""
    return read_clean_sales(spark, data_dir).select(
        F.col("week_date").alias("week"),
        F.col("year").alias("calendar_year"),
        "region",
        "platform",
        F.concat_ws(" ", "age_band", "demographic").alias("customer_group"),
        F.col("transactions").alias("purchases"),
        "sales",
        F.col("avg_transactions").alias("sales_per_purchase"),
    )


def retail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows for the Retail platform."""
    return read_clean_sales(spark, data_dir).filter(F.col("platform") == RETAIL)


def retiree_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a valid retiree segment code."""
    age_codes = [age_code for age_code, band in AGE_BANDS.items() if band == "Retirees"]
    retiree_codes = [
        demographic_code + age_code
        for demographic_code in DEMOGRAPHICS
        for age_code in age_codes
    ]
    return read_clean_sales(spark, data_dir).filter(
        F.col("segment").isin(retiree_codes)
    )


def known_age_rows_before_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-event rows with a known age band."""
    return read_clean_sales(spark, data_dir).filter(
        (F.col("age_band") != UNKNOWN) & (F.col("week_date") < CHANGE_DATE)
    )


def rows_near_change_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows for weeks 21 to 28 of every year, with their offset from the event week."""
    return FOUR_WEEKS.rows(read_clean_sales(spark, data_dir), ALL_YEARS)


def retail_rows_around_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Retail rows for the 12 weeks before and after the event, with their offset from the event week."""
    return TWELVE_WEEKS.rows(retail_rows(spark, data_dir))


def rows_by_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rows of the 4-week and 12-week comparison windows, labeled by window size."""
    clean_df = read_clean_sales(spark, data_dir)
    four_week_df, twelve_week_df = (
        window.rows(clean_df).withColumn("weeks", F.lit(window.weeks))
        for window in (FOUR_WEEKS, TWELVE_WEEKS)
    )
    return four_week_df.unionByName(twelve_week_df)


def freeze_comparison_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot the source rows of the published 12-week results for audit. Fail if a snapshot already exists."""
    table = (warehouse or Warehouse.scratch(spark, SCRATCH_NAMESPACE)).table(
        "frozen_comparison_rows", ["year"]
    )
    return table.create(
        TWELVE_WEEKS.rows(read_clean_sales(spark, data_dir), ALL_YEARS)
    ).read()


def refresh_sales_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize `sales_export` as a table, overwriting any existing version."""
    table = (warehouse or Warehouse.scratch(spark, SCRATCH_NAMESPACE)).table(
        "sales_export"
    )
    return table.replace(sales_export(spark, data_dir)).read()
