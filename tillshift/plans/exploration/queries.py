"""Coverage, totals, shares and trends of the weekly sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshift.business import FIRST_WEEK, LAST_WEEK, PLATFORMS, RETAIL
from tillshift.functions.dates import month_name, week_from_new_year
from tillshift.functions.segments import UNKNOWN
from tillshift.operators import coverage, totals
from tillshift.operators.outliers import find_mad_outliers
from tillshift.operators.series import compute_weekly_trend
from tillshift.plans.inputs import read_clean_sales, read_undated_sales
from tillshift.sources.schemas import CLEAN_COLUMNS, SERIES_KEY, WEEKLY_KEY
from tillshift.sources.warehouse import SCRATCH_NAMESPACE, Warehouse

CUSTOMER_GROUP_COLUMNS = ("age_band", "demographic")


def weekdays_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct weekdays in `week_date`."""
    return coverage.weekdays_used(read_clean_sales(spark, data_dir))


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the week numbers from 1 to 52 that are missing from every year."""
    return coverage.find_missing_weeks(read_clean_sales(spark, data_dir))


def missing_weeks_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's missing week numbers, excluding regions where null dates make coverage uncertain."""
    return coverage.find_missing_weeks(
        read_clean_sales(spark, data_dir), ["region"], only_certain=True
    )


def missing_week_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's ranges of consecutive missing weeks from 2018 to 2020."""
    return coverage.find_missing_week_ranges(
        read_clean_sales(spark, data_dir), ["region"], FIRST_WEEK, LAST_WEEK
    )


def week_number_from_jan1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's week number counted from 1 January, with its ISO week, row count and total sales."""
    date_totals_df = (
        read_clean_sales(spark, data_dir)
        .groupBy("week_date", F.col("week_number").alias("iso_week_number"))
        .agg(F.count("*").alias("row_count"), F.sum("sales").alias("total_sales"))
    )
    week_number = week_from_new_year("week_date").alias("week_number")
    return date_totals_df.select(
        "week_date", week_number, "iso_week_number", "row_count", "total_sales"
    )


def transactions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum transactions by year."""
    return totals.compute_totals(
        read_clean_sales(spark, data_dir), ["year"], "transactions"
    )


def transactions_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum transactions by platform."""
    platform_totals_df = totals.compute_totals(
        read_undated_sales(spark, data_dir), ["platform"], "transactions"
    )
    return platform_totals_df.withColumnRenamed(
        "total_transactions", "count_of_transactions"
    )


def sales_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's monthly sales in chronological order."""
    keys = ["region", "year", "month_number"]
    monthly_df = totals.compute_totals(read_clean_sales(spark, data_dir), keys).orderBy(
        *map(F.asc_nulls_last, keys)
    )
    month = month_name(F.make_date("year", "month_number", F.lit(1)))
    return monthly_df.select("region", "year", month.alias("month"), "total_sales")


def platform_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's percentage of monthly sales."""
    return totals.compute_share_of_total(
        read_clean_sales(spark, data_dir), ["year", "month_number"], ["platform"]
    )


def demographic_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each demographic's percentage of annual sales."""
    return totals.compute_share_of_total(
        read_clean_sales(spark, data_dir), ["year"], ["demographic"]
    )


def platform_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each region's monthly sales into Retail and Shopify columns, with each platform's share."""
    return totals.pivot_sales_by_platform(
        read_clean_sales(spark, data_dir), ["region", "year", "month_number"], PLATFORMS
    )


def top_retail_contributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top known age band and demographic by Retail sales, as a percentage of sales on all platforms."""
    is_eligible = (F.col("platform") == RETAIL) & (F.col("age_band") != UNKNOWN)
    return totals.get_top_contributors(
        read_undated_sales(spark, data_dir), CUSTOMER_GROUP_COLUMNS, is_eligible
    )


def top_contributors_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three known customer groups by Retail sales for each region and year."""
    retail_df = read_clean_sales(spark, data_dir).filter(F.col("platform") == RETAIL)
    is_known = (F.col("age_band") != UNKNOWN) & (F.col("demographic") != UNKNOWN)
    top_df = totals.get_top_contributors_per_group(
        retail_df, ["region", "year"], CUSTOMER_GROUP_COLUMNS, is_known, count=3
    )
    return top_df.withColumnRenamed("percent_of_sales", "percent_of_retail")


def transaction_size_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average transaction size by year and platform, truncated to whole units."""
    sizes_df = totals.compute_avg_transaction_size(
        read_clean_sales(spark, data_dir), ["year", "platform"], whole_units=True
    )
    return sizes_df.orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("platform"))


def transaction_size_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average transaction size by year and platform, to two decimal places."""
    sizes_df = totals.compute_avg_transaction_size(
        read_clean_sales(spark, data_dir), ["year", "platform"]
    )
    return sizes_df.orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("platform"))


def transaction_size_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose average transaction size is over ten median absolute deviations from the series median."""
    sizes_df = read_clean_sales(spark, data_dir).select(*WEEKLY_KEY, "avg_transactions")
    return find_mad_outliers(
        sizes_df, SERIES_KEY, "avg_transactions", deviations=10
    ).select(
        *WEEKLY_KEY,
        "avg_transactions",
        F.col("median").alias("median_size"),
        F.col("median_deviation").cast(CLEAN_COLUMNS["avg_transactions"]),
    )


def weekly_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's sales week over week and year over year, with rolling and year-to-date totals."""
    return compute_weekly_trend(read_clean_sales(spark, data_dir), ["region"])


def sales_cube(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize a cube of totals by year, region, platform, segment and customer type."""
    cube_df = totals.build_sales_cube(
        read_clean_sales(spark, data_dir), ["year", *SERIES_KEY]
    )
    return (
        (warehouse or Warehouse.scratch(spark, SCRATCH_NAMESPACE))
        .table("sales_cube")
        .replace(cube_df)
        .read()
    )
