"""Summary queries for sanity-checking reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshift.business import PLATFORMS, TWELVE_WEEKS
from tillshift.functions.arithmetic import percent
from tillshift.functions.columns import not_null
from tillshift.functions.dates import month_from_name, month_name
from tillshift.operators.checkouts import build_weekly_report
from tillshift.operators.cleansing import with_calendar_columns
from tillshift.operators.comparison import before_after
from tillshift.operators.coverage import WEEKS_IN_YEAR
from tillshift.operators.totals import compute_totals, compute_avg_transaction_size
from tillshift.plans.inputs import read_clean_sales, read_undated_sales
from tillshift.sources.inputs import read_input
from tillshift.sources.schemas import CHECKOUTS, EVENT_ROLLOUTS, SALES_AREAS, SERIES_KEY

TOP_REGIONS = 10


def grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales and total transactions as a single row."""
    agg_exprs = (
        F.sum(measure).alias(f"total_{measure}")
        for measure in ("sales", "transactions")
    )
    return read_undated_sales(spark, data_dir).agg(*agg_exprs)


def platform_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total Retail sales and total Shopify sales as a single row."""
    agg_exprs = (
        F.sum(F.when(F.col("platform") == name, F.col("sales"))).alias(
            f"{name.lower()}_sales"
        )
        for name in PLATFORMS
    )
    return read_undated_sales(spark, data_dir).agg(*agg_exprs)


def sales_by_customer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time sales by region, platform, age band and demographic."""
    return compute_totals(
        read_undated_sales(spark, data_dir),
        ["region", "platform", "age_band", "demographic"],
    )


def sales_by_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by calendar month, aggregated across all years."""
    date_totals_df = compute_totals(read_clean_sales(spark, data_dir), ["week_date"])
    return date_totals_df.groupBy(month_name("week_date").alias("month")).agg(
        F.sum("total_sales").alias("total_sales")
    )


def sales_through_the_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `sales_by_month_name` sorted from January to December."""
    return sales_by_month_name(spark, data_dir).orderBy(
        month_from_name("month").asc_nulls_last()
    )


def monthly_platform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales grouped and sorted by year, month and platform."""
    keys = ["year", "month_number", "platform"]
    return compute_totals(read_clean_sales(spark, data_dir), keys).orderBy(
        *map(F.asc_nulls_last, keys)
    )


def rows_per_week_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per week number (1 to 52) across all years, filling missing weeks with 0."""
    weeks_df = spark.range(1, WEEKS_IN_YEAR + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("week_number")
    )
    counts_df = (
        read_clean_sales(spark, data_dir)
        .groupBy("week_number")
        .agg(F.count("*").alias("row_count"))
    )
    return weeks_df.join(counts_df, "week_number", "left").fillna({"row_count": 0})


def transaction_size_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time average transaction size for each region."""
    return compute_avg_transaction_size(read_undated_sales(spark, data_dir), ["region"])


def transaction_change_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's absolute and percentage change in transactions in the 12-week comparison."""
    return before_after(
        read_clean_sales(spark, data_dir),
        TWELVE_WEEKS,
        ["platform"],
        measure="transactions",
    )


def reported_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of region, platform, segment and customer type in the sales data."""
    return read_undated_sales(spark, data_dir).select(*SERIES_KEY).distinct()


def largest_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten regions by sales. Null totals sort first because they could be any size."""
    return (
        _region_totals(spark, data_dir)
        .orderBy(F.desc_nulls_first("total_sales"), "region")
        .limit(TOP_REGIONS)
    )


def region_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's percentage of total sales."""
    regions_df = compute_totals(read_undated_sales(spark, data_dir), ["region"])
    totals_df = regions_df.withColumn(
        "all_sales", regions_df.agg(F.sum("total_sales")).scalar()
    )
    return totals_df.select(
        "region",
        "total_sales",
        percent("total_sales", "all_sales").alias("percent_of_sales"),
    )


def region_sales_with_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales and the parent area for each region in the hierarchy."""
    areas_df = read_input(spark, data_dir, SALES_AREAS).withColumnRenamed(
        "area", "region"
    )
    return _region_totals(spark, data_dir).join(areas_df, "region")


def declining_regions_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regions whose sales fell in the 12-week comparison and sum their change, by parent area."""
    areas_df = read_input(spark, data_dir, SALES_AREAS).withColumnRenamed(
        "area", "region"
    )
    declining_df = before_after(
        read_clean_sales(spark, data_dir), TWELVE_WEEKS, ["region"]
    ).filter("change < 0")
    joined_df = declining_df.join(areas_df, "region")
    return joined_df.groupBy("parent_area").agg(
        F.count("*").alias("region_count"), F.sum("change").alias("change")
    )


def regions_outside_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions missing from the hierarchy. As with NOT IN, a null area could match any, so none is returned."""
    areas_df = read_input(spark, data_dir, SALES_AREAS).withColumnRenamed(
        "area", "region"
    )
    has_null_area = areas_df.filter(F.isnull("region")).exists()
    return (
        _region_totals(spark, data_dir)
        .join(areas_df, "region", "left_anti")
        .filter(~has_null_area)
    )


def pilot_region_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales, parent area and piloted event count for each pilot region in the hierarchy."""
    rollouts_df = read_input(spark, data_dir, EVENT_ROLLOUTS)
    pilots_df = rollouts_df.groupBy("region").agg(
        F.count_distinct("event_id").alias("events_piloted")
    )
    return region_sales_with_parent(spark, data_dir).join(pilots_df, "region")


def reported_and_till_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly report sales with sales from tills outside the report, for months present in both."""
    join_keys = ["year", "month_number"]
    tills_df = with_calendar_columns(
        build_weekly_report(read_input(spark, data_dir, CHECKOUTS))
    )
    reported_df = compute_totals(
        read_clean_sales(spark, data_dir), join_keys
    ).withColumnRenamed("total_sales", "reported_sales")
    return reported_df.join(
        compute_totals(tills_df, join_keys).withColumnRenamed(
            "total_sales", "till_sales"
        ),
        join_keys,
    )


def _region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_totals(
        read_undated_sales(spark, data_dir).filter(not_null("region")), ["region"]
    )
