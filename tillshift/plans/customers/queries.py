"""Transaction-level customer analytics for the 12 weeks before and after the event."""

from pyspark.sql import DataFrame, SparkSession

from tillshift.business import TWELVE_WEEKS
from tillshift.operators import checkouts
from tillshift.sources.inputs import read_input
from tillshift.sources.schemas import CHECKOUTS
from tillshift.sources.warehouse import Warehouse

CUSTOMER_SKETCHES_TABLE = "weekly_customer_sketches"


def customer_moves_across_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and spend for retained, platform-switching, churned and new customers across the event."""
    return checkouts.count_platform_transitions(
        read_input(spark, data_dir, CHECKOUTS), TWELVE_WEEKS
    )


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into cohorts by first purchase week and track weekly retention before and after the event."""
    return checkouts.build_retention_cohorts(
        read_input(spark, data_dir, CHECKOUTS), TWELVE_WEEKS.monday()
    )


def checkout_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of a week's purchases received by each day after it ends, to help set a reporting cutoff."""
    return checkouts.compute_arrival_delays(read_input(spark, data_dir, CHECKOUTS))


def approx_transaction_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 purchase amounts per platform before and after the event."""
    purchases = read_input(spark, data_dir, CHECKOUTS)
    return checkouts.estimate_amount_quantiles(
        purchases, TWELVE_WEEKS, ["platform"], percentiles=(50, 90, 99)
    )


def approx_customers_before_after(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write weekly sketches and estimate distinct customers per region before the event, after it and combined."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        CUSTOMER_SKETCHES_TABLE, ["week_start"]
    )
    table.replace(
        checkouts.build_customer_sketches(
            read_input(spark, data_dir, CHECKOUTS), ["region"]
        )
    )
    get_monday = TWELVE_WEEKS.monday
    weeks = TWELVE_WEEKS.weeks
    date_ranges = {
        "customers_before": (get_monday(-weeks), get_monday(-1)),
        "customers_after": (get_monday(0), get_monday(weeks - 1)),
        "customers_either": (get_monday(-weeks), get_monday(weeks - 1)),
    }
    return checkouts.estimate_distinct_customers(table.read(), ["region"], date_ranges)
