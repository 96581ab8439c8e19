"""Aggregations for totals, percentage shares and top contributors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillshift.functions.arithmetic import (
    percent,
    ratio,
    truncated_ratio,
    to_wide_decimal,
)
from tillshift.functions.columns import not_null, sum_columns


def compute_totals(
    df: DataFrame, by: Sequence[str], measure: str = "sales"
) -> DataFrame:
    """Compute `total_<measure>` per group. Null keys form their own groups, and all-null values sum to null."""
    return df.groupBy(*by).agg(F.sum(measure).alias(f"total_{measure}"))


def compute_share_of_total(
    df: DataFrame, within: Sequence[str], by: Sequence[str], measure: str = "sales"
) -> DataFrame:
    """Compute each `by` group's share of its `within` group as `percent_of_<measure>`, in a single scan.

    The denominator is a window sum over the subtotals, so `by` should have moderate cardinality.
    """
    subtotal_col = f"total_{measure}"
    group_total = F.sum(to_wide_decimal(subtotal_col)).over(Window.partitionBy(*within))
    subtotals = compute_totals(df.filter(not_null(*within)), [*within, *by], measure)
    return subtotals.select(
        *within, *by, percent(subtotal_col, group_total).alias(f"percent_of_{measure}")
    )


def pivot_sales_by_platform(
    df: DataFrame, by: Sequence[str], platforms: Sequence[str]
) -> DataFrame:
    """Pivot sales into total and percentage columns for each of `platforms`, with the remainder in `other_sales`."""
    platform = F.col("platform")
    conditions = {name.lower(): platform == name for name in platforms}
    conditions["other"] = platform.isNull() | ~platform.isin(*platforms)
    platform_sales = [
        F.zeroifnull(F.sum(F.when(condition, F.col("sales")))).alias(f"{prefix}_sales")
        for prefix, condition in conditions.items()
    ]
    group_total = sum(to_wide_decimal(f"{prefix}_sales") for prefix in conditions)
    shares = {
        f"{name.lower()}_percent": percent(f"{name.lower()}_sales", group_total)
        for name in platforms
    }
    return (
        df.filter(not_null(*by)).groupBy(*by).agg(*platform_sales).withColumns(shares)
    )


def get_top_contributors(
    df: DataFrame, by: Sequence[str], is_eligible: Column, count: int = 1
) -> DataFrame:
    """Return the top `count` groups by sales among eligible rows, with their percentage of sales across all rows.

    A group whose sales are all null ranks first because its total is unknown. Ties are broken by the group keys.
    """
    totals = compute_totals(
        df.withColumn("competes", F.coalesce(is_eligible, F.lit(False))),
        ["competes", *by],
    )
    # Filter after the limit so the top groups and the grand total can share one scan.
    top_groups = (
        totals.orderBy(F.desc("competes"), F.desc_nulls_first("total_sales"), *by)
        .limit(count)
        .filter("competes")
    )
    return top_groups.withColumn(
        "all_sales", totals.agg(F.sum(to_wide_decimal("total_sales"))).scalar()
    ).select(
        *by,
        "total_sales",
        percent("total_sales", "all_sales").alias("percent_of_sales"),
    )


def get_top_contributors_per_group(
    df: DataFrame,
    within: Sequence[str],
    by: Sequence[str],
    is_eligible: Column,
    count: int,
) -> DataFrame:
    """Return the top `count` `by` groups in each `within` group, with their rank (`place`) and share of its sales.

    Ineligible groups are not ranked, but their sales still count towards the `within` group's total.
    """
    group_window = Window.partitionBy(*within)
    subtotals = compute_totals(df.filter(not_null(*within)), [*within, *by])
    return (
        subtotals.withColumn(
            "whole", F.sum(to_wide_decimal("total_sales")).over(group_window)
        )
        .filter(is_eligible & F.isnotnull("total_sales"))
        .withColumn(
            "place",
            F.row_number().over(group_window.orderBy(F.desc("total_sales"), *by)),
        )
        .filter(F.col("place") <= count)
        .select(
            *within,
            "place",
            *by,
            "total_sales",
            percent("total_sales", "whole").alias("percent_of_sales"),
        )
    )


def compute_avg_transaction_size(
    df: DataFrame, by: Sequence[str], whole_units: bool = False
) -> DataFrame:
    """Divide total sales by total transactions, rounding to two decimals or truncating if `whole_units` is set.

    Averaging the per-row averages would give low-volume and high-volume weeks equal weight.
    """
    sales = F.sum("sales")
    transactions = F.sum("transactions")
    avg_size = (
        truncated_ratio(sales, transactions)
        if whole_units
        else ratio(sales, transactions).cast("double")
    )
    return df.groupBy(*by).agg(avg_size.alias("avg_transaction_size"))


def build_sales_cube(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute totals and average transaction size for every subset of the dimensions.

    `rolled_up` is the grouping ID: a bitmask with a bit set for each rolled-up dimension, where the first
    dimension is the most significant bit. Rows are pre-aggregated at the finest grain before building the cube.
    """
    base_totals = df.groupBy(*dimensions).agg(*sum_columns("sales", "transactions"))
    cube = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("sales").alias("total_sales"),
        F.sum("transactions").alias("total_transactions"),
    )
    avg_size = (
        ratio("total_sales", "total_transactions")
        .cast("double")
        .alias("avg_transaction_size")
    )
    return cube.select(
        "rolled_up", *dimensions, "total_sales", "total_transactions", avg_size
    )
