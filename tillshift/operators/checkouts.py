"""Operators for individual checkouts from tills that do not send a weekly report.

Tills send some checkouts twice. Duplicates are identical in every column, so `distinct` over the id and
the required columns removes them, with most of the deduplication happening before the shuffle.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillshift.functions.arithmetic import percent, rounded_integer_ratio
from tillshift.functions.columns import not_null
from tillshift.functions.dates import week_date_text, week_start
from tillshift.functions.segments import MISSING_SEGMENT
from tillshift.operators.periods import (
    EventWindow,
    when_after,
    when_before,
    period_name,
    period_sums,
)
from tillshift.operators.ranking import with_running_totals
from tillshift.sources.schemas import SERIES_KEY

CENTS_PER_UNIT = 100

# A customer sketch has 2^15 registers: at most about 32 KB, with a standard error of 0.6%.
HLL_LG_CONFIG_K = 15

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def build_weekly_report(checkouts: DataFrame) -> DataFrame:
    """Aggregate checkouts into raw weekly report rows. Sales are rounded once, after summing."""
    purchases = (
        checkouts.filter(not_null("paid_at"))
        .fillna({"segment": MISSING_SEGMENT})
        .select(
            "checkout_id",
            week_start("paid_at").alias("week_start"),
            *SERIES_KEY,
            "amount_cents",
        )
        .distinct()
    )
    return purchases.groupBy(
        week_date_text("week_start").alias("week_date"), *SERIES_KEY
    ).agg(
        F.count("*").alias("transactions"),
        rounded_integer_ratio(F.sum("amount_cents"), F.lit(CENTS_PER_UNIT)).alias(
            "sales"
        ),
    )


def compute_arrival_delays(checkouts: DataFrame) -> DataFrame:
    """Compute cumulative completeness by `days_after_week` (days since the week's Sunday), across all weeks."""
    delay_days = F.greatest(
        F.datediff(F.col("sent_at").cast("date"), week_start("paid_at")) - 6, F.lit(0)
    )
    arrivals = (
        checkouts.filter(not_null("paid_at"))
        .groupBy(delay_days.alias("days_after_week"))
        .agg(F.count_distinct("checkout_id").alias("checkout_count"))
    )
    completeness = percent("running_checkout_count", "overall_checkout_count").alias(
        "percent_complete"
    )
    return with_running_totals(arrivals, "days_after_week", ["checkout_count"]).select(
        *arrivals.columns, completeness
    )


def build_retention_cohorts(checkouts: DataFrame, event_week: date) -> DataFrame:
    """Compute weekly retention and spend for customer cohorts defined by their first purchase week.

    Purchases are pre-aggregated by customer and week, so each window partition has at most one row per week.
    """
    customer_weeks = (
        checkouts.filter(not_null("customer_id", "paid_at"))
        .select(
            "checkout_id",
            "customer_id",
            week_start("paid_at").alias("week_start"),
            "amount_cents",
        )
        .distinct()
        .groupBy("customer_id", "week_start")
        .agg(F.sum("amount_cents").alias("cents"))
        .withColumn(
            "cohort_week", F.min("week_start").over(Window.partitionBy("customer_id"))
        )
    )
    return (
        customer_weeks.groupBy("cohort_week", "week_start")
        .agg(
            F.count("*").alias("active_customers"),
            F.zeroifnull(F.sum("cents")).alias("total_cents"),
        )
        # The whole cohort is active in its first week, so the maximum equals the cohort size.
        .withColumn(
            "cohort_customers",
            F.max("active_customers").over(Window.partitionBy("cohort_week")),
        )
        .select(
            "cohort_week",
            "week_start",
            (F.datediff("week_start", "cohort_week") / 7)
            .cast("int")
            .alias("weeks_since"),
            (F.col("week_start") >= event_week).alias("is_after"),
            "cohort_customers",
            "active_customers",
            percent("active_customers", "cohort_customers").alias("retention_percent"),
            "total_cents",
        )
    )


def get_purchases_in_window(
    checkouts: DataFrame, window: EventWindow, columns: Sequence[str]
) -> DataFrame:
    """Return deduplicated purchases paid within the window, with the given columns and `week_offset`."""
    paid_at = F.col("paid_at")
    start, end = (
        F.lit(window.monday(offset)).cast("timestamp_ntz")
        for offset in (-window.weeks, window.weeks)
    )
    week_offset = F.floor(F.datediff(paid_at.cast("date"), F.lit(window.monday())) / 7)
    window_checkouts = checkouts.filter((paid_at >= start) & (paid_at < end))
    return window_checkouts.select(
        "checkout_id", *columns, week_offset.alias("week_offset")
    ).distinct()


def count_platform_transitions(checkouts: DataFrame, window: EventWindow) -> DataFrame:
    """Count identified customers and sum their spend by primary platform before and after the event.

    A customer's primary platform is the one with the most purchases, with ties broken alphabetically. It is
    null for a period with no purchases, so churned and new customers appear in separate rows.
    """
    identified = checkouts.filter(
        not_null("customer_id", "platform")
    ).withColumnRenamed("amount_cents", "cents")
    platform_usage = (
        get_purchases_in_window(
            identified, window, ["customer_id", "platform", "cents"]
        )
        .groupBy("customer_id", "platform")
        .agg(
            F.count(when_before("week_offset")).alias("purchases_before"),
            F.count(when_after("week_offset")).alias("purchases_after"),
            *period_sums("cents"),
        )
    )

    def get_primary_platform(period: str) -> Column:
        purchase_count = F.col(f"purchases_{period}")
        top_ranked = F.min(
            F.when(purchase_count > 0, F.struct(-purchase_count, "platform"))
        )
        return top_ranked["platform"].alias(f"platform_{period}")

    spend = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("cents_before", "cents_after")
    ]
    customers = platform_usage.groupBy("customer_id").agg(
        get_primary_platform("before"), get_primary_platform("after"), *spend
    )
    return customers.groupBy("platform_before", "platform_after").agg(
        F.count("*").alias("customers"), *spend
    )


def estimate_amount_quantiles(
    checkouts: DataFrame,
    window: EventWindow,
    by: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate purchase amount quantiles (`p<percentile>_cents`) per group and period, excluding refunds."""
    sales = checkouts.filter(not_null(*by)).filter("amount_cents > 0")
    quantiles = F.percentile_approx(
        "amount_cents", [level / 100 for level in percentiles], QUANTILE_ACCURACY
    )
    return (
        get_purchases_in_window(sales, window, [*by, "amount_cents"])
        .groupBy(*by, period_name().alias("period"))
        .agg(
            F.count("*").alias("checkout_count"),
            *(
                quantiles[index].alias(f"p{level}_cents")
                for index, level in enumerate(percentiles)
            ),
        )
    )


def build_customer_sketches(checkouts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a HyperLogLog `sketch` of non-null customer ids per group and `week_start`."""
    return (
        checkouts.filter(not_null(*by, "customer_id", "paid_at"))
        .groupBy(*by, week_start("paid_at").alias("week_start"))
        .agg(F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_distinct_customers(
    sketches: DataFrame, by: Sequence[str], ranges: Mapping[str, tuple[date, date]]
) -> DataFrame:
    """Estimate distinct customers per group for each named, inclusive (first Monday, last Monday) range."""
    range_filters = {
        name: F.col("week_start").between(first, last)
        for name, (first, last) in ranges.items()
    }
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(in_range, F.col("sketch")), True)
        ).alias(name)
        for name, in_range in range_filters.items()
    ]
    return (
        sketches.filter(reduce(or_, range_filters.values()))
        .groupBy(*by)
        .agg(*estimates)
    )
