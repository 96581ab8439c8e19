"""Reconcile reports over the same sales with each other and with the raw totals."""

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import row_multiset
from tillshift.plans.diagnostics import queries as diagnostics
from tillshift.plans.exploration import queries as exploration
from tillshift.plans.impact import queries as impact
from tillshift.plans.inputs import read_clean_sales, read_raw_sales


def test_cleaning_preserves_rows_and_passthrough_values(spark, small_dir):
    columns = ["region", "platform", "customer_type", "transactions", "sales"]
    assert row_multiset(
        read_clean_sales(spark, small_dir).select(columns)
    ) == row_multiset(read_raw_sales(spark, small_dir).select(columns))


def test_each_cube_grouping_set_sums_to_total_sales(spark, small_dir):
    (total_sales,) = read_raw_sales(spark, small_dir).agg(F.sum("sales")).first()
    grouping_totals_df = (
        exploration.sales_cube(spark, small_dir).groupBy("rolled_up").sum("total_sales")
    )
    assert dict(grouping_totals_df.collect()) == dict.fromkeys(range(32), total_sales)


def test_monthly_platform_shares_sum_to_100(spark, small_dir):
    by_month = exploration.platform_share_by_month(spark, small_dir).groupBy(
        "year", "month_number"
    )
    totals = [total for *_, total in by_month.sum("percent_of_sales").collect()]
    assert totals == pytest.approx([100] * len(totals), abs=0.05)


def test_missing_and_present_weeks_cover_full_year(spark, small_dir):
    present_df = (
        read_clean_sales(spark, small_dir)
        .select("week_number")
        .filter("week_number < 53")
        .distinct()
    )
    assert row_multiset(present_df) + row_multiset(
        exploration.missing_weeks(spark, small_dir)
    ) == row_multiset(spark.range(1, 53))


def test_packaging_event_impact_matches_impact_by_region(spark, small_dir):
    event_impact_df = (
        impact.impact_of_each_event(spark, small_dir)
        .filter("event_id = 1")
        .drop("event_id")
    )
    assert row_multiset(event_impact_df) == row_multiset(
        impact.impact_by_region(spark, small_dir)
    )


def test_volume_and_size_effects_sum_to_sales_change(spark, small_dir):
    effects = diagnostics.impact_volume_and_size(spark, small_dir).collect()
    assert effects and all(
        row.volume_effect + row.size_effect == row.sales_after - row.sales_before
        for row in effects
    )
