"""Tests for sales shares, top contributors and average transaction size on inputs with known results."""

import pytest
from pyspark.sql import functions as F

from tests.support.building import create_clean_df, sale_row
from tests.support.comparing import assert_rows
from tillshift.operators.totals import (
    compute_share_of_total,
    get_top_contributors,
    compute_avg_transaction_size,
)


def test_top_contributors_sort_nulls_first_break_ties_by_name_and_use_unfiltered_total(
    spark,
):
    rows = [
        sale_row(25, sales, region)
        for region, sales in {"B": 20, "A": 20, "UNSTATED": None, "C": 10}.items()
    ]
    rows += [sale_row(25, 100, "WEB", "Shopify"), sale_row(25, 50, "A", None)]
    top_df = get_top_contributors(
        create_clean_df(spark, rows), ["region"], F.col("platform") == "Retail", count=2
    )
    assert top_df.collect() == [("UNSTATED", None, None), ("A", 20, 10.0)]


def test_top_contributors_are_empty_when_no_rows_match_filter(spark):
    assert_rows(
        get_top_contributors(
            create_clean_df(spark, [sale_row(25, 5)]),
            ["region"],
            F.col("platform") == "Shopify",
        ),
        [],
    )


def test_share_of_total_includes_null_platforms_and_excludes_null_dates(spark):
    rows = [
        sale_row(25, 1),
        sale_row(25, 31, platform=None),
        sale_row(25, None, platform="Kiosk"),
        sale_row(None, 99),
    ]
    shares_df = compute_share_of_total(
        create_clean_df(spark, rows), ["year"], ["platform"]
    )
    assert_rows(
        shares_df, [(2020, "Retail", 3.13), (2020, None, 96.88), (2020, "Kiosk", None)]
    )


@pytest.mark.parametrize(("whole_units", "size"), [(False, -2.67), (True, -2)])
def test_avg_transaction_size_sums_sales_and_transactions_independently(
    spark, whole_units, size
):
    clean_df = create_clean_df(
        spark, [sale_row(25, -8, transactions=None), sale_row(25, None, transactions=3)]
    )
    assert_rows(
        compute_avg_transaction_size(clean_df, ["year"], whole_units), [(2020, size)]
    )
