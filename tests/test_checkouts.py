"""Test customer platform transitions, and check approximate checkout aggregates against exact values."""

import math
from datetime import datetime, timedelta
from random import Random

import pytest

from tests.support.building import (
    checkout_row,
    append_input_file,
    create_input_df,
    monday,
)
from tests.support.comparing import assert_rows
from tillshift.business import TWELVE_WEEKS
from tillshift.operators.checkouts import (
    estimate_amount_quantiles,
    estimate_distinct_customers,
    count_platform_transitions,
)
from tillshift.plans.customers.queries import (
    CUSTOMER_SKETCHES_TABLE,
    approx_customers_before_after,
)
from tillshift.sources.schemas import CHECKOUTS

AFTER = datetime(2020, 6, 15)
BEFORE = AFTER - timedelta(microseconds=1)
TOO_LATE = datetime(2020, 9, 7)


def test_primary_platform_is_ranked_by_checkout_count_then_name(spark):
    switched_rows = [checkout_row(1, BEFORE, 900, platform="Shopify")] * 3 + [
        checkout_row(2, BEFORE, 1)
    ]
    switched_rows += [checkout_row(3, AFTER, -5, platform="Shopify")]
    churned_rows = [
        checkout_row(4, BEFORE, None, customer=2),
        checkout_row(5, TOO_LATE, 7, customer=2),
    ]
    transitions_df = count_platform_transitions(
        create_input_df(
            spark,
            CHECKOUTS,
            [*switched_rows, *churned_rows, checkout_row(6, AFTER, 1, None)],
        ),
        TWELVE_WEEKS,
    )
    assert_rows(
        transitions_df, [("Retail", "Shopify", 1, 901, -5), ("Retail", None, 1, 0, 0)]
    )


def test_quantiles_are_observed_amounts_within_rank_error_bound(spark):
    rng = Random(5)
    amounts = {
        "before": sorted(1 + int(rng.lognormvariate(9, 1)) for _ in range(60_000)),
        "after": [3, 8],
    }
    rows = [
        checkout_row(checkout_id, BEFORE, cents)
        for checkout_id, cents in enumerate(amounts["before"])
    ]
    rows += [rows[0]] * 30_000 + [
        checkout_row(-cents - 10, AFTER, cents) for cents in (3, 8, 0, -4)
    ]
    rng.shuffle(rows)
    result = estimate_amount_quantiles(
        create_input_df(spark, CHECKOUTS, rows),
        TWELVE_WEEKS,
        ["platform"],
        (50, 90, 99),
    ).collect()
    assert {row.period: row.checkout_count for row in result} == {
        "before": 60_000,
        "after": 2,
    }
    for row in result:
        for percentile in (50, 90, 99):
            min_rank = max(
                math.floor((percentile / 100 - 0.001) * row.checkout_count), 1
            )
            max_rank = math.ceil((percentile / 100 + 0.001) * row.checkout_count)
            assert (
                row[f"p{percentile}_cents"]
                in amounts[row.period][min_rank - 1 : max_rank]
            )


def test_stored_sketches_estimate_distinct_customers_for_any_week_range(
    spark, warehouse, tmp_path
):
    rows = [
        checkout_row(n, BEFORE - timedelta(weeks=n % 2), 1, customer=n)
        for n in range(40_000)
    ]
    rows += [checkout_row(-n, AFTER, 1, customer=n) for n in range(30_000, 50_000)]
    rows += [checkout_row(50_000, AFTER, 1, region="SMALL")] * 2 + [
        checkout_row(50_001, TOO_LATE, 1, region="LATE")
    ]
    append_input_file(tmp_path, CHECKOUTS, rows)

    estimates_df = approx_customers_before_after(spark, str(tmp_path), warehouse)

    counts_by_region = {region: counts for region, *counts in estimates_df.collect()}
    assert counts_by_region == {
        "NORTH": pytest.approx([40_000, 20_000, 50_000], rel=0.03),
        "SMALL": [0, 1, 1],
    }
    sketches_df = warehouse.table(CUSTOMER_SKETCHES_TABLE).read()
    assert sketches_df.filter("length(sketch) > 33000").isEmpty()
    single_week_df = estimate_distinct_customers(
        sketches_df, ["region"], {"customers": (monday(23), monday(23))}
    )
    assert single_week_df.first().customers == pytest.approx(20_000, rel=0.03)
