"""Test the sales index, regression, bootstrap, clustering and pair matching against brute-force NumPy implementations."""

from itertools import combinations

import numpy as np
import pytest

from tests.support.building import create_clean_df, monday, sale_row, weekly_sale_rows
from tests.support.comparing import row_multiset
from tillshift.business import CONTROL_YEARS, TWELVE_WEEKS, YEARS
from tillshift.models import clustering
from tillshift.models.bootstrap import (
    compute_bootstrap_interval,
    sample_block_draw_counts,
)
from tillshift.models.clustering import compute_cluster_curves, cluster_regions
from tillshift.models.pilot_design import design_pilot
from tillshift.models.regression import estimate_event_effect
from tillshift.models.sales_index import sales_index

# Rows that every model must ignore.
INVALID_ROWS = [
    sale_row(None, 50),
    sale_row("junk", 50),
    sale_row(24, 50, region=None),
    sale_row(24, None),
    sale_row(25, -4, "REFUNDS"),
]


def matrix_to_rows(matrix, first_week: int = 13, **fields) -> list[tuple]:
    """Convert a region-by-week sales matrix to raw rows, skipping zeros."""
    return [
        sale_row(first_week + week, int(sales), f"R{region:03}", **fields)
        for (region, week), sales in np.ndenumerate(matrix)
        if sales
    ]


def index_by_week(spark, rows, base_week: int) -> dict:
    result = sales_index(
        create_clean_df(spark, rows + INVALID_ROWS), monday(base_week)
    ).collect()
    return {row.week_start.isocalendar().week: row.sales_index for row in result}


def test_index_matches_iterative_proportional_fitting(spark):
    rng = np.random.default_rng(6)
    sales = (
        rng.integers(1, 100, (30, 8))
        * 10 ** rng.integers(0, 5, (30, 1))
        * (rng.random((30, 8)) < 0.6)
    )
    has_sales, index = sales > 0, np.ones(8)
    for _ in range(5000):
        index = sales.sum(axis=0) / (
            has_sales.T @ (sales.sum(axis=1) / (has_sales @ index))
        )
    assert index_by_week(spark, matrix_to_rows(sales), 15) == pytest.approx(
        dict(enumerate(100 * index / index[2], 13)), 1e-8
    )


def test_index_chains_through_low_sales_regions_and_is_null_for_disconnected_weeks(
    spark,
):
    rows = weekly_sale_rows(
        {13: 10**9, 14: 2 * 10**9}, region="A"
    ) + weekly_sale_rows({14: 1, 15: 3}, region="LINK")
    rows += weekly_sale_rows({15: 10**6, 16: 10**5}, region="B") + weekly_sale_rows(
        {30: 5, 31: 6}, region="ISLAND"
    )
    expected = {
        week: pytest.approx(index, 1e-6)
        for week, index in {13: 100, 14: 200, 15: 600, 16: 60}.items()
    }
    expected |= {30: None, 31: None}
    assert index_by_week(spark, rows, 13) == expected
    assert index_by_week(spark, rows, 20) == dict.fromkeys(expected)


def test_index_with_isolated_base_week(spark):
    assert index_by_week(spark, [sale_row(13, 5), sale_row(14, 9, "OTHER")], 13) == {
        13: 100,
        14: None,
    }


def test_regression_matches_least_squares_on_full_design_matrix(spark):
    rng = np.random.default_rng(7)
    rows, expected = [], {}
    for region in "ABCDE":
        observed_weeks = [
            (year, week)
            for year in YEARS
            for week in range(13, 37)
            if week in (20, 30) or rng.random() < 0.6
        ]
        sales = rng.integers(1, 1000, len(observed_weeks))
        rows += [
            sale_row(monday(week, year), int(value), region)
            for (year, week), value in zip(observed_weeks, sales)
        ]
        years, weeks = np.transpose(observed_weeks)
        design_matrix = np.c_[
            (years == 2020) & (weeks >= 25),
            years[:, None] == YEARS,
            weeks[:, None] == range(13, 37),
        ]
        effect = np.linalg.lstsq(design_matrix.astype(float), np.log(sales))[0][0]
        expected[region] = pytest.approx([len(observed_weeks), np.exp(effect)], 1e-9)
    rows += [
        sale_row(monday(week, year), 5, "UNDETERMINED")
        for year in YEARS
        for week in (20, year - 1990)
    ]
    estimates_df = estimate_event_effect(
        create_clean_df(spark, rows + INVALID_ROWS),
        TWELVE_WEEKS,
        ["region"],
        CONTROL_YEARS,
    )
    assert {region: values for region, *values in estimates_df.collect()} == expected


@pytest.mark.parametrize(
    ("count", "block_regions"), [(8, 5000), (600, 50)], ids=["one block", "many blocks"]
)
def test_bootstrap_interval_matches_naive_resampling(spark, count, block_regions):
    rng = np.random.default_rng(8)
    sales = np.ceil(rng.lognormal(7, 1, (count, 1)) * rng.lognormal(0, 0.2, (count, 2)))
    sales[0] = np.ceil(sales.sum(axis=0) * [0.5, 0.4])
    rows = (
        matrix_to_rows(sales, first_week=24)
        + matrix_to_rows(sales[:7], first_week=24, platform="Too few")
        + INVALID_ROWS
    )

    def compute_interval(raw_rows):
        return compute_bootstrap_interval(
            create_clean_df(spark, raw_rows),
            TWELVE_WEEKS,
            ["platform"],
            block_regions=block_regions,
        )

    (result,) = compute_interval(rows).collect()
    totals = sales[rng.integers(count, size=(20_000, count))].sum(axis=1)
    bounds = np.percentile(100 * (totals[:, 1] / totals[:, 0] - 1), [1, 5, 95, 99])
    assert result.region_count == count
    assert result.percent_change == pytest.approx(
        100 * (sales[:, 1].sum() / sales[:, 0].sum() - 1)
    )
    assert (
        bounds[0] <= result.low_percent <= bounds[1]
        and bounds[2] <= result.high_percent <= bounds[3]
    )
    assert compute_interval(rows[::-1]).collect() == [result]


@pytest.mark.parametrize("count", [1, 3, 6, 150])
def test_clustering_converges_and_is_no_worse_than_quantile_binning(spark, count):
    sales = np.random.default_rng(9).integers(50, 150, (count, 24))
    rows = matrix_to_rows(sales) + INVALID_ROWS
    result = sorted(
        cluster_regions(create_clean_df(spark, rows), TWELVE_WEEKS, 4).collect()
    )

    profiles = sales[:, 12:] / sales[:, :12].mean(axis=1, keepdims=True)
    labels = np.array([row.cluster_id for row in result])
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    assigned_distances = np.linalg.norm(
        profiles - [centroids[label] for label in labels], axis=1
    )
    nearest_distances = np.min(
        [
            np.linalg.norm(profiles - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    quantile_buckets = np.array_split(
        profiles[np.argsort(profiles.mean(axis=1))], min(4, count)
    )
    assert [row.profile_mean for row in result] == pytest.approx(profiles.mean(axis=1))
    assert [row.centre_distance for row in result] == pytest.approx(assigned_distances)
    assert (
        set(labels) <= {0, 1, 2, 3}
        and np.mean(nearest_distances < assigned_distances) <= 0.05
    )
    assert (
        np.sum(assigned_distances**2)
        <= sum(
            np.sum((bucket - bucket.mean(axis=0)) ** 2) for bucket in quantile_buckets
        )
        + 1e-9
    )


def test_clustering_recovers_synthetic_patterns_regardless_of_row_order(spark):
    patterns = {
        "lasting drop": [70] * 12,
        "passing dip": [40] * 3 + [100] * 9,
        "slow slide": [100] * 9 + [40] * 3,
    }
    patterns["growth"] = [120] * 12
    sales = np.repeat(
        [[100] * 12 + pattern for pattern in patterns.values()], 10, axis=0
    )
    rows = matrix_to_rows(
        sales + np.random.default_rng(10).integers(-3, 4, sales.shape)
    )
    forward_df, reversed_df = (
        cluster_regions(create_clean_df(spark, ordered), TWELVE_WEEKS, 4)
        for ordered in (rows, rows[::-1])
    )

    assignments = {
        (int(row.region[1:]) // 10, row.cluster_id) for row in forward_df.collect()
    }
    assert sorted(cluster_id for _, cluster_id in assignments) == [0, 1, 2, 3]
    assert row_multiset(forward_df.select("region", "cluster_id")) == row_multiset(
        reversed_df.select("region", "cluster_id")
    )
    curves = np.reshape(
        [
            row.relative_sales
            for row in sorted(compute_cluster_curves(forward_df).collect())
        ],
        (4, 12),
    )
    for pattern_index, cluster_id in assignments:
        assert 100 * curves[cluster_id] == pytest.approx(
            list(patterns.values())[pattern_index], abs=3
        )


@pytest.mark.parametrize("block_regions", [1, 7, 50, 5000])
def test_resample_size_equals_region_count(block_regions):
    block_sizes = [
        min(block_regions, 123 - start) for start in range(0, 123, block_regions)
    ]
    draw_counts = np.array(
        [
            sample_block_draw_counts(5, 123, block, block_regions, 4000)
            for block in range(len(block_sizes))
        ]
    )
    assert set(draw_counts.sum(axis=0)) == {123}
    assert list(draw_counts.mean(axis=1)) == pytest.approx(block_sizes, rel=0.07)
    assert list(draw_counts.var(axis=1)) == pytest.approx(
        [size * (1 - size / 123) for size in block_sizes], rel=0.15
    )


def test_clustering_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(clustering, "SETTLED_SHARE", -1)
    rows = matrix_to_rows(np.random.default_rng(9).integers(50, 150, (6, 24)))
    with pytest.raises(ArithmeticError, match="does not settle"):
        cluster_regions(create_clean_df(spark, rows), TWELVE_WEEKS, 4)


@pytest.mark.parametrize(
    ("count", "block_regions", "allowed"),
    [(1, 64, 1), (41, 64, 1 + 1e-9), (300, 32, 1.1)],
)
def test_pilot_pair_distance_is_within_tolerance_of_greedy_matching(
    spark, count, block_regions, allowed
):
    rng = np.random.default_rng(10)
    seasonality = rng.normal(0, 1, (count, 3)) @ rng.normal(0, 40, (3, 24))
    sales = (1000 + seasonality + rng.normal(0, 30, (count, 24))).astype(int)
    profiles = sales / sales.mean(axis=1, keepdims=True)
    distances = {
        pair: np.linalg.norm(profiles[pair[0]] - profiles[pair[1]])
        for pair in combinations(range(count), 2)
    }
    unmatched, greedy_cost = set(range(count)), 0
    for pair in sorted(distances, key=distances.get):
        if unmatched >= set(pair):
            unmatched = unmatched - set(pair)
            greedy_cost = greedy_cost + distances[pair]

    design_df = design_pilot(
        create_clean_df(spark, matrix_to_rows(sales) + INVALID_ROWS),
        TWELVE_WEEKS,
        block_regions=block_regions,
    )

    regions = {row.region: row for row in design_df.collect()}
    assert [regions[name].mean_sales for name in sorted(regions)] == pytest.approx(
        list(sales.mean(axis=1))
    )
    assert [row[2:] for row in regions.values() if row.role == "spare"] == [
        ("spare", None, None)
    ] * (count % 2)
    pilots = [row for row in regions.values() if row.role == "pilot"]
    for pilot in pilots:
        assert regions[pilot.partner_region][2:] == (
            "control",
            pilot.region,
            pilot.pair_distance,
        )
        i, j = sorted(int(name[1:]) for name in (pilot.region, pilot.partner_region))
        assert pilot.pair_distance == pytest.approx(distances[i, j])
    assert (
        len(pilots) == count // 2
        and sum(pilot.pair_distance for pilot in pilots) <= allowed * greedy_cost
    )
