"""Test before-and-after comparisons against known expected values."""

from datetime import date, timedelta

import pytest

from tests.support.building import (
    create_clean_df,
    create_input_df,
    monday,
    sale_row,
    weekly_sale_rows,
)
from tests.support.comparing import assert_rows
from tillshift import ALL_YEARS, EventWindow, before_after, year_over_year
from tillshift.business import CHANGE_DATE, CONTROL_YEARS, FOUR_WEEKS, TWELVE_WEEKS
from tillshift.operators.attribution import decompose_mix_and_rate
from tillshift.operators.comparison import (
    build_before_after_grid,
    estimate_pre_event_drift,
    compute_seasonally_adjusted_impact,
)
from tillshift.operators.events import compute_event_impacts, compare_pilots_to_controls
from tillshift.sources.schemas import BUSINESS_EVENTS, EVENT_ROLLOUTS


@pytest.fixture(scope="module")
def edges(spark):
    """Sales in the first and last week of every period, and in the weeks just outside."""
    rows = weekly_sale_rows(
        {
            12: 9000,
            13: 100,
            20: 200,
            21: 300,
            24: 400,
            25: 350,
            28: 280,
            29: 170,
            36: 100,
            37: 9000,
        }
    )
    rows += weekly_sale_rows({24: 500, 25: 550}, year=2019) + weekly_sale_rows(
        {24: 400, 25: 300}, year=2018
    )
    return create_clean_df(spark, [*rows, sale_row(25, 50, region="ONLY AFTER")])


@pytest.mark.parametrize(
    ("window", "years", "expected"),
    [
        (FOUR_WEEKS, None, (700, 680, -20, -2.86)),
        (TWELVE_WEEKS, None, (1000, 950, -50, -5.0)),
        (FOUR_WEEKS, ALL_YEARS, (1600, 1530, -70, -4.38)),
        (TWELVE_WEEKS, ALL_YEARS, (1900, 1800, -100, -5.26)),
        (TWELVE_WEEKS, [2019], (500, 550, 50, 10.0)),
        (TWELVE_WEEKS, [2018], (400, 300, -100, -25.0)),
        (TWELVE_WEEKS, [2017], (None, None, None, None)),
    ],
)
def test_overall_comparison(edges, window, years, expected):
    assert_rows(before_after(edges, window, years=years), [expected])


def test_excludes_groups_present_in_only_one_period(edges):
    assert_rows(
        before_after(edges, TWELVE_WEEKS, ["region"]),
        [("NORTH", 1000, 900, -100, -10.0)],
    )


def test_keeps_groups_with_null_sales_and_drops_null_keys(spark):
    rows = (
        weekly_sale_rows({24: None, 25: 5}, region="")
        + weekly_sale_rows({24: 1, 25: 1}, region=None)
        + weekly_sale_rows({24: 0, 25: 5})
    )
    expected = [("", None, 5, None, None), ("NORTH", 0, 5, 5, None)]
    assert_rows(
        before_after(create_clean_df(spark, rows), FOUR_WEEKS, ["region"]), expected
    )


def test_year_over_year_with_and_without_pooling(edges):
    assert_rows(
        year_over_year(edges, TWELVE_WEEKS, ["region"], CONTROL_YEARS),
        [
            ("before", "NORTH", 1000, 500, 400, 150.0, 100.0),
            ("after", "NORTH", 900, 550, 300, 200.0, 63.64),
        ],
    )
    assert_rows(
        year_over_year(
            edges, TWELVE_WEEKS, ["region"], CONTROL_YEARS, pool_all_years=True
        ),
        [
            ("before", "NORTH", 1900, 500, 400, 375.0, 280.0),
            ("after", "NORTH", 1750, 550, 300, 483.33, 218.18),
        ],
    )


def test_grid_includes_years_without_sales(edges):
    expected = [(1, 2017, None, None, None, None), (1, 2020, 400, 400, 0, 0.0)]
    assert_rows(
        build_before_after_grid(edges, CHANGE_DATE, [1], [2017, 2020]), expected
    )


def test_seasonal_adjustment(edges):
    expected = [("NORTH", 1000, 900, 900, 850, 944, -44, -4.66)]
    assert_rows(
        compute_seasonally_adjusted_impact(
            edges, TWELVE_WEEKS, ["region"], CONTROL_YEARS
        ),
        expected,
    )


def test_drift_measures_growth_relative_to_control_years(spark):
    rows = weekly_sale_rows(
        {21: 999, 22: 100, 23: 220, 24: 484, 25: 1}
    ) + weekly_sale_rows({22: 10, 23: 20, 24: 40, 25: 80}, 2019)
    (drift,) = estimate_pre_event_drift(
        create_clean_df(spark, rows), FOUR_WEEKS, ["region"], [2019]
    ).collect()
    assert drift[1:] == pytest.approx((3, 10, 46.41))


def test_shift_to_higher_value_platform_is_pure_mix_effect(spark):
    rows = [
        sale_row(24, 30, transactions=3),
        sale_row(25, 10),
        *weekly_sale_rows({24: 50, 25: 50}, platform="Shopify"),
    ]
    result_df = decompose_mix_and_rate(
        create_clean_df(spark, [*rows, sale_row(25, 999, platform="Kiosk")]),
        FOUR_WEEKS,
        ["region"],
        "platform",
    )
    assert_rows(result_df, [("NORTH", 20, 30, 10, 0)])


@pytest.mark.parametrize(
    ("event_date", "weeks"),
    [
        (date(2020, 6, 18), 3),
        (date(2018, 12, 31), 3),
        (date(2021, 1, 2), 2),
        (date(2020, 1, 13), 2),
        (CHANGE_DATE, 26),
    ],
)
def test_window_covers_full_weeks_within_and_across_years(spark, event_date, weeks):
    window = EventWindow(event_date, weeks)
    day_offsets = range(-400, 400)
    sales_df = create_clean_df(
        spark,
        [
            sale_row(window.monday() + timedelta(days=offset), offset)
            for offset in day_offsets
        ],
    )
    expected = [
        (offset, offset // 7)
        for offset in day_offsets
        if -7 * weeks <= offset < 7 * weeks
    ]
    assert_rows(window.rows(sales_df).select("sales", "week_offset"), expected)


def test_control_years_align_across_year_boundary(spark):
    rows = weekly_sale_rows({0: 1, 1: 2}, year=2019) + weekly_sale_rows(
        {0: 10, 1: 30}, year=2020
    )
    result_df = before_after(
        create_clean_df(spark, rows),
        EventWindow(date(2020, 1, 2), 2),
        ["year"],
        ALL_YEARS,
    )
    assert_rows(result_df, [(2019, 1, 2, 1, 100.0), (2020, 10, 30, 20, 200.0)])


def test_rejects_invalid_window_sizes(spark):
    with pytest.raises(ValueError, match="weeks must be at least"):
        EventWindow(CHANGE_DATE, 0)
    with pytest.raises(ValueError, match="weeks must be at most"):
        before_after(
            create_clean_df(spark, []), EventWindow(CHANGE_DATE, 27), years=[2019, 2020]
        )


def test_single_year_comparison_allows_any_window_size(spark):
    rows = weekly_sale_rows(
        {25 - 53: 1, 25 - 52: 20, 1: 300, 53: 4000, 25 + 51: 50_000, 25 + 52: 6}
    )
    assert_rows(
        before_after(create_clean_df(spark, rows), EventWindow(CHANGE_DATE, 52)),
        [(320, 54_000, 53_680, 16_775.0)],
    )


def test_each_event_uses_its_own_window_size_and_platform(spark):
    rows = weekly_sale_rows({23: 1, 24: 2, 25: 4, 26: 8}) + weekly_sale_rows(
        {24: 100, 25: 50}, platform="Shopify"
    )
    events = [
        (1, "all", date(2020, 6, 21), 2, None),
        (2, "web", CHANGE_DATE, 1, "Shopify"),
    ]
    events.append((3, "undated", None, 2, None))
    result_df = compute_event_impacts(
        create_clean_df(spark, rows),
        create_input_df(spark, BUSINESS_EVENTS, events),
        ["region"],
    )
    assert_rows(
        result_df, [(1, "NORTH", 103, 62, -39.81), (2, "NORTH", 100, 50, -50.0)]
    )


def test_controls_exclude_planned_pilots_and_missing_control_sales_are_null(spark):
    rows = (
        weekly_sale_rows({24: 10, 25: 5})
        + weekly_sale_rows({24: 7, 25: 7}, region="PLANNED")
        + [sale_row(24, 40, region="OTHER")]
    )
    events_df = create_input_df(spark, BUSINESS_EVENTS, [(1, "trial", None, 1, None)])
    rollouts = [
        (1, 1, "NORTH", monday(30)),
        (2, 1, "NORTH", CHANGE_DATE),
        (3, 1, "PLANNED", None),
    ]
    result_df = compare_pilots_to_controls(
        create_clean_df(spark, rows),
        events_df,
        create_input_df(spark, EVENT_ROLLOUTS, rollouts),
    )
    assert_rows(result_df, [(1, "NORTH", CHANGE_DATE, 10, 5, -50.0, 40, None, None)])
