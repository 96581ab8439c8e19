"""Tests for gaps, trends, change points and significance testing on time series with known results."""

import math

import pyarrow as pa
import pytest

from tests.support.building import create_clean_df, monday, sale_row, weekly_sale_rows
from tests.support.comparing import assert_rows
from tillshift.business import FOUR_WEEKS, TWELVE_WEEKS
from tillshift.operators.coverage import find_missing_week_ranges, find_missing_weeks
from tillshift.operators.evidence import (
    break_week,
    apply_fdr_correction,
    run_welch_test,
)
from tillshift.operators.series import (
    fill_gaps,
    compute_recovery,
    detect_sales_drops,
    compute_weekly_totals,
    compute_weekly_trend,
)


def test_null_date_suppresses_missing_weeks_only_in_strict_mode(spark):
    clean_df = create_clean_df(
        spark, [*weekly_sale_rows(dict.fromkeys(range(3, 54), None)), sale_row(None, 1)]
    )
    assert_rows(find_missing_weeks(clean_df), [(1,), (2,)])
    assert_rows(find_missing_weeks(clean_df, only_certain=True), [])


def test_missing_ranges_include_endpoints_and_cross_year_boundary(spark):
    clean_df = create_clean_df(
        spark,
        [
            *weekly_sale_rows({-9: 1, -2: 1, 2: None, 3: 1}),
            sale_row(30, 1, region="OUTSIDE"),
        ],
    )
    missing_ranges = [(-4, -3), (-1, 1), (4, 4)]
    expected = [
        ("NORTH", monday(start), monday(end), end - start + 1)
        for start, end in missing_ranges
    ]
    assert_rows(
        find_missing_week_ranges(clean_df, ["region"], monday(-4), monday(4)), expected
    )


def test_trend_lags_by_calendar_week_not_row_offset(spark):
    clean_df = create_clean_df(
        spark, weekly_sale_rows({25 - 52: 8, 21: 1, 22: 2, 25: 4})
    )
    latest_df = compute_weekly_trend(clean_df, ["region"]).filter("total_sales = 4")
    assert_rows(latest_df, [("NORTH", monday(25), 4, None, 8, 6, 7, -50.0)])


def test_fill_gaps_interpolates_linearly_and_rounds_half_away_from_zero(spark):
    clean_df = create_clean_df(
        spark, weekly_sale_rows({22: 10, 23: None, 24: 7, 26: -8})
    )
    filled_sales = {21: 10, 22: 10, 23: 9, 24: 7, 25: -1, 26: -8, 27: -8, 28: -8}
    expected = [
        ("NORTH", week, sales, week not in (22, 24, 26))
        for week, sales in filled_sales.items()
    ]
    assert_rows(fill_gaps(clean_df, FOUR_WEEKS, ["region"]), expected)


def test_recovery_is_measured_from_trough_week(spark):
    rows = weekly_sale_rows(
        {23: 9, 24: 11, 25: 12, 26: 6, 27: 9, 28: 10}
    ) + weekly_sale_rows({24: 10, 25: 9}, region="DOWN")
    rows += weekly_sale_rows({24: 10, 25: 10, 26: 12}, region="STEADY")
    expected = [
        ("NORTH", 26, -40.0, True, 28),
        ("DOWN", 25, -10.0, True, None),
        ("STEADY", 25, 0.0, False, None),
    ]
    assert_rows(
        compute_recovery(create_clean_df(spark, rows), FOUR_WEEKS, ["region"]), expected
    )


def test_sales_drop_equal_to_threshold_is_not_flagged(spark):
    baseline = dict.fromkeys(range(21, 25), 100)
    rows = weekly_sale_rows({**baseline, 25: 80}) + weekly_sale_rows(
        {**baseline, 25: 79}, region="LOW"
    )
    rows += weekly_sale_rows({**baseline, 22: None, 25: 1}, region="PATCHY")
    drops_df = detect_sales_drops(
        compute_weekly_totals(create_clean_df(spark, rows), ["region"]),
        ["region"],
        4,
        20,
    )
    assert_rows(drops_df, [("LOW", monday(25), 79, 400)])


@pytest.mark.parametrize("base", [0, 10**18])
def test_welch_statistic_is_shift_invariant(spark, base):
    clean_df = create_clean_df(
        spark,
        weekly_sale_rows(
            {22: base + 1, 23: base + 2, 24: base + 3, 25: base + 4, 26: base + 8}
        ),
    )
    result = run_welch_test(clean_df, FOUR_WEEKS, ["region"]).first()
    assert result.t_statistic == pytest.approx(4 / math.sqrt(1 / 3 + 4))
    assert result.degrees_of_freedom == pytest.approx((1 / 3 + 4) ** 2 / (1 / 18 + 16))


def test_welch_statistic_is_null_for_zero_variance(spark):
    clean_df = create_clean_df(spark, weekly_sale_rows({23: 3, 24: 3, 25: 7, 26: 7}))
    assert_rows(
        run_welch_test(clean_df, FOUR_WEEKS, ["region"]),
        [("NORTH", 2, 2, 3.0, 7.0, None, None)],
    )


def test_p_values_match_closed_forms_and_published_tables(spark):
    reference_cases = [
        (0.0, 7.5, 1),
        (-1.0, 1.0, 0.5),
        (30.0, 2.0, 1 - 30 / math.sqrt(902)),
    ]
    reference_cases += [(2.228, 10.0, 0.05), (3.792, 22.0, 0.001)]
    t_statistics, degrees_of_freedom, p_values = zip(*reference_cases)
    tests_df = spark.createDataFrame(
        pa.table(
            {"t_statistic": t_statistics, "degrees_of_freedom": degrees_of_freedom}
        )
    )
    result = dict(
        apply_fdr_correction(tests_df, 0.05).select("t_statistic", "p_value").collect()
    )
    assert result == pytest.approx(dict(zip(t_statistics, p_values)), rel=2e-3)


@pytest.mark.parametrize(
    ("p_values", "found"), [([0.012, 0.025, 0.025, 0.045, 0.9], 3), ([0.04, 0.9], 0)]
)
def test_fdr_correction_flags_discoveries_up_to_largest_passing_p_value(
    spark, p_values, found
):
    # With one degree of freedom, the t distribution is the Cauchy distribution.
    t_statistics = [1 / math.tan(p_value * math.pi / 2) for p_value in p_values] + [
        None
    ]
    tests_df = spark.createDataFrame(
        pa.table({"t_statistic": t_statistics})
    ).selectExpr("*", "1D AS degrees_of_freedom")
    flags = [
        row.is_discovery
        for row in apply_fdr_correction(tests_df, 0.05).orderBy("p_value").collect()
    ]
    assert flags == [True] * found + [False] * (len(p_values) - found)


def test_change_point_detection_resolves_ties_and_near_ties_exactly(spark):
    large_value = 10**16
    sales_by_region = {
        "CLEAR": [5, 5, 5, 5, 1, 1, 1],
        "TIED": [1, 1, 1, 4, 4, 4, 1, 1, 1],
        "NEARLY": [1, 0, 0, large_value, large_value, large_value, 0, 0, 0],
        "SHORT": [1, 1, 9, 9, 9],
    }
    rows = [
        sale_row(13 + offset, sales, region)
        for region, series in sales_by_region.items()
        for offset, sales in enumerate(series)
    ]
    change_points_df = break_week(
        create_clean_df(spark, rows), TWELVE_WEEKS, ["region"]
    ).select("region", "break_week")
    assert_rows(change_points_df, [("CLEAR", 17), ("TIED", 16), ("NEARLY", 19)])
