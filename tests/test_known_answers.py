"""Test named reports on small synthetic inputs against hand-calculated results, covering ties, nulls and edge cases."""

from datetime import date, datetime

import pytest

from tests.support.building import (
    change_row,
    checkout_row,
    append_input_file,
    monday,
    sale_row,
    upload_rows,
    weekly_sale_rows,
)
from tests.support.comparing import assert_rows
from tillshift.operators.uploads import HEADER
from tillshift.plans.directory import QUERIES


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that appends rows to the input tables and runs a named query on their full contents."""

    def run_query(name: str, *args, **tables):
        for table, rows in tables.items():
            append_input_file(tmp_path, table, rows)
        return QUERIES[name](spark, str(tmp_path), *args)

    return run_query


def regional_sale_rows(**sales_by_region) -> list[tuple]:
    return [
        row
        for region, sales_by_week in sales_by_region.items()
        for row in weekly_sale_rows(sales_by_week, region=region)
    ]


def test_weekdays_are_numbered_from_sunday_and_invalid_dates_yield_one_null_row(report):
    rows = [
        sale_row(text, 1)
        for text in (
            "15-06-20",
            "15/6/20",
            "14-06-20",
            "20.06.20",
            "17-06-20",
            "31-02-20",
            None,
        )
    ]
    expected = [
        (1, "monday   "),
        (0, "sunday   "),
        (6, "saturday "),
        (3, "wednesday"),
        (None, None),
    ]
    assert_rows(report("weekdays_used", weekly_sales=rows), expected)


def test_impact_ranking_ties_on_rounded_change_and_sorts_nulls_last(report):
    rows = regional_sale_rows(
        A={12: 9, 13: 300, 36: 200, 37: 9},
        B={24: 30_000, 25: 20_001},
        C={24: 100, 25: 110},
        ZERO={24: 0, 25: 5},
        BLANK={24: 5, 25: None},
        OPENED={25: 7},
    )
    ranking_df = report(
        "impact_ranking",
        weekly_sales=[
            *rows,
            sale_row(24, 595, None),
            sale_row(monday(25, 2019), 1, "A"),
        ],
    )
    expected = [
        ("A", 300, 200, -100, -33.33, 1),
        ("B", 30_000, 20_001, -9999, -33.33, 1),
        ("C", 100, 110, 10, 10.0, 3),
    ]
    expected += [("ZERO", 0, 5, 5, None, 4), ("BLANK", 5, None, None, None, 4)]
    other_dimensions = {
        "platform": "Retail",
        "age_band": "Young Adults",
        "demographic": "Couples",
    }
    other_dimensions |= {"customer_type": "New", "segment": "C1"}
    totals = [
        (*pair, 31_000, 20_323, -10_677, -34.44, 1) for pair in other_dimensions.items()
    ]
    assert_rows(ranking_df, [("region", *row) for row in expected] + totals)


def test_like_for_like_requires_positive_sales_in_all_24_weeks(report):
    base_sales = dict.fromkeys(range(13, 25), 10) | dict.fromkeys(range(25, 37), 9)
    rows = (
        weekly_sale_rows(base_sales)
        + [sale_row(36, 1), sale_row(37, 99)]
        + weekly_sale_rows(base_sales, segment="null")
    )
    rows += (
        weekly_sale_rows(base_sales, segment="C2")
        + [sale_row(13, -10, segment="C2")]
        + weekly_sale_rows(base_sales | {36: None}, segment="C3")
    )
    rows += weekly_sale_rows(base_sales, segment=None) + weekly_sale_rows(
        {24: 1, 25: 1}, region="SPARSE"
    )
    assert_rows(
        report("like_for_like_impact", weekly_sales=rows),
        [("NORTH", 2, 240, 217, -9.58)],
    )


def test_tied_losses_share_rank_and_running_total(report):
    rows = regional_sale_rows(
        A={24: 9, 25: 1}, B={24: 3, 25: 0}, C={24: 1, 25: -2}, D={24: 2, 25: 1}
    )
    rows += regional_sale_rows(
        FLAT={24: 5, 25: 5}, CLOSED={24: 50}, BLANK={24: 50, 25: None}
    )
    rows += weekly_sale_rows({24: 9, 25: 1}, platform=None)
    expected = [
        ("A", 8, 1, 8, 53.33),
        ("B", 3, 2, 14, 93.33),
        ("C", 3, 2, 14, 93.33),
        ("D", 1, 4, 15, 100.0),
    ]
    assert_rows(
        report("loss_concentration", weekly_sales=rows).drop(
            "platform", "segment", "customer_type"
        ),
        expected,
    )


def test_placebo_windows_span_year_boundary_and_require_eight_weekly_totals(report):
    rows = regional_sale_rows(
        A=dict.fromkeys(range(-3, 6), 10) | {6: 2},
        ZERO=dict.fromkeys(range(1, 5), 0) | dict.fromkeys(range(5, 10), 1),
        GAP=dict.fromkeys(range(1, 10), 1) | {5: None},
    )
    expected = [
        ("A", monday(1), 40, 40, 0.0, 2),
        ("A", monday(2), 40, 40, 0.0, 2),
        ("A", monday(3), 40, 32, -20.0, 1),
    ]
    expected += [
        ("ZERO", monday(5), 0, 4, None, 2),
        ("ZERO", monday(6), 1, 4, 300.0, 1),
    ]
    assert_rows(report("placebo_event_weeks", weekly_sales=rows), expected)


def test_event_study_curve_pools_control_years_and_averages_baseline_over_twelve_weeks(
    report,
):
    rows = (
        weekly_sale_rows({12: 7, 13: 400, 24: 800, 25: 50})
        + weekly_sale_rows({24: 3, 36: 1}, 2019)
        + weekly_sale_rows({24: 4}, 2018)
    )
    rows += weekly_sale_rows({24: 9}, 2017) + [
        sale_row(25, 5, platform="Kiosk"),
        sale_row(25, 5, platform=None),
    ]
    expected_retail = [(-12, 400, None, 400.0, None), (-1, 800, 7, 800.0, 1200.0)]
    expected_retail += [(0, 50, None, 50.0, None), (11, None, 1, None, 171.43)]
    expected = [("Retail", *row) for row in expected_retail] + [
        ("Kiosk", 0, 5, None, None, None)
    ]
    assert_rows(report("event_study_curve", weekly_sales=rows), expected)


def test_restatement_uses_latest_correction_and_breaks_ties_by_id(report):
    rows = regional_sale_rows(
        NORTH={24: 100, 25: 40}, SAME={24: 8, 25: 9}, GONE={24: 5, 25: 5}
    ) + [sale_row(25, 40)]
    changes = [change_row(9, "upsert", 1, sale_row(25, 1))]
    changes += [
        change_row(2, "upsert", 2, sale_row("15/6/20", 90)),
        change_row(1, "delete", 2, sale_row(25, 0)),
    ]
    changes += [
        change_row(3, "delete", 1, sale_row(25, 0, "GONE")),
        change_row(4, "upsert", 1, sale_row(24, 3, "ADDED")),
    ]
    changes += [
        change_row(5, "review", 1, sale_row(24, 0, "SAME")),
        change_row(6, "delete", 1, sale_row(24, 0, "NEVER")),
    ]
    expected = [
        ("NORTH", 100, 80, -20.0, 100, 90, -10.0),
        ("SAME", 8, 9, 12.5, 8, 9, 12.5),
    ]
    expected += [
        ("GONE", 5, 5, 0.0, 5, None, None),
        ("ADDED", None, None, None, 3, None, None),
    ]
    assert_rows(
        report(
            "restated_impact_by_region", weekly_sales=rows, weekly_sales_changes=changes
        ),
        expected,
    )


def test_duplicate_keys_match_nulls_and_date_formats_but_not_values_across_columns(
    report,
):
    rows = [
        sale_row("15-06-20", 10),
        sale_row("15/6/20", 10),
        sale_row(25, 10, transactions=2),
        sale_row(25, None),
        sale_row(24, 1),
    ]
    rows += (
        [sale_row(25, None, None)] * 2
        + [sale_row("junk", 1)] * 2
        + [sale_row(25, 1, "X", None), sale_row(25, 1, None, "X")]
    )
    duplicates_df = report("repeated_key_report", weekly_sales=rows).drop(
        "platform", "segment", "customer_type"
    )
    assert_rows(
        duplicates_df,
        [(monday(25), "NORTH", 4, 3, 30, 20), (monday(25), None, 2, 1, None, None)],
    )


def test_platform_shares_include_other_and_null_platforms_in_denominator(report):
    sales_by_platform = {"Retail": 1, "Shopify": 15, "retail": 10, None: 6}
    rows = [
        sale_row(25, sales, platform=name) for name, sales in sales_by_platform.items()
    ]
    rows += [
        sale_row(28, None),
        sale_row(1, 5),
        sale_row(1, -5, platform="Shopify"),
        sale_row(25, 1, None),
        sale_row("junk", 1),
    ]
    expected = [
        (2020, 6, 1, 15, 16, 3.13, 46.88),
        (2020, 7, 0, 0, 0, None, None),
        (2019, 12, 5, -5, 0, None, None),
    ]
    assert_rows(
        report("platform_share_by_region", weekly_sales=rows).drop("region"), expected
    )


def test_top_contributors_break_ties_by_name_and_include_unknown_groups_in_denominator(
    report,
):
    sales_by_segment = {
        "C1": 10,
        "F2": 10,
        "C2": 10,
        "F3": 15,
        "F4": 15,
        "C9": 90,
        "null": 50,
        "F1": None,
    }
    rows = [
        sale_row(25, sales, segment=code) for code, sales in sales_by_segment.items()
    ] + [sale_row(25, 500, platform="Shopify")]
    expected = [
        (2020, 1, "Retirees", "Families", 30, 15.0),
        (2020, 2, "Middle Aged", "Couples", 10, 5.0),
    ]
    expected += [
        (2020, 3, "Middle Aged", "Families", 10, 5.0),
        (2019, 1, "Young Adults", "Couples", 0, None),
    ]
    assert_rows(
        report("top_contributors_by_region", weekly_sales=[*rows, sale_row(1, 0)]).drop(
            "region"
        ),
        expected,
    )


def test_canonical_region_name_is_most_frequent_with_ties_broken_by_sort_order(report):
    names = [
        "North",
        "North",
        "NORTH",
        " north ",
        "NO RTH",
        "east",
        "EAST",
        "ALONE",
        None,
    ]
    rows = [sale_row(25, sales or None, name) for sales, name in enumerate(names, -2)]
    variants_df = report("region_name_variants", weekly_sales=rows)
    assert_rows(
        variants_df,
        [
            ("NORTH", "North", 1, None),
            (" north ", "North", 1, 1),
            ("east", "EAST", 1, 3),
        ],
    )


def test_file_summary_aggregates_dates_and_sales_from_valid_lines_only(report):
    valid_lines = ["22-06-20,A,,,,1,5", "8/6/20,A,,,,1,7", ",,,,,,"]
    lines = upload_rows(
        1, HEADER, *valid_lines, "", "junk", "31-02-20,A,,,,1,9", "01-01-20,A,,,,x,9"
    ) + upload_rows(2, None)
    expected = [(1, 8, True, 3, 1, 1, 1, date(2020, 6, 8), date(2020, 6, 22), 12)]
    expected += [(2, 1, False, 0, 0, 0, 0, None, None, None)]
    assert_rows(report("upload_file_summary", upload_lines=lines), expected)


def test_pilot_counterfactual_uses_never_enrolled_regions(report):
    rows = regional_sale_rows(CONTROL={24: 100, 25: 150}, PLANNED={24: 900, 25: 1})
    rows += regional_sale_rows(HURT={24: 11, 25: 10}, LEVEL={24: 2, 25: 3}, NEW={25: 9})
    rollouts = [
        ("HURT", monday(30)),
        ("HURT", monday(25)),
        ("LEVEL", date(2020, 6, 21)),
    ]
    rollouts += [("NEW", monday(25)), ("PLANNED", None)]
    effect_df = report(
        "pilot_effect_by_event",
        weekly_sales=rows,
        business_events=[(1, "trial", None, 1, None)],
        event_rollouts=[
            (rollout_id, 1, *rollout) for rollout_id, rollout in enumerate(rollouts)
        ],
    )
    assert_rows(effect_df, [(1, 2, 1, 13, 20, -7, -35.0)])


def test_arrival_delays_are_measured_from_week_end_on_deduplicated_checkouts(report):
    sent_times = [
        datetime(2020, 6, 1),
        datetime(2020, 6, 21, 23, 59),
        datetime(2020, 6, 22),
        *[datetime(2020, 7, 1)] * 3,
    ]
    rows = [
        checkout_row(checkout_id, datetime(2020, 6, 15), 1, sent_at=sent_at)
        for checkout_id, sent_at in enumerate(sent_times)
    ]
    delays_df = report(
        "checkout_arrival_delays",
        checkouts=[*rows, rows[2], checkout_row(9, None, 1, sent_at=sent_times[0])],
    )
    assert_rows(delays_df, [(0, 2, 33.33), (1, 1, 50.0), (10, 3, 100.0)])


def test_regions_outside_hierarchy_is_empty_when_any_area_name_is_null(report):
    unmatched_df = report(
        "regions_outside_hierarchy",
        weekly_sales=regional_sale_rows(A={25: 1}, B={25: 2}),
        sales_areas=[("A", "B")],
    )
    assert_rows(unmatched_df.select("region"), [("B",)])
    assert_rows(report("regions_outside_hierarchy", sales_areas=[(None, "A")]), [])


def test_cohorts_skip_inactive_weeks_and_deduplicate_customers_and_checkouts(report):
    sunday = datetime(2020, 6, 14, 23, 59, 59, 999_999)
    later_monday = datetime(2020, 6, 22)
    rows = [
        checkout_row(number, sunday, 100, customer=number) for number in (1, 1, 2, 3)
    ]
    rows += [
        checkout_row(4, later_monday, 30),
        checkout_row(5, later_monday, -50),
        checkout_row(6, later_monday, None, 4),
        checkout_row(7, later_monday, 9, None),
    ]
    expected = [(monday(24), monday(24), 0, False, 3, 3, 100.0, 300)]
    expected += [(monday(24), monday(26), 2, True, 3, 1, 33.33, -20)]
    expected += [(monday(26), monday(26), 0, True, 1, 1, 100.0, 0)]
    assert_rows(report("customer_retention_cohorts", checkouts=rows), expected)


def test_late_arriving_correction_is_inserted_into_version_history_in_order(
    spark, tmp_path, warehouse
):
    initial_changes = [
        change_row(1, "upsert", 1, sale_row(25, 30)),
        change_row(3, "upsert", 3, sale_row(25, 8)),
    ]
    initial_changes += [change_row(4, "upsert", 1, sale_row(9, 2))]
    late_changes = [
        change_row(7, "delete", 2, sale_row(25, 99)),
        initial_changes[0],
        change_row(8, "review", 2, sale_row(25, 1)),
    ]
    for name, changes in (("first", initial_changes), ("late", late_changes)):
        append_input_file(
            tmp_path / name,
            "weekly_sales",
            [sale_row(25, 10), sale_row(25, 10), sale_row(24, 5)],
        )
        append_input_file(tmp_path / name, "weekly_sales_changes", changes)
        history_df = QUERIES["sales_correction_history"](
            spark, str(tmp_path / name), warehouse
        )
    expected = [
        (0, "reported", None, 1, 20, None),
        (1, "upsert", 1, 2, 30, 10),
        (2, "delete", 2, 3, None, -30),
    ]
    expected += [(3, "upsert", 3, None, 8, 8), (1, "upsert", 1, None, 2, 2)]
    result_df = history_df.selectExpr(
        "version",
        "change_type",
        "day(valid_from)",
        "day(valid_to)",
        "sales",
        "sales_change",
    )
    assert_rows(result_df, expected)
