"""Tests for physical plan properties that determine whether a query scales to large, skewed data."""

import re
import subprocess
import sys
from datetime import date

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.building import (
    change_row,
    create_input_df,
    sale_row,
    upload_rows,
    weekly_sale_rows,
)
from tests.support.comparing import assert_same_table, run_sql
from tests.support.settings import session_settings
from tillshift import EventWindow, Warehouse, before_after, clean_weekly_sales
from tillshift.jobs.rebuild import rebuild_clean_table
from tillshift.models import bootstrap, sales_index, synthetic_control
from tillshift.models.demographic import predict_family_probability
from tillshift.operators import outliers
from tillshift.operators.corrections import (
    apply_corrections,
    get_latest_corrections,
    get_valid_corrections,
)
from tillshift.operators.events import compute_event_impacts
from tillshift.operators.joins import broadcast_if_small
from tillshift.operators.quality import repeated_keys
from tillshift.operators.ranking import with_rank
from tillshift.operators.uploads import (
    parse_lines,
    replace_weeks,
    extract_uploaded_sales,
)
from tillshift.plans.directory import QUERIES
from tillshift.plans.sql import get_sql
from tillshift.sources.schemas import (
    BUSINESS_EVENTS,
    SALES_CHANGES,
    SERIES_KEY,
    UPLOAD_LINES,
    WEEKLY_SALES,
)
from tillshift.sources.scratch import materialize

# Spark config that makes a few thousand rows behave like a table too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def skewed_sales(spark):
    """Return cleaned sales in which half the rows share the same weekly key."""
    region = F.when(F.col("id") % 2 == 0, "NORTH").otherwise(F.col("id").cast("string"))
    base_df = spark.range(0, 6000, numPartitions=8).withColumn("region", region)
    literal_exprs = [
        "'15-06-20' week_date",
        "'Retail' platform",
        "'C1' segment",
        "'New' customer_type",
    ]
    raw_df = materialize(
        base_df.selectExpr(*literal_exprs, "region", "id transactions", "id * id sales")
    )
    return materialize(clean_weekly_sales(raw_df))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("event_week_rows", 0),
        ("impact_by_region", 1),
        ("before_after_by_year", 1),
        ("yoy_before_all_years", 1),
        ("missing_weeks_strict", 1),
        ("seasonally_adjusted_impact", 1),
        ("platform_share_by_month", 2),
        ("weekly_trend_by_region", 2),
        ("placebo_event_weeks", 2),
        ("gap_filled_weekly_sales", 2),
        ("sales_break_week", 2),
        ("event_effect_regression", 2),
    ],
)
def test_report_uses_single_scan_no_python_and_expected_shuffles(
    spark, small_dir, name, shuffles
):
    plan = executed_plan(QUERIES[name](spark, small_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("trim(") == 1
    assert plan.count("ShuffleQueryStage") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SortMergeJoin", plan)


def test_warehouse_scan_prunes_partitions_and_columns(spark, small_dir, warehouse):
    QUERIES["clean_weekly_sales"](spark, small_dir, warehouse)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = re.sub(
            r"#\d+",
            "",
            executed_plan(QUERIES["impact_by_region"](spark, warehouse.folder)),
        )
    partition_filters = re.search(r"PartitionFilters: \[(.*?)\]", plan).group(1)
    assert all(
        predicate in partition_filters
        for predicate in ("year = 2020", "week_number >= 13", "week_number <= 36")
    )
    assert (
        "PushedFilters: [IsNotNull(region)], ReadSchema: struct<region:string,sales:bigint>"
        in plan
    )
    assert "Join" not in plan


@pytest.fixture(scope="module")
def stored_weeks(spark):
    rows = weekly_sale_rows(dict.fromkeys(range(-8, 30), 5))
    return rebuild_clean_table(
        create_input_df(spark, WEEKLY_SALES, rows), Warehouse.scratch(spark)
    ).read()


def partitions_read(df: DataFrame) -> int:
    """Return the number of partitions selected by the plan's first scan."""
    return (
        df._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .selectedPartitions()
        .partitionCount()
    )


@pytest.mark.parametrize(
    ("day", "weeks"), [(date(2020, 3, 11), 12), (date(2019, 12, 30), 4)], ids=str
)
def test_event_window_prunes_partitions_across_year_boundary(stored_weeks, day, weeks):
    comparison_df = before_after(stored_weeks, EventWindow(day, weeks))
    assert partitions_read(comparison_df) == 2 * weeks
    assert comparison_df.first() == (5 * weeks, 5 * weeks, 0, 0.0)


def test_event_impacts_prune_partitions_to_event_windows(spark, stored_weeks):
    event_rows = [
        (1, "one", date(2020, 6, 15), 4, None),
        (2, "two", date(2020, 1, 1), 1, None),
    ]
    events_df = create_input_df(spark, BUSINESS_EVENTS, event_rows)
    assert (
        partitions_read(compute_event_impacts(stored_weeks, events_df, ["region"]))
        == 10
    )


def test_outlier_detection_uses_two_scans_and_no_collect_list_on_skewed_data(
    skewed_sales, monkeypatch
):
    monkeypatch.setattr(outliers, "materialize", lambda df: df)
    plan = executed_plan(
        outliers.find_mad_outliers(skewed_sales, SERIES_KEY, "avg_transactions", 10)
    )
    assert plan.count("FileScan") == 2 and "collect_list" not in plan


@pytest.mark.parametrize(
    "operator",
    [
        lambda clean_df: outliers.find_mad_outliers(
            clean_df, SERIES_KEY, "avg_transactions", 1
        ),
        lambda clean_df: predict_family_probability(clean_df, [2020], 2020),
        lambda clean_df: replace_weeks(
            clean_df.limit(0), clean_df.withColumn("file_id", F.col("year"))
        ),
        repeated_keys,
    ],
    ids=["outliers", "demographic", "uploaded rows", "repeated keys"],
)
def test_joining_skewed_series_to_its_aggregate_uses_skew_join(
    spark, skewed_sales, operator
):
    labelled_df = skewed_sales.withColumn(
        "demographic", F.expr("IF(transactions % 3 = 0, 'Couples', 'Families')")
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in executed_plan(operator(labelled_df))


def test_corrections_use_skew_join_when_too_large_to_broadcast(spark, skewed_sales):
    changes_df = create_input_df(
        spark, SALES_CHANGES, [change_row(1, "upsert", 1, sale_row(25, 5))]
    )
    latest_df = materialize(get_latest_corrections(get_valid_corrections(changes_df)))
    with session_settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in executed_plan(apply_corrections(skewed_sales, latest_df))


def test_uploads_use_skew_join_when_too_large_to_broadcast(spark, skewed_sales):
    uploaded_df = extract_uploaded_sales(
        parse_lines(
            create_input_df(spark, UPLOAD_LINES, upload_rows(1, "15-06-20,NORTH,,,,,"))
        )
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in executed_plan(
            replace_weeks(skewed_sales, materialize(uploaded_df))
        )


def test_rank_uses_skew_join_for_tied_values(spark, skewed_sales):
    values_df = skewed_sales.withColumn("value", F.col("region").try_cast("int"))
    with session_settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in executed_plan(with_rank(values_df, "value", "rank"))


@pytest.mark.parametrize(
    ("max_rows", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcast_respects_row_count_threshold(spark, max_rows, join):
    assert join in executed_plan(
        spark.range(100).join(broadcast_if_small(spark.range(10), max_rows), "id")
    )


@pytest.mark.parametrize(
    "name",
    [
        "weekly_sales_from_checkouts",
        "customer_moves_across_event",
        "upload_file_summary",
    ],
)
def test_results_do_not_depend_on_time_zone_or_ansi_mode(spark, small_dir, name):
    with session_settings(
        spark,
        {
            "spark.sql.session.timeZone": "Pacific/Apia",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        assert_same_table(
            QUERIES[name](spark, small_dir).toArrow(),
            run_sql(get_sql(QUERIES[name]), small_dir),
        )


def test_numpy_helpers_unpickle_without_package_installed(tmp_path):
    helpers = (
        bootstrap._compute_resampled_totals,
        sales_index._compute_partial_sums,
        synthetic_control._fit_block,
    )
    script = "import pickle, sys; sys.modules['tillshift'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(helpers),
        cwd=tmp_path,
        check=True,
    )
