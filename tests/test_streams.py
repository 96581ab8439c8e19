"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
from datetime import datetime
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support.awkward import write_edge_case_tables
from tests.support.building import (
    checkout_row,
    append_input_file,
    monday,
    sale_row,
    weekly_sale_rows,
)
from tests.support.comparing import assert_rows
from tillshift.plans.impact.queries import impact_by_region
from tillshift.plans.streams import queries as streams
from tillshift.sources.inputs import stream_input
from tillshift.sources.schemas import CHECKOUTS, SALES_CHANGES, WEEKLY_SALES
from tillshift.streaming.checkouts import (
    CHECKOUT_TOTALS_TABLE,
    start_weekly_checkout_totals,
)
from tillshift.streaming.runner import STATE_STORE_CONFIG
from tillshift.streaming.sales import DROP_ALERTS_TABLE, IMPACT_MONITOR_TABLE


def split_into_random_batches(tmp_path, table_name: str) -> list[list[tuple]]:
    write_edge_case_tables(tmp_path / "whole", seed=1)
    rows = [
        tuple(row.values())
        for row in pq.read_table(
            tmp_path / "whole" / f"{table_name}.parquet"
        ).to_pylist()
    ]
    Random(4).shuffle(rows)
    return [rows[batch_index::3] for batch_index in range(3)]


def test_streamed_rows_are_appended_exactly_once_and_visible_to_reports(
    spark, warehouse, tmp_path
):
    append_input_file(
        tmp_path, WEEKLY_SALES, [sale_row(24, 5), sale_row(24, 5), sale_row("junk", 1)]
    )
    streams.stream_clean_weekly_sales(spark, str(tmp_path), warehouse)
    # Delete the commit log so Spark treats the micro-batch as incomplete and replays it.
    for commit_file in (
        tmp_path / "warehouse/_streams/clean_weekly_sales/commits"
    ).iterdir():
        commit_file.unlink()
    append_input_file(tmp_path, WEEKLY_SALES, [sale_row(25, 4)])
    streams.stream_clean_weekly_sales(spark, str(tmp_path), warehouse)
    backdated_file = append_input_file(tmp_path, WEEKLY_SALES, [sale_row(25, 4)])
    os.utime(backdated_file, (1, 1))

    stored_df = streams.stream_clean_weekly_sales(spark, str(tmp_path), warehouse)

    assert_rows(stored_df.select("sales"), [(5,), (5,), (1,), (4,), (4,)])
    assert_rows(impact_by_region(spark, warehouse.folder), [("NORTH", 10, 8, -20.0)])
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONFIG)


def test_alerts_are_raised_updated_and_retracted_across_months(
    spark, warehouse, tmp_path
):
    def ingest_and_get_alerts(sales_by_week):
        append_input_file(tmp_path, WEEKLY_SALES, weekly_sale_rows(sales_by_week))
        return streams.stream_sales_drop_alerts(spark, str(tmp_path), warehouse).drop(
            "region"
        )

    assert_rows(ingest_and_get_alerts({25: 100, 26: 100, 27: 100, 28: 50}), [])
    assert_rows(ingest_and_get_alerts({24: 100}), [(monday(28), 50, 400)])
    assert_rows(ingest_and_get_alerts({28: 10}), [(monday(28), 60, 400)])
    assert_rows(ingest_and_get_alerts({28: 20}), [])


def test_running_stream_deduplicates_across_micro_batches(spark, warehouse, tmp_path):
    paid_at = datetime(2020, 6, 15)
    on_time_row = checkout_row(
        1, paid_at, 100, sent_at=datetime(2020, 6, 24, 23, 59, 59, 999_999)
    )
    late_row = checkout_row(2, paid_at, None, sent_at=datetime(2020, 6, 25))
    (tmp_path / "checkouts.parquet").mkdir()
    rate_limited_stream = stream_input(spark, str(tmp_path), CHECKOUTS, batch_bytes=1)
    for rows in ([on_time_row, on_time_row], [late_row, on_time_row], [late_row]):
        append_input_file(tmp_path, CHECKOUTS, rows)
    query = start_weekly_checkout_totals(
        rate_limited_stream, warehouse, every="10 milliseconds"
    )
    query.processAllAvailable()
    query.stop()
    state_df = spark.read.format("statestore").load(
        f"{warehouse.folder}/_streams/{CHECKOUT_TOTALS_TABLE}"
    )
    assert_rows(state_df.select("key.*"), [(1,), (2,)])
    assert warehouse.table(CHECKOUT_TOTALS_TABLE).source == "batch 2"
    assert_rows(
        warehouse.table(CHECKOUT_TOTALS_TABLE).read(),
        [(monday(25), "NORTH", "Retail", 1, 100, 1, 0)],
    )
