"""Test input table discovery and schema validation for each file format."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support.awkward import write_edge_case_tables
from tests.support.building import checkout_row, create_input_df, monday, sale_row
from tests.support.comparing import assert_rows, row_multiset
from tests.support.settings import session_settings
from tillshift.plans.streams.queries import stream_checkouts_to_weeks
from tillshift.sources.inputs import CSV_OPTIONS, SchemaError, read_input, stream_input
from tillshift.sources.schemas import CHECKOUTS, WEEKLY_SALES


@pytest.mark.parametrize("read", [read_input, stream_input])
def test_rejects_missing_columns_and_type_mismatches(spark, tmp_path, read):
    invalid_df = (
        create_input_df(spark, WEEKLY_SALES, [sale_row(25, 1)])
        .drop("segment")
        .withColumn("sales", F.col("sales") / 2)
    )
    invalid_df.write.parquet(str(tmp_path / "weekly_sales.parquet"))
    with pytest.raises(
        SchemaError,
        match="segment should be string but is missing; sales should be bigint",
    ):
        read(spark, str(tmp_path), WEEKLY_SALES)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=WEEKLY_SALES):
        read_input(spark, str(tmp_path), WEEKLY_SALES)


def test_zoned_timestamps_are_read_as_utc_regardless_of_session_timezone(
    spark, tmp_path
):
    rows = [checkout_row(1, datetime(2020, 6, 14, 23, 59, 59, 999_999), 5)]
    timestamp_casts = {
        name: F.col(name).cast("timestamp") for name in ("paid_at", "sent_at")
    }
    create_input_df(spark, CHECKOUTS, rows).withColumns(timestamp_casts).write.parquet(
        str(tmp_path / "checkouts.parquet")
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_rows(read_input(spark, str(tmp_path), CHECKOUTS), rows)
        assert stream_checkouts_to_weeks(
            spark, str(tmp_path)
        ).first().week_start == monday(24)


def test_orc_and_parquet_return_same_rows(spark, tmp_path):
    write_edge_case_tables(tmp_path / "parquet")
    parquet_df = read_input(spark, str(tmp_path / "parquet"), CHECKOUTS)
    parquet_df.write.orc(str(tmp_path / "checkouts.orc"))
    assert row_multiset(read_input(spark, str(tmp_path), CHECKOUTS)) == row_multiset(
        parquet_df
    )


def test_csv_round_trip_preserves_nulls_empty_strings_whitespace_and_quotes(
    spark, tmp_path
):
    rows = [
        sale_row(" 8/6/20 ", None, region, segment="null")
        for region in (None, "", " ", 'A, "B"', "C\\D", 'E\\",')
    ]
    create_input_df(spark, WEEKLY_SALES, rows).write.options(**CSV_OPTIONS).csv(
        str(tmp_path / "weekly_sales.csv")
    )
    assert_rows(read_input(spark, str(tmp_path), WEEKLY_SALES), rows)


def test_csv_resolves_columns_by_name_and_rejects_malformed_numbers(spark, tmp_path):
    csv_path = tmp_path / "weekly_sales.csv"
    header = "sales,note,transactions,week_date,region,platform,segment,customer_type\n"
    csv_path.write_text(header + "10,spare,1,15-06-20,NORTH,Retail,C1,New\n")
    assert_rows(read_input(spark, str(tmp_path), WEEKLY_SALES), [sale_row(25, 10)])
    csv_path.write_text(header + "ten,spare,1,15-06-20,NORTH,Retail,C1,New\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_input(spark, str(tmp_path), WEEKLY_SALES).collect()
