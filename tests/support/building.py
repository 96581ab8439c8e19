"""Builders for small test input tables. All names and values are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillshift import clean_weekly_sales
from tillshift.sources.schemas import TABLE_SCHEMAS, WEEKLY_SALES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def monday(week: int, year: int = 2020) -> date:
    """Return the Monday of an ISO week. Out-of-range weeks roll over into adjacent years."""
    return date.fromisocalendar(year, 1, 1) + timedelta(weeks=week - 1)


def sale_row(
    date_or_week,
    sales,
    region="NORTH",
    platform="Retail",
    segment="C1",
    customer_type="New",
    transactions=1,
):
    """Build a raw weekly sales row. `date_or_week` is a date string, a date or an ISO week number in 2020."""
    day = monday(date_or_week) if isinstance(date_or_week, int) else date_or_week
    date_string = day.strftime("%d-%m-%y") if isinstance(day, date) else day
    return date_string, region, platform, segment, customer_type, transactions, sales


def weekly_sale_rows(
    sales_by_week: Mapping[int, int | None], year: int = 2020, **fields
) -> list[tuple]:
    """Build one raw sales row per week."""
    return [
        sale_row(monday(week, year), sales, **fields)
        for week, sales in sales_by_week.items()
    ]


def change_row(change_id: int, change_type: str, day: int, row: tuple) -> tuple:
    """Build a sales change record dated the given day of January 2021."""
    return change_id, change_type, datetime(2021, 1, day), *row


def checkout_row(
    checkout_id,
    paid_at,
    cents,
    customer=1,
    platform="Retail",
    region="NORTH",
    sent_at=None,
):
    """Build a checkout row. `sent_at` defaults to `paid_at`."""
    return (
        checkout_id,
        customer,
        paid_at,
        sent_at or paid_at,
        region,
        platform,
        None,
        "New",
        cents,
    )


def upload_rows(file_id: int, *lines: str | None) -> list[tuple]:
    """Build one row per line of an uploaded file."""
    return [
        (file_id * 1000 + line_number, file_id, line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def create_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from tuples using the named input table's schema."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples using the named input table's schema."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def create_clean_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a cleaned DataFrame from raw weekly sales rows."""
    return clean_weekly_sales(create_input_df(spark, WEEKLY_SALES, rows))


def append_input_file(data_dir: Path, table_name: str, rows: Iterable[tuple]) -> Path:
    """Append a Parquet part file to an input table in `data_dir` and return its path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(table_name, rows), path)
    return path
