"""Helpers for comparing Spark results with each other and with DuckDB results."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillshift.sources.schemas import TABLE_SCHEMAS


def run_sql(statement: str, data_dir) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables present in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(statement))


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, with a small tolerance for floating-point values."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    if not ordered:
        fields_floats_last = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [(field.name, "ascending") for field in fields_floats_last]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), 1e-11, 1e-11, err_msg=field.name
            )
        else:
            assert left.equals(right), _first_difference(actual, expected, field.name)


def row_multiset(df: DataFrame) -> Counter:
    """Collect the DataFrame's rows into a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame contains exactly the expected tuples, in any order."""
    assert row_multiset(df) == Counter(expected)


def _first_difference(actual: pa.Table, expected: pa.Table, column: str) -> str:
    row_pairs = zip(actual.to_pylist(), expected.to_pylist())
    return next(
        f"{left} != {right}"
        for left, right in row_pairs
        if left[column] != right[column]
    )
