"""Helpers for referencing, filtering and adding columns."""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Accept a column name wherever a column is expected, as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value


def not_null(*col_names: str) -> Column:
    """Return true where none of the columns is null. Unlike `dropna`, this filter is pushed down to the scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names) or "true")


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in col_names]


def add_columns(
    df: DataFrame, build: Callable[..., dict[str, Column]], *arguments: str
) -> DataFrame:
    """Return `df.withColumns(build(*arguments))`, caching the expressions per session.

    Each step of building an expression is a JVM call, which adds up for expressions that most queries use.
    """
    return df.withColumns(_build_cached_columns(df.sparkSession, build, arguments))


@lru_cache(maxsize=32)
def _build_cached_columns(
    _: SparkSession, build: Callable[..., dict[str, Column]], arguments: tuple[str, ...]
) -> dict[str, Column]:
    return build(*arguments)
