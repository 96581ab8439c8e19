"""Measure shuffle row counts for queries and jobs whose tables are too large to broadcast."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.support.settings import session_settings


def shuffle_sizes(df: DataFrame) -> list[float]:
    """Execute the DataFrame's query and return the row count of each shuffle stage."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        float(count)
        for count in re.findall(
            r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=(.+?)\)", plan
        )
    ]


@contextmanager
def recorded_shuffles(spark: SparkSession) -> Iterator[list[float]]:
    """Record `shuffle_sizes` for each Parquet write in the block. Only explicit broadcast hints apply."""
    sizes = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer: DataFrameWriter, path: str) -> None:
        sizes.extend(shuffle_sizes(writer._df))
        original_write(writer, path)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with patch.object(DataFrameWriter, "parquet", measure_and_write):
            yield sizes
