"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillshift.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maps each DataFrame returned by `materialize` to its backing directory.
_MATERIALIZED_DIRS: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()

# Directories to delete when this thread's innermost `temporary_results` block exits.
_TEMP_DIRS: ContextVar[list[Location]] = ContextVar("temporary_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillshift-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = (
        Location.of(spark, get_checkpoint_dir(spark)) / f"tillshift-{uuid4().hex}"
    )
    scratch_dir.create_until_exit()
    return str(scratch_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, so it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    df.write.parquet(f"{scratch_dir}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _MATERIALIZED_DIRS[materialized_df] = Location.of(spark, scratch_dir)
    _TEMP_DIRS.get([]).append(_MATERIALIZED_DIRS[materialized_df])
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        scratch_dir = _MATERIALIZED_DIRS.pop(df, None)
        if scratch_dir:
            scratch_dir.remove()


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, release everything this thread materialized in the block. Job output must be stored elsewhere."""
    temp_dirs = []
    token = _TEMP_DIRS.set(temp_dirs)
    try:
        yield
    finally:
        _TEMP_DIRS.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()
