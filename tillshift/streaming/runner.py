"""Helpers for starting checkpointed streams that resume after a restart and apply each batch exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillshift.sources.warehouse import StoredTable, Warehouse

# State grows with the data, so store it off-heap in RocksDB and checkpoint only each batch's changelog.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Prevents streams started from different threads from unsetting each other's session config.
_STREAM_START_LOCK = Lock()


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    checkpoint_name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query, checkpointed in the warehouse under `checkpoint_name`.

    If `every` is set (e.g. '10 minutes'), the query runs indefinitely at that trigger interval.
    Otherwise, it processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = f"{warehouse.folder}/_streams/{checkpoint_name}"
    with _STREAM_START_LOCK, _use_state_store_config(warehouse.spark):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def merge_batch_idempotently(
    table: StoredTable,
    rows: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Merge a micro-batch into `table` unless it is already committed. This stream must be the only writer.

    Spark can replay the last batch after a restart, so the batch ID is committed atomically with its rows.
    """
    source = f"batch {batch_id}"
    if table.source == source:
        # Force evaluation with a no-op write: Spark only commits streaming state if the batch is computed.
        rows.write.format("noop").mode("append").save()
    else:
        table.merge(rows, merge_fn, source)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _use_state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the `STATE_STORE_CONFIG` entries that are not already set on the session.

    A stream copies the session config at startup, so the original config can be restored on exit.
    """
    unset_keys = [
        key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
