"""Process the corrections stream, which contains out-of-order and duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillshift.jobs.corrections import keep_latest
from tillshift.jobs.tables import corrections_table
from tillshift.operators.corrections import (
    get_latest_corrections,
    get_valid_corrections,
)
from tillshift.sources.warehouse import Warehouse
from tillshift.streaming.runner import cached, merge_batch_idempotently, start


def start_tracking_corrections(
    changes_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the corrections table, rewriting only the affected weeks.

    The table is the only state, so corrections can be merged no matter how late they arrive.
    """
    table = corrections_table(warehouse)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            get_latest_corrections(get_valid_corrections(batch_df))
        ) as latest_df:
            merge_batch_idempotently(table, latest_df, batch_id, keep_latest)

    return start(
        changes_df.writeStream.foreachBatch(upsert_batch), warehouse, table.name, every
    )
