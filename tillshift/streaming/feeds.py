"""Incrementally update the clean table from file streams of reported sales, uploads and corrections."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillshift.jobs.corrections import merge_changes, record_changes
from tillshift.jobs.precedence import apply_stored_overrides
from tillshift.jobs.tables import clean_table
from tillshift.jobs.uploads import apply_uploads, record_uploads
from tillshift.sources.inputs import has_files, stream_input
from tillshift.sources.schemas import (
    CLEAN_WEEKLY_SALES,
    SALES_CHANGES,
    UPLOAD_LINES,
    WEEKLY_SALES,
    get_schema_ddl,
)
from tillshift.sources.scratch import temporary_results
from tillshift.sources.warehouse import StoredTable, Warehouse
from tillshift.streaming.runner import start
from tillshift.streaming.sales import start_cleaning


def ingest_new_files(data_dir: str, warehouse: Warehouse) -> StoredTable:
    """Ingest unprocessed files from all three feeds. The upload and correction feeds are optional.

    If the clean table does not exist yet, uploads and corrections are only recorded, then applied to the
    reported rows as those are ingested. The initial load therefore writes the table only once.
    """
    table_exists = clean_table(warehouse).exists
    _process_available_batches(
        data_dir,
        UPLOAD_LINES,
        warehouse,
        apply_uploads if table_exists else record_uploads,
    )
    _process_available_batches(
        data_dir,
        SALES_CHANGES,
        warehouse,
        merge_changes if table_exists else record_changes,
    )
    return stream_reported_rows(data_dir, warehouse)


def stream_reported_rows(
    data_dir: str, warehouse: Warehouse, every: str | None = None
) -> StoredTable:
    """Run the cleaning stream until it terminates, and create the clean table even if no files have arrived."""
    spark = warehouse.spark
    start_cleaning(
        stream_input(spark, data_dir, WEEKLY_SALES), warehouse, every
    ).awaitTermination()
    table = clean_table(warehouse)
    if not table.exists:
        table.replace(
            apply_stored_overrides(
                spark.createDataFrame([], get_schema_ddl(CLEAN_WEEKLY_SALES)), warehouse
            )
        )
    return table


def _process_available_batches(
    data_dir: str,
    feed: str,
    warehouse: Warehouse,
    job: Callable[[DataFrame, Warehouse], object],
) -> None:
    """Run `job` on each new micro-batch. It must be idempotent, since Spark may replay a batch after a restart."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_results():
            job(batch_df, warehouse)

    if has_files(warehouse.spark, data_dir, feed):
        writer = stream_input(warehouse.spark, data_dir, feed).writeStream.foreachBatch(
            process_batch
        )
        start(writer, warehouse, f"{feed}_feed", every=None).awaitTermination()
