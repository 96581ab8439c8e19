"""Publish a set of reports built from the stored clean table."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshift.jobs.tables import clean_table
from tillshift.sources.warehouse import StoredTable, Warehouse

Report = Callable[[SparkSession, StoredTable], DataFrame]

# Run reports concurrently so that one report's straggler tasks do not leave the cluster idle.
PARALLEL_REPORTS = 6


def publish_reports(
    reports: Iterable[Report], warehouse: Warehouse, resume: bool = True
) -> None:
    """Write each report to a table named after its function.

    All reports read the same version of the clean table and record it as their source. With `resume`,
    reports already built from the current version are not recomputed.
    """
    source_table = clean_table(warehouse).require()
    source_version = f"{source_table.name} as of {source_table.manifest.load}"
    # List the table's files once up front, before each report requests them.
    source_table.read()

    def publish(report: Report) -> None:
        table = warehouse.table(report.__name__)
        if resume and table.source == source_version:
            table.register()
        else:
            table.replace(report(warehouse.spark, source_table), source=source_version)

    with ThreadPoolExecutor(PARALLEL_REPORTS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(warehouse.spark)(publish), report)
            for report in reports
        ]
    for future in futures:
        future.result()


def stored_row_counts(
    warehouse: Warehouse, outputs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each (`output_name`, `section`) pair with the `row_count` read back from storage."""
    count_dfs = (
        warehouse.table(name)
        .read()
        .agg(
            F.lit(name).alias("output_name"),
            F.lit(section).alias("section"),
            F.count("*").alias("row_count"),
        )
        for name, section in outputs
    )
    return reduce(DataFrame.unionByName, count_dfs)
