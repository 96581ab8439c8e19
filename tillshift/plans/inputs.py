"""Sales data readers for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from tillshift.operators.cleansing import clean_weekly_sales, with_customer_columns
from tillshift.sources.inputs import conform_to_schema, has_files, read_input
from tillshift.sources.schemas import CLEAN_WEEKLY_SALES, WEEKLY_SALES
from tillshift.sources.warehouse import StoredTable, Warehouse


def read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw weekly sales report."""
    return read_input(spark, data_dir, WEEKLY_SALES)


def read_clean_sales(spark: SparkSession, data_dir: str | StoredTable) -> DataFrame:
    """Read the clean table in `data_dir`, falling back to cleaning the raw report on the fly.

    If `data_dir` is an open `StoredTable` rather than a directory, read that exact table version.
    """
    stored_df = _read_stored_sales(spark, data_dir)
    return (
        clean_weekly_sales(read_raw_sales(spark, data_dir))
        if stored_df is None
        else stored_df
    )


def read_undated_sales(spark: SparkSession, data_dir: str | StoredTable) -> DataFrame:
    """Read sales like `read_clean_sales`, but avoid the cost of date parsing for reports that use no dates."""
    stored_df = _read_stored_sales(spark, data_dir)
    return (
        with_customer_columns(read_raw_sales(spark, data_dir)).drop("week_date")
        if stored_df is None
        else stored_df
    )


def _read_stored_sales(
    spark: SparkSession, data_dir: str | StoredTable
) -> DataFrame | None:
    """Read stored clean sales, if any. The warehouse table takes precedence over plain files of the same name."""
    table = (
        data_dir
        if isinstance(data_dir, StoredTable)
        else Warehouse(spark, data_dir).table(CLEAN_WEEKLY_SALES)
    )
    if table.exists or table is data_dir:
        return conform_to_schema(table.read(), CLEAN_WEEKLY_SALES)
    return (
        read_input(spark, data_dir, CLEAN_WEEKLY_SALES)
        if has_files(spark, data_dir, CLEAN_WEEKLY_SALES)
        else None
    )
