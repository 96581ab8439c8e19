"""Batch and streaming readers that enforce each input table's declared schema.

A data directory holds each table as `<name>.parquet`, `<name>.orc` or `<name>.csv` (a single file or a
directory of files), or as a stored table, so the output of one job can be the input of the next.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshift.sources.files import Location
from tillshift.sources.schemas import TABLE_SCHEMAS, get_schema_ddl
from tillshift.sources.warehouse import Warehouse

# Supported formats, in lookup order.
FILE_FORMATS = ("parquet", "orc", "csv")

# Match database CSV exports: a header row, quotes escaped by doubling, and significant whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A stream processes a large backlog in micro-batches of this size, each committed separately.
BATCH_BYTES = 256 * 1024**3


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def has_files(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table exists in `folder` as plain Parquet, ORC or CSV files."""
    return _locate_table(spark, folder, name)[0] is not None


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table's declared columns. Raises `SchemaError` if one is missing or has the wrong type."""
    file_format, location = _locate_table(spark, folder, name)
    if file_format is None:
        df = Warehouse(spark, folder).table(name).read()
    elif file_format == "csv":
        df = _read_csv(spark, str(location), name)
    else:
        df = spark.read.format(file_format).load(str(location))
    return conform_to_schema(df, name)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate and select the table's declared columns, converting `timestamp` to `timestamp_ntz` in UTC.

    Reading Parquet with an explicit schema fills missing columns with nulls, which could be mistaken for real data.
    """
    actual_types = dict(df.dtypes)
    select_exprs, errors = [], []
    for column, expected_type in TABLE_SCHEMAS[name].items():
        if actual_types.get(column) == expected_type:
            select_exprs.append(column)
        elif (actual_types.get(column), expected_type) == (
            "timestamp",
            "timestamp_ntz",
        ):
            select_exprs.append(
                f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01') AS {column}"
            )
        else:
            errors.append(
                f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            )
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)


def stream_input(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table's existing and newly arriving Parquet files as a stream.

    If files already exist, their schema is validated as in `read_input`.
    """
    location = Location.of(spark, folder) / f"{name}.parquet"
    try:
        schema = spark.read.parquet(str(location)).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = get_schema_ddl(name)
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    path = (
        Location.of(spark, folder) / f"{{{name}.parquet}}"
        if location.is_file()
        else location
    )
    # By default Spark skips a new file whose timestamp is a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return conform_to_schema(reader.schema(schema).parquet(str(path)), name)


def fingerprint(spark: SparkSession, folder: str, name: str) -> str:
    """Return a fingerprint for detecting changes to the table's files. Only file metadata is read."""
    _, location = _locate_table(spark, folder, name)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(location))
    )
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, digest {digest}"


def _locate_table(
    spark: SparkSession, folder: str, name: str
) -> tuple[str | None, Location]:
    """Return the table's file format and location, falling back to None and its stored table location."""
    parent = Location.of(spark, folder)
    for file_format in FILE_FORMATS:
        location = parent / f"{name}.{file_format}"
        if location.exists():
            return file_format, location
    return None, parent / name


def _read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV files, resolving columns by header. A mismatched header or malformed value fails the job."""
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    schema = ", ".join(
        f"`{column}` {TABLE_SCHEMAS[name].get(column, 'string')}" for column in header
    )
    # Setting nullValue preserves quoted empty fields as empty strings. Unquoted empty fields are still null.
    return spark.read.options(**CSV_OPTIONS).csv(
        path, schema, mode="FAILFAST", enforceSchema=False, nullValue="\\N"
    )
