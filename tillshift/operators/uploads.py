"""Parse, validate and apply the weekly CSV files that regions upload or resubmit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillshift.functions.columns import not_null
from tillshift.operators.cleansing import clean_dated_sales, with_calendar_columns
from tillshift.sources.schemas import RAW_COLUMNS, SERIES_KEY
from tillshift.sources.scratch import materialize

STATUS_OK = "ok"
BAD_STATUSES = ("bad_shape", "bad_date", "bad_number")

HEADER = ",".join(RAW_COLUMNS)
BYTE_ORDER_MARK = "\ufeff"

# An upload overwrites all existing rows that share this key.
UPLOAD_KEY = ["week_date", "region"]

# A field is either fully quoted, with inner quotes doubled, or contains no commas or quotes. Spark's CSV reader
# would repair stray quotes instead of reporting them. Possessive quantifiers prevent stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(RAW_COLUMNS) - 1}}}\z"
_NUMBER_PATTERN = r"\A-?[0-9]{1,18}\z"
_MEASURE_COLUMNS = ("transactions", "sales")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines, adding a `status` and, for 'ok' lines, typed fields and calendar columns.

    The other statuses are 'blank', 'header', 'bad_shape', 'bad_date' and 'bad_number', checked in that
    order. Empty fields are valid and parsed as null.
    """
    line, text = F.col("line_text"), F.col("text")
    without_bom = F.when(
        line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))
    ).otherwise(line)
    tokenized = lines.withColumn("text", without_bom).withColumn(
        "fields", _split_fields(text)
    )
    fields = {
        name: _unquote_field(F.get("fields", index))
        for index, name in enumerate(RAW_COLUMNS)
    }
    status = (
        F.when(text.isNull() | (text == ""), "blank")
        .when(text == HEADER, "header")
        .when(~F.array_size("fields").eqNullSafe(len(RAW_COLUMNS)), "bad_shape")
        .when(F.isnotnull("week_date_text") & F.isnull("week_date"), "bad_date")
        .when(
            ~F.col("transactions").rlike(_NUMBER_PATTERN)
            | ~F.col("sales").rlike(_NUMBER_PATTERN),
            "bad_number",
        )
        .otherwise(STATUS_OK)
    )
    validated = with_calendar_columns(tokenized.withColumns(fields)).withColumn(
        "status", status
    )
    typed_columns = {
        name: F.col(name)
        for name in ("week_date", "week_number", "month_number", "year", *SERIES_KEY)
    }
    typed_columns.update(
        {name: F.col(name).cast("bigint") for name in _MEASURE_COLUMNS}
    )
    output_columns = [
        F.when(F.col("status") == STATUS_OK, value).alias(name)
        for name, value in typed_columns.items()
    ]
    return validated.select(*lines.columns, "status", *output_columns)


def summarize_files(parsed: DataFrame) -> DataFrame:
    """Summarize each file with line counts by status and the date range and total sales of its valid lines."""
    counts = [
        F.count_if(F.col("status") == status).alias(f"{status}_lines")
        for status in (STATUS_OK, *BAD_STATUSES)
    ]
    return parsed.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        F.bool_or(F.col("status") == "header").alias("has_header"),
        *counts,
        F.min("week_date").alias("first_date"),
        F.max("week_date").alias("last_date"),
        F.sum("sales").alias("total_sales"),
    )


def extract_uploaded_sales(parsed: DataFrame) -> DataFrame:
    """Convert valid lines with a non-null date and region to clean rows, keeping `file_id`."""
    return clean_dated_sales(
        parsed.filter(F.col("status") == STATUS_OK).filter(not_null(*UPLOAD_KEY)),
        "file_id",
    )


def replace_weeks(clean: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Replace the existing rows for each uploaded date and region with those from its latest file.

    Existing rows from a newer file are retained, so applying files is idempotent and order-independent.
    """
    latest_files = uploaded.groupBy(*UPLOAD_KEY).agg(F.max("file_id").alias("file_id"))
    if "file_id" in clean.columns:
        existing_files = (
            clean.filter(not_null("file_id"))
            .groupBy(*UPLOAD_KEY)
            .agg(F.max("file_id").alias("held_id"))
        )
        latest_files = latest_files.join(existing_files, UPLOAD_KEY, "left").filter(
            "held_id IS NULL OR held_id <= file_id"
        )
    latest_files = materialize(latest_files.select(*UPLOAD_KEY, "file_id"))
    unchanged_rows = clean.join(latest_files, UPLOAD_KEY, "left_anti").select(
        *clean.columns
    )
    new_rows = uploaded.join(latest_files, [*UPLOAD_KEY, "file_id"], "left_semi")
    return unchanged_rows.unionByName(new_rows, allowMissingColumns=True)


def _split_fields(text: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if a line containing quotes is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~text.contains('"'), F.split(text, ",")).when(
        text.rlike(_LINE_PATTERN), quoted_fields
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
