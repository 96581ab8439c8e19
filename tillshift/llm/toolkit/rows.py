"""Helpers for processing narrow projections of documents and joining the results back to the full rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillshift.llm.toolkit.skew import find_hot_keys, split_hot_keys


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(column(name), F.lit(""))


def digest_of(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of `text`."""
    return F.unhex(F.sha2(text, 256))


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a compact, non-null row key. A content hash distinguishes different rows that share an id."""
    content_hash = F.xxhash64(
        *(
            part
            for name in content_cols
            for part in (column(name), column(name).isNull())
        )
    )
    return F.struct(column(id_col).alias("id"), content_hash.alias("content")).alias(
        "row_key"
    )


def join_by_row_key(
    docs: DataFrame,
    key_cols: Sequence[str],
    results: DataFrame,
    row_keys: DataFrame | None = None,
) -> DataFrame:
    """Join documents, returned as the struct `row`, to results keyed by `row_key(*key_cols)`.

    Duplicate rows are matched one-to-one with the results for their key, so the join never fans out. Unmatched
    rows are dropped. Numbering the duplicates and then joining would shuffle the documents twice; a union with
    the results needs only one shuffle.

    Hot keys are first split into parts on both sides. They are detected from `row_keys`, which contains the
    `row_key` of every document and defaults to `results`.
    """
    non_key_values = F.struct(
        *(column(name) for name in docs.columns if name not in key_cols)
    ).cast("string")
    keyed_docs = docs.select(
        row_key(*key_cols),
        F.xxhash64(non_key_values).alias("others"),
        F.struct("*").alias("row"),
    )
    result_cols = results.drop("row_key").columns
    keyed_results = results.select(
        "row_key",
        (F.struct(*result_cols) if result_cols else F.lit(True)).alias("result"),
    )
    hot_keys = find_hot_keys(results if row_keys is None else row_keys, "row_key")
    side_window = Window.partitionBy("row_key", "part", F.col("row").isNull()).orderBy(
        "others", "result"
    )
    pair_window = Window.partitionBy("row_key", "part", "repeat")
    return (
        split_hot_keys(keyed_docs, "row_key", hot_keys, ["others"])
        .unionByName(
            split_hot_keys(keyed_results, "row_key", hot_keys, ["result"]),
            allowMissingColumns=True,
        )
        .repartition("row_key", "part")
        .withColumn("repeat", F.row_number().over(side_window))
        .withColumn("paired", F.first("result", ignorenulls=True).over(pair_window))
        .filter(F.col("row").isNotNull() & F.col("paired").isNotNull())
        .select("row", *(F.col("paired")[name].alias(name) for name in result_cols))
    )
