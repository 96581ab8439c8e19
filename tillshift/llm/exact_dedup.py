"""Exact deduplication with skew-resistant aggregation, using only DataFrame operations.

Duplicates are aggregated in three stages: within each task, then by digest and salt, then across salts. Every
stage groups by both the digest and the full text, so a hash collision never merges different texts.

A first pass over just the digests finds the hot keys, and only those are salted. All other groups have a single
salt and are complete after the second stage, so most texts are shuffled only once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillshift.llm.toolkit.rows import column, digest_of, text_or_empty
from tillshift.llm.toolkit.skew import join_salted, with_salt_counts
from tillshift.sources.scratch import materialize

DigestFunction = Callable[[Column], Column]


def find_exact_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: DigestFunction = digest_of,
) -> DataFrame:
    """Return `id`, `keep_id` (the largest id with the same text), `group_size`, `kept` and `digest` per input row.

    Null and empty texts are treated as equal. A null id ranks lowest and is kept only if its group has no non-null
    id. Duplicate rows all count toward the group size, and are all marked as kept if they have the largest id.
    """
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    texts = texts.withColumn("digest", digest(F.col("text")))
    digests = materialize(texts.drop("text"))
    groups = _reduce_by_text(
        texts.withColumnRenamed("id", "winner"), digests, F.max("winner")
    ).drop("text")
    groups = materialize(
        groups.withColumn("rivals", F.count("*").over(Window.partitionBy("digest")) - 1)
    )

    result = join_salted(digests, groups.filter(F.col("rivals") == 0), ["digest"], "id")
    colliding_digests = groups.filter(F.col("rivals") > 0).select("digest")
    if not colliding_digests.isEmpty():
        # Resolve hash collisions by adding the full text to the join key.
        colliding = texts.join(colliding_digests, "digest", "left_semi")
        by_text = _reduce_by_text(
            colliding.withColumnRenamed("id", "winner"), digests, F.max("winner")
        )
        result = result.unionByName(
            join_salted(colliding, by_text, ["digest", "text"], "id"),
            allowMissingColumns=True,
        )
    return result.selectExpr(
        "id",
        "winner AS keep_id",
        "size AS group_size",
        "id <=> winner AS kept",
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: DigestFunction = F.xxhash64,
) -> DataFrame:
    """Deduplicate `docs` by text, keeping the row with the largest id unchanged.

    Null and empty texts are treated as equal, and a null id ranks lowest. Ties on id are broken by a hash of the
    other columns, so exactly one row remains per text.
    """
    other_cols = [name for name in docs.columns if name != text_col]
    row = F.struct(
        F.struct(*map(column, other_cols)).alias("others"),
        column(text_col).isNull().alias("no_text"),
    )
    texts = docs.select(row.alias("winner"), text_or_empty(text_col).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    sort_key = F.struct(
        F.col("winner.others")[id_col], F.xxhash64(F.col("winner").cast("string"))
    )
    deduplicated = _reduce_by_text(texts, texts, F.max_by("winner", sort_key))
    output_cols = {name: F.col("winner.others")[name] for name in other_cols}
    output_cols[text_col] = F.when(~F.col("winner.no_text"), F.col("text"))
    return deduplicated.select(
        *(output_cols[name].alias(name) for name in docs.columns)
    )


def _reduce_by_text(
    texts: DataFrame, digests: DataFrame, agg_expr: Column
) -> DataFrame:
    """Aggregate (`digest`, `text`, `winner`) rows to one row per text, adding the group's `size`."""
    digest_counts = digests.groupBy("digest").agg(F.count("*").alias("size"))
    # Salt by partition id so that partial aggregation emits only one row per text from each task.
    salted = with_salt_counts(texts, ["digest"], digest_counts).withColumn(
        "salt", F.spark_partition_id() % F.col("salts")
    )
    partial_aggs = salted.groupBy("digest", "salt", "text").agg(
        agg_expr.alias("winner"),
        F.count("*").alias("size"),
        (F.max("salts") > 1).alias("is_split"),
    )
    merged = (
        partial_aggs.filter("is_split")
        .groupBy("digest", "text")
        .agg(agg_expr.alias("winner"), F.sum("size").alias("size"))
    )
    return (
        partial_aggs.filter(~F.col("is_split"))
        .select(merged.columns)
        .unionByName(merged)
    )
