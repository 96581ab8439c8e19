"""Join helpers.

Joins on potentially skewed keys are left as plain equi-joins between independently shuffled inputs. This
lets adaptive query execution (AQE) broadcast a side that is small at runtime, or else split skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000

# Cap each Bloom filter at 16 MB. Beyond eight million keys, the false positive rate gradually increases.
MAX_BLOOM_FILTER_WORDS = 2**21
_KEYS_PER_WORD = 4

# The low 24 bits of the key hash select four bits in a 64-bit word. The remaining bits select the word.
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(key_hash, {shift}) & 63))"
    for shift in (0, 6, 12, 18)
)


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join without duplicating the join key columns."""
    key_aliases = {key: f"matched_{key}" for key in join_keys}
    condition = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join if `df` has at most `max_rows` rows, and a sort-merge join otherwise.

    Triggers a count. Intended for exploded DataFrames, whose row count Spark cannot estimate.
    """
    return F.broadcast(df) if df.count() <= max_rows else df.hint("merge")


def split_by_keys(df: DataFrame, *key_dfs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match a key in `key_dfs` and rows that definitely do not.

    Matching is null-safe. Each of `key_dfs` must contain only key columns, named and typed as in `df`. Only a
    Bloom filter of each is broadcast, so `df` is never shuffled regardless of the number of keys. The first result
    can include false positives and still needs an exact join. All inputs are read twice, so they should be
    materialized or cheap to compute.
    """
    flagged = df.withColumn("may_match", F.lit(False))
    for keys in key_dfs:
        key_count = keys.count()
        if key_count == 0:
            continue
        word_count = min(key_count // _KEYS_PER_WORD + 1, MAX_BLOOM_FILTER_WORDS)
        key_hash = F.xxhash64(*keys.columns).alias("key_hash")
        word_index = F.pmod(F.shiftright("key_hash", 24), F.lit(word_count))
        bloom_filter = (
            keys.select(key_hash)
            .groupBy(word_index.alias("word"))
            .agg(F.expr(f"bit_or({_BLOOM_MASK_EXPR}) AS word_bits"))
        )
        flagged = (
            flagged.select("*", key_hash)
            .join(F.broadcast(bloom_filter), word_index == F.col("word"), "left")
            .withColumn(
                "may_match",
                F.expr(
                    f"may_match OR (({_BLOOM_MASK_EXPR}) & ~coalesce(word_bits, 0L)) = 0"
                ),
            )
            .drop("key_hash", "word", "word_bits")
        )
    return flagged.filter("may_match").drop("may_match"), flagged.filter(
        "NOT may_match"
    ).drop("may_match")
