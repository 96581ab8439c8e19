"""Helpers for handling key skew in joins and pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillshift.llm.toolkit.prefix import with_prefix_sums
from tillshift.sources.scratch import materialize

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 64
MAX_SALTS = 1024


def with_salt_counts(df: DataFrame, keys: Sequence[str], sizes: DataFrame) -> DataFrame:
    """Add `salts`, the number of salt buckets for each row's key: 1 unless the key is hot.

    `sizes` holds the row count of each key in its `size` column. At most `MAX_HOT_KEYS` keys are broadcast.
    """
    num_salts = F.least(F.ceil(F.col("size") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    hot_keys = _top_hot_keys(sizes, keys).select(*keys, num_salts.alias("salts"))
    return df.join(F.broadcast(hot_keys), list(keys), "left").withColumn(
        "salts", F.coalesce("salts", F.lit(1))
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform a salted inner or left join against a lookup table with one row per key.

    Rows with a hot key are salted by a hash of `salt_by` and the input partition id, which spreads even identical
    rows across tasks. The key's lookup row is replicated for every salt. Hot keys are identified by the `size`
    column of `sizes`, which defaults to `lookup`.
    """
    sizes = lookup if sizes is None else sizes
    salt_hash = F.xxhash64(salt_by, F.spark_partition_id())
    salted = with_salt_counts(df, keys, sizes).withColumn(
        "salt", F.pmod(salt_hash, F.col("salts"))
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    replicated = with_salt_counts(lookup, keys, sizes).withColumn("salt", all_salts)
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [*keys, "salt"], how)
        .drop("salt")
    )


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return up to `MAX_HOT_KEYS` values of `key` that are frequent enough to need splitting."""
    return materialize(
        _top_hot_keys(df.groupBy(key).agg(F.count("*").alias("size")), [key]).select(
            key
        )
    )


def split_hot_keys(
    df: DataFrame, key: str, hot_keys: DataFrame, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based `part` that increments every `ROWS_PER_SALT` rows of a hot key and is 0 for other keys.

    Unlike a salt, it depends only on position in `order_by`, so a key's n-th row gets the same part in any table.
    """
    unsplit = df.withColumn("part", F.lit(0).cast("long"))
    if hot_keys.isEmpty():
        return unsplit
    numbered = with_prefix_sums(
        df.join(F.broadcast(hot_keys), key, "left_semi"),
        order_by,
        {"part": F.lit(1)},
        [key],
    )
    split = numbered.withColumn("part", F.expr(f"part div {ROWS_PER_SALT}"))
    return unsplit.join(F.broadcast(hot_keys), key, "left_anti").unionByName(split)


def replicate_to_tiles(
    members: DataFrame, block: Column, num_partner_blocks: Column
) -> DataFrame:
    """Replicate each bucket member to the tiles that pair its `block` with each block below `num_partner_blocks`.

    A tile is keyed by `low_block` and `high_block` and holds at most two blocks, so comparing within tiles keeps
    task size bounded for any bucket size. A single-block bucket produces one tile.
    """
    assigned = members.withColumns(
        {"block": block, "partners": num_partner_blocks}
    ).filter(F.col("partners") > 0)
    paired = assigned.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    tile_cols = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return paired.withColumns(tile_cols).drop("partner", "partners")


def _top_hot_keys(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        sizes.filter(F.col("size") > ROWS_PER_SALT)
        .orderBy(F.desc("size"), *keys)
        .limit(MAX_HOT_KEYS)
    )
