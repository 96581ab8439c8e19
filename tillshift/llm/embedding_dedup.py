"""Near-duplicate detection for embeddings using spherical-cap filters.

Each vector is assigned to a bucket for every filter it passes. Candidate pairs within a bucket are verified by
cosine similarity in double precision, so there are no false positives, though false negatives occur rarely. Only
ids are shuffled until a bucket is known to hold multiple vectors, and pairs are counted within bounded tiles
without being materialized.

A large cluster of near-duplicates would still have quadratic cost. Vectors within half the threshold angle of a
pivot are guaranteed to match each other, so such a *clique* is counted and connected without pairwise comparisons.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillshift.llm.cap_filters import CapFilters, ProductCode, normalize_vectors
from tillshift.llm.toolkit.components import connected_components, merge_roots
from tillshift.llm.toolkit.rows import column
from tillshift.llm.toolkit.skew import replicate_to_tiles, join_salted
from tillshift.sources.scratch import materialize, release

# Buckets with more vectors than this are checked for a clique and split into blocks of about this size.
# Each pair of blocks (a tile) is verified separately.
BLOCK_ROWS = 256
_VECTOR_BATCH_SIZE = 512


def find_embedding_duplicate_groups(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    within_col: str | None = None,
    filters: CapFilters = CapFilters(),
    block_rows: int = BLOCK_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return `n_links`, `component_id` (the component's smallest id) and `kept` for each distinct integer `id`.

    Two vectors are linked if their cosine similarity is at least `min_cosine` and they have the same dimension and
    `within_col` value. The default filters suit thresholds of about 0.97 and above; lower thresholds need a higher
    `min_filters` or fewer `parts`.

    A vector is invalid, and never linked, if it is null, empty or zero, has a null or non-finite element, or has a
    null id or `within_col`. Identical vectors are linked like any other pair. Rows with the same id are
    deduplicated to the greatest valid vector in sort order.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    blocking_key = column(within_col) if within_col else F.lit(0)
    input_df = vectors.select(
        column(id_col).cast("long").alias("id"),
        F.struct(
            blocking_key.alias("within"), F.size(column(vector_col)).alias("dimension")
        ).alias("space"),
        column(vector_col).alias("vector"),
    )
    valid_vectors = _select_valid_vectors(input_df)
    candidates = materialize(_find_candidates(valid_vectors, filters))
    release(valid_vectors)
    members = materialize(_with_cliques(candidates, min_cosine, block_rows))
    verify = partial(_verify_tiles, min_cosine=min_cosine)
    verified = materialize(
        _build_tiles(members, block_rows).mapInArrow(
            verify, "node long, target long, links long"
        )
    )

    clique_edges = members.filter(F.col("clique").isNotNull()).selectExpr(
        "id AS node", "clique AS target"
    )
    clique_sizes = clique_edges.groupBy("target").agg(F.count("*").alias("size"))
    inferred = join_salted(clique_edges, clique_sizes, ["target"], "node").withColumn(
        "links", F.col("size") - 1
    )
    edges = materialize(verified.unionByName(inferred.drop("size")))
    release(candidates, members, verified)

    components = (
        edges.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(edges), "node")
    )
    return (
        input_df.select("id")
        .distinct()
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .selectExpr(
            "id", "coalesce(links, 0) AS n_links", "coalesce(root, id) AS component_id"
        )
        .withColumn("kept", F.equal_null("id", "component_id"))
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the greatest valid vector per id, skipping deduplication if an id-only count finds no duplicates."""
    valid_vectors = df.filter(_is_valid_vector())
    if (
        df.groupBy("id")
        .agg(F.count("id").alias("size"))
        .filter(F.col("size") > 1)
        .isEmpty()
    ):
        return valid_vectors
    deduplicated = valid_vectors.groupBy("id").agg(
        F.max(F.struct("space", "vector")).alias("chosen")
    )
    return materialize(deduplicated.select("id", "chosen.*"))


def _is_valid_vector() -> Column:
    """Return the validity predicate. Spark orders NaN above infinity, so min and max catch any non-finite element."""
    max_abs = F.greatest(
        F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))
    ).cast("double")
    has_no_nulls = (
        F.col("id").isNotNull()
        & F.col("space.within").isNotNull()
        & ~F.exists("vector", F.isnull)
    )
    return has_no_nulls & (max_abs > 0) & (max_abs < math.inf)


def _find_candidates(df: DataFrame, filters: CapFilters) -> DataFrame:
    """Return vectors that share a bucket, each with its shared `buckets` and the largest of them (`fullest`)."""
    filter_hits = df.select(
        "id",
        "space",
        F.explode(_make_list_decode_udf(filters)("vector")).alias("filter"),
    )
    assignments = materialize(
        filter_hits.select("id", F.xxhash64("space", "filter").alias("bucket"))
    )
    shared_buckets = materialize(
        assignments.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    collisions = materialize(join_salted(assignments, shared_buckets, ["bucket"], "id"))
    release(assignments, shared_buckets)

    # Near-duplicates pass mostly the same filters, so deduplicate buckets with identical members.
    signature = F.array(
        *(
            F.sum(F.xxhash64("id", F.lit(seed)).cast("decimal(20, 0)"))
            for seed in range(2)
        )
    )
    signatures = collisions.groupBy("bucket", "size").agg(signature.alias("roster"))
    distinct = materialize(
        signatures.groupBy("roster", "size")
        .agg(F.min("bucket").alias("bucket"))
        .drop("roster")
    )
    buckets_by_id = (
        join_salted(collisions.drop("size"), distinct, ["bucket"], "id")
        .groupBy("id")
        .agg(
            F.collect_set("bucket").alias("buckets"),
            F.max(F.struct("size", "bucket")).alias("fullest"),
        )
    )
    return df.join(buckets_by_id, "id")


def _make_list_decode_udf(filters: CapFilters) -> Callable[..., Column]:
    @F.arrow_udf("array<long>")
    def list_decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        code_cache = {}
        for batch in batches:
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                yield _list_decode(
                    batch.slice(start, _VECTOR_BATCH_SIZE), filters, code_cache
                )

    return list_decode_udf


def _list_decode(
    vectors: pa.Array, filters: CapFilters, code_cache: dict[int, ProductCode]
) -> pa.Array:
    dimensions = vectors.value_lengths().to_numpy()
    passed_filters = [None] * len(vectors)
    for dimension in np.unique(dimensions).tolist():
        if dimension not in code_cache:
            code_cache[dimension] = ProductCode(filters, dimension)
        indices = np.flatnonzero(dimensions == dimension)
        rows, filter_ids = code_cache[dimension].list_decode(
            normalize_vectors(_to_matrix(vectors.take(indices)))
        )
        for index, row_filter_ids in zip(
            indices, np.split(filter_ids, np.flatnonzero(np.diff(rows)) + 1)
        ):
            passed_filters[index] = row_filter_ids
    return pa.array(passed_filters, pa.list_(pa.int64()))


def _with_cliques(
    candidates: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Add `clique`, the pivot id of the vector's largest bucket.

    The value is null unless that bucket exceeds `block_rows` and the pivot is within half the threshold angle.
    """
    is_oversized = F.col("fullest.size") > block_rows
    oversized = candidates.filter(is_oversized).withColumn(
        "crowd", F.col("fullest.bucket")
    )
    pivots = oversized.groupBy("crowd", "space").agg(
        F.min_by(F.struct("id", "vector"), F.xxhash64("id")).alias("pivot"),
        F.count("*").alias("size"),
    )
    vec = F.col("vector")
    pivot = F.col("pivot.vector")
    cosine = F.try_divide(
        _dot_product(vec, pivot),
        F.sqrt(_dot_product(vec, vec)) * F.sqrt(_dot_product(pivot, pivot)),
    )
    is_near_pivot = cosine.between(math.cos(math.acos(min_cosine) / 2) + 1e-9, 1 + 1e-9)
    joined = join_salted(oversized, pivots, ["crowd", "space"], "id")
    assigned = joined.select(
        *candidates.columns, F.when(is_near_pivot, F.col("pivot.id")).alias("clique")
    )
    return assigned.unionByName(
        candidates.filter(~is_oversized), allowMissingColumns=True
    ).drop("fullest")


def _dot_product(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _build_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Return the `members` of each tile with pairs to verify, and `across`, set if only cross-block pairs count.

    A bucket's largest clique is assigned to the last blocks, which are not paired with each other. To avoid double
    counting, a pair counts only in its first shared bucket, so each member includes its `earlier` buckets.
    """
    assignments = members.withColumn("bucket", F.explode("buckets"))
    has_clique = F.col("clique").isNotNull()
    bucket_stats = materialize(
        assignments.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.when(has_clique, F.struct("count", "clique"))).alias("main"),
        )
        .filter(F.col("size") > block_rows)
    )
    clique_rows = F.coalesce("main.count", F.lit(0))
    clique_blocks = F.ceil(clique_rows / block_rows)
    other_blocks = F.coalesce(
        F.ceil((F.col("size") - clique_rows) / block_rows), F.lit(1)
    )
    in_clique = F.col("clique") == F.col("main.clique")
    id_hash = F.xxhash64("id")
    block = F.when(in_clique, other_blocks + F.pmod(id_hash, clique_blocks)).otherwise(
        F.pmod(id_hash, other_blocks)
    )
    num_paired_blocks = F.when(in_clique, other_blocks).otherwise(
        other_blocks + clique_blocks
    )

    earlier_buckets = F.filter("buckets", lambda other: other < F.col("bucket")).alias(
        "earlier"
    )
    tiles = (
        replicate_to_tiles(
            join_salted(assignments, bucket_stats, ["bucket"], "id", "left"),
            block,
            num_paired_blocks,
        )
        .groupBy("bucket", "space", "low_block", "high_block")
        .agg(
            F.collect_list(
                F.struct("id", "block", "clique", "vector", earlier_buckets)
            ).alias("members")
        )
    )
    common_buckets = F.aggregate(
        "members.earlier",
        F.col("members.earlier")[0],
        lambda a, b: F.array_intersect(a, b),
    )
    return tiles.filter(F.size(common_buckets) == 0).selectExpr(
        "members", "low_block != high_block AS across"
    )


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(batch["members"], batch["across"].to_pylist())
        results = [
            _verify_tile(members.values, cross_block_only, min_cosine)
            for members, cross_block_only in tiles
        ]
        if results:
            yield pa.record_batch(
                list(np.concatenate(results, axis=1)), names=["node", "target", "links"]
            )


def _verify_tile(
    members: pa.StructArray, cross_block_only: bool, min_cosine: float
) -> np.ndarray:
    """Return the id, local component root and link count of each member that has links in this tile."""
    ids = members.field("id").to_numpy()
    blocks = members.field("block").to_numpy()
    unit_vectors = normalize_vectors(_to_matrix(members.field("vector")))
    cliques = (
        members.field("clique").dictionary_encode().indices.fill_null(-1).to_numpy()
    )
    earlier_buckets = members.field("earlier")
    buckets, bucket_indices = np.unique(
        earlier_buckets.flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(ids), len(buckets)), np.float32)
    membership[
        np.repeat(np.arange(len(ids)), earlier_buckets.value_lengths().to_numpy()),
        bucket_indices,
    ] = 1

    # A tolerance of a few ULPs lets identical vectors match even at a threshold of 1.
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine - 1e-15) & (
        membership @ membership.T == 0
    )
    adjacency &= (cliques[:, None] != cliques) | (cliques == -1)
    if cross_block_only:
        adjacency &= blocks[:, None] != blocks
    src, dst = np.nonzero(np.triu(adjacency, 1))
    degrees = np.bincount(np.concatenate([src, dst]), minlength=len(ids))
    return np.stack([ids, ids[merge_roots(np.arange(len(ids)), src, dst)], degrees])[
        :, degrees > 0
    ]


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
