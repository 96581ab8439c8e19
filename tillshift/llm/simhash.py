"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

Finds fingerprints within Hamming distance k without an all-pairs comparison. When split into k // 2 + 1 segments,
two such fingerprints differ by at most one bit in some segment, so that segment matches once the bit is masked.
Each distinct fingerprint gets a signature for every single-bit wildcard variant of its segments. Fingerprints
that share a signature are candidates, and are verified on all 64 bits.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillshift.llm.toolkit.batches import iter_rows
from tillshift.llm.toolkit.components import connected_components, merge_roots
from tillshift.llm.toolkit.rows import join_by_row_key, row_key, text_or_empty
from tillshift.llm.toolkit.skew import replicate_to_tiles, join_salted
from tillshift.sources.scratch import materialize, release

HASH_SEED = 42

# Signature buckets larger than this are split into blocks and verified in tiles, one per pair of blocks.
BLOCK_ROWS = 1024
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed long.

    Text is split on ASCII whitespace, with only A-Z lowercased. A bit is set if it is set in more than half of
    the shingles' XXH64 hashes, including duplicates. A text with fewer than `shingle_words` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text or b"", shingle_words) for text in iter_rows([texts])],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `id`, `fingerprint`, `component_id` and `component_size` for each input row.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`. Each connected
    component is identified by its smallest non-null id, or null if it has none. Null, empty and blank texts have
    fingerprint 0 and are matched normally. Rows with duplicate ids are clustered and counted independently.
    """
    doc_fingerprints, clusters = _cluster_documents(
        docs, shingle_words, max_distance, id_col, text_col
    )
    clustered = join_salted(doc_fingerprints, clusters, ["fingerprint"], "row_key")
    return clustered.selectExpr(
        "row_key.id",
        "fingerprint",
        "first.row_key.id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per `find_near_duplicate_groups` component, choosing the smallest id."""
    doc_fingerprints, clusters = _cluster_documents(
        docs, shingle_words, max_distance, id_col, text_col
    )
    canonical_keys = clusters.filter(F.col("fingerprint") == F.col("root")).select(
        "first.row_key"
    )
    return join_by_row_key(
        docs, [id_col, text_col], canonical_keys, row_keys=doc_fingerprints
    ).select("row.*")


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Map each distinct `fingerprint` that has a near match to `root`, the smallest one in its component."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    masks = F.explode(
        F.array(*(F.lit(mask).cast("long") for mask in variant_masks(max_distance)))
    )
    signature = F.xxhash64(
        "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    ).alias("signature")
    signatures = fingerprints.select("fingerprint", masks.alias("mask")).select(
        signature, "fingerprint"
    )
    shared_signatures = materialize(
        signatures.groupBy("signature")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )

    num_blocks = F.ceil(F.col("size") / block_rows)
    candidates = join_salted(
        signatures, shared_signatures, ["signature"], "fingerprint"
    )
    tiles = (
        replicate_to_tiles(
            candidates, F.pmod(F.xxhash64("fingerprint"), num_blocks), num_blocks
        )
        .groupBy("signature", "low_block", "high_block")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    edges = tiles.select("members").mapInArrow(
        partial(_verify_tiles, max_distance=max_distance), "node long, target long"
    )
    components = connected_components(edges)
    release(shared_signatures)
    return components.withColumnRenamed("node", "fingerprint")


def variant_masks(max_distance: int) -> list[int]:
    """Return the bitmask for each signature as a signed long.

    The last segment needs no wildcard when `max_distance` is even: if every other segment differs by two bits,
    the last one must match exactly.
    """
    num_segments = max_distance // 2 + 1
    masks = []
    for segment_idx in range(num_segments):
        bits = range(
            64 * segment_idx // num_segments, 64 * (segment_idx + 1) // num_segments
        )
        segment_mask = sum(1 << bit for bit in bits)
        must_match = segment_idx == num_segments - 1 and max_distance % 2 == 0
        masks += (
            [segment_mask]
            if must_match
            else [segment_mask ^ (1 << bit) for bit in bits]
        )
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's `size`, `root`, `component_size` and canonical row (`first`)."""
    fingerprint = simhash(text_or_empty(text_col), shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(docs.select(row_key(id_col, text_col), fingerprint))
    sort_key = F.struct(F.col("row_key.id").isNull().alias("no_id"), "row_key")
    groups = doc_fingerprints.groupBy("fingerprint").agg(
        F.count("*").alias("size"), F.min(sort_key).alias("first")
    )
    groups = materialize(groups)
    with_roots = groups.join(
        fingerprint_components(groups, max_distance), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components = with_roots.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("size").alias("component_size")
    )
    sizes = with_roots.groupBy("root").agg(F.count("*").alias("size"))
    clusters = materialize(
        join_salted(
            with_roots.drop("first"), components, ["root"], "fingerprint", sizes=sizes
        )
    )
    release(groups, with_roots)
    return doc_fingerprints, clusters


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while hashes := [
        xxh64_intdigest(shingle, HASH_SEED)
        for shingle in islice(shingles, _SHINGLE_BATCH_SIZE)
    ]:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints pairwise within each tile and yield a spanning forest rather than every matching edge."""
    for batch in batches:
        hashes = batch["members"].flatten().to_numpy()
        tile_sizes = batch["members"].value_lengths().to_numpy()
        tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
        unique_hashes, nodes = np.unique(hashes, return_inverse=True)
        roots = np.arange(len(unique_hashes))
        idx = np.arange(len(hashes))
        for offset in range(1, tile_sizes.max(initial=0)):
            idx = idx[idx + offset < tile_ends[idx]]
            match_idx = idx[
                np.bitwise_count((hashes[idx] ^ hashes[idx + offset]).view(np.uint64))
                <= max_distance
            ]
            roots = merge_roots(roots, nodes[match_idx], nodes[match_idx + offset])
        has_parent = roots != np.arange(len(unique_hashes))
        yield pa.record_batch(
            [unique_hashes[has_parent], unique_hashes[roots[has_parent]]],
            names=["node", "target"],
        )
