"""Tests for minimax sharding."""

import random
from collections import defaultdict
from functools import cache
from itertools import accumulate, pairwise
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, create_parquet_df
from tests.support.comparing import assert_rows, row_multiset
from tillshift.llm.queries import shard_index
from tillshift.llm.sharding import assign_shards, minimax_cuts, write_shards


def brute_force_capacity(end_offsets: list[int], num_shards: int) -> int:
    """Return the minimum possible size of the largest shard by trying every split point."""

    @cache
    def min_capacity(num_items: int, num_parts: int) -> int:
        candidates = (
            max(
                min_capacity(i, num_parts - 1),
                end_offsets[num_items - 1] - end_offsets[i - 1],
            )
            for i in range(1, num_items)
            if num_parts > 1
        )
        return min([end_offsets[num_items - 1], *candidates])

    return min_capacity(len(end_offsets), num_shards)


def group_by_shard(index_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in index_df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


@pytest.mark.parametrize(
    ("seed", "shards", "giant"),
    [(0, 5, 0), (1, 12, 0), (2, 7, 40_000), (3, 1, 0), (4, 6, 10**9)],
)
def test_minimax_cuts_refine_coarse_summary_to_exact_optimum(
    spark, seed, shards, giant
):
    rng = random.Random(seed)
    sizes = [int(rng.lognormvariate(5, 1.2)) + 1 for _ in range(200)]
    sizes[77] += giant
    end_offsets = list(accumulate(sizes))
    cuts = minimax_cuts(
        create_parquet_df(spark, zip(end_offsets), "end long"),
        shards,
        spans_per_pass=32,
    )
    assert len(set(cuts)) == shards - 1 and set(cuts) <= set(end_offsets[:-1])
    assert max(
        end - start for start, end in pairwise([0, *cuts, end_offsets[-1]])
    ) == brute_force_capacity(end_offsets, shards)


def test_sample_corpus_produces_24_balanced_shards(spark, medium_dir):
    shards = group_by_shard(shard_index(spark, medium_dir))
    sizes = [sum(row.size for row in shards[shard_id]) for shard_id in range(24)]
    assert (
        len(shards) == 24
        and max(sizes) < 1.1 * sum(sizes) / 24
        and min(sizes) > 0.7 * max(sizes)
    )


def test_hot_key_stays_in_one_shard_and_no_shard_is_empty(spark):
    docs = create_documents_df(
        spark,
        [
            (doc_id, "the same" if doc_id % 3 == 0 else f"text {doc_id}")
            for doc_id in range(600)
        ],
    )
    index_df = assign_shards(docs, 8)
    shards = group_by_shard(index_df)
    assert sorted(shards) == list(range(8))
    assert {frozenset(row.id for row in rows) for rows in shards.values()} >= {
        frozenset(range(0, 600, 3))
    }
    assert row_multiset(assign_shards(docs.repartition(7), 8)) == row_multiset(index_df)


def test_computes_edge_case_row_sizes_and_colocates_duplicate_texts(odd_docs):
    index_df = assign_shards(odd_docs, 24)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_ROWS]
    expected = [(doc_id, len(text) + 8, crc32(text)) for doc_id, text in encoded]
    assert_rows(index_df.select("id", "size", "text_crc32"), expected)
    shards = group_by_shard(index_df)
    assert sorted(shards) == list(range(len({text for _, text in encoded})))
    assert all(len({row.text_crc32 for row in rows}) == 1 for rows in shards.values())


def test_writes_each_row_once_in_slot_order(spark, odd_docs, tmp_path):
    write_shards(odd_docs, str(tmp_path / "shards"), 3)
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "shards")).drop("shard", "slot")
    ) == row_multiset(odd_docs)
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert len(slots_per_file) == 3 and all(
        slots == list(range(len(slots))) for slots in slots_per_file
    )


def test_empty_input_returns_empty_index(no_docs):
    assert assign_shards(no_docs, 4).collect() == []
