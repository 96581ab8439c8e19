"""Test SimHash fingerprints and connected components against a brute-force reference implementation."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    reference_components,
    create_parquet_df,
    split_words,
)
from tests.support.comparing import assert_rows, row_multiset
from tillshift.llm.queries import near_copies, read_table
from tillshift.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    find_near_duplicate_groups,
    variant_masks,
)

UINT64_MODULUS = 1 << 64


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % UINT64_MODULUS).bit_count()


@given(st.integers(0, 9), st.sets(st.integers(0, 63), max_size=9))
def test_fingerprints_within_max_distance_share_a_signature(
    extra_distance, flipped_bits
):
    diff_mask = sum(1 << bit for bit in flipped_bits)
    assert any(
        mask & diff_mask == 0
        for mask in variant_masks(len(flipped_bits) + extra_distance)
    )


def test_sample_corpus_matches_brute_force_reference(spark, small_dir):
    fingerprints = {
        row.doc_id: reference_simhash(row.text)
        for row in read_table(spark, small_dir, "documents").collect()
    }
    edges = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[left], fingerprints[right]) <= 2
    ]
    roots = reference_components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_rows(near_copies(spark, small_dir).drop("component_size"), expected)


@pytest.mark.parametrize("max_distance", [2, 3])
def test_tiling_skewed_signatures_preserves_components(spark, max_distance):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(20, 64), rng.randint(1, 4)))
        for _ in range(400)
    ]
    fingerprints = {
        (rng.choice(centres) ^ mask) - UINT64_MODULUS // 2 for mask in flip_masks
    }
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    components_df = fingerprint_components(
        create_parquet_df(spark, zip(fingerprints), "fingerprint long"),
        max_distance,
        block_rows=8,
    )
    assert dict(components_df.collect()) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_assigns_fingerprints_and_components_to_edge_case_rows(odd_docs):
    groups = find_near_duplicate_groups(odd_docs).collect()
    component_ids = [1, 1, 3, 3, 3, 6, 7, 7, 8, 8, None, 1, -9]
    expected = [
        (doc_id, reference_simhash(text), root)
        for (doc_id, text, _), root in zip(EDGE_CASE_ROWS, component_ids)
    ]
    assert Counter(
        (row.id, row.fingerprint % UINT64_MODULUS, row.component_id) for row in groups
    ) == Counter(expected)


def test_deduplication_keeps_one_unmodified_row_per_component(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns and row_multiset(
        deduplicated_df
    ) <= row_multiset(odd_docs)
    assert_rows(deduplicated_df.select("doc_id"), zip([1, 3, 6, 7, 8, 8, None, -9]))


def test_drops_near_duplicate_differing_in_case_whitespace_and_one_word(spark):
    text = generate_text(3, 5000)
    docs_df = create_documents_df(
        spark,
        [
            (5, text),
            (9, text.replace(" ", "  ").replace("t", "T") + " more"),
            (7, generate_text(4, 5000)),
        ],
    )
    assert_rows(drop_near_duplicates(docs_df).select("doc_id"), zip([5, 7]))


def test_empty_input_returns_no_components(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []
