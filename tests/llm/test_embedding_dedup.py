"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import (
    reference_components,
    create_parquet_df,
    with_clashing_columns,
)
from tests.support.comparing import assert_rows
from tillshift.llm.cap_filters import CapFilters, ProductCode, normalize_vectors
from tillshift.llm.embedding_dedup import find_embedding_duplicate_groups

SCHEMA = "vec_id long, embedding array<double>, label int"


def vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(unit_vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, num_matches - 1, roots[i], roots[i] == i)
        for i, num_matches in enumerate(adjacency.sum(axis=1).tolist())
    ]


def table(spark, unit_vectors: np.ndarray, labels: np.ndarray):
    return create_parquet_df(
        spark,
        list(zip(range(len(unit_vectors)), unit_vectors.tolist(), labels.tolist())),
        SCHEMA,
    )


def test_list_decoding_matches_brute_force():
    code = ProductCode(
        CapFilters(parts=3, codewords=12, min_filters=5, full_share=0.5), 40
    )
    unit_vectors = normalize_vectors(np.random.default_rng(0).standard_normal((30, 40)))
    scores = code.scores(unit_vectors)
    dot_products = np.array(
        [
            scores[range(3), :, codewords].sum(axis=0)
            for codewords in product(range(12), repeat=3)
        ]
    ).T
    passes_filter = (
        dot_products
        >= np.minimum(code.threshold, np.sort(dot_products)[:, -5])[:, None]
    )
    assert sorted(zip(*code.list_decode(unit_vectors))) == list(
        zip(*np.nonzero(passes_filter))
    )
    assert passes_filter.sum(axis=1).min() == 5 < passes_filter.sum(axis=1).max()


@pytest.mark.parametrize("dimension", [3, 64, 384])
def test_pairs_at_threshold_share_a_filter_with_high_probability(dimension):
    rng = np.random.default_rng(1)
    code = ProductCode(CapFilters(), dimension)
    unit_vectors = normalize_vectors(rng.standard_normal((1000, dimension)))
    collisions = set(zip(*code.list_decode(unit_vectors))) & set(
        zip(*code.list_decode(vectors_at_cosine(unit_vectors, 0.98, rng)))
    )
    assert len({row for row, _ in collisions}) >= 970


def test_recall_is_high_with_no_false_positives(spark):
    rng = np.random.default_rng(2)
    anchors = normalize_vectors(rng.standard_normal((400, 64)))
    unit_vectors = np.vstack(
        [
            anchors,
            vectors_at_cosine(anchors[:300], 0.9801, rng),
            vectors_at_cosine(anchors[300:], 0.9799, rng),
        ]
    )
    labels = np.where(np.arange(800) < 20, 1, 0)
    actual = dict(
        find_embedding_duplicate_groups(
            table(spark, unit_vectors, labels), within_col="label"
        )
        .select("id", "n_links")
        .collect()
    )
    expected = {
        vec_id: num_links
        for vec_id, num_links, *_ in brute_force_groups(unit_vectors, labels)
    }
    assert all(actual[vec_id] <= num_links for vec_id, num_links in expected.items())
    assert sum(actual.values()) >= 0.95 * sum(expected.values()) == 0.95 * 560


def test_dense_cluster_with_clique_and_border_points_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    centre = normalize_vectors(rng.standard_normal((1, 64))).repeat(60, axis=0)
    neighbours = [
        vectors_at_cosine(centre, cosine, rng) for cosine in (0.9995, 0.991, 0.9803)
    ]
    unit_vectors = rng.permutation(
        np.vstack(
            [centre[:40], *neighbours, normalize_vectors(rng.standard_normal((50, 64)))]
        )
    )
    labels = np.zeros(len(unit_vectors), int)
    high_recall_filters = CapFilters(parts=2, codewords=128, min_filters=24)
    groups_df = find_embedding_duplicate_groups(
        table(spark, unit_vectors, labels), filters=high_recall_filters, block_rows=32
    )
    assert_rows(groups_df, brute_force_groups(unit_vectors, labels))


def test_invalid_vectors_are_unmatched_and_matching_is_scale_invariant(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 2.0],
        [-math.inf, 2.0],
    ] * 2
    rows = [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (2, [1e300, 2e300], 0),
        (3, [1e-300, 2e-300], 0),
    ]
    rows += [(4, [1.0, 2.0], None), (5, [1.0, 2.0], None), (None, [1.0, 2.0], 0)]
    rows += [(6, [1.0, 2.0, 0.0], 0), (7, [1.0, 2.0], 1)]
    groups_df = find_embedding_duplicate_groups(
        with_clashing_columns(create_parquet_df(spark, rows, SCHEMA)),
        within_col="label",
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [4, 5, 6, 7, None, *range(10, 24)]
    ]
    assert_rows(
        groups_df, [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), *singletons]
    )


def test_duplicate_id_uses_lexicographically_largest_valid_vector(spark):
    min_vector, *other_vectors, max_vector = sorted(
        np.random.default_rng(4).standard_normal((600, 64)).tolist()
    )
    rows = [
        (1, vector, 0)
        for vector in (min_vector, *other_vectors, max_vector, [math.inf] * 64)
    ]
    groups_df = find_embedding_duplicate_groups(
        create_parquet_df(
            spark, [*rows, (2, max_vector, 0), (3, min_vector, 0)], SCHEMA
        )
    )
    assert_rows(groups_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicate_groups(create_parquet_df(spark, [], SCHEMA)).collect()
        == []
    )
