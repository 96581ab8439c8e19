"""Tests for mixing sources to target weights."""

import re
from collections import Counter, defaultdict
from itertools import cycle
from math import ceil, floor

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_physical_plan,
    split_words,
)
from tests.support.comparing import assert_rows, row_multiset
from tests.support.settings import session_settings
from tillshift.llm.mixing import cycled_weights, mix_sources, plan_mix
from tillshift.llm.queries import source_mix


def expected_targets(sizes: dict, weights: dict, max_epochs: float = 3) -> dict:
    capped_targets = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_meets_targets(plan_df, weights: dict) -> None:
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in expected_targets(sizes, weights).items():
        rows, rate = rows_by_source[source], target / sizes[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(
            floor(rate) <= row.copies <= ceil(rate)
            and row.taken == row.copies * row.size
            for row in rows
        )
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row.taken for row in rows) - target) < max(
            row.size for row in rows
        )


def test_sample_corpus_meets_targets(spark, medium_dir):
    weights = dict(zip(sorted(f"src{i}" for i in range(20)), cycle([5, 2, 1])))
    assert_meets_targets(source_mix(spark, medium_dir), weights)


def test_redistributes_excess_over_epoch_cap_and_is_deterministic(spark):
    counts = {"tiny": 2, "small": 60, "hot": 500, "other": 100}
    rows = [
        (doc_id, "one two three", source)
        for doc_id, source in enumerate(Counter(counts).elements())
    ]
    docs = create_documents_df(spark, rows)
    weights = {"tiny": 6, "small": 2, "hot": 1, "other": 1}
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan_df = plan_mix(docs, weights)
        assert_meets_targets(plan_df, weights)
    assert dict(plan_df.select("source", "target").collect()) == {
        "tiny": 18,
        "small": 540,
        "hot": 714,
        "other": 714,
    }
    assert row_multiset(plan_mix(docs.repartition(5), weights)) == row_multiset(plan_df)
    assert row_multiset(plan_mix(docs, weights, seed=1)) != row_multiset(plan_df)


def test_edge_case_rows_are_planned_and_emitted_unchanged(odd_docs):
    weights_df = cycled_weights(odd_docs, [5, 2, 1])
    assert_rows(weights_df, [("books", 5), ("web", 2), ("Émigré", 1), (None, 5)])
    plan_df = plan_mix(odd_docs, weights_df)
    assert_rows(
        plan_df.select("id", "size"),
        [(doc_id, len(split_words(text))) for doc_id, text, _ in EDGE_CASE_ROWS],
    )
    assert_meets_targets(plan_df, dict(weights_df.collect()))

    mixed_df = mix_sources(odd_docs, weights_df)
    assert mixed_df.columns == odd_docs.columns and set(row_multiset(mixed_df)) <= set(
        row_multiset(odd_docs)
    )
    expected = [
        (row.id, row.source) for row in plan_df.collect() for _ in range(row.copies)
    ]
    assert_rows(mixed_df.select("doc_id", "source"), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed_df))


def test_unweighted_or_empty_sources_are_not_sampled(spark):
    docs = create_documents_df(
        spark,
        [(1, "a b", "wanted"), (2, "c d e f g h i j", "unlisted"), (3, "", "hollow")],
    )
    plan_df = plan_mix(docs, {"wanted": 1, "hollow": 9, "absent": 4})
    assert_rows(
        plan_df.select("id", "target", "copies"), [(1, 6, 3), (2, 0, 0), (3, 0, 0)]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert mix_sources(no_docs, cycled_weights(no_docs, [1])).collect() == []
