"""Tests for exact deduplication."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_physical_plan,
    run_duckdb_query,
)
from tests.support.comparing import assert_rows, assert_same_table, row_multiset
from tillshift.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from tillshift.llm.queries import exact_copies
from tillshift.llm.statements import EXACT_DUPLICATES_SQL
from tillshift.llm.toolkit.rows import digest_of

SKEWED_ROWS = [
    (doc_id, "hot" if doc_id % 3 else f"t{doc_id % 40:02}") for doc_id in range(900)
] + [(900, "Hot")]


def expected_duplicate_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    max_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in groups.items()
    }
    return [
        (doc_id, max_ids[text], len(ids), doc_id == max_ids[text])
        for text, ids in groups.items()
        for doc_id in ids
    ]


def test_sample_corpus_matches_reference_sql(spark, medium_dir):
    assert_same_table(
        exact_copies(spark, medium_dir).toArrow(),
        run_duckdb_query(EXACT_DUPLICATES_SQL, medium_dir, "documents"),
    )


@pytest.mark.parametrize(
    "digest", [digest_of, F.length], ids=["sound digest", "colliding digest"]
)
def test_salted_hot_key_is_deduplicated_by_content(spark, digest):
    docs = create_documents_df(spark, SKEWED_ROWS)
    expected = expected_duplicate_groups(SKEWED_ROWS)
    assert_rows(
        find_exact_duplicate_groups(docs, digest=digest).drop("digest"), expected
    )
    assert_rows(
        drop_exact_duplicates(docs, digest=digest).select("doc_id"),
        [row[:1] for row in expected if row[3]],
    )


def test_groups_edge_case_rows(odd_docs):
    assert_rows(
        find_exact_duplicate_groups(odd_docs).drop("digest"),
        expected_duplicate_groups(EDGE_CASE_ROWS),
    )


def test_keeps_one_unmodified_row_per_text(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns and row_multiset(
        deduped_df
    ) <= row_multiset(odd_docs)
    assert_rows(deduped_df.select("doc_id"), zip([2, 4, 5, 6, 7, 8, 8, None, -9]))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(deduped_df))


def test_preserves_null_text_in_retained_row(spark):
    assert_rows(
        drop_exact_duplicates(create_documents_df(spark, [(1, ""), (2, None)])).select(
            "doc_id", "text"
        ),
        [(2, None)],
    )


def test_empty_input_returns_no_groups(no_docs):
    assert (
        find_exact_duplicate_groups(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )
