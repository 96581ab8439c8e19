"""Tests for line-level deduplication against a brute-force search of all position pairs."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    create_parquet_df,
)
from tests.support.comparing import assert_rows, row_multiset
from tests.support.settings import session_settings
from tillshift.llm.line_dedup import drop_repeated_lines
from tillshift.llm.suffix_array import longest_earlier_repeats


def brute_force_repeats(symbols: dict[int, str]) -> dict[int, int]:
    def common_prefix_length(pos: int, earlier_pos: int) -> int:
        length = 0
        while pos + length in symbols and symbols[pos + length] == symbols.get(
            earlier_pos + length
        ):
            length += 1
        return length

    lengths = {
        i: max((common_prefix_length(i, j) for j in symbols if j < i), default=0)
        for i in symbols
    }
    return {i: length for i, length in lengths.items() if length}


@pytest.mark.parametrize("doublings", [3, 4])
def test_suffix_array_repeats_match_brute_force(spark, doublings):
    rng = random.Random(0)
    passage = "".join(rng.choices("abc", k=45))
    sequences = ["".join(rng.choices("abcd", k=rng.randint(1, 14))) for _ in range(40)]
    sequences += [
        passage,
        "d" + passage[3:40] + "d",
        passage[:20] + "!" + passage[21:],
        passage,
        "a" * 70,
        "ab" * 18,
    ]
    rng.shuffle(sequences)
    rows = [
        (seq_id, seq_id * 100 + i, symbol)
        for seq_id, seq in enumerate(sequences)
        for i, symbol in enumerate(seq)
    ]
    symbols_df = create_parquet_df(
        spark, rows, "sequence long, position long, symbol string"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repeats_df = longest_earlier_repeats(symbols_df, doublings, block_ranks=10)
    assert_rows(
        repeats_df,
        brute_force_repeats({position: symbol for _, position, symbol in rows}).items(),
    )


def test_removes_maximal_duplicate_runs_and_keeps_incidental_matches(spark):
    notice = "Every right in this made-up notice is reserved by nobody at all."
    verse = ["The first short line", "and a second one", "then the third line"]
    lines_by_doc = {
        1: ["Hello.", notice, "Yes.", *verse],
        2: ["Yes.", "Something else.", notice, "Yes.", "The end."],
        3: [*verse[:2], "A break.", *verse],
        4: [notice],
        5: ["Only here, but this line is said again and again and again."] * 4,
    }
    deduped_df = drop_repeated_lines(
        create_documents_df(
            spark,
            [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()],
        )
    )
    assert {
        row.doc_id: (row.text.split("\n"), row.removed_runs, row.removed_lines)
        for row in deduped_df.collect()
    } == {
        1: (lines_by_doc[1], [], 0),
        2: (["Yes.", "Something else.", "The end."], [(2, 2)], 2),
        3: (lines_by_doc[3][:3], [(3, 3)], 3),
        4: ([""], [(0, 1)], 1),
        5: (lines_by_doc[5][:1], [(1, 3)], 3),
    }


def test_keeps_frequent_short_line_only_in_first_document(spark):
    # The texts and their copyright notice are synthetic.
    rows = [
        (i, f"Opening {i}.\nAll rights reserved.\nMiddle {i}.\n\nEnd {i}.")
        for i in range(80)
    ]
    expected_rest = [
        (i, f"Opening {i}.\nMiddle {i}.\n\nEnd {i}.", 1) for i in range(1, 80)
    ]
    deduped_df = drop_repeated_lines(create_documents_df(spark, rows))
    assert_rows(
        deduped_df.select("doc_id", "text", "removed_lines"),
        [(*rows[0], 0), *expected_rest],
    )


@pytest.mark.parametrize(
    ("min_lines", "gaps"),
    [
        (
            1,
            {
                1: [(4, 1)],
                2: [(0, 3), (4, 1)],
                3: [(1, 1), (3, 1)],
                4: [(2, 1), (4, 1), (6, 1)],
            },
        ),
        (2, {2: [(0, 3)]}),
    ],
)
def test_removes_frequent_lines_and_keeps_rare_lines_in_short_runs(
    spark, min_lines, gaps
):
    # The page texts are synthetic.
    lines_by_doc = {
        1: ["Home", "", "Menu", "Yes.", "Home", "One."],
        2: ["Home", "", "Menu", "Yes.", "Home", "Two."],
        3: ["Three.", "Menu", "Yes.", "Menu", "Four.", "", "Five."],
        4: ["Next", "Six.", "Next", "Seven.", "Next", "Eight.", "Next"],
    }
    docs = create_documents_df(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()]
    )
    deduped_rows = drop_repeated_lines(docs, min_lines).collect()
    assert {
        row.doc_id: row.removed_runs for row in deduped_rows if row.removed_runs
    } == gaps
    for row in deduped_rows:
        removed_indices = {
            start + offset
            for start, length in row.removed_runs
            for offset in range(length)
        }
        assert row.text.split("\n") == [
            line
            for i, line in enumerate(lines_by_doc[row.doc_id])
            if i not in removed_indices
        ]


def test_preserves_edge_case_rows_and_passthrough_columns(odd_docs):
    deduped_df = drop_repeated_lines(odd_docs).drop("removed_runs", "removed_lines")
    assert deduped_df.columns == odd_docs.columns and row_multiset(
        deduped_df.drop("text")
    ) == row_multiset(odd_docs.drop("text"))
    unchanged = [
        (doc_id, text) for doc_id, text, _ in EDGE_CASE_ROWS if doc_id not in (1, 2, 7)
    ]
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [*unchanged, (1, ""), (2, ""), (7, generate_text(7, 30)), (7, "")],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_repeated_lines(no_docs).collect() == []
