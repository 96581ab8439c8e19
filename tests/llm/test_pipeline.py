"""End-to-end pipeline tests with injected low-quality documents and duplicates. All texts are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    create_parquet_df,
    with_clashing_columns,
    split_words,
)
from tests.support.comparing import row_multiset
from tillshift.sources.scratch import materialize

HIGH_QUALITY_DOCS = [
    (i, generate_text(i, 100 + i), ("books", "web", "wiki")[i % 3])
    for i in range(100, 190)
]
LOW_QUALITY_DOCS = [
    (i, generate_text(i, i).upper().replace(" ", "!! "), "web") for i in range(200, 230)
]
EXACT_COPY = (300, HIGH_QUALITY_DOCS[0][1], "web")
NEAR_COPY = (301, HIGH_QUALITY_DOCS[1][1].replace("\n", " \n"), "web")
LABELS = [(doc_id, 1) for doc_id, *_ in HIGH_QUALITY_DOCS[:60]] + [
    (doc_id, 0) for doc_id, *_ in LOW_QUALITY_DOCS[:20]
]


def test_each_stage_processes_full_output_of_previous_stage(
    spark, tmp_path, piece_model
):
    create_parquet_df(spark, LABELS, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = with_clashing_columns(
        create_documents_df(
            spark,
            [
                *HIGH_QUALITY_DOCS,
                *LOW_QUALITY_DOCS,
                EXACT_COPY,
                NEAR_COPY,
                *EDGE_CASE_ROWS,
            ],
        )
    )
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path))))
    for input_df, output_df in zip(outputs, outputs[1:-1]):
        assert output_df.columns == docs.columns and set(
            row_multiset(output_df)
        ) <= set(row_multiset(input_df))

    filtered_ids, exact_dedup_ids, near_dedup_ids = (
        {row.doc_id for row in df.filter("doc_id >= 100").collect()}
        for df in outputs[1:4]
    )
    assert (
        filtered_ids == {*range(100, 190), 300, 301}
        and exact_dedup_ids == filtered_ids - {100}
        and near_dedup_ids == exact_dedup_ids - {301}
    )
    mixed_rows = outputs[4].collect()
    encoded_rows = outputs[5].collect()
    word_counts = Counter(
        row.source for row in mixed_rows for _ in split_words(row.text)
    )
    assert word_counts["books"] > word_counts["web"] > word_counts["wiki"] > 0
    expected = Counter(
        (row.doc_id, *piece_model.processor.encode(row.text or ""))
        for row in mixed_rows
    )
    assert Counter((row.doc_id, *row.ids) for row in encoded_rows) == expected


def test_empty_input_returns_no_rows(spark, tmp_path, no_docs):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    create_parquet_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
