"""Tests for the factorization machine against its definition and the quality classifier on held-out labels."""

from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, generate_text, create_parquet_df
from tests.support.comparing import assert_rows, row_multiset
from tillshift.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from tillshift.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from tillshift.llm.queries import quality_scores, read_table, train_classifier

LABEL_SCHEMA = "doc_id long, quality int"
FAST_TRAINING_CONFIG = TrainingConfig(steps=150, batch_rows=32)


def random_model(rng: np.random.Generator) -> FactorizationMachine:
    return FactorizationMachine(
        rng.normal(size=1), rng.normal(size=6), rng.normal(0, 0.5, (6, 3))
    )


def test_linear_time_score_matches_pairwise_sum():
    model = random_model(np.random.default_rng(0))
    row = {0: 0.5, 2: -1.0, 3: 0.25, 5: 2.0}
    logit = model.bias[0] + sum(model.weights[i] * value for i, value in row.items())
    logit += sum(
        model.factors[a] @ model.factors[b] * row[a] * row[b]
        for a, b in combinations(row, 2)
    )
    assert model.probability(
        (np.array([*row]), np.array([*row.values()]))
    ) == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = random_model(rng)
    values = rng.normal(size=6)
    gradients = model.gradients(values[None], np.ones(1))
    for parameters, gradient in zip(
        (model.bias, model.weights, model.factors), gradients
    ):
        for index in np.ndindex(parameters.shape):
            loss = -np.log(model.probability((np.arange(6), values)))
            parameters[index] += 1e-7
            numerical_gradient = (
                -np.log(model.probability((np.arange(6), values))) - loss
            ) / 1e-7
            assert numerical_gradient == pytest.approx(gradient[index], abs=1e-4)


def test_feature_interactions_fit_linearly_inseparable_data():
    rows = [
        (np.array([first, second]), np.ones(2)) for first in (0, 1) for second in (2, 3)
    ]
    model = fit_factorization_machine(
        rows, np.array([1, 0, 0, 1]), np.full(4, 1e-4), FAST_TRAINING_CONFIG
    )
    assert [model.probability(row) for row in rows] == pytest.approx(
        [1, 0, 0, 1], abs=0.1
    )


def test_predicts_held_out_labels(spark, medium_dir):
    scores = quality_scores(spark, medium_dir).collect()
    labels = dict(
        read_table(spark, medium_dir, "labels").select("doc_id", "quality").collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_held_out_labels_lang_and_source_do_not_leak_into_training(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    labels_df = read_table(spark, small_dir, "labels")
    flipped_df = labels_df.withColumn(
        "quality",
        F.expr("IF(crc32(CAST(doc_id AS STRING)) % 4 = 2, 1 - quality, quality)"),
    )
    flipped_model = train_classifier(
        docs.drop("lang", "source").repartition(3), flipped_df
    )
    assert np.array_equal(
        train_classifier(docs, labels_df).machine.factors, flipped_model.machine.factors
    )


def test_model_uses_both_text_and_metadata_features(spark):
    rows = [
        (i, ("an apt word", "an odd word")[i % 2], ("shop", "wiki")[i // 2 % 2])
        for i in range(80)
    ]
    docs = create_documents_df(spark, rows)
    labels_df = create_parquet_df(
        spark, [(i, int(i % 4 == 2)) for i in range(80)], LABEL_SCHEMA
    )
    model = fit_quality_model(
        docs, labels_df, ["source"], max_rows=40, training=FAST_TRAINING_CONFIG
    )
    assert_rows(
        filter_by_quality_score(docs, model, 0.5).select("doc_id"), zip(range(2, 80, 4))
    )


def test_duplicate_id_does_not_dominate_training_sample(spark):
    rows = [(i, ("an apt word", "an odd word")[i % 2]) for i in range(20)]
    labels_df = create_parquet_df(
        spark, [(i, 1 - i % 2) for i in range(20)], LABEL_SCHEMA
    )
    # These texts differ only in whitespace, so they have the same features as the first document.
    variants = [
        (0, f"an{first_sep}apt{second_sep}word")
        for first_sep in " \t\r"
        for second_sep in " \t\r"
    ] * 30
    baseline_model, skewed_model = (
        fit_quality_model(
            create_documents_df(spark, rows + extra_rows),
            labels_df,
            max_rows=20,
            training=FAST_TRAINING_CONFIG,
        )
        for extra_rows in ([], variants)
    )
    assert np.array_equal(baseline_model.machine.factors, skewed_model.machine.factors)


def test_scoring_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels_df = create_parquet_df(
        spark,
        [
            (1, 1),
            (1, 0),
            (3, 0),
            (6, 1),
            (7, 1),
            (8, None),
            (None, 0),
            (-9, 7),
            (99, 0),
        ],
        LABEL_SCHEMA,
    )
    model = fit_quality_model(
        odd_docs, labels_df, ["n_chars", "lang"], training=FAST_TRAINING_CONFIG
    )
    scored_df = score_quality(odd_docs, model)
    assert (
        row_multiset(scored_df.drop("score"))
        == row_multiset(odd_docs)
        == row_multiset(filter_by_quality_score(odd_docs, model, 0))
    )
    scores = {(row.text or "", row.score) for row in scored_df.collect()}
    assert len(scores) == len(dict(scores)) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[""] < 0.5 < dict(scores)[generate_text(7, 30)]


def test_empty_training_set_accepts_all_documents(spark, odd_docs, no_docs):
    model = fit_quality_model(no_docs, create_parquet_df(spark, [(1, 0)], LABEL_SCHEMA))
    assert row_multiset(filter_by_quality_score(odd_docs, model, 0.7)) == row_multiset(
        odd_docs
    )
    assert score_quality(no_docs, model).collect() == []
