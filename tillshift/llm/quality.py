"""Document quality classifier: a factorisation machine over hashed words, text statistics and metadata.

The model is trained on a bounded sample of the labelled documents and is a few hundred kilobytes regardless of
corpus size. Scoring reads each full text once and requires no shuffle.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillshift.llm.factorization import (
    FactorizationMachine,
    SparseRow,
    TrainingConfig,
    fit_factorization_machine,
)
from tillshift.llm.toolkit.batches import iter_rows
from tillshift.llm.toolkit.rows import column, text_or_empty
from tillshift.sources.scratch import materialize, release

WORD_BUCKETS = 1 << 13
METADATA_BUCKETS = 1 << 8
_NUM_HASHED_FEATURES = WORD_BUCKETS + METADATA_BUCKETS

# Hashed features are sparse, so they are regularised more strongly than the dense statistics.
_HASHED_PENALTY, _STATISTIC_PENALTY = 1e-2, 1e-3

# Byte classes whose relative frequencies are used as features: uppercase letters, digits, newlines,
# punctuation, other symbols, and non-ASCII bytes.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"\n",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MASKS = np.array(
    [np.isin(np.arange(256), list(byte_class)) for byte_class in _BYTE_CLASSES], float
)
_FEATURES_TYPE = pa.struct(
    {
        "present": pa.list_(pa.int16()),
        "values": pa.list_(pa.float32()),
        "statistics": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine with the mean (`centre`) and scale (`spread`) used to standardise text statistics."""

    machine: FactorizationMachine | None
    centre: np.ndarray
    spread: np.ndarray
    metadata_cols: tuple[str, ...]

    def inputs(
        self, indices: np.ndarray, values: np.ndarray, statistics: np.ndarray
    ) -> SparseRow:
        """Build a sparse row of hashed features followed by standardised statistics, with outliers damped by arcsinh."""
        scaled_stats = np.arcsinh((statistics - self.centre) / self.spread)
        stat_indices = np.arange(
            _NUM_HASHED_FEATURES,
            _NUM_HASHED_FEATURES + len(scaled_stats),
            dtype=indices.dtype,
        )
        return np.concatenate([indices, stat_indices]), np.concatenate(
            [values, scaled_stats], dtype=values.dtype
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = (),
    max_rows: int = 10_000,
    max_features: int = 8_000_000,
    training: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train a binary classifier on 0/1 labels joined to documents by id. The id is never used as a feature.

    Documents are sampled by id hash, up to `max_rows` documents or `max_features` hashed features in total, and
    the model is fitted in a single task. Null ids and labels other than 0 or 1 are ignored, and multiple labels
    for a document are averaged. Rows are deduplicated by id, keeping the one whose features sort first. If there
    are no labelled documents, the model scores every text as 1.
    """
    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("double").alias("label")
    )
    valid_labels = (
        valid_labels.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    inputs = docs.select(
        column(id_col).alias("id"),
        *_feature_input_columns(docs, text_col, metadata_cols),
    )
    sample_key = F.xxhash64("id", F.lit(training.seed))
    sampled_labels = (
        valid_labels.join(inputs.select("id"), "id", "left_semi")
        .orderBy(sample_key)
        .limit(max_rows)
    )

    @F.arrow_udf("present array<short>, values array<float>, statistics array<double>")
    def featurize(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_features, iter_rows([texts]), iter_rows([metadata])),
            _FEATURES_TYPE,
        )

    featurized = inputs.join(F.broadcast(sampled_labels), "id").withColumn(
        "features", featurize("text", "metadata")
    )
    sample = materialize(
        featurized.groupBy("id", "label").agg(F.min("features").alias("features"))
    )
    cumulative_window = Window.orderBy(sample_key, "id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    param_rows = (
        sample.coalesce(1)
        .withColumn("held", F.sum(F.size("features.present")).over(cumulative_window))
        .filter(F.col("held") <= max_features)
        .select("label", "features.*")
        .mapInArrow(partial(_fit_partition, training=training), "numbers array<double>")
        .collect()
    )
    release(sample)
    if not param_rows:
        return QualityModel(None, np.empty(0), np.empty(0), tuple(metadata_cols))
    bias, weights, factors, mean, scale = (np.array(row.numbers) for row in param_rows)
    machine = FactorizationMachine(
        bias, weights, factors.reshape(len(weights), training.rank)
    )
    return QualityModel(machine, mean, scale, tuple(metadata_cols))


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the predicted probability that a document has label 1.

    Null text is treated as empty, and null metadata as a separate category. Rows with identical text and
    metadata get identical scores.
    """
    return docs.withColumn("score", _score_column(docs, model, text_col))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `score_quality` score is at least `min_score`."""
    return docs.filter(_score_column(docs, model, text_col) >= min_score)


def _score_column(docs: DataFrame, model: QualityModel, text_col: str) -> Column:
    if model.machine is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        featurized = map(_extract_features, iter_rows([texts]), iter_rows([metadata]))
        return pa.array(
            [
                model.machine.probability(model.inputs(*features))
                for features in featurized
            ],
            pa.float64(),
        )

    return score(*_feature_input_columns(docs, text_col, model.metadata_cols))


def _feature_input_columns(
    docs: DataFrame, text_col: str, metadata_cols: Sequence[str]
) -> tuple[Column, Column]:
    """Return columns for the text bytes and metadata hash buckets. Numbers are binned by sign and log2 magnitude."""
    buckets = []
    for name in metadata_cols:
        value = column(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log2(F.abs(value.cast("double")) + 1))
        buckets.append(
            WORD_BUCKETS
            + F.pmod(F.xxhash64(F.lit(name), value), F.lit(METADATA_BUCKETS))
        )
    metadata = F.array_distinct(F.array(*buckets).cast("array<int>"))
    return text_or_empty(text_col).cast("binary").alias("text"), metadata.alias(
        "metadata"
    )


def _fit_partition(
    batches: Iterable[pa.RecordBatch], training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Fit the model on the sample in a single task and emit one row per parameter array."""
    if not (batches := [batch for batch in batches if batch.num_rows]):
        return
    sample = pa.Table.from_batches(batches)
    indices, values, statistics = (
        [row.values.to_numpy() for row in sample[field.name]]
        for field in _FEATURES_TYPE
    )
    mean = np.mean(statistics, axis=0)
    scale = np.std(statistics, axis=0) + 0.01
    inputs = list(
        map(QualityModel(None, mean, scale, ()).inputs, indices, values, statistics)
    )
    penalties = np.repeat(
        [_HASHED_PENALTY, _STATISTIC_PENALTY], [_NUM_HASHED_FEATURES, len(mean)]
    )
    machine = fit_factorization_machine(
        inputs, sample["label"].to_numpy(), penalties, training
    )
    yield pa.record_batch(
        {
            "numbers": [
                machine.bias,
                machine.weights,
                machine.factors.ravel(),
                mean,
                scale,
            ]
        }
    )


def _extract_features(
    text: bytes, metadata: list[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed feature indices, their values, and the text statistics. Word values are L2-normalised."""
    words = text.lower().split()
    hashes = np.fromiter(map(crc32, words), np.int64, len(words))
    buckets, counts = np.unique(hashes % WORD_BUCKETS, return_counts=True)
    values = np.concatenate(
        [np.sqrt(counts / max(len(words), 1)), np.ones(len(metadata))], dtype=np.float32
    )
    return (
        np.concatenate([buckets, metadata]).astype(np.int16),
        values,
        _compute_text_statistics(text, words, hashes, counts),
    )


def _compute_text_statistics(
    text: bytes, words: list[bytes], hashes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute text length, word length, character composition and repetition statistics."""
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    trigrams = np.sort(hashes[:-2] << 30 ^ hashes[1:-1] << 15 ^ hashes[2:])
    byte_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    word_counts = (
        np.count_nonzero(word_lengths <= 1),
        counts.max(initial=0),
        np.count_nonzero(hashes[1:] == hashes[:-1]),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]),
    )
    line_counts = len(lines) - len(set(lines)), sum(
        line[-1] not in b'.?!"' for line in lines
    )
    # Smooth the denominators, since ratios are noisy for very short texts.
    byte_denom = len(text) + 50
    word_denom = len(words) + 10
    line_denom = len(lines) + 5
    ratios = (
        byte_counts / byte_denom,
        np.divide(word_counts, word_denom),
        np.divide(line_counts, line_denom),
    )
    return np.concatenate([*ratios, np.log([word_denom, byte_denom / word_denom])])
