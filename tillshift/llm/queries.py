"""Queries that run each corpus operator on a full table with production settings.

A data directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id,
quality), `pages` (page_id, url, html), `embeddings` (vec_id, embedding, label) and `conversations` (conv_id, turn,
role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillshift.llm.chat import audit_windows, format_chats
from tillshift.llm.embedding_dedup import find_embedding_duplicate_groups
from tillshift.llm.exact_dedup import find_exact_duplicate_groups
from tillshift.llm.line_dedup import drop_repeated_lines
from tillshift.llm.mixing import cycled_weights, plan_mix
from tillshift.llm.quality import QualityModel, fit_quality_model, score_quality
from tillshift.llm.sharding import assign_shards
from tillshift.llm.simhash import find_near_duplicate_groups
from tillshift.llm.tokenizing import encode_pieces, load_model
from tillshift.llm.warc import read_warc, write_warc
from tillshift.sources.scratch import create_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SHARDS = 24
MIN_COSINE = 0.98
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_QUALITY = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, cycling source weights 5, 2, 1 with a three-epoch cap."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, cycled_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS)
    return plan.selectExpr(
        "id AS doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report their positions."""
    return drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards, balanced by byte size with identical texts co-located."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).selectExpr(
        "id AS doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through a WARC archive and return each page's record metadata."""
    archive_dir = create_scratch_dir(spark)
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenize(read_table(spark, data_dir, "documents")).drop("ids", "offsets")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest id and the size of each document's exact-duplicate group."""
    groups = find_exact_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "id AS doc_id",
        "keep_id",
        "group_size",
        "kept",
        "lower(hex(digest)) AS text_sha256",
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label matches (cosine similarity >= 0.98) and its connected component."""
    groups = find_embedding_duplicate_groups(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE, within_col="label"
    )
    return groups.withColumnRenamed("id", "vec_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its connected component at Hamming distance <= 2."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint"
    return groups.selectExpr(
        "id AS doc_id", fingerprint_hex, "component_id", "component_size"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_classifier(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def audited_chats(conversations: DataFrame) -> DataFrame:
    """Format each conversation into training windows and audit their contents."""
    return audit_windows(format_chats(conversations, load_model()))


def train_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on 75% of the labels. `n_chars` is the only metadata feature, as provenance must not affect scores."""
    return fit_quality_model(
        docs, labels.filter(~_is_held_out()), metadata_cols=["n_chars"]
    )


def tokenize(docs: DataFrame) -> DataFrame:
    """Return each row's token `ids` and `offsets`, plus a token count and digests for verification."""
    return encode_pieces(
        docs.select("doc_id", "text"), load_model(), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
        "offsets",
    )


def _is_held_out() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )
