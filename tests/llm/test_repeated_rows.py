"""Data skew tests: a heavily duplicated row is spread across tasks with correct results. All texts are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import row_multiset
from tests.support.settings import session_settings
from tillshift.llm.line_dedup import drop_repeated_lines
from tillshift.llm.mixing import mix_sources
from tillshift.llm.simhash import drop_near_duplicates
from tillshift.llm.toolkit.prefix import with_prefix_sums
from tillshift.llm.toolkit.rows import join_by_row_key, row_key
from tillshift.llm.toolkit.skew import join_salted
from tillshift.llm.warc import read_warc, write_warc

ROWS, REPEATS = 3000, 2000
BOILERPLATE_TEXT = (
    "This page has moved, and nobody who works here can say where it went."
)


@pytest.fixture(autouse=True)
def many_tasks(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def docs(spark):
    """Create documents where two thirds of the rows share a null id and the same text, differing only in `arrival`."""
    is_unique = F.col("id") % 3 == 0
    return spark.range(ROWS, numPartitions=12).select(
        F.when(is_unique, F.col("id")).alias("doc_id"),
        F.when(is_unique, F.sha2(F.col("id").cast("string"), 256))
        .otherwise(BOILERPLATE_TEXT)
        .alias("text"),
        F.lit("web").alias("source"),
        F.col("id").alias("arrival"),
    )


def max_partition_rows(df) -> int:
    return max(
        Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def test_prefix_sums_split_tied_keys_across_partitions(docs):
    indexed_df = with_prefix_sums(docs, ["doc_id"], {"place": F.lit(1)})
    assert sorted(row.place for row in indexed_df.collect()) == list(range(ROWS))
    assert max_partition_rows(indexed_df) < REPEATS * 0.75


def test_salted_join_spreads_duplicates_across_partitions(docs):
    counts_df = docs.groupBy("text").agg(F.count("*").alias("size"))
    joined_df = join_salted(docs, counts_df, ["text"], "doc_id")
    assert row_multiset(joined_df) == row_multiset(docs.join(counts_df, "text"))
    assert max_partition_rows(joined_df) < REPEATS * 0.75


def test_row_key_join_matches_duplicates_one_to_one(docs):
    results_df = docs.select(
        row_key("doc_id", "text"), F.col("arrival").alias("ticket")
    )
    joined_df = join_by_row_key(docs, ["doc_id", "text"], results_df)
    row_ids, result_ids = zip(*joined_df.select("row.arrival", "ticket").collect())
    assert sorted(row_ids) == sorted(result_ids) == list(range(ROWS))
    assert all(
        row_id == result_id
        for row_id, result_id in zip(row_ids, result_ids)
        if row_id % 3 == 0
    )
    assert max_partition_rows(joined_df) < REPEATS / 2


def test_near_dedup_keeps_one_row_per_duplicate_group(docs):
    assert row_multiset(drop_near_duplicates(docs).drop("arrival")) == row_multiset(
        docs.drop("arrival").distinct()
    )


def test_two_epoch_mix_emits_each_duplicate_twice(docs):
    assert row_multiset(mix_sources(docs, {"web": 1}, share=2)) == row_multiset(
        docs.union(docs)
    )


def test_line_dedup_keeps_text_in_only_one_duplicate(docs):
    text_counts = Counter(row.text for row in drop_repeated_lines(docs).collect())
    assert (text_counts[BOILERPLATE_TEXT], text_counts[""], text_counts.total()) == (
        1,
        REPEATS - 1,
        ROWS,
    )


def test_warc_writer_spreads_duplicates_across_shards(spark, docs, tmp_path):
    pages_df = docs.selectExpr(
        "IF(arrival = 1, 1, doc_id) AS page_id",
        "'https://example.org/' AS url",
        "text AS html",
    )
    manifest = write_warc(
        pages_df, str(tmp_path), shards=6, min_revisit_bytes=10
    ).collect()
    assert len(manifest) == 6 and max(file.records for file in manifest) < ROWS / 5
    records = read_warc(spark, str(tmp_path)).collect()
    assert len(records) == len({record.record_id for record in records}) == ROWS
    (original_id,) = (record.record_id for record in records if record.page_id == 1)
    assert [record.refers_to_record for record in records if record.refers_to] == [
        original_id
    ] * (REPEATS - 1)
