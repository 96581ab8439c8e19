"""Round-trip tests for WARC archives. All pages and file corruption are synthetic."""

import gzip
from hashlib import sha1, sha256
from unittest.mock import patch

import pytest

from tests.llm.corpora import (
    generate_text,
    run_duckdb_query,
    create_parquet_df,
    with_clashing_columns,
)
from tests.support.comparing import assert_rows, assert_same_table
from tillshift.llm.queries import archived_pages
from tillshift.llm.statements import ARCHIVED_PAGES_SQL
from tillshift.llm.warc import read_warc, write_warc
from tillshift.llm.warc_records import read_pages
from tillshift.sources.files import Location

SCHEMA = "page_id long, url string, html string"
DUPLICATE_HTML = generate_text(0, 300)
CRAWL = [
    (
        i,
        f"http://example.org/{i * 37 % 300:03}",
        generate_text(i, 200) if i % 3 else DUPLICATE_HTML,
    )
    for i in range(300)
]


def read_archive_files(folder) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in sorted(folder.glob("*.warc.gz"))}


def test_archived_pages_match_reference_sql(spark, medium_dir):
    assert_same_table(
        archived_pages(spark, medium_dir).toArrow(),
        run_duckdb_query(ARCHIVED_PAGES_SQL, medium_dir, "pages"),
    )


def test_files_are_deterministic_sorted_rolled_by_size_and_match_manifest(
    spark, tmp_path
):
    pages_df = create_parquet_df(spark, CRAWL, SCHEMA)
    manifest = write_warc(
        pages_df, str(tmp_path / "one"), shards=3, file_bytes=20_000
    ).collect()
    write_warc(
        pages_df.repartition(5), str(tmp_path / "two"), shards=3, file_bytes=20_000
    )
    files = read_archive_files(tmp_path / "one")
    assert files == read_archive_files(tmp_path / "two") and not list(
        tmp_path.glob("*/.*.open")
    )
    manifest_entries = {row.file: (row.bytes, row.sha256) for row in manifest}
    assert manifest_entries == {
        name: (len(data), sha256(data).hexdigest()) for name, data in files.items()
    }
    assert {row.shard for row in manifest} == {0, 1, 2}
    assert (
        max(map(len, files.values())) <= 20_000
        and sum(len(data) < 18_500 for data in files.values()) <= 3
    )

    records = [
        page
        for name in files
        for page in read_pages(gzip.open(tmp_path / "one" / name))
    ]
    assert [record["url"] for record in records] == sorted(url for _, url, _ in CRAWL)
    (response,) = (
        record for record in records if record["payload"] == DUPLICATE_HTML.encode()
    )
    revisits = [
        (record["refers_to"], record["refers_to_record"])
        for record in records
        if record["payload"] is None
    ]
    assert revisits == [(297, response["record_id"])] * 99


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    nested_warc = "WARC/1.1\r\nContent-Length: 1\r\n\r\n" + generate_text(1, 100_000)
    rows = [
        (1, "a", large_html),
        (2, None, large_html),
        (2, None, large_html),
        (None, "b", large_html),
        (3, "c", small_html),
        (4, "c", small_html),
    ]
    rows += [
        (5, "http://example.org/\r\nWARC-Type: x é", None),
        (6, "", ""),
        (-7, "d", nested_warc),
    ]
    archive_dir = str(tmp_path / "an archive 100%")
    write_warc(
        with_clashing_columns(create_parquet_df(spark, rows, SCHEMA)), archive_dir
    )

    def build_expected_record(page_id, html):
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 2, None)
            if page_id in (1, None)
            else ("response", None, payload)
        )
        return page_id, len(payload), sha1(payload).hexdigest(), *record_fields

    records_df = read_warc(spark, archive_dir)
    actual_df = records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_rows(
        actual_df, [build_expected_record(page_id, html) for page_id, _, html in rows]
    )
    assert len({row.record_id for row in records_df.collect()}) == len(rows)
    assert (
        records_df.filter("page_id = 5").first().url
        == "http://example.org/%0D%0AWARC-Type:%20x%20%C3%A9"
    )


def test_read_requires_commit_and_detects_corruption(spark, tmp_path):
    pages_df = create_parquet_df(spark, CRAWL[:9], SCHEMA)
    archive_dir = str(tmp_path)
    with patch.object(
        Location, "create_text", side_effect=RuntimeError("stopped")
    ), pytest.raises(RuntimeError):
        write_warc(pages_df.filter("page_id < 4"), archive_dir)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, archive_dir)

    (entry,) = write_warc(pages_df, archive_dir).collect()
    assert len(read_archive_files(tmp_path)) == 2
    assert_rows(read_warc(spark, archive_dir).select("page_id"), zip(range(9)))
    with pytest.raises(FileExistsError):
        write_warc(pages_df, archive_dir)

    content = gzip.decompress((tmp_path / entry.file).read_bytes())
    for corrupted in (
        content.replace(b"ing ", b"ong ", 1),
        content[: content.rindex(b"WARC/1.1")],
    ):
        (tmp_path / entry.file).write_bytes(gzip.compress(corrupted))
        with pytest.raises(Exception, match="DamagedArchive"):
            read_warc(spark, archive_dir).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_warc(create_parquet_df(spark, [], SCHEMA), str(tmp_path)).collect() == []
    )
    assert read_warc(spark, str(tmp_path)).collect() == []
