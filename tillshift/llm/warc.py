"""Write pages to a sharded, byte-for-byte reproducible WARC archive and read them back.

Records are range-partitioned by URL into shards of equal payload size. One task writes each shard, compresses
each record separately, and rolls over to a new file before exceeding the size limit. A file is renamed to its
final name, which includes a content digest, only once complete, and is visible only once the manifest lists it.
Failed and retried tasks are therefore safe. Payloads are shuffled and compressed once.

The folder must be accessible to executors through PyArrow: a shared disk, HDFS or an object store.
"""

import gzip
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from io import BufferedReader
from itertools import chain, groupby
from math import isqrt
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillshift.llm.toolkit.batches import chunked, iter_rows
from tillshift.llm.toolkit.prefix import search_sorted, with_prefix_sums
from tillshift.llm.toolkit.rows import column, digest_of, text_or_empty
from tillshift.llm.toolkit.skew import find_hot_keys, join_salted, split_hot_keys
from tillshift.llm.warc_records import (
    DamagedArchive,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from tillshift.sources.files import Location
from tillshift.sources.scratch import materialize, release

COMMIT_FILE = "_committed"

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    shards: int | None = None,
    file_bytes: int = 10**9,
    min_revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row, and return the manifest: `file`, `shard`, `records`, `bytes` and `sha256`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes a response
    record and the rest become revisit records. `shards` defaults to the square root of the total payload size in
    MiB, so that both task count and task size grow slowly. Only a single-record file can exceed `file_bytes`.

    Null HTML is written as an empty payload, a null or empty URL as about:blank, and invalid URI characters are
    percent-encoded. A null id sorts lowest. Rows tied for the largest id are all responses. Empty input produces
    an archive with no files. Raises `FileExistsError` if the folder contains a committed archive; a folder left
    by a failed run can be reused.
    """
    spark = pages.sparkSession
    location = Location.of(pages.sparkSession, folder)
    if (location / COMMIT_FILE).exists():
        raise FileExistsError(f"{folder} already holds an archive")
    records = _prepare_records(pages, id_col, url_col, html_col)
    raw_metadata = materialize(
        records.withColumn("bytes", F.length("payload").cast("long")).drop("payload")
    )
    hot_keys = find_hot_keys(raw_metadata, "key")
    records = _split_hot_duplicates(records, hot_keys)
    metadata = _split_hot_duplicates(raw_metadata, hot_keys)
    boundaries = _shard_boundary_keys(metadata, shards)

    # Union and sort each revisit marker next to its page to avoid a join involving the payloads.
    combined = records.drop("digest").unionByName(
        _find_revisits(metadata, min_revisit_bytes), allowMissingColumns=True
    )
    sorted_records = (
        combined.withColumn("shard", search_sorted(boundaries, F.col("key")))
        .repartitionById(len(boundaries) + 1, "shard")
        .withColumn(
            "original", F.max("original").over(Window.partitionBy("shard", "key"))
        )
        .where(F.col("payload").isNotNull())
        .sortWithinPartitions("shard", "key")
    )
    write_partition = partial(
        _write_shards, folder=str(location), file_bytes=file_bytes, date=date
    )
    manifest = f"manifest-{uuid4().hex}"
    sorted_records.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.json(str(location / manifest))
    (location / COMMIT_FILE).create_text(manifest)
    release(raw_metadata, hot_keys)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed archive, with one row per file."""
    location = Location.of(spark, folder)
    if not (location / COMMIT_FILE).exists():
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return spark.read.json(
        str(location / (location / COMMIT_FILE).read_text()),
        from_arrow_schema(_MANIFEST_SCHEMA),
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all page records from a committed archive, ignoring files not listed in its manifest.

    `payload_bytes` and `payload_digest` (SHA-1 in hex) describe the full payload. For a revisit, `payload` is
    null and `refers_to` is the response's page id. Each file is streamed by its own task, which fails if the
    file is corrupt.
    """
    manifest = read_manifest(spark, folder)
    files = manifest.repartition(max(1, manifest.count()))
    return files.mapInArrow(
        partial(_read_files, folder=str(Location.of(spark, folder))),
        from_arrow_schema(_PAGE_SCHEMA),
    )


def _prepare_records(
    pages: DataFrame, id_col: str, url_col: str, html_col: str
) -> DataFrame:
    """Normalize the pages and add a payload `digest` and a sort `key` shared only by duplicate rows."""
    records = pages.select(
        column(id_col).cast("long").alias("page_id"),
        F.make_valid_utf8(text_or_empty(url_col)).alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    ).withColumn("digest", digest_of(F.col("payload")))
    page_id = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    return records.withColumn(
        "key", F.concat_ws(" ", "url", page_id, F.hex(F.substring("digest", 1, 8)))
    )


def _split_hot_duplicates(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Append a part suffix to hot keys so that heavily duplicated rows can span shards."""
    suffix = F.nullifzero("part").cast("string")
    return (
        split_hot_keys(df, "key", hot_keys)
        .withColumn("key", F.concat_ws(" ", "key", suffix))
        .drop("part")
    )


def _shard_boundary_keys(metadata: DataFrame, shards: int | None) -> list[str]:
    """Return the start key of each shard after the first. Exact prefix sums, unlike sampling, are deterministic."""
    record_bytes = F.col("bytes") + F.length("key")
    total_bytes = metadata.agg(F.sum(record_bytes)).first()[0] or 1
    shard_bytes = -(-total_bytes // (shards or isqrt(total_bytes >> 20) + 1))
    offsets = with_prefix_sums(
        metadata.select("key", "bytes"), ["key"], {"start": record_bytes}
    )
    start_keys = offsets.groupBy(F.expr(f"start div {shard_bytes}")).agg(
        F.min("key").alias("key")
    )
    return sorted({row.key for row in start_keys.collect()})[1:]


def _find_revisits(metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `key` of each revisit page and the `original` page it duplicates."""
    candidates = metadata.where(F.col("bytes") >= min_bytes)
    original = F.max(F.struct("page_id", "url", "key")).alias("original")
    duplicate_groups = (
        candidates.groupBy("digest")
        .agg(original, F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    duplicates = join_salted(candidates, duplicate_groups, ["digest"], "key")
    return duplicates.where(~F.equal_null("page_id", "original.page_id")).select(
        "key", "original"
    )


def _write_shards(
    batches: Iterable[pa.RecordBatch], folder: str, file_bytes: int, date: str
) -> Iterator[pa.RecordBatch]:
    for shard, pages in groupby(iter_rows(batches), itemgetter("shard")):
        numbered_pages = chain.from_iterable(
            enumerate(group) for _, group in groupby(pages, itemgetter("key"))
        )
        gzip_members = (
            _compress(build_page_record(page, occurrence, date))
            for occurrence, page in numbered_pages
        )
        for label, labelled_members in groupby(
            _roll_files(gzip_members, shard, file_bytes, date), itemgetter(0)
        ):
            entry = _write_file(folder, label, map(itemgetter(1), labelled_members))
            yield pa.RecordBatch.from_pylist(
                [entry | {"shard": shard}], _MANIFEST_SCHEMA
            )


def _roll_files(
    gzip_members: Iterable[bytes], shard: int, file_bytes: int, date: str
) -> Iterator[tuple[str, bytes]]:
    """Yield (file label, compressed record) pairs, starting each new file with a warcinfo record."""
    file_count = current_bytes = 0
    for member in gzip_members:
        if not file_count or current_bytes + len(member) > file_bytes:
            label = f"pages-{shard:05d}-{file_count:05d}"
            warcinfo = _compress(
                build_warcinfo_record(f"{label} {sha256(member).hexdigest()}", date)
            )
            file_count = file_count + 1
            current_bytes = len(warcinfo)
            yield label, warcinfo
        current_bytes += len(member)
        yield label, member


def _write_file(folder: str, label: str, gzip_members: Iterable[bytes]) -> dict:
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.{label}-{uuid4().hex}.open"
    digest = sha256()
    size = 0
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for member in gzip_members:
            stream.write(member)
            digest.update(member)
            size, record_count = size + len(member), record_count + 1
    name = f"{label}-{digest.hexdigest()[:16]}.warc.gz"
    file_system.move(temp_path, f"{path}/{name}")
    return {
        "file": name,
        "records": record_count - 1,
        "bytes": size,
        "sha256": digest.hexdigest(),
    }


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in iter_rows(batches):
        file_system, path = _resolve_filesystem(folder)
        record_count = 0
        with file_system.open_input_stream(
            f"{path}/{entry['file']}", compression="gzip"
        ) as stream:
            for chunk in chunked(
                read_pages(BufferedReader(stream, 1 << 20)),
                lambda page: len(page["payload"] or b""),
            ):
                record_count += len(chunk)
                yield pa.RecordBatch.from_pylist(
                    [page | {"file": entry["file"]} for page in chunk], _PAGE_SCHEMA
                )
        if record_count != entry["records"]:
            raise DamagedArchive(
                f"{entry['file']} has {record_count} of its {entry['records']} records"
            )


def _compress(record: bytes) -> bytes:
    return gzip.compress(record, compresslevel=6, mtime=0)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe="/:@"))
