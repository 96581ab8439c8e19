"""Incrementally load a folder of uploaded CSV files as numbered lines in the upload table's schema.

A registry tracks each path's latest content digest, assigned file id and processing stage. Only files whose size
or modification time differs from the registry are opened, and only a changed digest counts as a new upload.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillshift.jobs.uploads import load_and_apply_lines, load_lines
from tillshift.operators.ranking import with_row_index
from tillshift.sources.files import Location
from tillshift.sources.scratch import materialize, release
from tillshift.sources.warehouse import Warehouse

FILE_REGISTRY_TABLE = "upload_files"

# File processing stages, in order.
_NUMBERED, _LOADED, _APPLIED = range(3)

_FILE_METADATA_COLS = ["file_path", "file_size", "file_modification_time"]

# A line id packs the line number into this many low bits and the file id into the high bits.
_LINE_BITS = 31


class FolderLoadResult(NamedTuple):
    """The `statuses` of the lines that were read, and the names in the folder that were `skipped`."""

    statuses: DataFrame
    skipped: list[str]


def load_upload_folder(
    folder: str, warehouse: Warehouse, apply: bool = False
) -> FolderLoadResult:
    """Load the folder's new and changed files. With `apply`, also replace their weeks in the clean table.

    File ids are assigned in arrival order before loading, so an interrupted load can be retried. Large files
    are split across tasks. Names starting with '_' or '.' are skipped because Spark treats them as hidden.
    """
    target_stage = _APPLIED if apply else _LOADED
    lines_df = _read_pending_lines(folder, warehouse, target_stage)
    files_df = materialize(_build_registry_entries(lines_df, warehouse))
    warehouse.table(FILE_REGISTRY_TABLE).upsert(files_df, "file_path")

    pending_df = files_df.filter(F.col("stage") < target_stage)
    line_id = (F.shiftleft("file_id", _LINE_BITS) + F.col("line_no")).alias("line_id")
    numbered_df = lines_df.join(pending_df, "file_path").select(
        line_id, "file_id", "line_no", "line_text"
    )
    statuses_df = (load_and_apply_lines if apply else load_lines)(
        numbered_df, warehouse, "a folder of files"
    )
    warehouse.table(FILE_REGISTRY_TABLE).upsert(
        pending_df.withColumn("stage", F.lit(target_stage)), "file_path"
    )
    release(lines_df, files_df)
    return FolderLoadResult(
        statuses_df, Location.of(warehouse.spark, folder).names_like("[_.]*")
    )


def _read_pending_lines(
    folder: str, warehouse: Warehouse, target_stage: int
) -> DataFrame:
    """Read `line_no` and `line_text` from files that are new, modified or not yet at `target_stage`."""
    text_df = warehouse.spark.read.text(folder)
    registry = warehouse.table(FILE_REGISTRY_TABLE)
    metadata_cols = [f"_metadata.{name}" for name in _FILE_METADATA_COLS]
    if registry.exists:
        listing_df = (
            warehouse.spark.read.format("binaryFile").load(folder).select(metadata_cols)
        )
        pending_df = listing_df.join(
            registry.read().filter(F.col("stage") >= target_stage),
            _FILE_METADATA_COLS,
            "left_anti",
        )
        # Collect one hash per pending file. Spark prunes its file listing with this filter and opens no other file.
        path_hashes = [
            str(path_hash)
            for (path_hash,) in pending_df.select(F.xxhash64("file_path")).collect()
        ]
        text_df = text_df.filter(
            f"xxhash64(_metadata.file_path) IN ({', '.join(path_hashes) or 'NULL'})"
        )
    text_df = materialize(
        text_df.select(
            *metadata_cols,
            "_metadata.file_block_start",
            "value",
            F.monotonically_increasing_id().alias("position"),
        )
    )
    block_key = ["file_path", "file_block_start"]
    blocks_df = text_df.groupBy(block_key).agg(
        F.min("position").alias("first"), F.count("*").alias("lines")
    )
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("file_block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_offset = (
        F.zeroifnull(F.sum("lines").over(preceding_window)) - F.col("first") + 1
    ).alias("shift")
    with_offsets_df = text_df.join(blocks_df.select(*block_key, line_offset), block_key)
    lines_df = materialize(
        with_offsets_df.selectExpr(
            *_FILE_METADATA_COLS,
            "int(position + shift) AS line_no",
            "value AS line_text",
        )
    )
    release(text_df)
    return lines_df


def _build_registry_entries(lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build registry entries for the files read. Files with unchanged content keep their `file_id` and `stage`."""
    files_df = lines_df.groupBy(_FILE_METADATA_COLS).agg(
        F.bit_xor(F.xxhash64("line_no", "line_text")).alias("digest")
    )
    registry = warehouse.table(FILE_REGISTRY_TABLE)
    if not registry.exists:
        return _assign_file_ids(files_df, last_id=0)
    registry_df = registry.read().select("file_path", "digest", "file_id", "stage")
    (last_id,) = registry_df.agg(F.zeroifnull(F.max("file_id"))).first()
    join_keys = ["file_path", "digest"]
    return files_df.join(registry_df, join_keys).unionByName(
        _assign_file_ids(files_df.join(registry_df, join_keys, "left_anti"), last_id)
    )


def _assign_file_ids(files_df: DataFrame, last_id: int) -> DataFrame:
    indexed_df = with_row_index(
        files_df, ["file_modification_time", "file_path"], "file_id"
    )
    return indexed_df.withColumns(
        {"file_id": F.col("file_id") + (last_id + 1), "stage": F.lit(_NUMBERED)}
    )
