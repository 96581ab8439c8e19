"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old data before the new data is committed. Instead, every write
goes to a new directory and becomes visible only once a versioned manifest references it:

    <warehouse>/<table>/load=<id>/<partition>/part-*.parquet
    <warehouse>/<table>/_manifests/<version>.json

A job that fails before writing its manifest leaves the table unchanged. Untouched partitions are carried
over to the new manifest without rewriting their files. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillshift.sources.catalog import NULL_PARTITION, register_table
from tillshift.sources.files import Location
from tillshift.sources.scratch import create_scratch_dir

# A long-running writer retains superseded data for this many versions to protect in-flight readers.
KEPT_VERSIONS = 10

# Catalog namespace for trial runs, isolated from production namespaces.
SCRATCH_NAMESPACE = "tillshift_scratch"

Derivation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Warehouse:
    """A directory of stored tables. If a namespace is set, they can also be queried as `namespace.table`."""

    spark: SparkSession
    folder: str
    namespace: str | None = None

    def __post_init__(self):
        if self.namespace is not None:
            _validate_name(self.namespace)

    @classmethod
    def scratch(cls, spark: SparkSession, namespace: str | None = None) -> Warehouse:
        """Create an empty warehouse in shared storage that is deleted when the application exits."""
        return cls(spark, create_scratch_dir(spark), namespace)

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        derive: Derivation | None = None,
    ) -> StoredTable:
        """Open a table at its latest version. `partition_by` applies only if the table does not exist yet.

        `derive` recomputes derived columns at write time, so they do not need to be shuffled.
        """
        _validate_name(name)
        return StoredTable(self, name, partition_by, derive)


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a table.

    `load` uniquely identifies the write that created the version. `source` is the writer's description of
    the input data. `last_batch` identifies the last streaming micro-batch included in the version.
    """

    version: int
    load: str
    schema: str
    partition_by: tuple[str, ...]
    folders: tuple[str, ...]
    source: str | None
    last_batch: str | None = None


class StoredTable:
    """A table snapshot at the version this instance last read or wrote.

    Partition columns must be calendar values (dates or integers), which keeps the partition count low.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        partition_by: Sequence[str],
        derive: Derivation | None = None,
    ):
        self.name = name
        self.location = Location.of(warehouse.spark, warehouse.folder) / name
        self.manifest = self._latest_manifest()
        self.partition_by = (
            self.manifest.partition_by if self.manifest else tuple(partition_by)
        )
        self._warehouse = warehouse
        self._derive = derive
        self._written: set[str] = set()
        self._superseded: deque[set[str]] = deque()

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version."""
        return self.manifest is not None

    @property
    def source(self) -> str | None:
        """The description of the input data recorded by the last write."""
        return self.manifest.source if self.manifest else None

    @property
    def last_batch(self) -> str | None:
        """The last micro-batch committed since the table was fully overwritten."""
        return self.manifest.last_batch if self.manifest else None

    def require(self) -> StoredTable:
        """Return this table. Raises `FileNotFoundError` if it does not exist."""
        if not self.exists:
            raise FileNotFoundError(f"No table is stored at {self.location}.")
        return self

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, preserving the written column order."""
        manifest = self.require().manifest
        folders = tuple(_filter_by_partitions(manifest.folders, partitions))
        return _cached_scan(
            self._warehouse.spark, str(self.location), manifest.schema, folders
        )

    def partitions_of(self, df: DataFrame) -> set[str] | None:
        """Return the partitions that `df` touches, or None (the whole table) if the table is unpartitioned."""
        if not self.partition_by:
            return None
        path_segments = (
            F.concat(
                F.lit(f"{column}="),
                F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION)),
            )
            for column in self.partition_by
        )
        paths_df = (
            df.select(*self.partition_by)
            .distinct()
            .select(F.concat_ws("/", *path_segments))
        )
        return {path for (path,) in paths_df.collect()}

    def create(self, df: DataFrame) -> StoredTable:
        """Write `df` as a new table. Raises `FileExistsError` if the table already exists."""
        if self.exists:
            raise FileExistsError(f"A table is already stored at {self.location}.")
        return self.replace(df)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        source: str | None = None,
        batch: str | None = None,
    ) -> StoredTable:
        """Atomically overwrite the whole table, or the given partitions, with `df`."""
        existing = set(self.manifest.folders if self.manifest else ())
        dropped = set(_filter_by_partitions(existing, partitions))
        load = f"load={uuid4()}"
        added = self._write(df, load)
        if unexpected := added - set(_filter_by_partitions(added, partitions)):
            raise ValueError(
                f"Rows fall outside the partitions to be replaced: {sorted(map(_get_partition_path, unexpected))}"
            )
        manifest = Manifest(
            version=self.manifest.version + 1 if self.manifest else 1,
            load=load,
            schema=df.schema.json(),
            partition_by=self.partition_by,
            folders=tuple(sorted((existing - dropped) | added)),
            source=source,
            last_batch=batch or (None if partitions is None else self.last_batch),
        )
        self._manifest_file(manifest.version).create_text(json.dumps(asdict(manifest)))
        self.manifest = manifest
        self.register()
        self._tidy(added, dropped)
        return self

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        source: str | None = None,
    ) -> StoredTable:
        """Overwrite only the partitions that `df` touches with `merge_fn(existing_df, df)`.

        `df` is evaluated twice, so it should be materialized or cheap to compute.
        """
        if not self.exists:
            return self.replace(df, source=source)
        partitions = self.partitions_of(df)
        return self.replace(merge_fn(self.read(partitions), df), partitions, source)

    def upsert(self, df: DataFrame, key: str, source: str | None = None) -> StoredTable:
        """Upsert `df` by `key`, matching existing rows only within the partitions that `df` touches."""
        return self.merge(
            df,
            lambda existing_df, new_df: new_df.unionByName(
                existing_df.join(new_df, key, "left_anti")
            ),
            source,
        )

    def register(self) -> None:
        """Register the current version in the session catalog, if the warehouse has a namespace."""
        if self._warehouse.namespace is None or self.manifest is None:
            return
        root = str(self.location)
        register_table(
            self._warehouse.spark,
            self._warehouse.namespace,
            self.name,
            StructType.fromJson(json.loads(self.manifest.schema)),
            self.partition_by,
            root,
            {
                _get_partition_path(folder): f"{root}/{folder}"
                for folder in self.manifest.folders
            },
        )

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories, which a retention job may delete while no writer is active."""
        if not self.location.exists():
            return []
        referenced = set(self.manifest.folders if self.manifest else ())
        loads = [
            name for name in self.location.subfolders() if name.startswith("load=")
        ]
        return [
            f"{self.location}/{folder}"
            for folder in sorted(self._partition_folders(loads) - referenced)
        ]

    def _write(self, df: DataFrame, load: str) -> set[str]:
        if self.partition_by:
            # Rebalance to avoid small files and to split large partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self._derive:
            df = self._derive(df)
        df.write.partitionBy(*self.partition_by).parquet(str(self.location / load))
        return self._partition_folders([load])

    def _partition_folders(self, loads: list[str]) -> set[str]:
        folders = loads
        for _ in self.partition_by:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in (self.location / parent).subfolders()
            ]
        return set(folders)

    def _tidy(self, added: set[str], dropped: set[str]) -> None:
        """Delete superseded directories past the retention limit, but only those written by this instance."""
        self._superseded.append(dropped & self._written)
        self._written = (self._written - dropped) | added
        if len(self._superseded) > KEPT_VERSIONS:
            for folder in self._superseded.popleft():
                (self.location / folder).remove()

    def _manifest_file(self, version: int) -> Location:
        return self.location / f"_manifests/{version:010}.json"

    def _latest_manifest(self) -> Manifest | None:
        """Load the latest manifest, if any. Versions are contiguous, so a binary search avoids listing them all."""

        def is_missing(version: int) -> bool:
            return not self._manifest_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if version == 0:
            return None
        fields = json.loads(self._manifest_file(version).read_text())
        return Manifest(
            **{
                key: tuple(value) if isinstance(value, list) else value
                for key, value in fields.items()
            }
        )


def _validate_name(name: str) -> None:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must be a letter followed by letters, digits or underscores."
        )


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


def _filter_by_partitions(
    folders: Collection[str], partitions: Collection[str] | None
) -> list[str]:
    return [
        folder
        for folder in folders
        if partitions is None or _get_partition_path(folder) in partitions
    ]


@lru_cache(maxsize=32)
def _cached_scan(
    spark: SparkSession, root: str, schema_json: str, folders: tuple[str, ...]
) -> DataFrame:
    """Scan the given directories. They are immutable, so reads of the same version share a cached file listing."""
    schema = StructType.fromJson(json.loads(schema_json))
    if not folders:
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        # limit(0) tells the optimizer the relation is empty. It would otherwise plan joins on these literals.
        return spark.range(0).select(*null_columns).limit(0)
    reader = spark.read.schema(schema).option("basePath", root)
    return reader.parquet(*(f"{root}/{folder}" for folder in folders)).select(
        *schema.names
    )
