"""Register stored tables in the session catalog so they can be queried with SQL."""

import posixpath
from collections.abc import Mapping, Sequence
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Spark's placeholder for a null partition value in a directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Registering a version takes several statements, which must not interleave across threads.
_REGISTRATION_LOCK = Lock()


def register_table(
    spark: SparkSession,
    namespace: str,
    name: str,
    schema: StructType,
    partition_by: Sequence[str],
    root: str,
    partition_locations: Mapping[str, str],
) -> None:
    """Register a table version under `name`, replacing any earlier version.

    `name` is a view. Each version is first fully registered as the external table `<name>__<number>`. The view
    is then swapped atomically, so readers never see a missing or partially registered table.

    `partition_locations` maps each partition, such as 'year=2020/week_number=25', to its directory. An
    unpartitioned table has a single entry keyed by the empty string.
    """
    if partition_by:
        storage_clause = f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION {_quote_sql_string(root)}"
    else:
        storage_clause = f"LOCATION {_quote_sql_string(partition_locations[''])}"
    with _REGISTRATION_LOCK:
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {_quote_sql_string(posixpath.dirname(root))}"
        )
        versions = _list_versions(spark, namespace, name)
        versioned_table = f"`{namespace}`.`{name}__{max(versions, default=0) + 1}`"
        spark.sql(
            f"CREATE TABLE {versioned_table} ({schema.toNullable().toDDL()}) USING parquet {storage_clause}"
        )
        if partition_by and partition_locations:
            partition_clauses = (
                f"PARTITION ({_format_partition_spec(key)}) LOCATION {_quote_sql_string(path)}"
                for key, path in partition_locations.items()
            )
            spark.sql(
                f"ALTER TABLE {versioned_table} ADD {' '.join(partition_clauses)}"
            )
        _replace_view(spark, namespace, name, versioned_table)
        # Keep the previous version registered for in-flight readers.
        for version in versions[:-1]:
            if (
                _get_table_type(
                    spark, stale_table := f"`{namespace}`.`{name}__{version}`"
                )
                == "EXTERNAL"
            ):
                spark.sql(f"DROP TABLE {stale_table}")


def _list_versions(spark: SparkSession, namespace: str, name: str) -> list[int]:
    tables = spark.sql(f"SHOW TABLES IN `{namespace}` LIKE '{name}__*'").collect()
    suffixes = (table.tableName[len(name) + 2 :] for table in tables)
    return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


def _replace_view(
    spark: SparkSession, namespace: str, name: str, versioned_table: str
) -> None:
    """Point the view at `versioned_table`. A conflicting table is renamed, since dropping it could delete data."""
    view = f"`{namespace}`.`{name}`"
    table_type = _get_table_type(spark, view)
    if table_type not in (None, "VIEW"):
        spark.sql(
            f"ALTER TABLE {view} RENAME TO `{namespace}`.`{name}_replaced_{uuid4().hex[:8]}`"
        )
    spark.sql(
        f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {view} AS SELECT * FROM {versioned_table}"
    )


def _get_table_type(spark: SparkSession, table: str) -> str | None:
    return (
        spark.catalog.getTable(table).tableType
        if spark.catalog.tableExists(table)
        else None
    )


def _format_partition_spec(partition: str) -> str:
    pairs = (segment.split("=") for segment in partition.split("/"))
    return ", ".join(
        f"{key} = {'NULL' if value == NULL_PARTITION else _quote_sql_string(value)}"
        for key, value in pairs
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
