"""Tests for warehouse tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.comparing import assert_rows
from tests.support.settings import stopping_at
from tillshift import Warehouse
from tillshift.operators.hierarchy import roll_up
from tillshift.sources import warehouse as storage
from tillshift.sources.files import Location
from tillshift.sources.scratch import (
    materialize,
    release,
    get_checkpoint_dir,
    temporary_results,
)


def create_df(spark, *rows):
    values = ", ".join(
        f"(INT({'NULL' if year is None else year}), {value})" for year, value in rows
    )
    return spark.sql(f"VALUES {values} AS rows (year, value)")


def data_files(warehouse) -> set[Path]:
    return set(Path(warehouse.folder).rglob("*.parquet"))


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    table = warehouse.table("t", ["year"]).replace(
        create_df(spark, (2018, 1), (2019, 2), (2020, 3), (None, 4))
    )
    unaffected_files = set(table.read({"year=2018"}).inputFiles())
    target_partitions = table.partitions_of(
        create_df(spark, (2019, 0), (2020, 0), (None, 0))
    )
    table.replace(create_df(spark, (2020, 30), (None, 40)), target_partitions)
    reloaded_df = warehouse.table("t").read()
    assert_rows(reloaded_df, [(2018, 1), (2020, 30), (None, 40)])
    assert unaffected_files and unaffected_files < set(reloaded_df.inputFiles())


def test_partition_overwrite_rejects_rows_outside_target_partitions(spark, warehouse):
    table = warehouse.table("t", ["year"]).replace(create_df(spark, (2019, 1)))
    with pytest.raises(ValueError, match="year=2019"):
        table.replace(create_df(spark, (2019, 2)), {"year=2020"})
    assert_rows(warehouse.table("t").read(), [(2019, 1)])


def test_interrupted_write_leaves_table_unchanged_and_is_listed_as_unused(
    spark, warehouse
):
    warehouse.table("t").replace(create_df(spark, (2020, 1)))
    with stopping_at("t"):
        warehouse.table("t").replace(create_df(spark, (2020, 2)))
    assert_rows(warehouse.table("t").read(), [(2020, 1)])
    (orphaned_dir,) = warehouse.table("t").unused_folders()
    assert_rows(spark.read.parquet(orphaned_dir), [(2020, 2)])


def test_stale_writer_fails_instead_of_overwriting_concurrent_commit(spark, warehouse):
    stale_writer = warehouse.table("t")
    warehouse.table("t").replace(create_df(spark, (2020, 1)))
    with pytest.raises(FileExistsError):
        stale_writer.replace(create_df(spark, (2020, 2)))
    assert_rows(warehouse.table("t").read(), [(2020, 1)])


def test_create_fails_on_existing_table_and_read_fails_on_missing_table(
    spark, warehouse
):
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").read()
    warehouse.table("t").create(create_df(spark, (2020, 1)))
    with pytest.raises(FileExistsError):
        warehouse.table("t").create(create_df(spark, (2020, 2)))


def test_long_lived_writer_deletes_only_its_own_expired_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "KEPT_VERSIONS", 1)
    warehouse.table("t", ["year"]).replace(create_df(spark, (2020, 0)))
    previous_run_files = data_files(warehouse)
    table = warehouse.table("t").replace(create_df(spark, (2019, 1), (2020, 1)))
    for value in range(2, 6):
        previous_version_df = table.read()
        table.replace(create_df(spark, (2020, value)), {"year=2020"})
        assert warehouse.table("t").manifest == table.manifest
    assert_rows(table.read(), [(2019, 1), (2020, 5)])
    assert_rows(previous_version_df, [(2019, 1), (2020, 4)])
    assert previous_run_files < data_files(warehouse)
    assert len(data_files(warehouse)) == 4


@pytest.mark.parametrize("partition_by", [[], ["year"]])
def test_catalog_reflects_latest_table_version(spark, tmp_path, partition_by):
    table = Warehouse(spark, str(tmp_path / "it's here"), "followed").table(
        "t", partition_by
    )
    table.replace(create_df(spark, (2019, 1), (None, 2)))
    assert_rows(spark.sql("SELECT year, value FROM followed.t"), [(2019, 1), (None, 2)])
    table.upsert(create_df(spark, (2020, 3), (None, 2)), "value")
    assert_rows(
        spark.sql("SELECT year, value FROM followed.t"),
        [(2019, 1), (None, 2), (2020, 3)],
    )
    table.replace(table.read().limit(0))
    assert spark.table("followed.t").isEmpty()
    assert table.read().dtypes == [("year", "int"), ("value", "int")]


def test_catalog_update_is_atomic_for_sql_readers(spark, tmp_path, monkeypatch):
    table = (
        Warehouse(spark, str(tmp_path), "watched")
        .table("t", ["year"])
        .replace(create_df(spark, (2019, 1)))
    )
    updated_df = create_df(spark, (2019, 2), (2020, 3))
    original_sql = spark.sql
    observed_totals = set()

    def run_sql_and_record_total(statement: str):
        result = original_sql(statement)
        observed_totals.add(original_sql("SELECT sum(value) FROM watched.t").first()[0])
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_record_total)
    table.replace(updated_df).replace(updated_df)
    assert observed_totals == {1, 5}
    assert {entry.name for entry in spark.catalog.listTables("watched")} == {
        "t",
        "t__2",
        "t__3",
    }


def test_conflicting_managed_table_is_renamed_without_data_loss(spark, tmp_path):
    spark.sql("CREATE NAMESPACE occupied")
    create_df(spark, (2019, 1)).write.saveAsTable("occupied.t")
    Warehouse(spark, str(tmp_path), "occupied").table("t").replace(
        create_df(spark, (2020, 2))
    )
    (backup_name,) = (
        table.name
        for table in spark.catalog.listTables("occupied")
        if table.tableType == "MANAGED"
    )
    assert_rows(spark.table("occupied.t"), [(2020, 2)])
    assert_rows(spark.table(f"occupied.{backup_name}"), [(2019, 1)])


@pytest.mark.parametrize("name", ["", "..", "a/b", "a`b"])
def test_unsafe_table_names_are_rejected(warehouse, name):
    with pytest.raises(ValueError, match="must be a letter"):
        warehouse.table(name)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = str(Location.of(spark, get_checkpoint_dir(spark)))
    assert files and all(
        str(Location.of(spark, path)).startswith(checkpoint_dir) for path in files
    )


def test_intermediate_results_are_released_after_their_last_use(spark):
    checkpoint_dir = Location.of(spark, get_checkpoint_dir(spark))
    retained_df = materialize(spark.range(3))
    initial_dirs = set(checkpoint_dir.subfolders())
    with temporary_results():
        materialize(retained_df)
    release(materialize(retained_df), retained_df.select("id"))
    assert set(checkpoint_dir.subfolders()) == initial_dirs and retained_df.count() == 3

    chain_df = spark.range(9).selectExpr(
        "string(id) AS area", "string(id + 1) AS parent_area", "1 AS figure"
    )
    assert (
        roll_up(chain_df, chain_df, ["figure"]).filter("area = '9'").first().figure == 9
    )
    assert len(set(checkpoint_dir.subfolders()) - initial_dirs) == 1


def mock_session_without_shared_dir(master: str) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session_without_shared_dir("yarn"))


def test_local_session_creates_and_reuses_checkpoint_dir_when_unset():
    session = mock_session_without_shared_dir("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    assert (
        Path(checkpoint_dir).is_dir() and get_checkpoint_dir(session) == checkpoint_dir
    )
