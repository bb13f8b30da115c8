"""Tests for output tables and their working directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from prefmatch.operators.joins import fits_broadcast
from prefmatch.sources import schemas, tables
from prefmatch.sources.folders import (
    exists,
    materialize,
    releasing_working_folders,
    create_working_folder,
)
from prefmatch.sources.tables import KeyedTable, AggregateTable, Table
from tests.builders import make_df
from tests.comparing import rows
from tests.failures import failing_writes

SCHEMA = schemas.columns(key=schemas.TEXT, value=schemas.NUMBER)


@pytest.fixture
def records(spark):
    return lambda *pairs: make_df(spark, SCHEMA, pairs)


def read_sorted_rows(table: Table) -> list[tuple]:
    return sorted(rows(table.read()).elements())


def test_append_is_atomic_and_idempotent_per_label(spark, tmp_path, records):
    table = Table(spark, f"{tmp_path}/log", SCHEMA)
    with failing_writes("log"), pytest.raises(OSError):
        table.append(records(("a", 1)), "first")
    assert (read_sorted_rows(table), table.has("first"), table.last_label()) == (
        [],
        False,
        None,
    )
    table.append(records(("a", 2)), "first")
    table.append(records(("a", 3)), "first")
    assert read_sorted_rows(table) == [("a", 2)]


def test_read_is_isolated_from_later_writes(spark, tmp_path, records):
    table = Table(spark, str(tmp_path), SCHEMA, seed=records(("seeded", 0)))
    table.append(records(("a", 1)), "first")
    earlier_df = table.read()
    table.append(records(("b", 2)), "second")
    table.compact()
    assert (
        sorted(rows(earlier_df))
        == read_sorted_rows(table.before("second"))
        == [("a", 1), ("seeded", 0)]
    )
    assert sorted(rows(table.appended()).elements()) == [("a", 1), ("b", 2)]
    assert read_sorted_rows(table) == [("a", 1), ("b", 2), ("seeded", 0)]


def test_replace_drops_all_previous_rows_for_key(spark, tmp_path, records):
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        records(("a", 1), ("b", 1), ("c", 1)),
        keys=["key"],
    )
    table.replace(
        records(("a", 2), ("a", 3), ("d", 1)), "first", clearing=records(("a",), ("b",))
    )
    assert read_sorted_rows(table) == [("a", 2), ("a", 3), ("c", 1), ("d", 1)]
    table.replace(records(("a", 4), ("b", 5)), "second")
    assert read_sorted_rows(table) == [("a", 4), ("b", 5), ("c", 1), ("d", 1)]


def test_merge_keeps_latest_values_and_does_not_restore_deleted_values(
    spark, tmp_path, records
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        records(("a", 1), ("b", 1), ("c", 1)),
        keys=["key"],
    )
    table.replace(records(("a", 2)), "first", clearing=records(("a",), ("b",)))
    table.merge(records(("a",), ("b",), ("c",)).select("key"), "second")
    assert rows(table.written("second")) == {
        ("a", 2, "updated"): 1,
        ("b", None, "inserted"): 1,
        ("c", 1, "updated"): 1,
    }


def test_snapshots_bound_number_of_directories_read(
    spark, tmp_path, records, monkeypatch
):
    monkeypatch.setattr(tables, "WRITES_PER_SNAPSHOT", 2)
    keyed_table = KeyedTable(spark, f"{tmp_path}/keyed", SCHEMA, keys=["key"])
    sum_table = AggregateTable(
        spark, f"{tmp_path}/summed", SCHEMA, keys=["key"], combine={"value": F.sum}
    )
    for table in (keyed_table, sum_table):
        for i in (1, 2, 3, 1):
            table.merge(records(("all", i), (f"only{i}", i)), f"write{i}")
        assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    unique_key_rows = [("only1", 1), ("only2", 2), ("only3", 3)]
    assert (read_sorted_rows(keyed_table), read_sorted_rows(sum_table)) == (
        [("all", 3), *unique_key_rows],
        [("all", 6), *unique_key_rows],
    )


def test_ordered_table_compacts_with_bounded_write_amplification(
    spark, tmp_path, records, monkeypatch
):
    monkeypatch.setattr(tables, "WRITES_PER_SNAPSHOT", 4)
    table = Table(spark, str(tmp_path), SCHEMA, order=["value"])
    for i in range(16):
        table.append(records(("a", i)), f"write{i}")
        assert len({Path(file).parent for file in table.read().inputFiles()}) < 4
    assert (
        read_sorted_rows(table)
        == sorted(rows(table.appended()).elements())
        == [("a", i) for i in range(16)]
    )
    assert table.last_label() == "write15"
    assert spark.read.parquet(f"{tmp_path}/*").count() <= 4 * 16


@pytest.mark.parametrize("label", ["../elsewhere", "", tables.SNAPSHOT])
def test_rejects_path_traversal_empty_and_reserved_labels(
    spark, tmp_path, records, label
):
    with pytest.raises(ValueError, match="label"):
        Table(spark, str(tmp_path), SCHEMA).append(records(), label)


def test_materialize_writes_to_shared_checkpoint_dir(spark, records):
    checkpoint_root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or Path(create_working_folder(spark, "probe")).parent.name
    )
    assert all(
        checkpoint_root in file
        for file in materialize(records(("a", 1)), "test").inputFiles()
    )


def test_cleanup_deletes_only_directories_created_inside_context(spark):
    outer_dir = create_working_folder(spark, "test")
    with releasing_working_folders(spark):
        inner_dir = create_working_folder(spark, "test")
    assert (exists(spark, outer_dir), exists(spark, inner_dir)) == (True, False)


def test_cluster_without_shared_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_working_folder(cluster_session, "test")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        fits_broadcast(SimpleNamespace(sparkSession=cluster_session))
