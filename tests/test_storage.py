"""Tests for atomic writes, idempotent replays, restart recovery and protection of unowned data."""

from os.path import relpath
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from ordermill.errors import TableNameConflictError, MissingTableError
from ordermill.session import create_local_dataframe
from ordermill.storage.folders import checkpoint, get_checkpoint_folder
from ordermill.storage.warehouse import Warehouse, unused_folders
from tests.support import (
    Stopped,
    simulate_restart,
    collect_sorted_rows,
    inject_commit_failure,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "key string, value int")


def test_failed_write_preserves_existing_rows_and_leaves_no_orphan_files(
    spark, warehouse
):
    table = warehouse.table("marts", "numbers")
    table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('no')) AS id")
        )
    assert collect_sorted_rows(warehouse.read("marts", "numbers")) == [(0,), (1,)]
    assert table.unused_folders() == []


def test_uncommitted_write_is_not_visible(spark, warehouse):
    table = warehouse.table("marts", "numbers")
    inject_commit_failure(table, after=1)
    table.replace(spark.range(1))
    with pytest.raises(Stopped):
        table.replace(spark.range(5))
    assert collect_sorted_rows(
        simulate_restart(warehouse).table("marts", "numbers").read()
    ) == [(0,)]
    assert len(unused_folders(spark, warehouse.root.path)) == 1


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse, pairs):
    table = warehouse.table("marts", "numbers")
    first_df = table.replace(spark.range(1))
    second_df = table.replace(spark.range(5, 6))
    table.replace(pairs(("a", 1)))
    assert (collect_sorted_rows(first_df), collect_sorted_rows(second_df)) == (
        [(0,)],
        [(5,)],
    )
    assert collect_sorted_rows(warehouse.read("marts", "numbers")) == [("a", 1)]


def test_log_append_skips_replayed_batches(warehouse, pairs):
    log = warehouse.log("raw", "events")
    log.append(pairs(("a", 1)), 0)
    snapshot_df = log.read()
    log.append(pairs(("b", 2)), 1)
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]
    log = simulate_restart(warehouse).log("raw", "events")
    log.append(pairs(("b", 2)), 1)
    log.append(pairs(), 2)
    assert collect_sorted_rows(log.read()) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("listed_keys", [0, 1000], ids=["joined", "listed"])
@pytest.mark.parametrize("compacted", [True, False])
def test_upsert_replaces_all_rows_with_matching_keys(
    warehouse, pairs, monkeypatch, compacted, listed_keys
):
    monkeypatch.setattr("ordermill.storage.keyed.MAX_LISTED_KEYS", listed_keys)
    warehouse.buckets = 3
    table = warehouse.keyed("live", "lines", ["key"])
    table.upsert(pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)), None)
    table.upsert(pairs(("a", 6), (None, 7)), 0, cleared=pairs(("b", 0), ("a", 0)))
    if compacted:
        table.compact()
    table.upsert(pairs(("a", 99)), 0)
    table.upsert(pairs(("d", 8)), 1)
    table.upsert(pairs(("d", 9), ("d", 10)), 2)
    expected = [(None, 7), ("a", 6), ("c", 4), ("d", 9), ("d", 10)]
    assert collect_sorted_rows(table.read()) == expected

    # The table keeps its original bucket count even if a later job configures a different one.
    warehouse.buckets = 5
    table = simulate_restart(warehouse).keyed("live", "lines", ["key"])
    lookup_keys_df = pairs((None, 1), ("b", 8), ("d", 6), ("d", 6))
    assert collect_sorted_rows(table.read_matching(lookup_keys_df)) == [
        (None, 7),
        ("d", 9),
        ("d", 10),
    ]
    assert collect_sorted_rows(table.read()) == expected


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.table("marts", "nothing").read()


def test_managed_table_with_same_name_is_not_overwritten(spark, warehouse, pairs):
    spark.range(1).write.saveAsTable(warehouse.name("marts", "theirs"))
    with pytest.raises(TableNameConflictError):
        warehouse.table("marts", "theirs").replace(pairs(("a", 1)))
    assert collect_sorted_rows(warehouse.read("marts", "theirs")) == [(0,)]


def test_targets_with_shared_root_are_isolated(spark, tmp_path):
    root = tmp_path / "my root"
    red_warehouse = Warehouse(spark, str(root), "red")
    blue_warehouse = Warehouse(spark, relpath(root), "blue")
    red_warehouse.table("marts", "numbers").replace(spark.range(1))
    blue_warehouse.table("marts", "numbers").replace(spark.range(1, 2))
    blue_warehouse.log("marts", "events").append(spark.range(2, 3), 0)
    assert collect_sorted_rows(spark.table("red_marts.numbers")) == [(0,)]
    assert collect_sorted_rows(spark.table("blue_marts.numbers")) == [(1,)]
    assert collect_sorted_rows(spark.table("blue_marts.events"), "id") == [(2,)]


def test_warehouse_rejects_sql_injection_in_target_name(spark, tmp_path):
    with pytest.raises(ValueError, match="lower-case"):
        Warehouse(spark, str(tmp_path), "dev; DROP SCHEMA x")


def test_discard_removes_scratch_warehouse_databases_and_files(spark, warehouse):
    warehouse.table("marts", "numbers").replace(spark.range(1))
    warehouse.discard()
    assert spark.catalog.listDatabases(f"{warehouse.target}*") == []
    assert not Path(warehouse.root.absolute_path()).exists()


def test_checkpoint_writes_to_shared_folder(spark):
    (file,) = checkpoint(spark.range(3).coalesce(1)).inputFiles()
    assert get_checkpoint_folder(spark).absolute_path() in file


def mock_cluster_session(conf):
    """Return a minimal mock of a cluster SparkSession for resolving the checkpoint folder."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_uses_configured_checkpoint_folder_without_local_fallback():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_checkpoint_folder(session).path == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_cluster_session({}))
