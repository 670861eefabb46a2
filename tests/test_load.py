"""Loading a full extract replaces the raw table atomically.

The invalid responses are synthetic.
"""

import pytest

from ordermill.errors import InvalidExtractError
from ordermill.models.catalog import RAW
from ordermill.operators.audit import find_malformed_json_rows
from ordermill.plans.load import group_downloads_by_run, load_extract, load_runs
from ordermill.storage.tables import StagingTable
from tests.support import (
    Stopped,
    build_csv_body,
    create_df,
    get_run_timestamp,
    order,
    simulate_restart,
    collect_sorted_rows,
    inject_commit_failure,
)


def load(warehouse, run_number, orders, status=200):
    download = (
        run_number,
        get_run_timestamp(run_number),
        "https://shop.test/orders.csv",
        status,
        build_csv_body(orders),
    )
    runs = group_downloads_by_run(
        create_df(warehouse.spark, "extract_downloads", [download])
    )
    return load_runs(warehouse, runs)


def raw_rows(warehouse):
    return collect_sorted_rows(
        warehouse.table("raw", RAW).read(), "order_id", "_loaded_at"
    )


def list_staging_tables(warehouse):
    tables = warehouse.spark.catalog.listTables(f"{warehouse.target}_raw", "*staging*")
    return [table.name for table in tables]


def test_load_replaces_all_rows_and_is_idempotent(warehouse):
    load(warehouse, 1, [order("S1"), order("S2")])
    load(warehouse, 2, [order("S3")])
    assert load(simulate_restart(warehouse), 2, [order("S3")]) == []
    assert raw_rows(simulate_restart(warehouse)) == [("S3", get_run_timestamp(2))]
    assert warehouse.folder("raw", f"{RAW}_staging").names() == []


def test_failed_run_preserves_snapshot_and_staging_table(spark, warehouse):
    load(warehouse, 1, [order("S1")])
    (failed_run,) = load(warehouse, 2, [order("S2"), order("S3", order_items="[{")])
    assert failed_run[1:5] == ("malformed_json", 2, 1, get_run_timestamp(1))
    assert raw_rows(warehouse) == [("S1", get_run_timestamp(1))]
    (staging_table,) = list_staging_tables(warehouse)
    assert collect_sorted_rows(
        find_malformed_json_rows(warehouse.read("raw", staging_table)), "order_id"
    ) == [("S3",)]
    assert spark.read.parquet(failed_run.kept_staging).count() == 2


def test_out_of_order_run_is_rejected_and_logged(warehouse):
    load(warehouse, 1, [order("S1")], status=503)
    load(warehouse, 3, [order("S3")])
    outcomes = [
        result.outcome
        for run_number in (1, 2, 3)
        for result in load(warehouse, run_number, [order("S9")])
    ]
    assert outcomes == ["fetch_error", "outdated"]
    log_rows = collect_sorted_rows(
        warehouse.read("raw", "load_runs"), "run_at", "outcome"
    )
    assert log_rows == [
        (get_run_timestamp(1), "fetch_error"),
        (get_run_timestamp(2), "outdated"),
        (get_run_timestamp(3), "loaded"),
    ]
    assert raw_rows(warehouse) == [("S3", get_run_timestamp(3))]


def test_failed_run_can_be_retried(warehouse):
    (failed_run,) = load(warehouse, 1, [order("S1")], status=503)
    assert (failed_run.outcome, raw_rows(warehouse)) == ("fetch_error", [])
    load(warehouse, 1, [order("S1")])
    assert raw_rows(warehouse) == [("S1", get_run_timestamp(1))]
    log_df = warehouse.read("raw", "load_runs")
    assert collect_sorted_rows(log_df, "run_at", "outcome") == [
        (get_run_timestamp(1), "loaded")
    ]


def test_load_fails_on_staging_row_count_mismatch(warehouse, monkeypatch):
    load(warehouse, 1, [order("S1")])
    original_create = StagingTable.create
    monkeypatch.setattr(
        StagingTable, "create", lambda *args: original_create(*args).limit(1)
    )
    with pytest.raises(OSError, match="1 of the 2 records"):
        load(warehouse, 2, [order("S2"), order("S3")])
    assert raw_rows(warehouse) == [("S1", get_run_timestamp(1))]
    assert len(list_staging_tables(warehouse)) == 1


@pytest.mark.parametrize("table", [RAW, "load_runs"])
def test_interrupted_load_completes_on_rerun(warehouse, table):
    inject_commit_failure(warehouse.table("raw", table))
    with pytest.raises(Stopped):
        load(warehouse, 1, [order("S1")])
    warehouse = simulate_restart(warehouse)
    load(warehouse, 1, [order("S1")])
    assert raw_rows(warehouse) == [("S1", get_run_timestamp(1))]
    assert collect_sorted_rows(
        warehouse.read("raw", "load_runs"), "outcome", "raw_rows"
    ) == [("loaded", 1)]


def test_empty_extract_does_not_overwrite_snapshot(spark, warehouse):
    load_extract(
        warehouse,
        create_df(spark, "order_extract", [order("S1")]),
        get_run_timestamp(0),
    )
    with pytest.raises(InvalidExtractError):
        load_extract(
            warehouse, create_df(spark, "order_extract", []), get_run_timestamp(1)
        )
    (rejected_run,) = load(warehouse, 2, [])
    assert rejected_run[1:5] == ("no_rows", None, 1, get_run_timestamp(0))
    assert raw_rows(warehouse) == [("S1", get_run_timestamp(0))]
