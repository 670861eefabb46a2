"""Tests for the CLI commands and the exit codes they return to a scheduler."""

import shlex
import uuid

import pyarrow.parquet as pq
import pytest

from ordermill.cli import main
from ordermill.registry import QUERIES
from ordermill.storage.warehouse import Warehouse
from tests.support import (
    create_arrow_table,
    build_csv_body,
    line,
    get_run_timestamp,
    order,
    simulate_restart,
    collect_sorted_rows,
    write_dataset,
)


@pytest.fixture
def stored(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "tables"), f"cli_{uuid.uuid4().hex}")


@pytest.fixture
def run(spark, stored):
    """Return a CLI runner that clears the catalog before each command to simulate a new application."""

    def run_command(name, *args):
        simulate_restart(stored)
        warehouse_args = ["--root", stored.root.path, "--target", stored.target]
        return main([name, *warehouse_args, *map(str, args)], spark)

    return run_command


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["load", "--root", "tables"],
        ["load", "--root", "tables", "--run-at", "soon", "a.csv"],
        ["build", "--root", "tables", "--target", "Not Valid"],
        ["query", "no_such_query", "folder"],
    ],
)
def test_bad_usage_exits_with_2(arguments):
    assert main(arguments) == 2


def test_help_describes_every_query(capsys):
    assert main(["query", "--help"]) == 0
    help_text = capsys.readouterr().out
    assert [
        name
        for name, query in QUERIES.items()
        if name not in help_text or not query.__doc__
    ] == []


def test_end_to_end_from_csv_to_query_results(run, tmp_path, capsys):
    orders = [order("S1"), order("S2", [line("B1", 1, 99, "Tray")])]
    (tmp_path / "a.csv").write_text(build_csv_body(orders))
    assert run("run", (tmp_path / "a.csv").as_uri(), tmp_path / "a.csv") == 2
    assert run("run", (tmp_path / "a.csv").as_uri()) == 0
    assert run("check") == 0
    assert run("ask", "Which product had the highest revenue?") == 0
    assert "Tray" in capsys.readouterr().out
    assert run("ask", "Who bought the most B1 since 2025?") == 0
    (printed_command,) = [
        text for text in capsys.readouterr().out.splitlines() if "ordermill" in text
    ]
    assert run(*shlex.split(printed_command)[1:]) == 0
    assert "|K1 " in capsys.readouterr().out
    assert run("catalog") == 0
    assert run("ask", "What is the weather like?") == 1
    assert run("metrics", "margin") == 2
    output_path = tmp_path / "figures"
    assert (
        run("metrics", *"sales --by sku --where sku = B1 --output".split(), output_path)
        == 0
    )
    assert pq.read_table(output_path).to_pylist() == [
        {"product_id": "B1", "total_revenue": 99}
    ]


@pytest.mark.parametrize("mode", [[], ["--single-line"]])
def test_invalid_extract_exits_with_1_and_preserves_raw_table(
    run, stored, tmp_path, mode
):
    bodies = {
        "good": build_csv_body([order("S1")]),
        "empty": "",
        "header": build_csv_body([]),
        "ragged": build_csv_body([order("S2")]) + "made,up\n",
    }
    for name, body in bodies.items():
        (tmp_path / name).write_text(body)
    exit_codes = [run("load", tmp_path / name, *mode) for name in [*bodies, "absent"]]
    assert exit_codes == [0, 1, 1, 1, 1]
    assert run("load", tmp_path / "good", "--run-at", "2020-01-01", *mode) == 1
    assert collect_sorted_rows(
        simulate_restart(stored).table("raw", "orders_raw").read(), "order_id"
    ) == [("S1",)]


def test_checked_build_with_errors_exits_with_1_and_writes_report(
    run, stored, tmp_path
):
    write_dataset(tmp_path, {"order_extract": [order("S1"), order("S1")]})
    assert run("build") == 1
    assert (
        run("build", "--checked", "--extract", tmp_path / "order_extract.parquet") == 1
    )
    failed_checks_df = stored.read("quality", "quality_report").where(
        "status = 'error'"
    )
    assert collect_sorted_rows(failed_checks_df, "check_type", "column_name") == [
        ("unique", "order_id")
    ]


def test_monitor_fails_on_overdue_load_and_stale_marts(run, tmp_path):
    write_dataset(tmp_path, {"order_extract": [order("S1"), order("S2", [])]})
    assert run("trusted", tmp_path / "order_extract.parquet") == 0
    assert run("monitor") == 0
    assert run("monitor", "--feed", tmp_path / "order_feed.parquet") == 1
    (tmp_path / "a.csv").write_text(build_csv_body([order("S3")]))
    assert (run("load", tmp_path / "a.csv"), run("monitor")) == (0, 1)


def test_merge_compact_history_and_stream_commands(run, stored, tmp_path):
    feed_rows = [order("S2", customer_id="K2", _loaded_at=get_run_timestamp(1))]
    write_dataset(tmp_path, {"order_extract": [order("S1")], "order_feed": feed_rows})
    (tmp_path / "feed").mkdir()
    pq.write_table(
        pq.read_table(tmp_path / "order_feed.parquet"), tmp_path / "feed" / "1.parquet"
    )
    assert (
        run("merge", tmp_path / "feed", "--extract", tmp_path / "order_extract.parquet")
        == 0
    )
    assert collect_sorted_rows(
        stored.read("merged", "agg_weekly_product_sales"), "order_count"
    ) == [(2,)]
    assert (run("compact", "merged", "runs"), run("compact", "merged", "orders")) == (
        2,
        0,
    )
    assert collect_sorted_rows(stored.read("merged", "orders"), "order_id") == [
        ("S1",),
        ("S2",),
    ]
    assert run("history", tmp_path / "feed") == 0
    assert collect_sorted_rows(
        stored.read("staging", "stg_latest_orders"), "order_id"
    ) == [("S2",)]
    assert run("stream", "customers", tmp_path / "feed") == 0
    assert collect_sorted_rows(stored.read("live", "dim_customer"), "customer_id") == [
        ("K2",)
    ]


def test_deliveries_builds_validated_marts_from_feed_and_landing_dirs(
    run, stored, tmp_path
):
    feed_dir = tmp_path / "feed"
    landing_dir = tmp_path / "landing"
    for directory in (feed_dir, landing_dir):
        directory.mkdir()
    feed_table = create_arrow_table(
        "order_feed", [order("S1", _loaded_at=get_run_timestamp(1))]
    )
    pq.write_table(feed_table, feed_dir / "1.parquet")
    (landing_dir / "orders_1.csv").write_text(build_csv_body([order("S2")]))
    assert run("deliveries", feed_dir, landing_dir, "--buckets", 2) == 0
    assert collect_sorted_rows(
        stored.read("delivered", "agg_weekly_product_sales"), "order_count"
    ) == [(2,)]
    assert (
        stored.read("delivered", "quality_report").where("status = 'pass'").count()
        == 102
    )


def test_unused_lists_replaced_versions_without_deleting_them(spark, stored, capsys):
    table = stored.table("marts", "numbers")
    table.replace(spark.range(1))
    table.replace(spark.range(5))
    assert main(["unused", "--root", stored.root.path], spark) == 0
    (unused_path,) = capsys.readouterr().out.splitlines()
    assert collect_sorted_rows(spark.read.parquet(unused_path)) == [(0,)]


def test_query_writes_full_result_and_fails_if_output_exists(spark, datasets, tmp_path):
    output_path = str(tmp_path / "out")
    arguments = [
        "query",
        "source_freshness",
        datasets["awkward"],
        "--output",
        output_path,
    ]
    assert (main(arguments, spark), main(arguments, spark)) == (0, 1)
    assert len(pq.read_table(output_path)) == 3
