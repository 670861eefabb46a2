"""Incremental jobs produce the same tables regardless of batching, interruptions or replays."""

import pytest
from pyspark.sql import functions as F

from ordermill.errors import LateRunError, MissingTableError, StaleTableError
from ordermill.incremental import history
from ordermill.incremental.merge import OrderMerge
from ordermill.incremental.refresh import LineFact, WeeklyReport
from ordermill.models.staging import STG_ORDERS_COLUMNS
from ordermill.operators.orders import count_items
from ordermill.sources.dataset import EXTRACT_LOADED_AT, read_order_extract, read_table
from tests.support import (
    Stopped,
    assert_same_rows,
    create_df,
    line,
    get_run_timestamp,
    order,
    simulate_restart,
    collect_sorted_rows,
    run_reference_sql,
    inject_commit_failure,
)


class FullMerge(OrderMerge):
    """An order merge that also refreshes the line fact table and the weekly report."""

    def __init__(self, warehouse):
        lines = LineFact(warehouse, self.LAYER)
        report = WeeklyReport(warehouse, self.LAYER)
        super().__init__(warehouse, [lines, report])
        self.lines = lines.table
        self.report = report.table


def create_feed_df(spark, *runs):
    rows = [
        row | {"_loaded_at": get_run_timestamp(n)}
        for n, run in enumerate(runs, 1)
        for row in run
    ]
    return create_df(spark, "order_feed", rows)


def test_merge_matches_reference_after_two_interruptions(spark, warehouse, datasets):
    dataset_dir = datasets["awkward"]
    feed_df = read_table(spark, dataset_dir, "order_feed")
    FullMerge(warehouse).start_from(
        read_order_extract(spark, dataset_dir), EXTRACT_LOADED_AT
    )
    # More runs have arrived by each restart, so no attempt sees the same batch as the one before.
    for last_run, table in [(1, "report"), (3, "orders")]:
        merge = FullMerge(simulate_restart(warehouse))
        inject_commit_failure(getattr(merge, table))
        with pytest.raises(Stopped):
            merge.apply(
                feed_df.where(F.col("_loaded_at") <= get_run_timestamp(last_run))
            )
    merge = FullMerge(simulate_restart(warehouse))
    merge.apply(feed_df, runs_per_batch=5)
    merge.apply(feed_df)

    orders_df = count_items(merge.orders.read().select(*STG_ORDERS_COLUMNS))
    assert_same_rows(
        orders_df.toArrow(), run_reference_sql(dataset_dir, "upsert_orders")
    )
    assert_same_rows(
        merge.run_counts.read().toArrow(),
        run_reference_sql(dataset_dir, "upsert_run_counts"),
    )
    assert_same_rows(
        merge.lines.read().toArrow(),
        run_reference_sql(dataset_dir, "refresh_order_lines"),
    )
    expected_report = run_reference_sql(
        dataset_dir, "agg_weekly_product_sales", on="merged_rows"
    )
    assert_same_rows(merge.report.read().toArrow(), expected_report)
    order_ids = run_reference_sql(dataset_dir, "extract_and_feed_rows")[
        "order_id"
    ].to_pylist()
    assert merge.rejected.read().count() == sum(
        not (order_id or "").strip(" ") for order_id in order_ids
    )


def test_merge_writes_only_changed_orders_and_affected_weeks(spark, warehouse):
    unchanged_order = order("S1", order_date="2025-01-08")
    order_to_update = order("S2", [line(), line("B1")])
    merge = FullMerge(warehouse)
    merge.start_from(
        create_df(spark, "order_extract", [unchanged_order, order_to_update]),
        get_run_timestamp(0),
    )
    merge.apply(
        create_feed_df(spark, [unchanged_order, order("S2", order_date="2025-03-12")])
    )

    def read_latest_batch(table):
        batch_df = spark.table(f"{table.name}_batches").where("_batch = 2")
        return collect_sorted_rows(batch_df, "split_part(_key, ':', 2)", "_cleared")

    assert read_latest_batch(merge.orders) == [("S2", False)]
    assert read_latest_batch(merge.lines) == [("S2", False), ("S2", True)]
    weeks = read_latest_batch(merge.report)
    assert weeks == [("2025-03-03", True), ("2025-03-10", False), ("2025-03-10", True)]
    load_timestamps = collect_sorted_rows(merge.orders.read(), "order_id", "_loaded_at")
    assert load_timestamps == [
        ("S1", get_run_timestamp(0)),
        ("S2", get_run_timestamp(1)),
    ]


@pytest.mark.parametrize(
    "job",
    [
        history.append_changed,
        history.extend_version_history,
        lambda warehouse, feed_df: OrderMerge(warehouse).apply(feed_df),
    ],
)
def test_late_or_partial_run_raises_error_identifying_run(spark, warehouse, job):
    OrderMerge(warehouse).start_from(
        create_df(spark, "order_extract", []), get_run_timestamp(0)
    )
    job(warehouse, create_feed_df(spark, [order("S1")], [], [order("S3")]))
    late_feed_df = create_feed_df(
        spark, [], [order("S2")], [order("S3"), order("S4")], [order("S5")]
    )
    error_pattern = "06-03 .* has 1 rows, 0 applied; .*06-04 .* has 2 rows, 1 applied"
    with pytest.raises(LateRunError, match=error_pattern):
        job(simulate_restart(warehouse), late_feed_df)
    with pytest.raises(LateRunError, match="1 rows of the feed belong to no run"):
        job(simulate_restart(warehouse), create_df(spark, "order_feed", [order("S6")]))


def test_merge_rejects_stale_downstream_table(spark, warehouse):
    lines = LineFact(warehouse, OrderMerge.LAYER)
    with pytest.raises(MissingTableError):
        OrderMerge(warehouse).apply(create_feed_df(spark, [order("S2")]))
    extract_df = create_df(spark, "order_extract", [order("S1")])
    OrderMerge(warehouse, [lines]).start_from(extract_df, get_run_timestamp(0))
    OrderMerge(warehouse).apply(create_feed_df(spark, [order("S2")]))
    with pytest.raises(StaleTableError):
        OrderMerge(warehouse, [lines]).apply(
            create_feed_df(spark, [order("S2")], [order("S3")])
        )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (history.append_changed, "append_changed_orders"),
        (history.extend_version_history, "order_version_history"),
    ],
)
def test_incremental_history_matches_full_rebuild(
    spark, warehouse, datasets, job, statement
):
    feed_df = read_table(spark, datasets["awkward"], "order_feed")
    job(warehouse, feed_df.where(F.col("_loaded_at") <= get_run_timestamp(1)))
    job(simulate_restart(warehouse), feed_df, runs_per_batch=3)
    replayed_table = job(simulate_restart(warehouse), feed_df)
    expected = run_reference_sql(datasets["awkward"], statement)
    assert_same_rows(
        replayed_table.read().select(*expected.column_names).toArrow(), expected
    )


def test_reverted_order_is_deduplicated_by_content_but_creates_new_version(
    spark, warehouse
):
    feed_df = create_feed_df(
        spark, *([order("S1", order_total=total)] for total in ("1", "1", "2", "1"))
    )
    content_history = history.append_changed(warehouse, feed_df)
    assert collect_sorted_rows(
        history.publish_latest_versions(warehouse, content_history), "order_total"
    ) == [(2,)]
    versions_df = history.extend_version_history(warehouse, feed_df).read()
    assert collect_sorted_rows(
        versions_df, "version_number", "order_total", "valid_from", "valid_to"
    ) == [
        (1, 1, get_run_timestamp(1), get_run_timestamp(3)),
        (2, 2, get_run_timestamp(3), get_run_timestamp(4)),
        (3, 1, get_run_timestamp(4), None),
    ]
