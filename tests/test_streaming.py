"""Tests that streaming results are independent of arrival order, batching and restarts."""

from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ordermill.models.catalog import RAW
from ordermill.operators.orders import count_items
from ordermill.plans.dataset import build_extract_relations
from ordermill.sources.dataset import (
    DECLARED_SCHEMAS,
    EXTRACT_LOADED_AT,
    read_order_extract,
    read_table,
)
from ordermill.storage.folders import checkpoint
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.alerts import AlertStream
from ordermill.streaming.customers import CustomerStream
from ordermill.streaming.deliveries import DeliveryStream
from ordermill.streaming.landing import DailySalesStream, LandingStream
from ordermill.streaming.orders import (
    OrderFactStream,
    OrderVersionStream,
    WeeklySalesStream,
)
from tests.support import (
    Stopped,
    assert_same_rows,
    simulate_restart,
    collect_sorted_rows,
    run_jobs_concurrently,
    run_reference_sql,
    inject_commit_failure,
)


class StreamCase(NamedTuple):
    job: type
    source: str
    result: str = "table"
    buckets: int | None = None


CASES = {
    "stream_weekly_product_sales": StreamCase(
        WeeklySalesStream, "order_feed", "report"
    ),
    "stream_daily_sales": StreamCase(DailySalesStream, "landing_files", "sales"),
    "stream_order_versions": StreamCase(OrderVersionStream, "order_feed"),
    "stream_fct_order": StreamCase(OrderFactStream, "order_feed", buckets=3),
    "stream_dim_customer": StreamCase(CustomerStream, "order_feed"),
    "stream_quality_alerts": StreamCase(AlertStream, "order_feed"),
    "ingest_new_files": StreamCase(LandingStream, "landing_files", "orders"),
}


def split_into_micro_batches(folder, source):
    """Split a source table into three out-of-order micro-batches.

    Feed rows are not ordered by run. Landing files are sorted newest first, their worst case.
    """
    table = pq.read_table(f"{folder}/{source}.parquet")
    if source == "landing_files":
        table = table.sort_by([("arrived_at", "descending"), ("file_id", "descending")])
    batch_size = len(table) // 3 + 1
    return [table.slice(index * batch_size, batch_size) for index in range(3)]


def stop_after_processing(job):
    """Make the job fail after writing a batch, before Spark commits it to the checkpoint."""
    original_process = job.process

    def process_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("Stopped")

    job.process = process_and_fail


@pytest.fixture(scope="module")
def finished(request, spark, datasets, tmp_path_factory):
    input_dirs = {name: tmp_path_factory.mktemp(name) for name in CASES}

    def run_case(name):
        case = CASES[name]
        warehouse = Warehouse.scratch(spark)
        input_dir = input_dirs[name]
        warehouse.buckets = case.buckets
        source_df = spark.readStream.schema(DECLARED_SCHEMAS[case.source]).parquet(
            str(input_dir)
        )
        first_batch, second_batch, third_batch = split_into_micro_batches(
            datasets["awkward"], case.source
        )

        job = case.job(warehouse)
        if case.job is CustomerStream:
            job.start_from(build_extract_relations(spark, datasets["awkward"])[RAW])
        pq.write_table(first_batch, input_dir / "1.parquet")
        job.catch_up(source_df)

        pq.write_table(second_batch, input_dir / "2.parquet")
        for inject_failure in (
            lambda job: inject_commit_failure(job.table),
            stop_after_processing,
        ):
            job = case.job(simulate_restart(warehouse))
            inject_failure(job)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                job.catch_up(source_df)

        pq.write_table(third_batch, input_dir / "3.parquet")
        job = case.job(simulate_restart(warehouse))
        job.catch_up(source_df)
        return job

    yield from run_jobs_concurrently(request, run_case)


@pytest.mark.parametrize("name", CASES)
def test_stream_recovers_from_mid_batch_failure_without_loss_or_duplicates(
    finished, datasets, name
):
    job = finished[(name,)].result()
    result_df = getattr(job, CASES[name].result).read()
    result_df = (
        count_items(result_df) if "order_items" in result_df.columns else result_df
    )
    expected = run_reference_sql(datasets["awkward"], name)
    assert_same_rows(result_df.select(*expected.column_names).toArrow(), expected)

    if isinstance(job, LandingStream):
        assert not job.displaced.read().isEmpty()
        logs = {"file_load_history": job.history, "rejected_records": job.rejected}
        for query_name, log in logs.items():
            logged_rows = log.read().drop("arrived_at").toArrow()
            assert_same_rows(
                logged_rows, run_reference_sql(datasets["awkward"], query_name)
            )
    elif isinstance(job, OrderVersionStream):
        key_columns = ("order_id", "_source_row_hash")
        assert collect_sorted_rows(
            job.versions.read(), *key_columns
        ) == collect_sorted_rows(result_df, *key_columns)
    elif isinstance(job, OrderFactStream):
        order_ids = run_reference_sql(datasets["awkward"], "feed_rows")[
            "order_id"
        ].to_pylist()
        assert job.rejected.read().count() == sum(
            not (order_id or "").strip(" ") for order_id in order_ids
        )


def test_running_stream_report_matches_reference(spark, warehouse, datasets, tmp_path):
    warehouse.buckets = 2
    job = WeeklySalesStream(warehouse)
    source_df = spark.readStream.schema(DECLARED_SCHEMAS["order_feed"]).parquet(
        str(tmp_path)
    )
    query = job.start(source_df, processingTime="100 milliseconds")
    try:
        for batch_id, batch in enumerate(
            split_into_micro_batches(datasets["awkward"], "order_feed")
        ):
            # Spark ignores underscore-prefixed files, so write then rename to avoid partial reads.
            pq.write_table(batch, tmp_path / "_arriving")
            (tmp_path / "_arriving").rename(tmp_path / f"{batch_id}.parquet")
            while not job.table.has_reached(batch_id):
                query.processAllAvailable()
    finally:
        query.stop()
    expected = run_reference_sql(datasets["awkward"], "stream_weekly_product_sales")
    assert_same_rows(spark.table(job.report.name).toArrow(), expected)
    assert job.table.unused_folders() == []


def test_out_of_order_deliveries_with_restart_match_full_build(
    spark, warehouse, datasets
):
    folder, warehouse.buckets = datasets["awkward"], 2
    DeliveryStream(warehouse).start_from(
        read_order_extract(spark, folder), EXTRACT_LOADED_AT
    )
    feed_df, files_df = (
        read_table(spark, folder, name) for name in ("order_feed", "landing_files")
    )
    # Delay about half of each run's rows, and all but the latest arrival of each file path.
    latest_first_window = (
        "(PARTITION BY file_path ORDER BY arrived_at DESC, file_id DESC)"
    )
    files_df = files_df.selectExpr(
        "*", f"row_number() OVER {latest_first_window} = 1 AS is_early"
    )
    feed_df = feed_df.selectExpr("*", "hash(order_id, order_items) > 0 AS is_early")
    deliveries_df = checkpoint(feed_df.unionByName(files_df, allowMissingColumns=True))

    job = DeliveryStream(simulate_restart(warehouse))
    job.process(deliveries_df.where("is_early"), 0)
    inject_commit_failure(job.raw)
    with pytest.raises(Stopped):
        job.process(deliveries_df.where("NOT is_early"), 1)
    job = DeliveryStream(simulate_restart(warehouse))
    job.process(deliveries_df.where("NOT is_early"), 1)

    assert not job.displaced.read().isEmpty()
    for name, df in job.relations().items():
        if name != RAW:
            df = count_items(df) if "order_items" in df.columns else df
            assert_same_rows(
                df.toArrow(), run_reference_sql(folder, name, on="delivered_rows")
            )
    # Rows from superseded files stay in the log and still count as received.
    order_ids = run_reference_sql(folder, "extract_and_feed_rows")[
        "order_id"
    ].to_pylist()
    order_ids += [
        order_id
        for (order_id,) in collect_sorted_rows(job.orders.log.read(), "order_id")
    ]
    n_rejected = sum(not (order_id or "").strip(" ") for order_id in order_ids)
    counts = collect_sorted_rows(
        job.run_counts.read(), "sum(rows_received)", "sum(rows_rejected)"
    )
    assert (counts, job.rejected_rows.read().count()) == (
        [(len(order_ids), n_rejected)],
        n_rejected,
    )
