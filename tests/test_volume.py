"""Tests for shuffle counts, output size and per-task data volume. All orders are synthetic."""

import re
from collections import defaultdict
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from ordermill.incremental.merge import OrderMerge
from ordermill.incremental.refresh import LineFact, WeeklyReport
from ordermill.models.catalog import RAW, Relations
from ordermill.quality.checks import KeyCheck, unique
from ordermill.quality.defects import add_quarantine_reason
from ordermill.quality.report import run_checks
from ordermill.session import PARTITION_SIZE_CONFIG_KEYS, small_tasks
from ordermill.streaming.deliveries import DeliveryStream
from tests.support import (
    configured,
    create_df,
    line,
    build_model_relations,
    get_run_timestamp,
    order,
    collect_sorted_rows,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_row_groups(df):
    footers = [pq.read_metadata(urlparse(uri).path) for uri in df.inputFiles()]
    return [
        footer.row_group(index)
        for footer in footers
        for index in range(footer.num_row_groups)
    ]


def create_feed_batch(spark, run_number, *orders):
    return create_df(
        spark,
        "order_feed",
        [row | {"_loaded_at": get_run_timestamp(run_number)} for row in orders],
    )


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Count the shuffles between each write and its file or cache scan, per keyed table."""
    shuffle_counts = defaultdict(list)
    original_save = DataFrameWriter.saveAsTable

    def count_shuffles_and_save(writer, name, **options):
        table_name = re.fullmatch(r"\w+\.(\w+)_\w+", name)[1]
        shuffle_counts[table_name].append(
            get_executed_plan(writer._df).partition("Scan")[0].count("Exchange")
        )
        original_save(writer, name, **options)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", count_shuffles_and_save)
    with configured(spark, NO_BROADCAST_CONF):
        yield shuffle_counts


def test_delivery_stream_writes_orders_without_extra_shuffle(
    spark, warehouse, shuffles
):
    job = DeliveryStream(warehouse)
    extract_rows = [
        order("S1", customer_name="Ida"),
        order("S2"),
        order("S3", customer_id="K3"),
    ]
    job.start_from(
        create_df(spark, "order_extract", extract_rows), get_run_timestamp(0)
    )
    updates_df = create_feed_batch(
        spark,
        1,
        *(
            order(order_id, customer_id=None, customer_name=order_id)
            for order_id in ("S2", " S3")
        ),
    )
    job.process(
        updates_df.unionByName(
            create_df(spark, "landing_files", []), allowMissingColumns=True
        ),
        0,
    )
    for table_name in (
        "orders_raw",
        "fct_order",
        "fct_order_item",
        "order_product_sales",
    ):
        assert shuffles[table_name] == [0, 0], table_name
    customers = collect_sorted_rows(
        job.customers.read(), "customer_id", "customer_name"
    )
    assert customers == [(None, "S3"), ("K1", "Ida")]


def test_hash_column_compresses_to_near_digest_size(spark, warehouse):
    hashes_df = spark.range(0, 10_000, 1, 1).selectExpr("sha2(string(id), 256) AS hash")
    (row_group,) = get_row_groups(warehouse.table("raw", "hashes").replace(hashes_df))
    assert row_group.column(0).total_compressed_size < 40 * row_group.num_rows


def test_key_checks_split_large_file_across_tasks(spark, warehouse):
    ids_df = spark.range(0, 1_600_000, 1, 1).selectExpr(
        "sha2(string(id % 1599999), 256) AS id"
    )
    relations = {"ids": warehouse.table("marts", "ids").replace(ids_df)}
    partition_size_check = KeyCheck(
        "crowded_task", "", "string(task)", "if(n > 800000, 1, 0)"
    )
    relations["ids"] = relations["ids"].selectExpr("id", "spark_partition_id() AS task")
    with configured(spark, {"spark.sql.files.openCostInBytes": "128m"}):
        report_df = run_checks(relations, {"ids": [unique("id"), partition_size_check]})
        assert collect_sorted_rows(report_df, "check_type", "failures") == [
            ("crowded_task", 0),
            ("unique", 1),
        ]


def test_small_tasks_caps_partition_sizes_and_restores_config(spark):
    def get_partition_sizes():
        return [spark.conf.get(key) for key in PARTITION_SIZE_CONFIG_KEYS]

    with configured(spark, dict(zip(PARTITION_SIZE_CONFIG_KEYS, ["1g", "16k"]))):
        with pytest.raises(LookupError), small_tasks(spark):
            with small_tasks(spark):
                pass
            assert get_partition_sizes() == ["16777216", "16k"]
            raise LookupError
        assert get_partition_sizes() == ["1g", "16k"]


def test_merge_shuffles_extract_once_and_does_not_shuffle_line_items(
    spark, warehouse, shuffles
):
    line_fact = LineFact(warehouse, OrderMerge.LAYER)
    merge = OrderMerge(warehouse, [line_fact])
    merge.start_from(
        create_df(spark, "order_extract", [order("S1", [line(), line()])]),
        get_run_timestamp(0),
    )
    merge.apply(create_feed_batch(spark, 1, order("S1", [line("B1")]), order("S2")))
    assert (shuffles["orders"], shuffles["fct_order_item"]) == ([1, 0], [0, 0])
    assert collect_sorted_rows(line_fact.table.read(), "order_id", "product_id") == [
        ("S1", "B1"),
        ("S2", "A1"),
    ]


def test_downstream_table_with_different_bucket_count_is_repartitioned(
    spark, warehouse, shuffles
):
    line_fact = LineFact(warehouse, OrderMerge.LAYER)
    warehouse.buckets = 3
    extract_df = create_df(spark, "order_extract", [order("S1")])
    OrderMerge(warehouse, [line_fact]).start_from(extract_df, get_run_timestamp(0))
    assert shuffles["fct_order_item"] == [1]


def test_weekly_sales_contributions_are_not_shuffled_or_cached(
    spark, warehouse, shuffles, monkeypatch
):
    report = WeeklyReport(warehouse, OrderMerge.LAYER)
    plans, original_write = [], report.ledger.write
    monkeypatch.setattr(
        report.ledger,
        "write",
        lambda df: plans.append(get_executed_plan(df)) or original_write(df),
    )
    merge = OrderMerge(warehouse, [report])
    merge.start_from(
        create_df(spark, "order_extract", [order("S1"), order("S2")]),
        get_run_timestamp(0),
    )
    merge.apply(create_feed_batch(spark, 1, order("S1", [line(), line()])))
    assert shuffles["order_product_sales"] == [0, 0]
    assert ["Generate" in plan for plan in plans] == [False, False]
    assert collect_sorted_rows(report.table.read(), "total_revenue", "order_count") == [
        (30, 2)
    ]


def test_each_fact_scans_raw_table_once_with_duplicate_ids(spark, warehouse):
    raw_df = build_model_relations(spark, [order("S1"), order("S1"), order("S2")])[RAW]
    raw_table = warehouse.table("raw", RAW)
    models = Relations({RAW: raw_table.replace(raw_df)})
    for name, expected_count in {"fct_order": 3, "fct_order_item": 5}.items():
        assert get_executed_plan(models[name]).count(f"{raw_table.name}[") == 1
        assert models[name].count() == expected_count


def test_only_low_cardinality_columns_are_dictionary_encoded(spark, warehouse):
    df = spark.range(0, 100, 1, 1).selectExpr("'S1' AS order_id", "'A1' AS product_id")
    (row_group,) = get_row_groups(warehouse.table("marts", "lines").replace(df))
    assert [row_group.column(index).has_dictionary_page for index in (0, 1)] == [
        False,
        True,
    ]


@pytest.mark.parametrize(("bound", "is_shuffled"), [(1000, False), (1, True)])
def test_quarantine_shuffles_orders_only_if_duplicate_ids_exceed_broadcast_limit(
    spark, monkeypatch, bound, is_shuffled
):
    monkeypatch.setattr("ordermill.operators.repeats.MAX_BROADCAST_BYTES", bound)
    extract_df = create_df(
        spark, "order_extract", [order("S1"), order(" S1"), order("S2"), order(None)]
    )
    with configured(spark, NO_BROADCAST_CONF):
        flagged_df = add_quarantine_reason(extract_df)
        assert (
            "Exchange hashpartitioning" in get_executed_plan(flagged_df)
        ) == is_shuffled
        reasons = [reason for (reason,) in collect_sorted_rows(flagged_df, "reason")]
    assert reasons == [None, "duplicate_order_id", "duplicate_order_id", "null_field"]
