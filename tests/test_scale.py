"""Scalability tests, limited to what query plans and partition sizes show on small datasets."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from ordermill.functions.sql import to_column_map
from ordermill.incremental.refresh import WeeklyReport
from ordermill.metrics.layer import Filter
from ordermill.models.catalog import RAW, Relations
from ordermill.models.raw import orders_raw
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.partitions import repartition_small_scan
from ordermill.plans.dataset import build_extract_relations
from ordermill.quality.report import quality_report
from ordermill.quality.suites import MART_CHECKS
from ordermill.reports.sales import sales_rollup
from ordermill.sources import landing
from ordermill.sources.dataset import read_table
from ordermill.streaming.landing import LandingStream
from tests.support import (
    assert_same_rows,
    configured,
    create_df,
    build_model_relations,
    order,
    collect_sorted_rows,
    run_reference_sql,
)

# Disable auto-broadcast and lower AQE thresholds to get terabyte-scale plans on a few megabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "64",
}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_skew_join_splits_hot_key_despite_aggregation_on_join_key(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    joined_df = skew_aware_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    totals_df = (
        joined_df.groupBy("key")
        .agg(F.max("text"), F.sum("count").alias("n"))
        .where("n > 1")
    )
    with configured(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_final_plan(totals_df)


def test_reports_scale_linearly_with_100_000_duplicate_orders(spark):
    num_copies = 100_000
    order_df = create_df(spark, "order_extract", [order("S1")])
    extract_df = order_df.withColumn(
        "copy", F.expr(f"explode(sequence(1, {num_copies}))")
    )
    models = Relations({RAW: orders_raw(extract_df)})
    actual = collect_sorted_rows(
        models.weekly_report(), "line_item_count", "total_revenue", "order_count"
    )
    assert actual == [(num_copies**2, 10 * num_copies**2, 1)]
    assert collect_sorted_rows(
        models.order_fact().groupBy("line_item_count").count()
    ) == [(num_copies**2, num_copies)]


@pytest.mark.parametrize(
    "header", [{}, {"customer_id": "'K1'", "order_date": "'2025-03-05'"}]
)
def test_line_fact_partitions_stay_balanced_with_hot_order_id(spark, datasets, header):
    extract_df = repartition_small_scan(
        spark.read.parquet(f"{datasets['sf0.01']}/order_extract.parquet")
    )
    hot_key_exprs = {"order_id": "if(pmod(hash(order_id), 5) = 0, '', order_id)"}
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        models = Relations(
            {
                RAW: orders_raw(
                    extract_df.withColumns(to_column_map(hot_key_exprs | header))
                )
            }
        )
        partition_counts_df = (
            models["fct_order_item"].groupBy(F.spark_partition_id()).count()
        )
        partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) > 5_000_000
    assert max(partition_sizes) < 2 * sum(partition_sizes) / len(partition_sizes)


def test_items_are_parsed_once_and_unused_columns_are_pruned(spark, datasets):
    plan = get_final_plan(
        build_extract_relations(spark, datasets["sf0.001"]).weekly_report()
    )
    # One parse per branch: orders with unique IDs and orders with duplicate IDs.
    assert plan.count("parseJson(CASE") == 2
    assert "customer_name" not in plan
    assert "sha2" not in plan


def test_dim_customer_uses_partial_aggregation_before_shuffle(spark, datasets):
    plan = get_final_plan(
        build_extract_relations(spark, datasets["sf0.001"])["dim_customer"]
    )
    assert "partial_max_by" in plan
    assert "Window" not in plan
    assert "parse_json" not in plan


def test_facts_from_unique_orders_avoid_shuffle(spark, datasets):
    extract_df = spark.read.parquet(f"{datasets['sf0.001']}/order_extract.parquet")
    models = Relations({RAW: orders_raw(extract_df)})
    models.has_unique_order_ids = True
    assert "Exchange" not in get_final_plan(models["fct_order_item"]) + get_final_plan(
        models["fct_order"]
    )


def test_keyed_table_is_not_shuffled_on_read_or_lookup(spark, warehouse):
    table = warehouse.keyed("live", "numbers", ["id"])
    table.upsert(spark.range(100), None)
    table.upsert(spark.range(90, 110), 0)
    bulk_lookup_df, point_lookup_df = (
        table.read_matching(spark.range(85, end)) for end in (5000, 86)
    )
    with configured(spark, LARGE_SCALE_CONF):
        assert "Exchange" not in get_final_plan(table.read()) + get_final_plan(
            point_lookup_df
        )
        plan_above_scan, _, remaining_plan = get_final_plan(bulk_lookup_df).rpartition(
            "FileScan"
        )
        assert collect_sorted_rows(bulk_lookup_df) == [(key,) for key in range(85, 110)]
    assert "Exchange" not in plan_above_scan
    assert "Bucketed: true" in remaining_plan
    assert "SelectedBucketsCount: 1 out of 8" in get_final_plan(point_lookup_df)


def test_weekly_refresh_prunes_quarter_partitions(spark, warehouse):
    report = WeeklyReport(warehouse, "merged")
    models = build_model_relations(
        spark, [order("S1"), order("S2", order_date="2026-01-07")]
    )
    report.apply(models["stg_orders"], None)
    weekly_df = report.figures([date(2026, 1, 5)])
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert re.search(
            r"PartitionFilters: [^\]]*quarter#\d+ = 20261", get_final_plan(weekly_df)
        )
    assert collect_sorted_rows(weekly_df, "week_start", "order_count") == [
        (date(2026, 1, 5), 1)
    ]


def test_landing_file_contents_are_not_shuffled(
    spark, warehouse, datasets, monkeypatch
):
    captured_dfs = []
    original_landed_records = landing.landed_records
    monkeypatch.setattr(
        landing,
        "landed_records",
        lambda df: captured_dfs.append(df) or original_landed_records(df),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        LandingStream(warehouse).process(
            read_table(spark, datasets["awkward"], "landing_files"), 0
        )
        assert " Exchange " not in get_final_plan(captured_dfs[0])


def test_only_order_ids_and_duplicate_orders_are_shuffled(spark, datasets):
    extract_df = spark.read.parquet(f"{datasets['sf0.001']}/order_extract.parquet")
    models = Relations({RAW: orders_raw(extract_df)})
    for df in (
        models["fct_order"],
        models["fct_order_item"],
        models.lines("product_id"),
    ):
        with configured(spark, LARGE_SCALE_CONF):
            plan_above_unique_orders_scan, _, _ = get_final_plan(df).partition(
                "FileScan"
            )
        assert "LeftAnti" in plan_above_unique_orders_scan
        assert "Exchange" not in plan_above_unique_orders_scan


def test_falls_back_to_join_when_duplicate_ids_exceed_broadcast_limit(
    spark, datasets, monkeypatch
):
    monkeypatch.setattr("ordermill.operators.repeats.MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr("ordermill.operators.repeats.PAIRS_PER_TASK", 1)
    models = build_extract_relations(spark, datasets["awkward"])
    for name in ("fct_order", "fct_order_item"):
        assert "LeftAnti" not in get_final_plan(models[name])
        assert_same_rows(
            models[name].toArrow(), run_reference_sql(datasets["awkward"], name)
        )


def test_rollup_expands_only_pre_aggregated_groups(shop):
    plan_above_expand, plan_below_expand = get_final_plan(
        sales_rollup(shop.relations["fct_order_item"])
    ).split("Expand")
    assert "Window" in plan_below_expand and "Window" not in plan_above_expand


def test_metric_filters_are_pushed_down_to_scan(shop):
    metrics_df = shop.query_metrics(
        ["revenue"], ["reachable"], [Filter("date", ">=", "2026-01-01")]
    )
    assert "GreaterThanOrEqual(order_date,2026-01-01)" in get_final_plan(metrics_df)


def test_quality_report_scans_each_relation_once(shop):
    suite = {
        name: MART_CHECKS[name]
        for name in ("dim_customer", "fct_order", "fct_order_item")
    }
    assert get_final_plan(quality_report(shop.relations, suite)).count("FileScan") == 3


def test_only_scans_with_few_partitions_are_repartitioned(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(0, 1000, 1, parallelism).write.parquet(str(tmp_path / "many"))
    spark.range(0, 1000, 1, 1).write.parquet(str(tmp_path / "one"))
    multi_file_df, single_file_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("many", "one")
    )
    assert repartition_small_scan(multi_file_df) is multi_file_df
    assert (
        repartition_small_scan(single_file_df)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == parallelism
    )
