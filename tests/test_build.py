"""Tests for model builds: standard, gated by quality checks, and after quarantining invalid orders."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from ordermill.errors import FailedChecksError, InvalidExtractError
from ordermill.metrics.order_sales import ORDER_SALES
from ordermill.plans import build, pipeline
from ordermill.plans.catalog import build_model_catalog
from ordermill.plans.load import load_extract
from ordermill.quality.checks import accepted_range, not_null, unique
from ordermill.quality.report import has_errors
from tests.support import (
    Stopped,
    configured,
    create_df,
    line,
    get_run_timestamp,
    order,
    simulate_restart,
    collect_sorted_rows,
    inject_commit_failure,
)

WEEKLY_SALES_MODEL = "agg_weekly_product_sales"


def load(warehouse, *orders):
    load_extract(
        warehouse,
        create_df(warehouse.spark, "order_extract", orders),
        get_run_timestamp(0),
    )


def read_product_revenue(warehouse):
    return collect_sorted_rows(
        build.read_model(warehouse, WEEKLY_SALES_MODEL), "product_id", "total_revenue"
    )


def test_interrupted_build_preserves_tables_and_completes_on_rerun(warehouse):
    load(warehouse, order("S1"))
    build.build_models(warehouse)
    load(warehouse, order("S2", [line("B1", 3)]))
    inject_commit_failure(warehouse.table("marts", "fct_order_item"))
    with pytest.raises(Stopped):
        build.build_models(warehouse)
    assert read_product_revenue(warehouse) == [("A1", 10)]
    assert collect_sorted_rows(
        build.read_model(warehouse, "stg_orders"), "order_id"
    ) == [("S2",)]
    warehouse = simulate_restart(warehouse)
    build.build_models(warehouse)
    assert read_product_revenue(warehouse) == [("B1", 30)]


def test_catalog_describes_all_models_and_columns_across_rebuilds(spark, warehouse):
    load(warehouse, order("S1", [line(), line()]))
    ORDER_SALES.publish(warehouse)
    catalogs = []
    for _ in range(2):
        build.build_models(warehouse)
        catalogs.append(collect_sorted_rows(build_model_catalog(warehouse)))
    assert catalogs[0] == catalogs[1]
    counts_by_kind = Counter(
        kind for kind, relation, *_ in catalogs[0] if relation != "orders_raw"
    )
    assert counts_by_kind == {
        "relation": 7,
        "column": 56,
        "metric": 5,
        "dimension": 6,
        "check": 3,
    }
    entries = {row[:3]: row[3:] for row in catalogs[0]}
    assert (
        len(entries),
        entries["relation", "fct_order_item", "fct_order_item"][1],
    ) == (88, 2)
    for name, data_type, comment in spark.sql(
        f"DESCRIBE {warehouse.name('marts', WEEKLY_SALES_MODEL)}"
    ).collect():
        assert entries["column", WEEKLY_SALES_MODEL, name] == (data_type, None, comment)


def test_strict_build_fails_on_unparseable_price(warehouse):
    load(warehouse, order("S1", [line(price="ask")]))
    with pytest.raises(SparkRuntimeException, match="unreadable price: ask"):
        build.build_models(warehouse, build.BuildOptions(strict=True))
    assert not warehouse.table("marts", "fct_order_item").exists()


def test_clustered_facts_keep_each_date_in_one_file(spark, warehouse):
    load(
        warehouse,
        *(order(f"S{n}", order_date=f"2025-03-0{1 + n % 5}") for n in range(60)),
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        relations = build.build_models(
            warehouse, build.BuildOptions(cluster_by_date=True)
        )
    for fact in ("fct_order", "fct_order_item"):
        dates_per_file = [
            pq.read_table(file)["order_date"] for file in relations[fact].inputFiles()
        ]
        assert sum(map(len, dates_per_file)) == 60
        assert len(dates_per_file) > 1
        assert sum(len(column.unique()) for column in dates_per_file) == 5


def test_checked_build_passes_on_warnings_and_skips_downstream_on_errors(warehouse):
    load(warehouse, order("S1", [line("NEW")]))
    warning_result = build.run_checked_build(warehouse)
    assert warning_result.passed
    assert warning_result.report.count() == 102

    load(warehouse, order("S2", [line(quantity=0)], customer_id="K2"))
    error_result = build.run_checked_build(warehouse)
    assert not error_result.passed
    assert has_errors(error_result.report)
    assert dict(collect_sorted_rows(error_result.summary, "relation", "status")) == {
        "orders_raw": "passed",
        "stg_orders": "passed",
        "stg_customers": "passed",
        "dim_customer": "passed",
        "stg_order_items": "failed",
        "fct_order_item": "skipped",
        "fct_order": "skipped",
        WEEKLY_SALES_MODEL: "skipped",
    }
    assert read_product_revenue(warehouse) == [("NEW", 10)]
    assert collect_sorted_rows(
        build.read_model(warehouse, "dim_customer"), "customer_id"
    ) == [("K2",)]


def test_duplicate_order_ids_fan_out_lines_when_unique_check_only_warns(warehouse):
    load(warehouse, order("S1"), order("S1"))
    lenient_suite = {
        "stg_orders": [*not_null("order_id"), unique("order_id", severity="warn")]
    }
    assert build.run_checked_build(warehouse, lenient_suite).passed
    assert read_product_revenue(warehouse) == [("A1", 40)]


def test_each_row_is_accepted_or_quarantined_unmodified(spark, warehouse):
    orders = [
        order("S1"),
        order(" S1"),
        order("S2", order_total="-1"),
        order(" S3", [line("NEW")]),
    ]
    extract_df = create_df(spark, "order_extract", orders)
    accepted_df, quarantined_df = pipeline.quarantine_orders(warehouse, extract_df)
    assert collect_sorted_rows(quarantined_df, "order_id", "reason") == [
        (" S1", "duplicate_order_id"),
        ("S1", "duplicate_order_id"),
        ("S2", "bad_total"),
    ]
    combined_df = accepted_df.unionByName(quarantined_df.drop("reason"))
    assert collect_sorted_rows(combined_df, *extract_df.columns) == collect_sorted_rows(
        extract_df
    )


def test_validated_models_are_published_only_without_check_errors(spark, warehouse):
    def build_and_publish(orders, **options):
        pipeline.build_and_publish_validated(
            warehouse, create_df(spark, "order_extract", orders), **options
        )

    build_and_publish([order("S1"), order("S2", order_date="soon")])
    strict_suite = {"fct_order": [accepted_range("order_total", 99)]}
    with pytest.raises(FailedChecksError):
        build_and_publish([order("S3", [line("B1")])], suite=strict_suite)
    with pytest.raises(InvalidExtractError):
        build_and_publish([order("S4", [])])
    assert read_product_revenue(warehouse) == [("A1", 10)]
    assert collect_sorted_rows(
        build.read_model(warehouse, "orders_raw"), "order_id"
    ) == [("S1",)]
