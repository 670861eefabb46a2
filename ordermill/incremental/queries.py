"""Queries that run each incremental job over a dataset's full feed in a scratch warehouse."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.incremental import history, snapshots
from ordermill.incremental.merge import OrderMerge, orders_as_of
from ordermill.incremental.refresh import LineFact, WeeklyReport, restatement
from ordermill.models.marts import (
    agg_weekly_product_sales,
    build_line_fact_from_unique_orders,
)
from ordermill.models.staging import STG_ORDERS_COLUMNS
from ordermill.operators.orders import TYPED_HEADER, count_items
from ordermill.operators.partitions import repartition_small_scan
from ordermill.schemas import AUDIT_COLUMNS
from ordermill.sources.dataset import EXTRACT_LOADED_AT, read_order_extract, read_table
from ordermill.storage.warehouse import Warehouse

# Default as-of timestamp for the point-in-time weekly report.
REPORT_AS_OF = datetime(2026, 6, 9, 12, tzinfo=UTC)


def append_changed_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the append-only order history, loading only previously unseen versions."""
    table = history.append_changed(
        Warehouse.scratch(spark), repartition_small_scan(_read_feed(spark, sf_dir))
    )
    return table.read().select(*TYPED_HEADER, *AUDIT_COLUMNS)


def latest_order_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staging view of the latest row per order in the append-only history."""
    warehouse = Warehouse.scratch(spark)
    table = history.append_changed(
        warehouse, repartition_small_scan(_read_feed(spark, sf_dir))
    )
    return count_items(history.publish_latest_versions(warehouse, table))


def order_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD2 history of each order, including reverts to an earlier version."""
    return history.extend_version_history(
        Warehouse.scratch(spark), _read_feed(spark, sf_dir)
    ).read()


def upsert_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current orders after merging the feed into the extract."""
    merge = _run_merge(OrderMerge(Warehouse.scratch(spark)), spark, sf_dir)
    return count_items(merge.orders.read().select(*STG_ORDERS_COLUMNS))


def upsert_run_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of orders inserted, updated and left unchanged by each merged run."""
    return _run_merge(
        OrderMerge(Warehouse.scratch(spark)), spark, sf_dir
    ).run_counts.read()


def refresh_order_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the order line fact table, replacing only the lines of changed orders."""
    warehouse = Warehouse.scratch(spark)
    line_fact = LineFact(warehouse, OrderMerge.LAYER)
    _run_merge(OrderMerge(warehouse, [line_fact]), spark, sf_dir)
    return line_fact.table.read()


def weekly_sales_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the published weekly metrics restated by late-arriving and corrected orders."""
    warehouse = Warehouse.scratch(spark)
    report = WeeklyReport(warehouse, OrderMerge.LAYER)
    merge = OrderMerge(warehouse, [report])
    merge.start_from(read_order_extract(spark, sf_dir), EXTRACT_LOADED_AT)
    published = report.table.read()
    merge.apply(_read_feed(spark, sf_dir))
    return restatement(published, report.table.read())


def weekly_sales_as_of(
    spark: SparkSession, sf_dir: str, as_of: datetime = REPORT_AS_OF
) -> DataFrame:
    """Return the weekly report as of the given timestamp."""
    orders = orders_as_of(
        read_order_extract(spark, sf_dir), _read_feed(spark, sf_dir), as_of
    )
    return agg_weekly_product_sales(build_line_fact_from_unique_orders(orders))


def snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the orders added, removed or changed between consecutive loadable full extracts."""
    return snapshots.snapshot_diff(
        repartition_small_scan(read_table(spark, sf_dir, "extract_downloads"))
    )


def _read_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "order_feed")


def _run_merge(merge: OrderMerge, spark: SparkSession, sf_dir: str) -> OrderMerge:
    merge.start_from(read_order_extract(spark, sf_dir), EXTRACT_LOADED_AT)
    merge.apply(_read_feed(spark, sf_dir))
    return merge
