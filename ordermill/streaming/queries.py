"""Queries that run each streaming job over a full dataset in a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.models.catalog import RAW
from ordermill.models.marts import DIM_CUSTOMER_COLUMNS
from ordermill.operators.orders import count_items
from ordermill.plans.dataset import build_extract_relations
from ordermill.quality.reconcile import weekly_control_totals
from ordermill.sources.dataset import (
    EXTRACT_LOADED_AT,
    read_order_extract,
    stream_table,
)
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


def stream_order_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct order version with its first and last load times and received count."""
    job = OrderVersionStream(Warehouse.scratch(spark))
    job.catch_up(stream_table(spark, sf_dir, "order_feed"))
    return job.table.read()


def stream_fct_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the order fact with the latest version of each order in the feed."""
    job = OrderFactStream(Warehouse.scratch(spark))
    job.catch_up(stream_table(spark, sf_dir, "order_feed"))
    return job.table.read()


def stream_dim_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customer dimension, initialized from the extract and updated from the feed."""
    job = CustomerStream(Warehouse.scratch(spark))
    job.start_from(build_extract_relations(spark, sf_dir)[RAW])
    job.catch_up(stream_table(spark, sf_dir, "order_feed"))
    return job.table.read().select(*DIM_CUSTOMER_COLUMNS)


def stream_weekly_product_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weekly report after applying the feed's new, corrected and emptied orders."""
    job = WeeklySalesStream(Warehouse.scratch(spark))
    job.catch_up(stream_table(spark, sf_dir, "order_feed"))
    return job.report.read()


def stream_quality_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one alert per feed load run and failed data quality rule."""
    job = AlertStream(Warehouse.scratch(spark))
    job.catch_up(stream_table(spark, sf_dir, "order_feed"))
    return job.table.read()


def ingest_new_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest landed files, deduplicated by path, and return the accepted records."""
    return count_items(_run_landing_stream(spark, sf_dir).orders.read()).drop(
        "file_id", "_loaded_at"
    )


def rejected_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rejected records from landed files, with the reason and the raw text for repair."""
    return _run_landing_stream(spark, sf_dir).rejected.read().drop("arrived_at")


def file_load_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each landed file's load status and its accepted and rejected record counts."""
    return _run_landing_stream(spark, sf_dir).history.read().drop("arrived_at")


def stream_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily sales per product, aggregated incrementally from landed files."""
    job = DailySalesStream(Warehouse.scratch(spark))
    job.catch_up(stream_table(spark, sf_dir, "landing_files"))
    return job.sales.read().select(*job.KEY, *job.MEASURES)


def stream_mart_control_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the marts' weekly control totals after applying the feed and landed files."""
    job = DeliveryStream(Warehouse.scratch(spark))
    job.start_from(read_order_extract(spark, sf_dir), EXTRACT_LOADED_AT)
    feed, files = (
        stream_table(spark, sf_dir, name) for name in ("order_feed", "landing_files")
    )
    return weekly_control_totals(job.run(feed, files))


def _run_landing_stream(spark: SparkSession, sf_dir: str) -> LandingStream:
    job = LandingStream(Warehouse.scratch(spark))
    job.catch_up(stream_table(spark, sf_dir, "landing_files"))
    return job
