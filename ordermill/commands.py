"""CLI command handlers. Each handler returns whether it succeeded."""

import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.errors import UsageError
from ordermill.incremental.history import (
    append_changed,
    extend_version_history,
    publish_latest_versions,
)
from ordermill.incremental.merge import OrderMerge
from ordermill.incremental.refresh import LineFact, WeeklyReport
from ordermill.metrics.layer import Filter, MetricLayer
from ordermill.metrics.model import MetricModel
from ordermill.metrics.order_sales import ORDER_SALES
from ordermill.metrics.query import MetricQuery
from ordermill.metrics.questions import answer_english_questions
from ordermill.models.catalog import RAW
from ordermill.operators.audit import add_row_hash, require_columns
from ordermill.plans.build import (
    BuildOptions,
    build_models,
    run_checked_build,
    list_relations,
    open_models,
    store_report,
)
from ordermill.plans.catalog import build_model_catalog
from ordermill.plans.load import RunOutcome, Runs, load_extract, load_runs
from ordermill.plans.pipeline import build_and_publish_validated, run_pipeline
from ordermill.quality.monitoring import compute_load_drift, source_freshness
from ordermill.quality.reconcile import check_lineage
from ordermill.quality.report import has_errors, run_checks
from ordermill.schemas import FEED_SCHEMA
from ordermill.session import create_local_dataframe
from ordermill.sources.csv_files import (
    INCLUDE_OLD_FILES_OPTIONS,
    read_records_with_defects,
    stream_landing_folder,
)
from ordermill.sources.downloads import extract_records
from ordermill.sources.urls import fetch_urls, is_url
from ordermill.storage.folders import checkpoint
from ordermill.storage.keyed import KeyedTable
from ordermill.storage.warehouse import Warehouse, unused_folders
from ordermill.streaming.alerts import AlertStream
from ordermill.streaming.customers import CustomerStream
from ordermill.streaming.deliveries import DeliveryStream
from ordermill.streaming.landing import DailySalesStream, LandingStream
from ordermill.streaming.orders import (
    OrderFactStream,
    OrderVersionStream,
    WeeklySalesStream,
)

logger = logging.getLogger(__name__)

# Large enough for a full data quality report. Use ``--output`` to get all rows of a larger result.
MAX_DISPLAY_ROWS = 110
FEED_JOBS = {
    "order-versions": OrderVersionStream,
    "orders": OrderFactStream,
    "customers": CustomerStream,
    "weekly-sales": WeeklySalesStream,
    "alerts": AlertStream,
}
STREAM_JOBS = FEED_JOBS | {"files": LandingStream, "daily-sales": DailySalesStream}


def load(spark: SparkSession, options: Namespace) -> bool:
    """Overwrite the raw table with a full CSV extract, leaving it unchanged if the load fails."""
    return _all_loaded(
        load_runs(_open_warehouse(spark, options), _read_csv_run(spark, options))
    )


def build(spark: SparkSession, options: Namespace) -> bool:
    """Build the models from the raw table and publish the metric model."""
    warehouse = _open_warehouse(spark, options)
    if options.extract:
        load_extract(warehouse, spark.read.parquet(options.extract))
    if options.checked:
        result = run_checked_build(warehouse, options=_get_build_options(options))
        _show(result.summary)
        _show_findings(result.report)
        if not result.passed:
            return False
    else:
        build_models(warehouse, _get_build_options(options))
        _show(list_relations(warehouse))
    ORDER_SALES.publish(warehouse)
    return True


def check(spark: SparkSession, options: Namespace) -> bool:
    """Run all data quality checks on the built models. Errors fail the command; warnings do not."""
    warehouse = _open_warehouse(spark, options)
    report_df = store_report(warehouse, run_checks(open_models(warehouse)))
    _show_findings(report_df)
    return not has_errors(report_df)


def catalog(spark: SparkSession, options: Namespace) -> bool:
    """List and describe every built relation, column, metric, dimension and business rule."""
    warehouse = _open_warehouse(spark, options)
    open_models(warehouse)
    _write_or_show(build_model_catalog(warehouse), options.output)
    return True


def run(spark: SparkSession, options: Namespace) -> bool:
    """Load a full CSV extract, build all models and run all data quality checks."""
    warehouse = _open_warehouse(spark, options)
    result = run_pipeline(
        warehouse, _read_csv_run(spark, options), options=_get_build_options(options)
    )
    ORDER_SALES.publish(warehouse)
    _show_findings(result.report)
    if has_errors(result.report):
        logger.warning(
            "some error-level checks failed; the models were built regardless"
        )
    return _all_loaded(result.outcomes)


def trusted(spark: SparkSession, options: Namespace) -> bool:
    """Quarantine invalid orders and publish models from the rest if error-level checks pass."""
    warehouse = _open_warehouse(spark, options)
    build_and_publish_validated(warehouse, spark.read.parquet(options.extract))
    ORDER_SALES.publish(warehouse)
    _show(warehouse.read("raw", "quarantined_orders").groupBy("reason").count())
    return True


def monitor(spark: SparkSession, options: Namespace) -> bool:
    """Fail if the raw table or feed is stale, or if the marts were built from an earlier load."""
    warehouse = _open_warehouse(spark, options)
    raw_df = warehouse.table("raw", RAW).read()
    sources = {RAW: (raw_df, "_loaded_at")}
    if options.feed:
        feed_df = _read_feed(spark, options)
        sources["order_feed"] = (feed_df, "_loaded_at")
        drift_df = warehouse.table("quality", "load_drift").replace(
            compute_load_drift(add_row_hash(feed_df))
        )
        _show(drift_df.orderBy("_loaded_at", ascending=False))
    thresholds = (options.warn_after, options.error_after)
    freshness = source_freshness(sources, datetime.now(UTC), *thresholds).collect()
    lineage = check_lineage(
        raw_df, warehouse.table("marts", "fct_order").read()
    ).first()
    for row in (*freshness, lineage):
        print(", ".join(f"{name}: {value}" for name, value in row.asDict().items()))
    return lineage.is_current and all(source.status != "error" for source in freshness)


def merge(spark: SparkSession, options: Namespace) -> bool:
    """Merge the feed's new load runs into the stored orders, line items and weekly report."""
    warehouse = _open_warehouse(spark, options)
    downstream = [
        LineFact(warehouse, OrderMerge.LAYER),
        WeeklyReport(warehouse, OrderMerge.LAYER),
    ]
    job = OrderMerge(warehouse, downstream)
    if options.extract:
        job.start_from(
            require_columns(spark.read.parquet(options.extract)), datetime.now(UTC)
        )
    job.apply(_read_feed(spark, options))
    _show(job.run_counts.read().orderBy("_loaded_at", ascending=False))
    return True


def history(spark: SparkSession, options: Namespace) -> bool:
    """Add the feed's new load runs to the append-only history and to the order versions."""
    warehouse = _open_warehouse(spark, options)
    feed_df = _read_feed(spark, options)
    publish_latest_versions(warehouse, append_changed(warehouse, feed_df))
    extend_version_history(warehouse, feed_df)
    return True


def stream(spark: SparkSession, options: Namespace) -> bool:
    """Update a table by streaming Parquet feed files or landed CSV files from a folder."""
    warehouse = _open_warehouse(spark, options)
    job = STREAM_JOBS[options.job](warehouse)
    if (
        isinstance(job, CustomerStream)
        and (raw_table := warehouse.table("raw", RAW)).exists()
    ):
        job.start_from(raw_table.read())
    if options.job in FEED_JOBS:
        source_df = _read_feed_stream(spark, options.folder, options.bytes_per_batch)
    else:
        source_df = stream_landing_folder(
            spark, options.folder, options.bytes_per_batch
        )
    if options.every:
        job.start(source_df, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(source_df)
    return True


def deliveries(spark: SparkSession, options: Namespace) -> bool:
    """Apply new feed and landed files, in any order, to the full star schema and validate it."""
    job = DeliveryStream(_open_warehouse(spark, options))
    if options.extract:
        if not options.extract_at:
            raise UsageError(
                "--extract needs --extract-at, to tell which deliveries are newer"
            )
        job.start_from(spark.read.parquet(options.extract), options.extract_at)
    landing_df = stream_landing_folder(spark, options.landing, options.bytes_per_batch)
    job.run(_read_feed_stream(spark, options.feed, options.bytes_per_batch), landing_df)
    _show_findings(job.report.read())
    return True


def metrics(spark: SparkSession, options: Namespace) -> bool:
    """Compute metrics from the built marts by any dimensions, referenced by name or synonym."""
    layer = _load_metric_layer(spark, options)
    limit = options.top or options.bottom
    filters = [
        Filter(name, operator, value.split(",") if operator == "in" else value)
        for name, operator, value in options.where
    ]
    query_args = tuple(options.metrics), tuple(options.by), tuple(filters)
    ranking = MetricQuery(*query_args, top=limit, lowest=bool(options.bottom))
    _write_or_show(
        ranking.run(layer) if limit else layer.query_metrics(*query_args),
        options.output,
    )
    return True


def ask(spark: SparkSession, options: Namespace) -> bool:
    """Answer an English question from the built marts and show how it was interpreted."""
    question_df = create_local_dataframe(
        spark, [(1, options.question)], "request_id bigint, question string"
    )
    today = datetime.now(UTC).date()
    answers_df = checkpoint(
        answer_english_questions(_load_metric_layer(spark, options), question_df, today)
    )
    first_row = answers_df.first()
    print(first_row.understood_as)
    if first_row.status == "answered":
        print(first_row.query_text)
        df = answers_df.select(
            "metric", "within_value", "dimension_value", "label", "metric_value"
        )
        _write_or_show(
            df.orderBy("metric", "within_value", df.metric_value.desc()), options.output
        )
    return first_row.status == "answered"


def query(spark: SparkSession, options: Namespace) -> bool:
    """Run a registered query on a dataset, and show or write its result."""
    _write_or_show(options.query(spark, options.dataset), options.output)
    return True


def compact(spark: SparkSession, options: Namespace) -> bool:
    """Compact a keyed table into one batch. Its merge or streaming job must not be running."""
    warehouse = _open_warehouse(spark, options)
    if not KeyedTable.lies_in(warehouse.folder(options.layer, options.table)):
        raise UsageError(f"{options.layer} has no keyed table {options.table}")
    warehouse.keyed(options.layer, options.table, key=()).compact()
    return True


def unused(spark: SparkSession, options: Namespace) -> bool:
    """List the folders of superseded table versions for a retention job. Nothing is deleted."""
    for path in unused_folders(spark, options.root):
        print(path)
    return True


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.root, options.target, options.buckets)


def _get_build_options(options: Namespace) -> BuildOptions:
    return BuildOptions(options.strict, options.cluster_by_date)


def _read_feed(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(options.feed)


def _read_feed_stream(
    spark: SparkSession, path: str, bytes_per_batch: int
) -> DataFrame:
    reader = spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.options(**INCLUDE_OLD_FILES_OPTIONS).schema(FEED_SCHEMA).parquet(path)


def _load_metric_layer(spark: SparkSession, options: Namespace) -> MetricLayer:
    warehouse = _open_warehouse(spark, options)
    return MetricLayer(open_models(warehouse), MetricModel.published_in(warehouse))


def _read_csv_run(spark: SparkSession, options: Namespace) -> Runs:
    run_at = options.run_at or datetime.now(UTC)
    if any(map(is_url, options.sources)):
        if options.single_line or not all(map(is_url, options.sources)):
            raise UsageError(
                "URLs are read as whole files, and cannot be mixed with paths"
            )
        return {run_at: extract_records(fetch_urls(spark, options.sources, run_at))}
    return {
        run_at: read_records_with_defects(
            spark, options.sources, multiline=not options.single_line
        )
    }


def _all_loaded(outcomes: Sequence[RunOutcome]) -> bool:
    return all(result.outcome == "loaded" for result in outcomes)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _show_findings(report_df: DataFrame) -> None:
    _show(
        report_df.where("status != 'pass'").orderBy("status", "relation", "check_type")
    )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
