"""Metric queries over the marts built from a dataset's extract."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.metrics import questions, requests
from ordermill.metrics.layer import Filter, MetricLayer
from ordermill.metrics.model import MetricModel
from ordermill.metrics.order_sales import ORDER_SALES
from ordermill.plans.build import build_mart_tables
from ordermill.plans.dataset import build_extract_relations
from ordermill.session import create_local_dataframe, map_concurrently
from ordermill.sources.dataset import EXTRACT_LOADED_AT, read_table
from ordermill.storage.folders import checkpoint
from ordermill.storage.warehouse import Warehouse

GROUPED_QUESTIONS = (
    "What was the top seller each week?",
    "Which three products sold the most units in each month of 2025?",
    "Who were our ten biggest buyers each year?",
    "How many orders per month and reachability from 2024 onwards?",
)


def semantic_layer_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the metric model over the stored marts, and return the grand total of each metric."""
    warehouse = Warehouse.scratch(spark)
    relations = build_mart_tables(warehouse, build_extract_relations(spark, sf_dir))
    ORDER_SALES.publish(warehouse)
    return MetricLayer(relations, MetricModel.published_in(warehouse)).query_metrics()


def metrics_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all metrics per product, using distinct counts for orders and customers."""
    return _build_layer(spark, sf_dir, "customer_id", "product_id").query_metrics(
        by=["product"]
    )


def metrics_by_reachability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all metrics by customer reachability, including orders without lines."""
    return _build_layer(spark, sf_dir, "customer_id").query_metrics(by=["reachable"])


def query_metrics(spark: SparkSession, sf_dir: str, year: int = 2025) -> DataFrame:
    """Return all metrics for one year's order lines, by week and customer reachability."""
    year_filters = [
        Filter("date", ">=", date(year, 1, 1)),
        Filter("date", "<=", date(year, 12, 31)),
    ]
    layer = _build_layer(spark, sf_dir, "customer_id", "order_date", "week_start")
    return layer.query_metrics(by=["week", "reachable"], where=year_filters)


def total_revenue(
    spark: SparkSession, sf_dir: str, by: Sequence[str] = ("week",)
) -> DataFrame:
    """Return total order line revenue, by default per week."""
    return _query_single_metric(spark, sf_dir, "total_revenue", by)


def total_quantity(
    spark: SparkSession, sf_dir: str, by: Sequence[str] = ("sku", "product name")
) -> DataFrame:
    """Return total units ordered, by default per product id and name at the time of sale."""
    return _query_single_metric(spark, sf_dir, "total_quantity", by)


def line_count(
    spark: SparkSession, sf_dir: str, by: Sequence[str] = ("date",)
) -> DataFrame:
    """Count order lines, by default per day as a measure of daily workload."""
    return _query_single_metric(spark, sf_dir, "line_count", by)


def order_count(
    spark: SparkSession, sf_dir: str, by: Sequence[str] = ("client name",)
) -> DataFrame:
    """Count orders. The default grouping by customer name includes orders without lines."""
    return _query_single_metric(spark, sf_dir, "order_count", by)


def customer_count(
    spark: SparkSession, sf_dir: str, by: Sequence[str] = ("sku", "reachable")
) -> DataFrame:
    """Count distinct customers, by default per product and customer reachability."""
    return _query_single_metric(spark, sf_dir, "customer_count", by)


def top_by_metric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top product name by revenue and the top product name by units."""
    layer = _build_layer(spark, sf_dir, "product_name")
    return layer.top_by_metric(["revenue", "units"], by="product name")


def select_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every order line with all of the model's facts and dimensions, for drill-through."""
    return MetricLayer(build_extract_relations(spark, sf_dir)).select_facts(
        facts=[fact.name for fact in ORDER_SALES.facts],
        dimensions=[dimension.name for dimension in ORDER_SALES.dimensions],
        identifiers=["order_id", "line_number"],
    )


def answer_metric_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Answer a batch of requests that reference metrics and dimensions by name or synonym."""
    requests_df = read_table(spark, sf_dir, "metric_requests")
    return requests.answer_metric_requests(
        _build_reusable_layer(spark, sf_dir), requests_df
    )


def answer_english_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Answer the requests phrased as English questions, including how each was interpreted."""
    questions_df = read_table(spark, sf_dir, "metric_requests").where(
        "question IS NOT NULL"
    )
    layer = _build_reusable_layer(spark, sf_dir)
    return questions.answer_english_questions(
        layer, questions_df, today=EXTRACT_LOADED_AT.date()
    )


def answer_grouped_questions(
    spark: SparkSession, sf_dir: str, question_texts: Sequence[str] = GROUPED_QUESTIONS
) -> DataFrame:
    """Answer questions that rank within a period or group by two dimensions, showing each query."""
    questions_df = create_local_dataframe(
        spark, enumerate(question_texts, 1), "request_id bigint, question string"
    )
    layer = _build_reusable_layer(spark, sf_dir)
    answers = questions.answer_english_questions(
        layer, questions_df, EXTRACT_LOADED_AT.date()
    )
    return answers.where("metric IS NOT NULL OR status = 'unclear'").selectExpr(
        "request_id AS question_number",
        "try_cast(within_value AS date) AS period_start",
        "dimension_value AS group_value",
        "metric_value",
        "understood_as",
        "query_text",
    )


def _query_single_metric(
    spark: SparkSession, sf_dir: str, metric: str, by: Sequence[str]
) -> DataFrame:
    dimensions = [ORDER_SALES.dimension(name) for name in by]
    columns = {
        dim.name if dim.entity == "items" else "customer_id" for dim in dimensions
    }
    if ORDER_SALES.metric(metric).entity == "customers":
        columns.add("customer_id")
    return _build_layer(spark, sf_dir, *sorted(columns)).query_metrics([metric], by)


def _build_layer(spark: SparkSession, sf_dir: str, *line_columns: str) -> MetricLayer:
    """Build a single-query layer over unmaterialized marts, pruned to the required columns."""
    relations = build_extract_relations(spark, sf_dir)
    marts = {
        "dim_customer": relations["dim_customer"],
        "fct_order": relations["stg_orders"].select("order_id", "customer_id"),
        "fct_order_item": relations.lines(*line_columns),
    }
    return MetricLayer(marts)


def _build_reusable_layer(spark: SparkSession, sf_dir: str) -> MetricLayer:
    """Build a layer over checkpointed marts, so that repeated queries do not recompute them."""
    line_columns = [dim.name for dim in ORDER_SALES.dimensions if dim.entity == "items"]
    marts = _build_layer(spark, sf_dir, "customer_id", *line_columns).relations
    return MetricLayer(
        dict(zip(marts, map_concurrently(spark, checkpoint, marts.values())))
    )
