"""Answer a table of metric requests in a single batch.

Requests with the same grouping dimension share one aggregation, which is then joined back to them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import AMOUNT_TYPE
from ordermill.functions.sql import to_column_map, look_up
from ordermill.metrics.layer import MetricLayer
from ordermill.metrics.model import build_synonym_map
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.ranking import top_n_per_group
from ordermill.session import create_local_dataframe, union_all

ANSWER_COLUMNS = ("metric", "dimension", "dimension_value", "metric_value")
_VALUE_SCHEMA = f"dimension string, dimension_value string, metric string, metric_value {AMOUNT_TYPE}"


def answer_metric_requests(layer: MetricLayer, requests: DataFrame) -> DataFrame:
    """Return one 'answered' row per request and group, or one 'rejected' row per invalid request.

    A request is rejected for a missing or unknown metric, an unknown dimension, or a ``top_n``
    below 1. A request without a dimension returns the grand total.
    """
    lookup_exprs = {
        "metric": look_up(
            "lower(trim(metric_term))", build_synonym_map(layer.model.metrics)
        ),
        "dimension": look_up(
            "lower(trim(dimension_term))", build_synonym_map(layer.model.dimensions)
        ),
    }
    resolved = requests.withColumns(to_column_map(lookup_exprs))
    is_valid = F.expr("""
        metric IS NOT NULL
        AND (dimension IS NOT NULL OR coalesce(trim(dimension_term), '') = '')
        AND coalesce(top_n, 1) >= 1""")
    answered = _answer_resolved_requests(layer, resolved.where(is_valid)).selectExpr(
        "request_id", "'answered' AS status", *ANSWER_COLUMNS
    )
    rejected = resolved.where(~is_valid).selectExpr(
        "request_id", "'rejected' AS status"
    )
    return answered.unionByName(rejected, allowMissingColumns=True)


def _answer_resolved_requests(layer: MetricLayer, requests: DataFrame) -> DataFrame:
    """Return result rows for resolved requests. The collect is bounded by the dimension count."""
    metrics_by_dimension = (
        requests.groupBy("dimension").agg(F.collect_set("metric")).collect()
    )
    metric_dfs = [_query_metric_values(layer, *row) for row in metrics_by_dimension]
    metric_dfs = metric_dfs or [
        create_local_dataframe(requests.sparkSession, [], _VALUE_SCHEMA)
    ]
    joined_df = skew_aware_join(
        union_all(metric_dfs), requests, ["dimension", "metric"], nulls_match=True
    )
    sort_order = [
        F.desc_nulls_last("metric_value"),
        F.asc_nulls_last("dimension_value"),
    ]
    return top_n_per_group(
        joined_df, ["request_id"], sort_order, "dimension_value", "top_n"
    )


def _query_metric_values(
    layer: MetricLayer, dimension: str | None, metrics: list[str]
) -> DataFrame:
    # Query all metrics so that every metric has the same set of groups.
    metrics_df = layer.metric_values(by=[dimension] if dimension else [])
    return metrics_df.where(F.col("metric").isin(metrics)).select(
        F.lit(dimension).cast("string").alias("dimension"),
        F.expr(f"cast({dimension or 'NULL'} AS string) AS dimension_value"),
        "metric",
        "metric_value",
    )
