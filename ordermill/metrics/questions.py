"""Answer a table of English questions using the metric model.

No language model is involved. A question that cannot be fully parsed is returned as 'unclear',
with the reason. Every answer includes its interpretation, which shows for example whether "best"
was resolved to revenue or units, and the CLI command that runs the same query.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.errors import UnclearQuestionError, UsageError
from ordermill.functions.money import AMOUNT_TYPE
from ordermill.metrics.layer import MetricLayer
from ordermill.metrics.query import MetricQuery
from ordermill.metrics.wording import parse_question
from ordermill.operators.joins import skew_aware_join
from ordermill.session import create_local_dataframe, map_concurrently, union_all
from ordermill.storage.folders import checkpoint

# Each distinct question triggers a Spark job, so larger tables must be processed in batches.
MAX_QUESTIONS = 1_000
_HEADING_SCHEMA = (
    "question string, status string, understood_as string, query_text string"
)
_RESULT_SCHEMA = f"""
    query_text string, metric string, within string, within_value string,
    dimension string, dimension_value string, label string, metric_value {AMOUNT_TYPE}"""


def answer_english_questions(
    layer: MetricLayer, questions: DataFrame, today: date
) -> DataFrame:
    """Return the interpretation and result rows for each ``request_id`` and ``question``.

    Each row holds one value of ``dimension`` and its ``label``. With two grouping dimensions,
    ``within`` is the outer one. An unclear question or empty answer yields one row of null results.
    """
    spark = questions.sparkSession
    distinct_questions = questions.select("question").distinct().take(MAX_QUESTIONS + 1)
    if len(distinct_questions) > MAX_QUESTIONS:
        raise UsageError(f"ask at most {MAX_QUESTIONS} different questions at once")
    queries, parse_results = set(), []
    for (text,) in distinct_questions:
        try:
            query = parse_question(text, layer.model, today)
            _validate_product_ids(layer, query)
        except UnclearQuestionError as error:
            parse_results.append((text, "unclear", str(error), None))
        else:
            parse_results.append(
                (text, "answered", query.restatement(), query.command())
            )
            queries.add(query)

    query_results = map_concurrently(
        spark, lambda query: checkpoint(_run_query(layer, query)), queries
    )
    results_df = union_all(
        [create_local_dataframe(spark, [], _RESULT_SCHEMA), *query_results]
    )
    requests_df = questions.select("request_id", "question")
    parsed_df = create_local_dataframe(spark, parse_results, _HEADING_SCHEMA)
    headers_df = skew_aware_join(requests_df, parsed_df, ["question"], nulls_match=True)
    # An outer join could not be split for skew, so each question's rows would go to a single task.
    matched_df = skew_aware_join(headers_df, results_df, ["query_text"])
    unmatched_df = headers_df.join(
        results_df.select("query_text").distinct(), "query_text", "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def _validate_product_ids(layer: MetricLayer, query: MetricQuery) -> None:
    """Check that the filtered product ids exist, since the parser detects them by format alone."""
    lines = layer.relations[layer.model.entity("items").relation]
    product_ids = [
        value
        for condition in query.where
        if condition.name == "product_id"
        for value in condition.value
    ]
    for product_id in product_ids:
        if lines.where(F.col("product_id") == product_id).isEmpty():
            raise UnclearQuestionError(
                f"{product_id} is no product that was ever ordered"
            )


def _run_query(layer: MetricLayer, query: MetricQuery) -> DataFrame:
    outer_dimension, dimension = (None, None, *query.by)[-2:]
    df = query.run(layer)
    if dimension and (labels := layer.labels(dimension)) is not None:
        df = skew_aware_join(df, labels, [dimension], "left")
    else:
        df = df.withColumn("label", F.lit(None).cast("string"))
    column_exprs = {"query_text": F.lit(query.command())}
    for role, name in (("within", outer_dimension), ("dimension", dimension)):
        column_exprs |= {role: F.lit(name), f"{role}_value": F.expr(name or "NULL")}
    columns = (expr.cast("string").alias(name) for name, expr in column_exprs.items())
    return df.select(*columns, "metric", "label", "metric_value")
