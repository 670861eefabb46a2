"""Tests that every query with a reference SQL implementation returns exactly the same rows."""

import pytest

from ordermill import plain_sql
from ordermill.errors import InvalidExtractError
from ordermill.registry import QUERIES
from tests.support import assert_same_rows, run_jobs_concurrently, run_reference_sql

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if name in plain_sql.names()]
# An empty extract must never overwrite the raw table, so that case is tested separately.
CASES = [
    (dataset, name)
    for dataset in ("awkward", "sf0.01", "empty")
    for name in QUERIES_WITH_REFERENCE_SQL
    if (dataset, name) != ("empty", "orders_raw")
]
# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    def run_case(dataset, name):
        result_df = QUERIES[name](spark, datasets[dataset])
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        return result_df.toArrow(), run_reference_sql(datasets[dataset], name), plan

    yield from run_jobs_concurrently(request, run_case)


@pytest.mark.parametrize(("dataset", "name"), CASES)
def test_query_matches_sql(results, dataset, name):
    actual, expected, plan = results[dataset, name].result()
    assert_same_rows(actual, expected)
    assert [operator for operator in SLOW_OPERATORS if operator in plan] == []


def test_rejects_empty_extract(spark, datasets):
    with pytest.raises(InvalidExtractError, match="no rows"):
        QUERIES["orders_raw"](spark, datasets["empty"])
