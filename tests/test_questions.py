"""Tests for natural-language queries, using synthetic questions with hand-computed answers."""

import random
import re
from contextlib import suppress
from datetime import date

import pytest

from ordermill.errors import UnclearQuestionError
from ordermill.metrics import queries
from ordermill.metrics.layer import MetricLayer
from ordermill.metrics.order_sales import ORDER_SALES
from ordermill.metrics.questions import answer_english_questions
from ordermill.metrics.wording import parse_question
from ordermill.session import create_local_dataframe
from tests.support import (
    assert_same_rows,
    to_row_multiset,
    build_model_relations,
    order,
    collect_sorted_rows,
    run_reference_sql,
)

SCHEMA = "request_id bigint, question string"
TODAY = date(2026, 6, 1)
EXPECTED_ANSWERS = {
    "Which product had the highest revenue?": {("total_revenue", "A1", 90)},
    "which product sold the most units?": {("total_quantity", "A1", 9)},
    "What was our worst selling SKU?": {("total_revenue", "B1", 50)},
    "Who are our two biggest buyers?": {
        ("total_revenue", "K1", 90),
        ("total_revenue", "K2", 50),
    },
    "How many orders were placed?": {("order_count", None, 4)},
    "How many orders did we get in March 2025?": {("order_count", None, 2)},
    "How many customers can we reach?": {("customer_count", None, 2)},
    "How many customers can't be reached?": {("customer_count", None, 1)},
    "What moved best last spring?": {("total_quantity", "B1", 1)},
    "Weekly turnover last year": {("total_revenue", "2025-03-03", 90)},
    "Revenue and units this quarter": {
        ("total_revenue", None, 50),
        ("total_quantity", None, 1),
    },
    "How many units of A1 did we sell?": {("total_quantity", None, 9)},
    "Quarterly sales": {
        ("total_revenue", "2025-01-01", 90),
        ("total_revenue", "2026-04-01", 50),
    },
    "How many distinct orders in the first quarter of 2025?": {
        ("order_count", None, 2)
    },
    "How many unique customers ordered in March last year?": {
        ("customer_count", None, 2)
    },
    "Revenue per week in 1999": {(None, None, None)},
    "Who bought the most B1?": {("total_quantity", "K1", 1)},
    "Compare sales of A1 and B1": {
        ("total_revenue", "A1", 90),
        ("total_revenue", "B1", 50),
    },
    "Do unreachable customers spend less?": {
        ("total_revenue", "false", 50),
        ("total_revenue", "true", 90),
        ("customer_count", "false", 1),
        ("customer_count", "true", 2),
    },
}
# Expected CLI arguments for each question.
EXPECTED_COMMANDS = {
    "What was the top seller each week?": "revenue --by week --by product --top 1",
    "Best selling product per week": "revenue --by week --by product --top 1",
    "Weekly top sellers": "revenue --by week --by product --top 1",
    "Top 2000 products by revenue": "revenue --by product --top 2000",
    "Bottom 12345678 SKUs by units": "quantity --by product --bottom 12345678",
    "What are our best products?": "revenue --by product --top 10",
    "Which product has the most customers?": "customer_count --by product --top 1",
    "What was our busiest month?": "order_count --by month --where month known true --top 1",
    "Bestsellers per week": "revenue --by week --by product --top 1",
    "Highest grossing product per quarter": "revenue --by quarter --by product --top 1",
    "Revenue broken down by product and year": "revenue --by product --by year",
    "What are sales year to date?": "revenue --where order_date '>=' 2026-01-01",
    "How many orders did we have yesterday?": "order_count --where order_date '>=' 2026-05-31"
    " --where order_date '<' 2026-06-01",
    "Total revenue to date": "revenue",
    "Sales from 2024 to date": "revenue --where order_date '>=' 2024-01-01",
    "Units in 2024 onwards": "quantity --where order_date '>=' 2024-01-01",
    "Orders before March 2025": "order_count --where order_date '<' 2025-03-01",
    "Units since last month": "quantity --where order_date '>=' 2026-05-01",
    "Sales from November to February 2025": "revenue --where order_date '>=' 2024-11-01"
    " --where order_date '<' 2025-03-01",
    "REVENUE BY WEEK AND PRODUCT": "revenue --by week --by product",
    "List products by revenue": "revenue --by product",
    "Orders and customers per year": "order_count customer_count --by year",
    "Revenue from unreachable customers": "revenue --where has_valid_contact = false",
    "How many reachable and unreachable clients?": "customer_count --by has_valid_contact",
}
EXPECTED_ERRORS = {
    "Why did revenue drop?": "does not cover: why, drop",
    "What is our margin per product?": "does not cover: margin",
    "Revenue by week and product and customer": "two groupings",
    "How many products do we sell?": "only metrics can be counted",
    "How many weeks had sales?": "only metrics can be counted",
    "What are our best and worst products?": "not both",
    "What were our biggest orders?": "what to rank by",
    "Which product had the highest weekly revenue?": "no known phrasing",
    "How many units did the best product sell?": "no known phrasing",
    "Top 5 customers and their orders": "no known phrasing",
    "Which product has the most revenue per customer?": "what to rank by",
    "What was the highest revenue?": "what is to be ranked",
    "Was A1 the top seller in 2025?": "not whether",
    "Did we sell more in 2025?": "what is to be compared",
    "How many customers bought A1 and B1?": "one product",
    "How many customers placed more than 5 orders?": "number",
    "How many orders have lines?": "what to count",
    "How many sales did we make?": "orders, units or revenue",
    "Which customers bought A1?": "only metrics can be counted",
    "Revenue in the last 3 months": "only metrics can be counted",
    "Revenue > 2025": "does not cover: >",
    "Revenue on 2025-03-05": "number",
    "How many units did K1 buy?": "K1 is no product",
    "What do our biggest customers buy?": "what to rank by",
    "What did we sell in May?": "no metric",
    "How much is A1?": "does not cover: prices",
    "How many customers did we contact?": "no known phrasing",
    "Compare revenue per month with last year": "what is to be compared",
    "Sales from 2024": "'in' or 'since'",
    "Sales from 2025 to 2024": "ends before",
    "The 2000 biggest buyers": "may be a year",
    "Sales in 2024 and 2025": "one period",
    "How many unique products did we sell?": "does not cover: unique",
    "Revenue not in 2025": "negation",
    "Top 0 products": "number",
    "'; DROP TABLE orders; --": "does not cover",
    "": "no metric",
    None: "no metric",
}


@pytest.fixture(scope="module")
def answers(spark, shop):
    questions_df = create_local_dataframe(
        spark, enumerate([*EXPECTED_ANSWERS, *EXPECTED_ERRORS]), SCHEMA
    )
    return answer_english_questions(shop, questions_df, TODAY).collect()


@pytest.mark.parametrize("question", EXPECTED_ANSWERS)
def test_supported_question_returns_expected_answer(answers, question):
    rows = [row for row in answers if row.question == question]
    actual = {(row.metric, row.dimension_value, row.metric_value) for row in rows}
    assert actual == EXPECTED_ANSWERS[question], rows[0].understood_as
    assert [row.status for row in rows] == ["answered"] * len(actual)


@pytest.mark.parametrize("question", EXPECTED_ERRORS)
def test_unclear_question_returns_reason_and_null_value(answers, question):
    (row,) = [row for row in answers if row.question == question]
    assert (row.status, row.metric_value) == ("unclear", None)
    assert EXPECTED_ERRORS[question] in row.understood_as


def test_understood_as_describes_parsed_query(answers):
    (row,) = [row for row in answers if row.question == "What moved best last spring?"]
    assert row.label == "Tray"
    assert row.understood_as == (
        "total_quantity by product_id, the 1 highest, where order_date is on or after 2026-03-01,"
        " where order_date is before 2026-06-01"
    )


@pytest.mark.parametrize("question", EXPECTED_COMMANDS)
def test_question_parses_to_expected_command(question):
    command = parse_question(question, ORDER_SALES, TODAY).command()
    assert (
        re.sub(r"ordermill metrics |total_|_start|_id\b", "", command)
        == EXPECTED_COMMANDS[question]
    )


def test_fuzzed_questions_parse_or_raise_unclear_question_error():
    rng = random.Random(1)
    words = " ".join([*EXPECTED_ANSWERS, *EXPECTED_COMMANDS]).split()
    for _ in range(20_000):
        with suppress(UnclearQuestionError):
            parse_question(
                " ".join(rng.choices(words, k=rng.randint(1, 7))), ORDER_SALES, TODAY
            )


def test_top_day_by_order_count_excludes_null_dates(spark):
    orders = [order("S1"), order("S2", order_date="soon"), order("S3", order_date=None)]
    questions_df = create_local_dataframe(
        spark, [(1, "On which day did we get the most orders?")], SCHEMA
    )
    answers_df = answer_english_questions(
        MetricLayer(build_model_relations(spark, orders)), questions_df, TODAY
    )
    assert collect_sorted_rows(answers_df, "dimension_value", "metric_value") == [
        ("2025-03-05", 1)
    ]


def test_dataset_answers_match_reference_metrics(spark, datasets):
    dataset_dir = datasets["sf0.001"]
    answers_df = queries.answer_english_questions(spark, dataset_dir)
    columns = ("metric", "dimension", "dimension_value", "metric_value")
    actual = set(
        collect_sorted_rows(answers_df.where("query_text NOT LIKE '%where%'"), *columns)
    )
    assert actual
    assert actual <= set(
        to_row_multiset(run_reference_sql(dataset_dir, "metric_values").select(columns))
    )

    ranking = run_reference_sql(dataset_dir, "customer_revenue_ranking").to_pylist()
    top_customers = sorted(
        (row["customer_id"],) for row in ranking if row["revenue_rank"] <= 10
    )
    assert (
        collect_sorted_rows(
            answers_df.where("question LIKE '%biggest buyers%'"), "dimension_value"
        )
        == top_customers
    )


@pytest.mark.parametrize("dataset", ["awkward", "sf0.001", "empty"])
def test_grouped_answers_match_reference_sql(spark, datasets, dataset):
    answers_df = queries.answer_grouped_questions(spark, datasets[dataset])
    actual = answers_df.drop("understood_as", "query_text").toArrow()
    assert_same_rows(actual, run_reference_sql(datasets[dataset], "grouped_answers"))
