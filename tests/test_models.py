"""Tests for the data models, using a few orders with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from ordermill.errors import InvalidExtractError
from ordermill.models import marts, staging
from ordermill.models.catalog import RAW
from ordermill.models.raw import summarize_items
from ordermill.operators import audit
from tests.support import (
    create_df,
    line,
    build_model_relations,
    order,
    collect_sorted_rows,
)

FIRST, THIRD = date(2025, 3, 3), date(2025, 3, 17)
# Covers a Sunday order, a revenue tie, a renamed product, a week without sales and an undated order.
ORDERS = [
    order("S1", [line("A1", 1, 5), line("A1", 2, 5, "Kettle XL")], order_total="15"),
    order("S2", [line("B1", 1, 15, "Tray")], order_date="2025-03-09", order_total="16")
    | {
        "customer_id": " K1 ",
        "customer_name": " Ola Ny ",
        "customer_email": " NY@Shop.Test",
    },
    order("S3", [], customer_id="K2", order_total="0")
    | {"customer_phone": "220011", "customer_email": "NA"},
    order(
        "S4", [], customer_id="K3", customer_phone=" +47-2200110", customer_email=None
    ),
    order(
        "S5", [line("D1", 1, 10, "Mat")], order_date="soon", customer_name="Ola Undated"
    ),
    order("S6", [line("A1", 2, 5), line("B1", 1, 15, "Tray")], customer_id="K4")
    | {"order_date": "2025-03-17", "order_total": "N/A"},
]


@pytest.fixture(scope="module")
def models(spark):
    return build_model_relations(spark, ORDERS)


def test_customer_attributes_come_from_latest_dated_order(models):
    assert collect_sorted_rows(models["dim_customer"]) == [
        ("K1", "Ola Ny", "+47-2200110", "ny@shop.test", True, True, True),
        ("K2", "Ola Nord", "220011", "na", False, False, False),
        ("K3", "Ola Nord", " +47-2200110", None, False, None, None),
        ("K4", "Ola Nord", "+47-2200110", "ola@shop.test", True, True, True),
    ]


def test_order_date_ties_are_broken_by_lexicographic_order_id(spark):
    orders = [
        order("S10", customer_name="Ten"),
        order("S9", customer_name="Nine"),
        order(None),
    ]
    assert collect_sorted_rows(
        build_model_relations(spark, orders)["stg_customers"], "customer_name"
    ) == [("Nine",)]


def test_order_fact_handles_missing_lines_and_null_totals(models):
    columns = ("order_id", "computed_total", "line_item_count", "has_total_mismatch")
    assert collect_sorted_rows(models["fct_order"], *columns) == [
        ("S1", 15, 2, False),
        ("S2", 15, 1, True),
        ("S3", None, None, False),
        ("S4", None, None, True),
        ("S5", 10, 1, False),
        ("S6", 25, 2, None),
    ]


def test_weekly_report_flags_all_tied_top_sellers(models):
    assert collect_sorted_rows(models["agg_weekly_product_sales"]) == [
        (None, "D1", "Mat", 10, 1, 1, 1, 1, True),
        (FIRST, "A1", "Kettle XL", 15, 3, 2, 1, 1, True),
        (FIRST, "B1", "Tray", 15, 1, 1, 1, 1, True),
        (THIRD, "A1", "Kettle", 10, 2, 1, 1, 2, False),
        (THIRD, "B1", "Tray", 15, 1, 1, 1, 1, True),
    ]


def test_facts_from_unique_orders_match_join_based_facts(models):
    orders_df = models["stg_orders"]
    line_fact_df = marts.fct_order_item(models["stg_order_items"], orders_df)
    assert collect_sorted_rows(
        marts.build_line_fact_from_unique_orders(orders_df)
    ) == collect_sorted_rows(line_fact_df)
    order_fact_df = marts.fct_order(orders_df, line_fact_df)
    assert collect_sorted_rows(
        marts.build_order_fact_from_unique_orders(orders_df)
    ) == collect_sorted_rows(order_fact_df)


def test_duplicate_order_ids_fan_out_line_items(spark):
    orders = [
        order("S1", [line("A1")]),
        order(" S1", [line("B1")], customer_id="K2"),
        order(None),
    ]
    assert collect_sorted_rows(
        build_model_relations(spark, orders)["fct_order_item"],
        "customer_id",
        "product_id",
    ) == [
        ("K1", "A1"),
        ("K1", "B1"),
        ("K2", "A1"),
        ("K2", "B1"),
    ]


def test_raw_layer_preserves_unknown_keys_and_malformed_json(spark):
    payloads = ['[{"gift": true}]', "null", " ", "[{"]
    raw_df = build_model_relations(
        spark,
        [order(str(i), order_items=payload) for i, payload in enumerate(payloads)],
    )[RAW]
    assert collect_sorted_rows(
        raw_df, "order_id", "to_json(order_items)", "order_items_raw"
    ) == [
        ("0", '[{"gift":true}]', None),
        ("1", "null", None),
        ("2", None, " "),
        ("3", None, "[{"),
    ]
    kinds = collect_sorted_rows(summarize_items(raw_df), "order_id", "items_kind")
    assert [kind for _, kind in kinds] == ["array", "other", "absent", "malformed"]


def test_item_values_are_parsed_from_original_json_literals(spark):
    payloads = [
        '[{"price": 1.00499999999999999999e0, "quantity": 9007199254740993e0, "product_id": null}]',
        '[{"product_id": 7.0, "product_name": 1.10}, 5, "{\\"price\\": 1}", {"product_id": -0}]',
        '[{"product_id": {"b": [1.50, "2 "], "a": null}, "product_name": "x\\": 1e5"}]',
        f'[{{"note": {"9" * 1100}, "product_id": " A1", "price": 0.{"0" * 2}4{"9" * 1100}}}]',
        f'[{{{"9" * 1100}: "a number is no key"}}]',
    ]
    models = build_model_relations(
        spark,
        [order(str(i), order_items=payload) for i, payload in enumerate(payloads)],
    )
    assert collect_sorted_rows(models["stg_order_items"]) == [
        ("0", 0, None, None, 9007199254740993, Decimal("1.00")),
        ("1", 0, "7.0", "1.10", None, None),
        ("1", 1, None, None, None, None),
        ("1", 2, None, None, None, None),
        ("1", 3, "-0", None, None, None),
        ("2", 0, '{"b":[1.50,"2 "],"a":null}', 'x": 1e5', None, None),
        ("3", 0, "A1", None, None, Decimal("0.00")),
    ]


@pytest.mark.parametrize("bad", [{"quantity": "few"}, {"price": 10**10}])
def test_strict_staging_raises_on_invalid_numbers(spark, bad):
    orders_df = build_model_relations(spark, [order("S1", [line(**bad)])])["stg_orders"]
    with pytest.raises(SparkRuntimeException, match=f"unreadable {next(iter(bad))}"):
        staging.stg_order_items(orders_df, strict=True).collect()


def test_strict_staging_allows_missing_numbers(spark):
    orders_df = build_model_relations(spark, [order("S1", [{"quantity": None}])])[
        "stg_orders"
    ]
    lines_df = staging.stg_order_items(orders_df, strict=True)
    assert collect_sorted_rows(lines_df) == [("S1", 0, None, None, None, None)]


def test_strict_parsing_raises_on_malformed_items(spark):
    audited_df = audit.audit(
        create_df(spark, "order_extract", [order("S1", order_items="[1,]")])
    )
    with pytest.raises(SparkRuntimeException, match="malformed order_items"):
        audit.parse_items(audited_df, strict=True).collect()


def test_require_columns_reports_missing_and_drops_extra_columns(spark):
    extract_df = create_df(spark, "order_extract", ORDERS)
    assert (
        audit.require_columns(extract_df.selectExpr("1 AS note", "*")).columns
        == extract_df.columns
    )
    with pytest.raises(InvalidExtractError, match="customer_email, order_id"):
        audit.require_columns(extract_df.drop("order_id", "customer_email"))


def test_normalize_columns_renames_and_converts_case(spark):
    df = spark.range(1).selectExpr("1 AS a", "2 AS b")
    assert audit.normalize_columns(df, {"b": "c"}, str.upper).columns == ["A", "C"]
    with pytest.raises(InvalidExtractError):
        audit.normalize_columns(df, {"x": "y"})


def test_add_loaded_at_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="time zone"):
        audit.add_loaded_at(spark.range(1), datetime(2026, 6, 1))
