"""Tests for the metric model: grains, synonyms, filters and publishing."""

from dataclasses import replace

import pytest

from ordermill.errors import UnknownNameError
from ordermill.metrics.layer import Filter, MetricLayer
from ordermill.metrics.model import Metric, MetricModel
from ordermill.metrics.order_sales import ORDER_SALES
from tests.support import collect_sorted_rows

HEADER_REVENUE = Metric("header_revenue", "orders", "sum", "order_total")
EXTENDED_ORDER_SALES = replace(
    ORDER_SALES, metrics=(*ORDER_SALES.metrics, HEADER_REVENUE)
)


def test_each_metric_is_aggregated_at_its_own_grain(shop):
    assert collect_sorted_rows(shop.query_metrics()) == [(140, 10, 4, 4, 3)]
    assert collect_sorted_rows(shop.query_metrics(by=["client name"])) == [
        ("Ida", 90, 5, 3, 2, 1),
        ("Jon", 50, 5, 1, 1, 1),
        ("Kim", None, None, 0, 1, 1),
    ]


def test_order_count_is_distinct_per_product(shop):
    metrics_df = shop.query_metrics([" Order Lines", "ORDERS", "customers"], ["sku"])
    assert metrics_df.columns == [
        "product_id",
        "line_count",
        "order_count",
        "customer_count",
    ]
    assert collect_sorted_rows(metrics_df) == [("A1", 3, 2, 2), ("B1", 1, 1, 1)]


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        (Filter("sku", "in", ["B1"]), (50, 1, 1, 1, 1)),
        (Filter("reachable", "=", True), (90, 5, 3, 3, 2)),
        (Filter("order_total", "<", 45), (40, 4, 2, 2, 2)),
        (Filter("date", ">", "2030-01-01"), (None, None, 0, 0, 0)),
    ],
)
def test_filters_apply_across_grains(shop, condition, expected):
    assert collect_sorted_rows(shop.query_metrics(where=[condition])) == [expected]


def test_top_by_metric_returns_top_n_groups_per_metric(shop):
    assert collect_sorted_rows(shop.top_by_metric(["units"], "client name")) == [
        ("total_quantity", "Ida", 5)
    ]
    assert (
        len(
            collect_sorted_rows(
                shop.top_by_metric(["revenue", "orders"], "client name", n=3)
            )
        )
        == 5
    )


@pytest.mark.parametrize(
    "query",
    [
        {"metrics": ["margin"]},
        {"by": ["unit_price"]},
        {"where": [Filter("country", "=", "NO")]},
    ],
)
def test_rejects_unknown_names(shop, query):
    with pytest.raises(UnknownNameError):
        shop.query_metrics(**query)


def test_order_level_sum_cannot_be_grouped_by_line_dimension(shop):
    layer = MetricLayer(shop.relations, EXTENDED_ORDER_SALES)
    by_reachability_df = layer.query_metrics(["header_revenue"], ["reachable"])
    assert collect_sorted_rows(by_reachability_df) == [(False, 50), (True, 100)]
    with pytest.raises(ValueError, match="cannot be split"):
        layer.query_metrics(["header_revenue"], ["sku"])


def test_publish_overwrites_previous_model(warehouse):
    ORDER_SALES.publish(warehouse)
    EXTENDED_ORDER_SALES.publish(warehouse)
    assert MetricModel.published_in(warehouse) == EXTENDED_ORDER_SALES
