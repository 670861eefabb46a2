"""Data quality check suites for the order models.

Some checks detect bad data. Others cannot fail with the current models and guard against
regressions, such as a dropped grouping key or an inner join changed to an outer join.
"""

from ordermill.functions.keys import encode_composite_key
from ordermill.models import marts, staging
from ordermill.quality.checks import (
    KeyCheck,
    QueryCheck,
    RowCheck,
    Suite,
    accepted_range,
    accepted_values,
    not_null,
    relationship,
    unique,
    unique_combination,
)
from ordermill.quality.violations import NO_LINES_CONDITION, check_totals_reconcile
from ordermill.schemas import AUDIT_COLUMNS, ORDER_COLUMNS

# Accepted product ids. New products are expected, so an unknown id only triggers a warning.
KNOWN_PRODUCTS = ("A1", "B1", "C1")
FLAG_VALUES = (True, False)


def merge_suites(*suites: Suite) -> Suite:
    """Merge several suites into one. Use this to add custom checks."""
    names = dict.fromkeys(relation for suite in suites for relation in suite)
    return {
        name: [check for suite in suites for check in suite.get(name, ())]
        for name in names
    }


SOURCE_CHECKS: Suite = {
    "orders_raw": [
        *not_null(
            *(name for name in ORDER_COLUMNS if name != "order_total"), *AUDIT_COLUMNS
        ),
        unique("order_id"),
    ],
}

STAGING_CHECKS: Suite = {
    "stg_orders": [
        *not_null(*staging.STG_ORDERS_COLUMNS),
        unique("order_id"),
        accepted_range("order_total", 0),
        relationship("customer_id", "stg_customers"),
    ],
    "stg_order_items": [
        *not_null(*staging.STG_ORDER_ITEMS_COLUMNS),
        unique_combination("order_id", "line_number"),
        accepted_values("product_id", KNOWN_PRODUCTS, severity="warn"),
        accepted_range("quantity", 0, inclusive=False),
        accepted_range("unit_price", 0),
        relationship("order_id", "stg_orders"),
    ],
    "stg_customers": [
        *not_null(*staging.STG_CUSTOMERS_COLUMNS),
        unique("customer_id"),
        accepted_values("is_valid_phone", FLAG_VALUES),
        accepted_values("is_valid_email", FLAG_VALUES),
    ],
}

MART_CHECKS: Suite = {
    "dim_customer": [
        *not_null(*marts.DIM_CUSTOMER_COLUMNS),
        unique("customer_id"),
        accepted_values("is_valid_phone", FLAG_VALUES),
        accepted_values("is_valid_email", FLAG_VALUES),
        accepted_values("has_valid_contact", FLAG_VALUES),
    ],
    "fct_order": [
        *not_null(
            *(name for name in marts.FCT_ORDER_COLUMNS if name not in marts.LINE_TOTALS)
        ),
        unique("order_id"),
        # A header total may legitimately include discounts, tax or shipping.
        accepted_values("has_total_mismatch", [False], severity="warn"),
        *(accepted_range(name, 0) for name in ("order_total", *marts.LINE_TOTALS)),
        relationship("customer_id", "dim_customer"),
    ],
    "fct_order_item": [
        *not_null(*marts.FCT_ORDER_ITEM_COLUMNS),
        unique("order_item_id"),
        unique_combination("order_id", "line_number"),
        accepted_values("product_id", KNOWN_PRODUCTS, severity="warn"),
        accepted_range("quantity", 0, inclusive=False),
        accepted_range("unit_price", 0),
        accepted_range("line_total", 0),
        relationship("order_id", "fct_order"),
        relationship("customer_id", "dim_customer"),
    ],
    "agg_weekly_product_sales": [
        *not_null(*marts.WEEKLY_COLUMNS),
        unique_combination(*marts.WEEKLY_KEY),
        accepted_values("is_top_seller", FLAG_VALUES),
        accepted_range("total_revenue", 0),
        accepted_range("total_quantity", 0, inclusive=False),
        accepted_range("revenue_rank", 1),
        relationship("product_id", "fct_order_item"),
    ],
}

BUSINESS_RULES: Suite = {
    "fct_order": [
        RowCheck(
            "order_has_lines",
            "",
            NO_LINES_CONDITION,
            description="Every order has a line. Otherwise its total is in no revenue report.",
        ),
        QueryCheck(
            "totals_reconcile",
            "",
            check_totals_reconcile,
            ("fct_order_item",),
            description="The orders' lines, units and revenue add up to those of the line fact.",
        ),
    ],
    "agg_weekly_product_sales": [
        KeyCheck(
            "week_has_top_seller",
            "",
            key=encode_composite_key(["week_start"]),
            failures="if(parents = 0, 1, 0)",
            parent="agg_weekly_product_sales",
            parent_condition="is_top_seller",
            description="Every week with sales has at least one product flagged as top seller.",
        ),
    ],
}

ALL_CHECKS = merge_suites(SOURCE_CHECKS, STAGING_CHECKS, MART_CHECKS, BUSINESS_RULES)
