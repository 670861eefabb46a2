"""The marts: a customer dimension, an order fact, a line fact and the weekly sales report."""

from pyspark.sql import DataFrame

from ordermill.functions.sql import to_column_map, to_aliased_columns
from ordermill.models.staging import STG_CUSTOMERS_COLUMNS
from ordermill.operators.contacts import add_valid_contact_flag
from ordermill.operators.lines import (
    add_line_total,
    add_own_totals,
    add_surrogate_key,
    line_count_expr,
    join_lines_to_orders,
    aggregate_order_line_totals,
    explode_order_lines,
)
from ordermill.operators.orders import (
    add_week_start,
    flag_total_mismatch,
    join_orders_to_totals,
)
from ordermill.operators.ranking import flag_top_sellers, rank_within_partition
from ordermill.operators.repeats import RepeatedIds
from ordermill.schemas import AUDIT_COLUMNS

DIM_CUSTOMER_COLUMNS = (*STG_CUSTOMERS_COLUMNS, "has_valid_contact")
FCT_ORDER_ITEM_COLUMNS = (
    "order_item_id",
    "order_id",
    "customer_id",
    "order_date",
    "week_start",
    "line_number",
    "product_id",
    "product_name",
    "quantity",
    "unit_price",
    "line_total",
)
# These columns are null for orders with no lines.
LINE_TOTALS = ("computed_total", "line_item_count", "total_quantity")
FCT_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "order_total",
    *LINE_TOTALS,
    "has_total_mismatch",
    *AUDIT_COLUMNS,
)
WEEKLY_KEY = ("week_start", "product_id")
# The name is aggregated, not grouped by, so that renaming a product never splits its sales.
WEEKLY_TOTALS = {
    "product_name": "max(product_name)",
    "total_revenue": "sum(line_total)",
    "total_quantity": "bigint(sum(quantity))",
    "line_item_count": "count(*)",
    "order_count": "count(DISTINCT order_id)",
}
WEEKLY_COLUMNS = (*WEEKLY_KEY, *WEEKLY_TOTALS, "revenue_rank", "is_top_seller")


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension with a ``has_valid_contact`` flag. No history is kept."""
    return add_valid_contact_flag(customers).select(*DIM_CUSTOMER_COLUMNS)


def fct_order_item(
    lines: DataFrame, orders: DataFrame, duplicate_ids: RepeatedIds | None = None
) -> DataFrame:
    """Join each line to every header with its order id; add week, line total and surrogate key."""
    return _to_line_fact(
        add_line_total(join_lines_to_orders(lines, orders, duplicate_ids))
    )


def build_line_fact_from_unique_orders(
    orders: DataFrame, strict: bool = False
) -> DataFrame:
    """Build :func:`fct_order_item` without a join. Requires typed orders with unique ids."""
    return _to_line_fact(
        explode_order_lines(orders.where("order_id IS NOT NULL"), strict=strict)
    )


def fct_order(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per staged header, reconciling its total against the line fact by order id."""
    return (
        join_orders_to_totals(orders, aggregate_order_line_totals(lines))
        .transform(flag_total_mismatch)
        .select(*FCT_ORDER_COLUMNS)
    )


def build_order_fact_from_unique_orders(orders: DataFrame) -> DataFrame:
    """Build :func:`fct_order` without a shuffle. Requires typed orders with unique ids."""
    null_if_missing_id = {
        name: f"if(order_id IS NULL, NULL, {name})" for name in LINE_TOTALS
    }
    totals = add_own_totals(orders).withColumns(to_column_map(null_if_missing_id))
    return flag_total_mismatch(totals).select(*FCT_ORDER_COLUMNS)


def aggregate_weekly_product_totals(lines: DataFrame) -> DataFrame:
    """Aggregate revenue, units, lines and distinct orders by week and product; keep null keys."""
    agg_exprs = WEEKLY_TOTALS | {"line_item_count": line_count_expr(lines)}
    return lines.groupBy(*WEEKLY_KEY).agg(*to_aliased_columns(agg_exprs))


def rank_weekly_totals(totals: DataFrame) -> DataFrame:
    """Rank each week's products by revenue. All products tied for first are top sellers."""
    return flag_top_sellers(
        rank_within_partition(totals, ["week_start"], "total_revenue", "revenue_rank")
    )


def agg_weekly_product_sales(lines: DataFrame) -> DataFrame:
    """Build the weekly sales report: totals per week and product, with top sellers flagged."""
    return rank_weekly_totals(aggregate_weekly_product_totals(lines))


def agg_weekly_product_sales_view(lines: str) -> str:
    """Return the view SQL for :func:`agg_weekly_product_sales` over the line fact named ``lines``.

    ``max`` on a string forces a sort aggregate, so it runs after pre-aggregating by product name.
    """
    return f"""
        WITH parts AS (
            SELECT week_start, product_id, product_name, sum(line_total) AS revenue,
                sum(quantity) AS units, count(*) AS n_lines, 0L AS n_orders
            FROM {lines} GROUP BY week_start, product_id, product_name
            UNION ALL
            SELECT week_start, product_id, NULL, NULL, NULL, 0L, count(DISTINCT order_id)
            FROM {lines} GROUP BY week_start, product_id
        ), totals AS (
            SELECT week_start, product_id, max(product_name) AS product_name,
                sum(revenue) AS total_revenue, sum(units) AS total_quantity,
                sum(n_lines) AS line_item_count, sum(n_orders) AS order_count
            FROM parts GROUP BY week_start, product_id
        ), ranked AS (
            SELECT *, cast(rank() OVER by_revenue AS bigint) AS revenue_rank FROM totals
            WINDOW by_revenue AS (PARTITION BY week_start ORDER BY total_revenue DESC NULLS LAST)
        )
        SELECT *, revenue_rank = 1 AS is_top_seller FROM ranked"""


def _to_line_fact(lines: DataFrame) -> DataFrame:
    keyed_lines = add_surrogate_key(lines, ["order_id", "line_number"], "order_item_id")
    return add_week_start(keyed_lines).select(*FCT_ORDER_ITEM_COLUMNS)
