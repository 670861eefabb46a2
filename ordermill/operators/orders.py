"""Operators on order headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.casts import to_date, to_money
from ordermill.functions.dates import week_start
from ordermill.functions.items import ITEMS_TEXT, item_count
from ordermill.functions.keys import is_usable_id
from ordermill.functions.sql import to_column_map
from ordermill.operators.joins import skew_aware_join

TYPED_HEADER = {
    "order_id": "trim(order_id)",
    "customer_id": "trim(customer_id)",
    "order_date": to_date("order_date"),
    "order_total": to_money("order_total"),
}


def type_orders(rows: DataFrame) -> DataFrame:
    """Trim the ids and cast the date and total. Invalid values become null; no rows are dropped."""
    return rows.withColumns(to_column_map(TYPED_HEADER))


def split_by_valid_id(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a valid ``order_id`` and those where it is null or blank."""
    is_valid = is_usable_id("order_id")
    return rows.where(is_valid), rows.where(f"NOT {is_valid}")


def add_week_start(rows: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add ``week_start``, the Monday on or before the date."""
    return rows.withColumn("week_start", F.expr(week_start(date_col)))


def count_items(rows: DataFrame) -> DataFrame:
    """Replace the parsed items with ``item_count``, for readers without variant type support."""
    counted = rows.withColumn("order_items", F.expr(item_count())).drop(ITEMS_TEXT)
    return counted.withColumnRenamed("order_items", "item_count")


def join_orders_to_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join per-order totals. Orders without lines get null totals rather than zero."""
    return skew_aware_join(orders, totals, ["order_id"], "left")


def flag_total_mismatch(orders: DataFrame) -> DataFrame:
    """Flag orders whose total is not exactly the sum of their lines (0 if there are none)."""
    mismatch = F.expr("coalesce(computed_total, 0) != order_total")
    return orders.withColumn("has_total_mismatch", mismatch)
