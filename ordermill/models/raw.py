"""The raw layer: source rows with parsed order items and two audit columns."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.items import ITEMS_TEXT
from ordermill.operators.audit import add_loaded_at, audit, parse_items, require_columns
from ordermill.operators.orders import count_items
from ordermill.schemas import AUDIT_COLUMNS, HEADER_COLUMNS, ORDER_COLUMNS

RAW_COLUMNS = (*ORDER_COLUMNS, *AUDIT_COLUMNS, "order_items_raw", ITEMS_TEXT)


def orders_raw(extract: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Return one row per extract row, preserving source values. Unparseable items stay as text."""
    audited = add_loaded_at(audit(require_columns(extract)), loaded_at)
    return parse_items(audited).select(*RAW_COLUMNS)


def summarize_items(raw: DataFrame) -> DataFrame:
    """Replace the parsed items with the summary columns ``items_kind`` and ``item_count``."""
    kind_expr = """
        CASE WHEN order_items IS NOT NULL THEN 'other'
             WHEN trim(order_items_raw) != '' THEN 'malformed'
             ELSE 'absent' END"""
    return count_items(raw.withColumn("items_kind", F.expr(kind_expr))).selectExpr(
        *HEADER_COLUMNS,
        "if(item_count IS NULL, items_kind, 'array') AS items_kind",
        "item_count",
        *AUDIT_COLUMNS,
    )
