"""Operators that explode orders into lines and aggregate lines into totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.items import (
    ITEM_KEYS,
    ITEMS_TEXT,
    LINE_COLUMNS,
    NUMERIC_KEYS,
    items_as_string_structs,
    parse_line_fields,
)
from ordermill.functions.keys import surrogate_key
from ordermill.functions.money import cast_amount, line_value, cast_units
from ordermill.functions.sql import to_column_map, to_aliased_columns, to_select_list
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.orders import add_week_start
from ordermill.operators.repeats import RepeatedIds

# The columns that a line inherits from its order.
INHERITED_ORDER_COLUMNS = ("customer_id", "order_date", "week_start")
_ADDITIVE_MEASURES = {
    "fact_rows": "1L",
    "quantity": cast_units("quantity"),
    "line_total": "line_total",
}


def flatten_items(
    orders: DataFrame, keys: Sequence[str] = ITEM_KEYS, column: str = "order_items"
) -> DataFrame:
    """Explode items into rows with an ``item`` struct of ``keys`` and a 0-based ``line_number``."""
    explode_expr = (
        f"posexplode({items_as_string_structs(column, keys)}) AS (line_number, item)"
    )
    lines = orders.selectExpr("*", explode_expr).drop(column, ITEMS_TEXT)
    return lines.withColumn("line_number", F.col("line_number").cast("bigint"))


def extract_item_fields(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Replace the ``item`` struct with one typed column per field.

    A non-null quantity or price that cannot be parsed becomes null, or fails the job if ``strict``.
    """
    keys = lines.schema["item"].dataType.names
    fields = parse_line_fields("item", keys)
    for key in keys:
        if strict and key in NUMERIC_KEYS:
            column = LINE_COLUMNS[key]
            error_expr = f"raise_error(concat('unreadable {key}: ', item.{key}))"
            fields[column] = (
                f"coalesce({fields[column]}, if(item.{key} IS NULL, NULL, {error_expr}))"
            )
    return lines.withColumns(to_column_map(fields)).drop("item")


def add_line_total(lines: DataFrame) -> DataFrame:
    """Add ``line_total``, the exact product of quantity and unit price."""
    return lines.withColumn("line_total", F.expr(line_value("quantity", "unit_price")))


def add_surrogate_key(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Add a surrogate key derived only from ``columns``, stable across rebuilds and refreshes."""
    return df.withColumn(output_col, F.expr(surrogate_key(columns)))


def explode_order_lines(
    orders: DataFrame, keys: Sequence[str] = ITEM_KEYS, strict: bool = False
) -> DataFrame:
    """Explode orders into typed lines with ``line_total`` and the order columns. No shuffle."""
    return add_line_total(extract_item_fields(flatten_items(orders, keys), strict))


def add_typed_lines(orders: DataFrame, keys: Sequence[str] = ITEM_KEYS) -> DataFrame:
    """Add ``lines``, an array of the row's typed lines, for row-level validation rules."""
    line_struct = f"struct({to_select_list(parse_line_fields('item', keys))})"
    lines_expr = (
        f"transform({items_as_string_structs(keys=keys)}, item -> {line_struct})"
    )
    return orders.withColumn("lines", F.expr(f"coalesce({lines_expr}, array())"))


def add_own_totals(orders: DataFrame, keys: Sequence[str] = NUMERIC_KEYS) -> DataFrame:
    """Add ``lines`` and the :func:`aggregate_order_line_totals` columns, computed per row."""

    def sum_over_lines(term: str, initial_value: str) -> str:
        null_safe_add = f"coalesce(so_far + {term}, so_far, {term})"
        return f"aggregate(lines, {initial_value}, (so_far, line) -> {null_safe_add})"

    totals = {
        "computed_total": sum_over_lines(
            line_value("line.quantity", "line.unit_price"), cast_amount("NULL")
        ),
        "line_item_count": "cast(nullif(size(lines), 0) AS bigint)",
        "total_quantity": sum_over_lines("line.quantity", "cast(NULL AS bigint)"),
    }
    return add_typed_lines(orders, keys).withColumns(to_column_map(totals))


def join_lines_to_orders(
    lines: DataFrame, orders: DataFrame, repeated_ids: RepeatedIds | None = None
) -> DataFrame:
    """Add customer and order date to lines. Headers that share an id each match all its lines."""
    headers = orders.select("order_id", "customer_id", "order_date")
    return (repeated_ids or RepeatedIds.among(orders)).join(lines, headers)


def build_additive_lines(orders: DataFrame, *columns: str) -> DataFrame:
    """Explode typed orders into lines with ``order_id``, ``columns`` and the additive measures.

    ``fact_rows`` is the number of line fact rows that each row represents. Reports accept the
    result in place of the stored fact table; see :func:`line_count_expr`.
    """
    keys = [
        key for key in ITEM_KEYS if key in NUMERIC_KEYS or LINE_COLUMNS[key] in columns
    ]
    return explode_order_lines(add_week_start(orders), keys).select(
        "order_id", *columns, *to_aliased_columns(_ADDITIVE_MEASURES)
    )


def build_fanout_lines(orders: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`build_additive_lines`, for orders whose duplicate ids cause join fan-out.

    The fan-out makes the line fact grow quadratically. To avoid it, headers and lines are
    aggregated separately and the line sums are multiplied by the header counts.
    """
    header_cols = [name for name in columns if name in INHERITED_ORDER_COLUMNS]
    line_cols = [name for name in columns if name not in INHERITED_ORDER_COLUMNS]
    headers = (
        add_week_start(orders)
        .groupBy("order_id", *header_cols)
        .agg(F.count("*").alias("n"))
    )
    sums = to_aliased_columns({name: f"sum({name})" for name in _ADDITIVE_MEASURES})
    line_sums = (
        build_additive_lines(orders, *line_cols)
        .groupBy("order_id", *line_cols)
        .agg(*sums)
    )
    return skew_aware_join(line_sums, headers, ["order_id"]).selectExpr(
        "order_id", *columns, *(f"{name} * n AS {name}" for name in _ADDITIVE_MEASURES)
    )


def line_count_expr(lines: DataFrame) -> str:
    """Return SQL that counts fact rows in the line fact or :func:`build_additive_lines` output."""
    return "coalesce(sum(fact_rows), 0)" if "fact_rows" in lines.columns else "count(*)"


def aggregate_order_line_totals(lines: DataFrame) -> DataFrame:
    """Compute the total amount, line count and total quantity for each order id."""
    totals = {
        "computed_total": "sum(line_total)",
        "line_item_count": line_count_expr(lines),
        "total_quantity": "bigint(sum(quantity))",
    }
    return lines.groupBy("order_id").agg(*to_aliased_columns(totals))
