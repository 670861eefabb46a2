"""Row-level order validation for quarantine and alerting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.contacts import CLEANED_CONTACTS
from ordermill.functions.items import ITEM_KEYS
from ordermill.functions.sql import look_up, to_aliased_columns, is_in
from ordermill.operators.audit import audit, parse_items
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.lines import add_own_totals, add_typed_lines
from ordermill.operators.orders import TYPED_HEADER, flag_total_mismatch, type_orders
from ordermill.operators.repeats import broadcast_if_small
from ordermill.quality.suites import KNOWN_PRODUCTS
from ordermill.quality.violations import check_unique
from ordermill.schemas import ORDER_COLUMNS

_INVALID_LINE_CONDITION = """
    line.product_id IS NULL OR line.product_name IS NULL
    OR (line.quantity > 0 AND line.unit_price >= 0) IS NOT TRUE"""

# Conditions on a typed order and its ``lines`` that would fail an error-level check downstream.
CONTENT_DEFECTS = {
    "bad_date": "order_date IS NULL",
    "bad_total": "(order_total >= 0) IS NOT TRUE",
    "no_lines": "size(lines) = 0",
    "bad_line": f"exists(lines, line -> {_INVALID_LINE_CONDITION})",
}
# In order of precedence.
QUARANTINE_REASONS = {
    "null_field": " OR ".join(
        f"{name} IS NULL" for name in ("order_id", *CLEANED_CONTACTS)
    ),
    "duplicate_order_id": "n_records > 1",
    **CONTENT_DEFECTS,
}
ERROR_ALERTS = {"null_id": "order_id IS NULL OR customer_id IS NULL", **CONTENT_DEFECTS}
WARNING_ALERTS = {
    "unknown_product": f"exists(lines, line -> NOT {is_in('line.product_id', KNOWN_PRODUCTS)})",
    "total_mismatch": "has_total_mismatch",
}


def add_quarantine_reason(extract: DataFrame) -> DataFrame:
    """Return the raw extract rows with the first failed rule as ``reason``, or null if valid."""
    keyed = extract.withColumn("order_key", F.expr(TYPED_HEADER["order_id"]))
    duplicate_keys = broadcast_if_small(check_unique(keyed, "order_key"), "order_key")
    with_counts = skew_aware_join(keyed, duplicate_keys, ["order_key"], "left")
    orders = type_orders(
        audit(with_counts.withColumn("sent", F.struct(*ORDER_COLUMNS)))
    )
    reason = " ".join(
        f"WHEN {rule} THEN '{name}'" for name, rule in QUARANTINE_REASONS.items()
    )
    return add_typed_lines(parse_items(orders)).selectExpr(
        "sent.*", f"CASE {reason} END AS reason"
    )


def count_defects_per_run(feed: DataFrame) -> DataFrame:
    """Count rows (``run_rows``) and failures of each alert rule per load run. Supports streams."""
    orders = (
        audit(feed)
        .transform(parse_items)
        .transform(type_orders)
        .transform(add_own_totals, ITEM_KEYS)
        .transform(flag_total_mismatch)
    )
    counts = {
        name: f"count_if({rule})"
        for name, rule in (ERROR_ALERTS | WARNING_ALERTS).items()
    }
    return orders.groupBy("_loaded_at").agg(
        *to_aliased_columns({"run_rows": "count(*)", **counts})
    )


def build_alerts(defect_counts: DataFrame) -> DataFrame:
    """Return one alert for each load run and rule with at least one failing row."""
    severities = dict.fromkeys(ERROR_ALERTS, "error") | dict.fromkeys(
        WARNING_ALERTS, "warn"
    )
    id_columns = ["_loaded_at", "run_rows"]
    return (
        defect_counts.unpivot(id_columns, list(severities), "check_name", "failed_rows")
        .where("failed_rows > 0")
        .withColumn("severity", F.expr(look_up("check_name", severities)))
        .select("_loaded_at", "check_name", "severity", "failed_rows", "run_rows")
    )
