"""Incrementally refresh tables derived from the current orders, recomputing only affected rows.

``changes`` has one typed row per new or updated order. Its ``replaced`` column is null for a new
order, and otherwise a struct with the ``order_date`` of the superseded version.
Changes already bucketed by order id, as declared by ``arranged_in``, are applied without a shuffle.
"""

from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from ordermill.functions.dates import week_start
from ordermill.functions.sql import to_aliased_columns, is_in
from ordermill.incremental.tallies import (
    sum_deltas,
    to_deltas,
    finalize_totals,
    union_with_sign,
)
from ordermill.models.marts import (
    WEEKLY_KEY,
    WEEKLY_TOTALS,
    build_line_fact_from_unique_orders,
    rank_weekly_totals,
)
from ordermill.operators.joins import merge_aggregates
from ordermill.operators.lines import explode_order_lines
from ordermill.operators.orders import add_week_start
from ordermill.session import create_local_dataframe
from ordermill.storage.keyed import BUCKET_KEY, KeyedTable
from ordermill.storage.warehouse import Warehouse


class DerivedTable(Protocol):
    """A table derived from the current orders."""

    table: KeyedTable

    def apply(
        self, changes: DataFrame, position: int | None, arranged_in: int | None = None
    ) -> None:
        """Apply a batch of changes. The first call receives all orders and creates the table."""


class LineFact:
    """The order line fact table. When an order changes, all of its lines are replaced."""

    def __init__(self, warehouse: Warehouse, layer: str) -> None:
        self.table = warehouse.keyed(layer, "fct_order_item", ["order_id"])

    def apply(
        self, changes: DataFrame, position: int | None, arranged_in: int | None = None
    ) -> None:
        """Build and upsert the lines of the changed orders."""
        lines = build_line_fact_from_unique_orders(changes)
        self.table.upsert(
            lines, position, _get_replaced_orders(changes, self.table), arranged_in
        )


class WeeklyReport:
    """The weekly report, backed by each order's contribution to each product's metrics.

    Contributions are additive, including distinct order counts. Each batch therefore appends only
    its deltas to a small ledger, and the affected weeks are re-aggregated from that ledger.
    """

    # The max of product_name cannot be retracted, so the name is part of the ledger's grouping key.
    _ACCOUNT = ("quarter", *WEEKLY_KEY, "product_name")
    _MEASURES = {name: name for name in WEEKLY_TOTALS if name != "product_name"}

    def __init__(self, warehouse: Warehouse, layer: str) -> None:
        self.shares = warehouse.keyed(layer, "order_product_sales", ["order_id"])
        self.ledger = warehouse.log(
            layer, "weekly_sales_ledger", partition_by="quarter"
        )
        self.table = warehouse.keyed(layer, "agg_weekly_product_sales", ["week_start"])

    def apply(
        self, changes: DataFrame, position: int | None, arranged_in: int | None = None
    ) -> None:
        """Recompute each affected week in full, since its product rankings may change."""
        replaced = _get_replaced_orders(changes, self.table)
        with self.shares.upserting(
            compute_order_contributions(changes), position, replaced, arranged_in
        ) as added:
            self.ledger.append(
                self._entries(added, self.shares.read_matching(changes)), position
            )
        weeks, weeks_to_replace = None, None
        if self.table.exists():
            # Collect the weeks for predicate pushdown. The list is bounded by the calendar.
            weeks = [week for (week,) in get_affected_weeks(changes).collect()]
            weeks_to_replace = create_local_dataframe(
                self.table.spark, zip(weeks), "week_start date"
            )
        self.table.upsert(self.figures(weeks), position, weeks_to_replace)

    def figures(self, weeks: list[date | None] | None = None) -> DataFrame:
        """Compute the report for ``weeks`` (default all), reading only their ledger partitions."""
        deltas = self.ledger.read().where(
            "true" if weeks is None else _build_week_filter(weeks)
        )
        by_name = finalize_totals(deltas, self._ACCOUNT).where(
            "order_count IS NOT NULL"
        )
        sums = {name: f"sum({name})" for name in self._MEASURES}
        return rank_weekly_totals(
            by_name.groupBy(*WEEKLY_KEY).agg(*to_aliased_columns(WEEKLY_TOTALS | sums))
        )

    def _entries(self, added: DataFrame, retracted: DataFrame | None) -> DataFrame:
        # Add a no-op row so that a ledger batch is never empty.
        noop_row = create_local_dataframe(self.table.spark, [(1,)], "sign int")
        signed = union_with_sign(added, retracted).unionByName(
            noop_row, allowMissingColumns=True
        )
        with_quarter = signed.selectExpr(
            "*", f"{_quarter_key('week_start')} AS quarter"
        )
        return sum_deltas(
            to_deltas(with_quarter, self._ACCOUNT, self._MEASURES), self._ACCOUNT
        )


def compute_order_contributions(orders: DataFrame) -> DataFrame:
    """Compute the weekly totals per order. Bucketed input is aggregated without a shuffle."""
    totals = to_aliased_columns(WEEKLY_TOTALS | {"order_count": "1L"})
    bucket_cols = [BUCKET_KEY] if BUCKET_KEY in orders.columns else []
    return (
        explode_order_lines(add_week_start(orders))
        .groupBy(*bucket_cols, *WEEKLY_KEY, "order_id")
        .agg(*totals)
    )


def get_affected_weeks(changes: DataFrame) -> DataFrame:
    """Return the distinct weeks of the changed orders' old and new dates, including null."""
    dates = "if(replaced IS NULL, array(order_date), array(order_date, replaced.order_date))"
    return (
        changes.selectExpr(f"explode({dates}) AS day")
        .selectExpr(week_start("day"))
        .distinct()
    )


def restatement(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows whose revenue, quantity or top-seller flag differ between weekly reports."""

    def select_metrics(report: DataFrame, alias: str) -> DataFrame:
        metrics = "struct(total_revenue AS revenue, total_quantity AS quantity, is_top_seller)"
        return report.selectExpr(*WEEKLY_KEY, f"{metrics} AS {alias}")

    change = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    metric_exprs = [
        f"{side}.{metric} AS {side}_{metric}"
        for metric in ("revenue", "quantity", "is_top_seller")
        for side in ("old", "new")
    ]
    return (
        merge_aggregates(
            [select_metrics(old, "old"), select_metrics(new, "new")], WEEKLY_KEY
        )
        .where("NOT old <=> new")
        .selectExpr(*WEEKLY_KEY, f"{change} AS change", *metric_exprs)
    )


def _get_replaced_orders(changes: DataFrame, table: KeyedTable) -> DataFrame | None:
    return changes.where("replaced IS NOT NULL") if table.exists() else None


def _quarter_key(week_col: str) -> str:
    return f"coalesce(year({week_col}) * 10 + quarter({week_col}), 0)"


def _build_week_filter(weeks: list[date | None]) -> str:
    non_null_weeks = [week for week in weeks if week is not None]
    quarters = {
        0 if week is None else week.year * 10 + (week.month + 2) // 3 for week in weeks
    }
    week_predicate = f"{is_in('week_start', non_null_weeks)} OR week_start IS NULL"
    return f"{is_in('quarter', sorted(quarters))} AND ({week_predicate})"
