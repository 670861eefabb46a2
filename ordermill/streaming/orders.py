"""Streaming jobs that load the delta feed into the order fact, weekly report and version table."""

from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame

from ordermill.functions.sql import to_aliased_columns
from ordermill.incremental.history import CONTENT_KEY
from ordermill.incremental.merge import VERSION_ORDER
from ordermill.incremental.refresh import DerivedTable, WeeklyReport
from ordermill.models.marts import build_order_fact_from_unique_orders
from ordermill.operators.audit import add_row_hash, audit, parse_items
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.orders import TYPED_HEADER, split_by_valid_id, type_orders
from ordermill.operators.versions import latest_per_key, filter_new_or_newer
from ordermill.session import cached, run_concurrently
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.job import LIVE_LAYER, StreamJob


class OrderFactStream(StreamJob):
    """Maintains ``fct_order`` with each order's latest version, even if rows arrive out of order.

    Rows without a valid id go to ``rejected_rows``. Each batch's changes are also applied to
    ``derived_tables``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str = LIVE_LAYER,
        derived_tables: Sequence[DerivedTable] = (),
    ) -> None:
        super().__init__(warehouse, warehouse.keyed(layer, "fct_order", ["order_id"]))
        self.rejected = warehouse.log(layer, "rejected_rows")
        self.followers = derived_tables

    def process(self, batch: DataFrame, batch_id: int | None) -> None:
        valid, rejected = split_by_valid_id(audit(batch))
        typed_orders = type_orders(valid).select(
            *TYPED_HEADER, *VERSION_ORDER, "order_items_raw"
        )
        latest = latest_per_key(typed_orders, ["order_id"], VERSION_ORDER)
        existing = self.table.read_matching(typed_orders)
        changes = parse_items(
            filter_new_or_newer(latest, existing, ["order_id"], VERSION_ORDER)
        )
        with cached(changes) if self.followers else nullcontext():
            commit_fact, *_ = run_concurrently(
                self.table.spark,
                lambda: self.table.prepare(
                    build_order_fact_from_unique_orders(changes), batch_id
                ),
                lambda: self.rejected.append(rejected, batch_id),
                *(partial(table.apply, changes, batch_id) for table in self.followers),
            )
            commit_fact()


class WeeklySalesStream(OrderFactStream):
    """Maintains the weekly report and its underlying order fact in a dedicated layer."""

    def __init__(
        self, warehouse: Warehouse, layer: str = f"{LIVE_LAYER}_sales"
    ) -> None:
        report = WeeklyReport(warehouse, layer)
        super().__init__(warehouse, layer, [report])
        self.report = report.table


class OrderVersionStream(StreamJob):
    """Stores each distinct version of an order once, and counts how often it was received.

    A duplicate updates only the narrow ``order_version_receipts`` table, never ``order_versions``.
    """

    _RECEIPTS = {
        "first_loaded_at": "min(first_loaded_at)",
        "last_loaded_at": "max(last_loaded_at)",
        "times_received": "sum(times_received)",
    }

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(
            warehouse,
            warehouse.keyed(LIVE_LAYER, "order_version_receipts", CONTENT_KEY),
        )
        self.versions = warehouse.log(LIVE_LAYER, "order_versions")

    def prepare(self, source: DataFrame) -> DataFrame:
        return add_row_hash(source)

    def process(self, batch: DataFrame, batch_id: int | None) -> None:
        versions = batch.drop("_loaded_at").dropDuplicates(list(CONTENT_KEY))
        receipts = batch.selectExpr(
            *CONTENT_KEY,
            "_loaded_at AS first_loaded_at",
            "_loaded_at AS last_loaded_at",
            "1L AS times_received",
        )
        if (existing := self.table.read_matching(batch)) is not None:
            receipts = receipts.unionByName(existing)
            versions = skew_aware_join(
                versions, existing, CONTENT_KEY, "left_anti", nulls_match=True
            )
        self.versions.append(versions, batch_id)
        self.table.upsert(
            receipts.groupBy(*CONTENT_KEY).agg(*to_aliased_columns(self._RECEIPTS)),
            batch_id,
        )
