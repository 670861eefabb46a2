"""Streaming upserts from the delta feed into the customer dimension."""

from pyspark.sql import DataFrame

from ordermill.models.staging import get_latest_customer_details
from ordermill.operators.audit import add_row_hash
from ordermill.operators.contacts import RECENCY_COLUMNS, add_valid_contact_flag
from ordermill.operators.orders import type_orders
from ordermill.operators.versions import filter_new_or_newer
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.job import LIVE_LAYER, StreamJob


class CustomerStream(StreamJob):
    """Maintains ``dim_customer`` with the details from each customer's most recent order.

    The table also records the source order, so late-arriving orders with older dates are ignored.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(
            warehouse, warehouse.keyed(LIVE_LAYER, "dim_customer", ["customer_id"])
        )

    def start_from(self, raw_orders: DataFrame) -> None:
        """Initialize the dimension from a raw snapshot, unless it already exists."""
        self.process(raw_orders, None)

    def prepare(self, source: DataFrame) -> DataFrame:
        return add_row_hash(source)

    def process(self, batch: DataFrame, batch_id: int | None) -> None:
        latest = add_valid_contact_flag(get_latest_customer_details(batch))
        existing = self.table.read_matching(type_orders(batch))
        changes = filter_new_or_newer(
            latest, existing, ["customer_id"], RECENCY_COLUMNS
        )
        self.table.upsert(changes.drop("replaced"), batch_id)
