"""Streaming data quality alerts for the order feed."""

from pyspark.sql import DataFrame

from ordermill.quality.defects import build_alerts, count_defects_per_run
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.job import LIVE_LAYER, StreamJob


class AlertStream(StreamJob):
    """Maintains ``quality_alerts``, with one row per load run and failed rule, including warnings.

    A streaming aggregation holds one row of counters per run. A run's alerts are rewritten
    whenever a batch adds rows to that run, however late they arrive.
    """

    output_mode = "update"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(
            warehouse, warehouse.keyed(LIVE_LAYER, "quality_alerts", ["_loaded_at"])
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return count_defects_per_run(source)

    def process(self, batch: DataFrame, batch_id: int | None) -> None:
        if self.table.has_reached(batch_id):
            # The alerts are already committed, but state only advances if the batch is consumed.
            batch.write.format("noop").mode("append").save()
        else:
            self.table.upsert(build_alerts(batch), batch_id)
