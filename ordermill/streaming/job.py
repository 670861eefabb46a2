"""Base class for streaming jobs: query startup, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill.session import create_local_dataframe
from ordermill.storage.tables import Table
from ordermill.storage.warehouse import Warehouse

LIVE_LAYER = "live"


class StreamJob(ABC):
    """Applies each micro-batch of a stream to stored tables.

    On restart, Spark replays the unfinished batch with the same id. Jobs use that id as the write
    position, so tables that already committed the batch skip it. ``table`` is used for change
    detection and is committed last, so a replay computes the same changes as the first attempt.
    """

    output_mode = "append"

    def __init__(self, warehouse: Warehouse, table: Table) -> None:
        self.warehouse = warehouse
        self.table = table

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return source

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int | None) -> None:
        """Apply one micro-batch of the prepared stream."""

    def start(self, source: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the job; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        # Batch ids are specific to a checkpoint, so store the checkpoint alongside the tables.
        checkpoint = self.warehouse.folder("checkpoints", self.table.name)
        writer = (
            self.prepare(source)
            .writeStream.queryName(self.table.name)
            .outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint.path)
            .foreachBatch(self.process)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, source: DataFrame) -> None:
        """Process all available data and stop. Tables are created even if there is no input."""
        self.start(source, availableNow=True).awaitTermination()
        if not self.table.exists():
            empty_batch = create_local_dataframe(
                self.warehouse.spark, [], source.schema.toDDL()
            )
            self.process(self.prepare(empty_batch), None)
