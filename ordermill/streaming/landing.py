"""Streaming ingestion of landed CSV files into the raw layer and running daily sales totals.

The source is an unordered stream of file arrivals, such as ``stream_landing_folder`` returns. Only
the earliest arrival for each path is kept. If it comes in a later batch, it supersedes the file
already loaded. The logs are append-only, so views over them filter out rows from superseded files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.items import ITEMS_TEXT, NUMERIC_KEYS
from ordermill.functions.sql import to_column_map, to_aliased_columns
from ordermill.incremental.tallies import to_deltas, finalize_totals, union_with_sign
from ordermill.operators.joins import filter_by_ids
from ordermill.operators.lines import explode_order_lines
from ordermill.operators.orders import TYPED_HEADER, type_orders
from ordermill.session import cached, run_concurrently
from ordermill.sources import landing
from ordermill.storage.folders import checkpoint
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.job import LIVE_LAYER, StreamJob

SUPERSEDED_FILES_TABLE = "displaced_files"
_EXCLUDE_SUPERSEDED_SQL = (
    "SELECT * EXCEPT (_batch) FROM {log} ANTI JOIN {displaced} USING (file_id)"
)
_SUPERSEDED_AS_SKIPPED_SQL = f"""
    {_EXCLUDE_SUPERSEDED_SQL} UNION ALL
    SELECT file_id, file_path, arrived_at, 'skipped', 0L, 0L
    FROM {{log}} SEMI JOIN {{displaced}} USING (file_id)"""


class LandedBatch(NamedTuple):
    """A batch's accepted records, and any records retracted from the files it supersedes."""

    accepted: DataFrame
    withdrawn: DataFrame | None


class FileLog:
    """An append-only file ingestion table ``<name>_log`` and its view ``<name>``."""

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        view_sql: str = _EXCLUDE_SUPERSEDED_SQL,
    ) -> None:
        self.log = warehouse.log(layer, f"{name}_log")
        self._displaced = warehouse.table(layer, SUPERSEDED_FILES_TABLE)
        self._select = view_sql.format(
            log=self.log.name, displaced=self._displaced.name
        )
        self._create_view = partial(warehouse.create_view, layer, name)

    def read(self) -> DataFrame:
        """Refresh the view and return it as a DataFrame."""
        self.log.register()
        if self._displaced.read_if_exists() is None:
            return self._create_view(f"SELECT * EXCEPT (_batch) FROM {self.log.name}")
        return self._create_view(self._select)


class LandingStream(StreamJob):
    """Ingests each new order file once, quarantining bad records instead of failing.

    Files are selected by path and arrival time alone, and only selected files are read. Accepted
    records go to ``landed_orders`` and the rest to ``rejected_records``. ``file_load_history``
    records every arrival, and ``loaded_files`` tracks the one selected for each path.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str = "raw",
        pattern: str = landing.ORDER_FILE_PATTERN,
    ) -> None:
        super().__init__(
            warehouse, warehouse.keyed(layer, "loaded_files", ["file_path"])
        )
        self.orders = FileLog(warehouse, layer, "landed_orders")
        self.rejected = FileLog(warehouse, layer, "rejected_records")
        self.history = FileLog(
            warehouse, layer, "file_load_history", _SUPERSEDED_AS_SKIPPED_SQL
        )
        self.displaced = warehouse.table(layer, SUPERSEDED_FILES_TABLE)
        self.pattern = pattern

    def process(self, batch: DataFrame, batch_id: int | None) -> None:
        with self.loading(batch, batch_id):
            pass

    @contextmanager
    def loading(
        self, arrivals: DataFrame, batch_id: int | None
    ) -> Iterator[LandedBatch]:
        """Ingest a batch of files, marking them as loaded only once the ``with`` block succeeds."""
        loaded_files = self.table.read_matching(arrivals)
        selected_files = checkpoint(
            landing.deduplicate_arrivals(arrivals, loaded_files, self.pattern)
        )
        files = filter_by_ids(arrivals, selected_files.select("file_id"))
        with cached(landing.landed_records(files)) as records:
            accepted = landing.select_accepted_records(records)
            history = landing.file_load_history(
                arrivals, selected_files, records, self.pattern
            )
            commit_loaded_files, *_ = run_concurrently(
                self.table.spark,
                lambda: self.table.prepare(
                    selected_files.drop("displaced_id"), batch_id
                ),
                lambda: self.orders.log.append(accepted, batch_id),
                lambda: self.rejected.log.append(
                    landing.rejected_records(records), batch_id
                ),
                lambda: self.history.log.append(history, batch_id),
            )
            retracted = None if loaded_files is None else self._displace(selected_files)
            for file_log in (self.orders, self.rejected, self.history):
                file_log.read()
            yield LandedBatch(accepted, retracted)
        commit_loaded_files()

    def _displace(self, selected_files: DataFrame) -> DataFrame | None:
        file_ids = selected_files.selectExpr("displaced_id AS file_id").dropna()
        if file_ids.isEmpty():
            return None
        existing = self.displaced.read_if_exists()
        self.displaced.replace(
            file_ids if existing is None else file_ids.union(existing).distinct()
        )
        return filter_by_ids(self.orders.log.read(), file_ids)


class DailySalesStream(LandingStream):
    """Aggregates each distinct record's lines into ``daily_sales`` by order date, however old.

    ``counted_records`` tracks each record's number of copies across the loaded files. Its lines
    are added on the first occurrence, and retracted if every file containing it is superseded.
    """

    KEY = ("order_date", "product_id")
    MEASURES = {
        "total_revenue": "line_total",
        "total_quantity": "quantity",
        "line_count": "1L",
    }

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str = f"{LIVE_LAYER}_daily",
        pattern: str = landing.ORDER_FILE_PATTERN,
    ) -> None:
        super().__init__(warehouse, layer, pattern)
        self.counted = warehouse.keyed(layer, "counted_records", ["_source_row_hash"])
        self.sales = warehouse.keyed(layer, "daily_sales", self.KEY)

    def process(self, batch: DataFrame, batch_id: int | None) -> None:
        with self.loading(batch, batch_id) as landed, cached(
            self._recount(landed)
        ) as records:
            orders = type_orders(records.where("sign != 0"))
            lines = explode_order_lines(orders, ["product_id", *NUMERIC_KEYS])
            deltas = to_deltas(lines, self.KEY, self.MEASURES)
            if (existing_totals := self.sales.read_matching(deltas)) is not None:
                deltas = deltas.unionByName(existing_totals)
            with cached(finalize_totals(deltas, self.KEY)) as totals:
                self.sales.upsert(
                    totals.where("line_count IS NOT NULL"), batch_id, cleared=totals
                )
            self.counted.upsert(records.select("_source_row_hash", "copies"), batch_id)

    def _recount(self, landed: LandedBatch) -> DataFrame:
        """Return each affected record with its updated ``copies`` count and a ``sign``.

        The sign is 1 when the first copy is added, -1 when the last is retracted, and 0 otherwise.
        """
        deltas = union_with_sign(*landed)
        content_columns = (*TYPED_HEADER, "order_items", ITEMS_TEXT)
        agg_exprs = {name: f"any_value({name})" for name in content_columns} | {
            "added": "sum(sign)"
        }
        records = deltas.groupBy("_source_row_hash").agg(*to_aliased_columns(agg_exprs))
        if (existing_counts := self.counted.read_matching(deltas)) is None:
            records = records.withColumn("copies", F.lit(0))
        else:
            records = records.join(existing_counts, "_source_row_hash", "left").fillna(
                0, "copies"
            )
        update_exprs = {
            "sign": "int(copies + added > 0) - int(copies > 0)",
            "copies": "copies + added",
        }
        return records.withColumns(to_column_map(update_exprs))
