"""End-to-end incremental load of feed rows and landed files into a consistent star schema.

Each delivery of an order is a version. The latest version is kept, with ties broken by the highest
hash, so results do not depend on processing order and late or partial runs need no special
handling. All seven models always match a full rebuild from the deduplicated rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.sql import to_aliased_columns
from ordermill.incremental.merge import RECEIVED_COUNT_EXPRS, VERSION_ORDER
from ordermill.incremental.refresh import LineFact, WeeklyReport
from ordermill.models import marts
from ordermill.models.catalog import MODELS, RAW, Relations
from ordermill.models.raw import RAW_COLUMNS
from ordermill.models.staging import stg_customers
from ordermill.operators.audit import add_loaded_at, audit, parse_items, require_columns
from ordermill.operators.contacts import RECENCY_COLUMNS
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.orders import TYPED_HEADER, split_by_valid_id, type_orders
from ordermill.operators.versions import (
    latest_per_key_with_binary_hash,
    filter_new_or_newer,
)
from ordermill.quality.checks import Suite
from ordermill.quality.report import run_checks
from ordermill.quality.suites import ALL_CHECKS
from ordermill.session import cached_in_place, run_concurrently, union_all
from ordermill.sources.landing import ORDER_FILE_PATTERN
from ordermill.storage.folders import checkpoint
from ordermill.storage.keyed import BUCKET_KEY
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.landing import LandedBatch, LandingStream

KEY = "_order_key"
# A version restored after a retraction takes precedence over the stored one, even if it is older.
_PRECEDENCE_COLUMNS = ("is_restored", *VERSION_ORDER)


class DeliveryStream(LandingStream):
    """Maintains a layer's raw table, staging views and marts from the latest order versions.

    Extract and feed rows are logged in ``sent_orders``, and file rows in ``landed_orders``. Rows
    without a valid id go to ``rejected_rows``. ``run_counts`` counts both valid and rejected rows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str = "delivered",
        pattern: str = ORDER_FILE_PATTERN,
    ) -> None:
        super().__init__(warehouse, layer, pattern)
        self.layer = layer
        self.sent = warehouse.log(layer, "sent_orders")
        self.rejected_rows = warehouse.log(layer, "rejected_rows")
        self.run_counts = warehouse.log(layer, "run_counts")
        self.raw = warehouse.keyed(layer, RAW, [KEY])
        self.customers = warehouse.keyed(layer, "dim_customer", ["customer_id"])
        self.order_fact = warehouse.keyed(layer, "fct_order", ["order_id"])
        self.line_fact = LineFact(warehouse, layer)
        self.weekly = WeeklyReport(warehouse, layer)
        self.report = warehouse.table(layer, "quality_report")

    def start_from(self, extract: DataFrame, loaded_at: datetime) -> None:
        """Initialize the marts from a full extract, unless they already exist."""
        self._apply(add_loaded_at(require_columns(extract), loaded_at), None, None)

    def run(
        self, feed: DataFrame, arrivals: DataFrame, suite: Suite = ALL_CHECKS
    ) -> Relations:
        """Process new data from both streams and save a quality report. Checks are non-blocking."""
        self.catch_up(feed.unionByName(arrivals, allowMissingColumns=True))
        relations = self.relations()
        self.report.replace(run_checks(relations, suite).hint("rebalance"))
        return relations

    def relations(self) -> Relations:
        """Return the stored raw table and all seven models, creating or replacing the views."""
        tables = (
            self.raw,
            self.customers,
            self.order_fact,
            self.line_fact.table,
            self.weekly.table,
        )
        relations = Relations(
            {table.name.partition(".")[2]: table.read() for table in tables}
        )
        for name, model in MODELS.items():
            if name not in relations:
                inputs = (
                    self.warehouse.name(self.layer, source) for source in model.inputs
                )
                relations[name] = self.warehouse.create_view(
                    self.layer, name, model.view(*inputs)
                )
        return relations

    def process(self, batch: DataFrame, batch_id: int | None) -> None:
        with self.loading(batch.where("file_id IS NOT NULL"), batch_id) as landed:
            self._apply(batch.where("file_id IS NULL"), landed, batch_id)

    def _apply(
        self, df: DataFrame, landed: LandedBatch | None, batch_id: int | None
    ) -> None:
        if self.raw.has_reached(batch_id):
            return
        self.sent.append(parse_items(audit(df)).select(*RAW_COLUMNS), batch_id)
        incoming = self.sent.read_last_batch().withColumn(
            "file_path", F.lit(None).cast("string")
        )
        if landed:
            incoming = _union_by_name(incoming, landed.accepted.drop("file_id"))
        valid, rejected = split_by_valid_id(incoming)
        versions = _add_order_key(valid, is_restored=False)
        if landed and landed.withdrawn is not None:
            versions = _union_by_name(
                versions, self._remaining_versions(landed.withdrawn)
            )

        with cached_in_place(self._changes(versions)) as changes:
            typed_changes = type_orders(changes)
            is_upsert = F.col("_source_row_hash").isNotNull()
            facts = marts.build_order_fact_from_unique_orders(
                typed_changes.where(is_upsert)
            )
            upserts = changes.where(is_upsert).select(*RAW_COLUMNS, KEY, BUCKET_KEY)
            deletes = typed_changes.where(~is_upsert)
            num_buckets = self.raw.buckets
            commit_raw, *_ = run_concurrently(
                self.table.spark,
                lambda: self.raw.prepare(upserts, batch_id, deletes, num_buckets),
                lambda: self.order_fact.upsert(facts, batch_id, deletes, num_buckets),
                lambda: self.rejected_rows.append(rejected, batch_id),
                lambda: self.run_counts.append(_count_rows_per_run(incoming), batch_id),
                lambda: self.line_fact.apply(typed_changes, batch_id, num_buckets),
                lambda: self.weekly.apply(typed_changes, batch_id, num_buckets),
                lambda: self._refresh_customers(changes, upserts, batch_id),
            )
            commit_raw()

    def _changes(self, versions: DataFrame) -> DataFrame:
        """Return the highest-precedence version of each new or changed order.

        The ``replaced`` column holds the typed previous version. This is the only shuffle of full
        order rows, and its output is partitioned to match the raw table's buckets.
        """
        key = [BUCKET_KEY]
        latest = self.raw.arrange(
            latest_per_key_with_binary_hash(
                self.raw.with_key(versions), key, _PRECEDENCE_COLUMNS
            )
        )
        existing_raw = self.raw.read_matching(versions, with_key=True)
        existing_raw = (
            self.raw.with_key(versions.where("false"))
            if existing_raw is None
            else existing_raw
        )
        existing = type_orders(existing_raw).withColumn("is_restored", F.lit(False))
        existing = existing.select(
            *key, "customer_id", "order_date", *_PRECEDENCE_COLUMNS
        )
        return filter_new_or_newer(
            latest, existing, key, _PRECEDENCE_COLUMNS, in_place=True
        )

    def _remaining_versions(self, retracted: DataFrame) -> DataFrame:
        """Return each retracted order's other versions, plus a tombstone in case none remain."""
        order_ids = (
            split_by_valid_id(type_orders(retracted))[0].select("order_id").distinct()
        )
        tombstones = order_ids.selectExpr(
            "order_id", f"order_id AS {KEY}", "true AS is_restored"
        )
        history = _add_order_key(
            _union_by_name(self.sent.read(), self.orders.read()), is_restored=True
        )
        return _union_by_name(
            skew_aware_join(history, tombstones.select(KEY), [KEY], "left_semi"),
            tombstones,
        )

    def _refresh_customers(
        self, changes: DataFrame, upserts: DataFrame, batch_id: int | None
    ) -> None:
        """Recompute customers whose orders changed, as an older order may now be their latest."""
        current_order_dfs = [upserts]
        candidates = [_select_recency_columns(upserts, is_touched=True)]
        if self.raw.exists():
            unchanged = self.raw.read_arranged().join(
                changes.select(BUCKET_KEY), BUCKET_KEY, "anti"
            )
            previous_customers = changes.where("replaced IS NOT NULL").selectExpr(
                "replaced.customer_id", "NULL AS recency", "true AS is_touched"
            )
            current_order_dfs.append(unchanged)
            candidates += [
                _select_recency_columns(unchanged, is_touched=False),
                previous_customers,
            ]
        affected_customers = checkpoint(_get_latest_order_keys(union_all(candidates)))
        latest_keys = self.raw.arrange(
            self.raw.with_key(affected_customers).select(BUCKET_KEY)
        )
        latest = union_all(
            df.join(latest_keys, BUCKET_KEY, "left_semi") for df in current_order_dfs
        )
        self.customers.upsert(
            marts.dim_customer(stg_customers(latest)),
            batch_id,
            cleared=affected_customers,
        )


def _select_recency_columns(orders: DataFrame, is_touched: bool) -> DataFrame:
    """Select the columns needed to find each customer's latest order.

    Order ids are unique, so the row hash is not needed as a tiebreaker.
    """
    sort_columns = ", ".join(
        name for name in RECENCY_COLUMNS if name != "_source_row_hash"
    )
    return type_orders(orders).selectExpr(
        "customer_id",
        f"struct({sort_columns}) AS recency",
        f"{is_touched} AS is_touched",
    )


def _get_latest_order_keys(candidates: DataFrame) -> DataFrame:
    """Return each affected customer's latest order key, or null if they have no orders left."""
    agg_exprs = {KEY: "max(recency).order_id", "is_touched": "any(is_touched)"}
    customers = candidates.groupBy("customer_id").agg(*to_aliased_columns(agg_exprs))
    return customers.where("is_touched").drop("is_touched")


def _add_order_key(df: DataFrame, is_restored: bool) -> DataFrame:
    key_expr = f"{TYPED_HEADER['order_id']} AS {KEY}"
    return df.selectExpr(*RAW_COLUMNS, key_expr, f"{is_restored} AS is_restored")


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)


def _count_rows_per_run(df: DataFrame) -> DataFrame:
    """Count rows per load run and file. A run that spans batches is counted separately in each."""
    return df.groupBy("_loaded_at", "file_path").agg(
        *to_aliased_columns(RECEIVED_COUNT_EXPRS)
    )
