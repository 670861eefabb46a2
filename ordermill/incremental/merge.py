"""Upsert the delta feed into a table with one current row per order.

The merge key is the trimmed order id. A row with a different hash replaces the entire existing row.
A row with the same hash leaves it untouched, including its load timestamp. Rows are never deleted.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.errors import MissingTableError, StaleTableError
from ordermill.functions.keys import is_usable_id
from ordermill.functions.sql import to_aliased_columns
from ordermill.incremental.refresh import DerivedTable
from ordermill.incremental.runs import RUNS_PER_BATCH, iter_pending_batches
from ordermill.models.raw import RAW_COLUMNS
from ordermill.operators.audit import add_loaded_at, audit, parse_items
from ordermill.operators.joins import merge_aggregates
from ordermill.operators.orders import split_by_valid_id, type_orders
from ordermill.operators.versions import latest_per_key
from ordermill.schemas import UNPARSED_COLUMNS
from ordermill.session import cached_in_place, run_concurrently, get_shuffle_partitions
from ordermill.storage.keyed import BUCKET_KEY
from ordermill.storage.warehouse import Warehouse

# Sort columns that determine the latest version of an order.
VERSION_ORDER = ("_loaded_at", "_source_row_hash")
MERGE_ACTIONS = ("inserted", "updated", "unchanged")
RECEIVED_COUNT_EXPRS = {
    "rows_received": "count(*)",
    "rows_rejected": f"count_if(NOT {is_usable_id('order_id')})",
}


def deduplicate_per_run(orders: DataFrame) -> DataFrame:
    """Deduplicate to one row per order and run, keeping the row with the highest hash."""
    return latest_per_key(orders, ["order_id", "_loaded_at"], ["_source_row_hash"])


def plan_merge(
    incoming: DataFrame, existing: DataFrame, key: str = "order_id"
) -> DataFrame:
    """Add the merge ``action`` and the existing order (as ``replaced``) to each incoming row.

    ``is_last_change`` flags the rows to write. With one row per order and run there is no key skew,
    so the join and both windows share one shuffle on ``key``, the column that identifies an order.
    """
    replaced = existing.selectExpr(
        key, "struct(_source_row_hash, order_date) AS replaced"
    )
    previous_hash = f"""
        coalesce(lag(_source_row_hash) OVER (PARTITION BY {key} ORDER BY _loaded_at),
                 replaced._source_row_hash)"""
    action = """
        CASE WHEN hash_before IS NULL THEN 'inserted'
             WHEN hash_before != _source_row_hash THEN 'updated'
             ELSE 'unchanged' END"""
    last_change = (
        f"max(if(action = 'unchanged', NULL, _loaded_at)) OVER (PARTITION BY {key})"
    )
    return (
        incoming.join(replaced, key, "left")
        .withColumn("hash_before", F.expr(previous_hash))
        .withColumn("action", F.expr(action))
        .withColumn("is_last_change", F.expr(f"_loaded_at <=> {last_change}"))
        .drop("hash_before")
    )


def compute_merge_stats(
    batch: DataFrame, plan: DataFrame, orders_before: int
) -> DataFrame:
    """Return each run's row counts by merge outcome and the total order count after the run."""
    action_counts = {
        action: f"count_if(action = '{action}')" for action in MERGE_ACTIONS
    }
    counts = [
        batch.groupBy("_loaded_at").agg(*to_aliased_columns(RECEIVED_COUNT_EXPRS)),
        plan.groupBy("_loaded_at").agg(*to_aliased_columns(action_counts)),
    ]
    return (
        merge_aggregates(counts, ["_loaded_at"])
        .fillna(0)
        .selectExpr(
            "_loaded_at",
            *RECEIVED_COUNT_EXPRS,
            f"rows_received - rows_rejected - {' - '.join(MERGE_ACTIONS)} AS rows_superseded",
            *MERGE_ACTIONS,
            f"{orders_before} + sum(inserted) OVER (ORDER BY _loaded_at) AS orders_after",
        )
    )


def orders_as_of(extract: DataFrame, feed: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the content of the merged orders at ``as_of`` from the extract and the feed."""
    loaded = feed.where(F.col("_loaded_at") <= as_of)
    # Extract rows get a null load timestamp, so they sort before every run.
    valid, _ = split_by_valid_id(loaded.unionByName(extract, allowMissingColumns=True))
    return parse_items(
        latest_per_key(type_orders(audit(valid)), ["order_id"], VERSION_ORDER)
    )


class OrderMerge:
    """Maintains the merged orders, the rows rejected for a missing id, and per-run merge counts.

    ``followers`` are derived tables that are refreshed with each batch of changes.
    """

    LAYER = "merged"

    def __init__(
        self, warehouse: Warehouse, followers: Sequence[DerivedTable] = ()
    ) -> None:
        self.orders = warehouse.keyed(self.LAYER, "orders", ["order_id"])
        self.rejected = warehouse.log(self.LAYER, "rejected_rows")
        self.run_counts = warehouse.log(self.LAYER, "run_counts")
        self.runs = warehouse.log(self.LAYER, "runs")
        self.followers = followers

    def start_from(self, extract: DataFrame, loaded_at: datetime) -> None:
        """Bootstrap any tables that do not exist yet, starting from a full extract."""
        valid, rejected = split_by_valid_id(audit(add_loaded_at(extract, loaded_at)))
        # An extract is a single run, so deduplication and bucketing can share one shuffle.
        keyed = self.orders.with_key(type_orders(valid))
        deduplicated = latest_per_key(keyed, [BUCKET_KEY], ["_source_row_hash"])
        orders = parse_items(deduplicated).select(*RAW_COLUMNS)
        partitions = get_shuffle_partitions(self.orders.spark)
        buckets = self.orders.buckets
        run_concurrently(
            self.orders.spark,
            lambda: self.rejected.append(rejected.select(*UNPARSED_COLUMNS), None),
            lambda: self.orders.upsert(orders, None, arranged_in=partitions),
        )
        for derived in self.followers:
            if not derived.table.exists():
                derived.apply(
                    self.orders.read_arranged(), self.orders.position(), buckets
                )

    def apply(self, feed: DataFrame, runs_per_batch: int = RUNS_PER_BATCH) -> None:
        """Merge all pending runs, writing only inserted and updated orders."""
        if not self.orders.exists():
            raise MissingTableError(
                f"{self.orders.name} has to be started from an extract"
            )
        self._refuse_stale_followers()
        tables = [self.rejected, self.run_counts, self.orders]
        for batch, position in iter_pending_batches(
            feed, self.runs, tables, runs_per_batch
        ):
            self._merge(batch, position)

    def _merge(self, batch: DataFrame, position: int | None) -> None:
        valid, rejected = split_by_valid_id(audit(batch))
        typed = type_orders(valid)
        buckets = self.orders.buckets
        incoming = self.orders.arrange(self.orders.with_key(deduplicate_per_run(typed)))
        existing = self.orders.read_matching(typed, with_key=True)
        with cached_in_place(plan_merge(incoming, existing, BUCKET_KEY)) as plan:
            counts = compute_merge_stats(batch, plan, self._order_count())
            changes = parse_items(plan.where("is_last_change"))
            commit_orders, *_ = run_concurrently(
                self.orders.spark,
                lambda: self.orders.prepare(
                    changes.select(*RAW_COLUMNS), position, None, buckets
                ),
                lambda: self.rejected.append(
                    rejected.select(*UNPARSED_COLUMNS), position
                ),
                lambda: self.run_counts.append(counts, position),
                *(
                    partial(derived.apply, changes, position, buckets)
                    for derived in self.followers
                ),
            )
            commit_orders()

    def _refuse_stale_followers(self) -> None:
        """Raise if a derived table missed earlier merges, as it would never get their changes."""
        for derived in self.followers:
            if not derived.table.has_reached(self.orders.position()):
                raise StaleTableError(
                    f"{derived.table.name} is behind {self.orders.name}"
                )

    def _order_count(self) -> int:
        """Return the order count, using the logged count when available to avoid a table scan."""
        counts = self.run_counts.read_if_exists()
        logged_count = (
            None if counts is None else counts.agg(F.max("orders_after")).first()[0]
        )
        return self.orders.read().count() if logged_count is None else logged_count
