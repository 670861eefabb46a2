"""Order history tables: an append-only log of distinct versions, and an SCD Type 2 history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.incremental.merge import VERSION_ORDER, deduplicate_per_run
from ordermill.incremental.runs import RUNS_PER_BATCH, iter_pending_batches
from ordermill.models.raw import RAW_COLUMNS
from ordermill.models.staging import STG_ORDERS_COLUMNS, stg_orders_view
from ordermill.operators.audit import audit, parse_items
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.orders import TYPED_HEADER, split_by_valid_id, type_orders
from ordermill.operators.versions import build_scd2_periods
from ordermill.schemas import AUDIT_COLUMNS
from ordermill.session import cached
from ordermill.storage.keyed import KeyedTable
from ordermill.storage.tables import LogTable
from ordermill.storage.warehouse import Warehouse

CONTENT_KEY = ("order_id", "_source_row_hash")
VERSION_COLUMNS = (
    "order_id",
    "version_number",
    "customer_id",
    "order_date",
    "order_total",
    "_source_row_hash",
    "valid_from",
    "valid_to",
    "is_current",
)


def filter_unseen_rows(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Return audited rows whose content key is in no earlier run, keeping same-run duplicates."""
    first_runs = batch.groupBy(*CONTENT_KEY).agg(
        F.min("_loaded_at").alias("_loaded_at")
    )
    if seen is not None:
        first_runs = skew_aware_join(
            first_runs, seen, CONTENT_KEY, "left_anti", nulls_match=True
        )
    return skew_aware_join(
        batch, first_runs, first_runs.columns, "left_semi", nulls_match=True
    )


def append_changed(
    warehouse: Warehouse, feed: DataFrame, runs_per_batch: int = RUNS_PER_BATCH
) -> LogTable:
    """Append previously unseen order versions to the raw table ``order_history``.

    An order received as A, B, A produces two rows.
    """
    history = warehouse.log("raw", "order_history")
    seen = warehouse.keyed("raw", "order_history_contents", CONTENT_KEY)
    runs = warehouse.log("raw", "order_history_runs")
    for batch, position in iter_pending_batches(
        feed, runs, [history, seen], runs_per_batch
    ):
        audited = audit(batch)
        with cached(filter_unseen_rows(audited, seen.read_matching(audited))) as unseen:
            history.append(parse_items(unseen).select(*RAW_COLUMNS), position)
            seen.upsert(unseen.select(*CONTENT_KEY).distinct(), position)
    return history


def publish_latest_versions(warehouse: Warehouse, history: LogTable) -> DataFrame:
    """Create the staging view ``stg_latest_orders`` with the latest history row per order."""
    history.register()
    columns = ", ".join(STG_ORDERS_COLUMNS)
    order_by = ", ".join(VERSION_ORDER)
    query = f"""
        SELECT winner.* FROM (
            SELECT max_by(struct({columns}), struct({order_by})) AS winner
            FROM ({stg_orders_view(history.name)}) GROUP BY order_id)"""
    return warehouse.create_view("staging", "stg_latest_orders", query)


def build_order_versions(incoming: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return all SCD2 versions, existing and new, of each order changed by the incoming rows.

    ``incoming`` must have one typed row per order and run, all loaded after ``existing``.
    """
    timeline = incoming.withColumn("is_new", F.lit(True))
    if existing is not None:
        prior_versions = existing.selectExpr(
            "*", "valid_from AS _loaded_at", "false AS is_new"
        )
        timeline = timeline.unionByName(prior_versions.select(*timeline.columns))
    return (
        build_scd2_periods(timeline, ["order_id"], "_loaded_at", ["_source_row_hash"])
        .withColumn("has_changed", F.expr("any(is_new) OVER (PARTITION BY order_id)"))
        .where("has_changed")
        .select(*VERSION_COLUMNS)
    )


def extend_version_history(
    warehouse: Warehouse, feed: DataFrame, runs_per_batch: int = RUNS_PER_BATCH
) -> KeyedTable:
    """Apply pending runs to the SCD2 mart ``order_version_history``.

    An order received as A, B, A produces three rows.
    """
    versions = warehouse.keyed("marts", "order_version_history", ["order_id"])
    runs = warehouse.log("marts", "order_version_history_runs")
    for batch, position in iter_pending_batches(feed, runs, [versions], runs_per_batch):
        valid, _ = split_by_valid_id(type_orders(audit(batch)))
        incoming = deduplicate_per_run(valid.select(*TYPED_HEADER, *AUDIT_COLUMNS))
        existing = versions.read_matching(valid)
        versions.upsert(build_order_versions(incoming, existing), position)
    return versions
