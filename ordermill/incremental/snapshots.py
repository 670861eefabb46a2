"""Snapshot-based change data capture for a source that only provides full extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.items import is_malformed
from ordermill.functions.sql import to_aliased_columns
from ordermill.operators.audit import add_row_hash
from ordermill.operators.joins import merge_aggregates
from ordermill.sources.downloads import extract_records
from ordermill.storage.folders import checkpoint


def snapshot_diff(downloads: DataFrame) -> DataFrame:
    """Return the orders added, removed or changed between consecutive loadable runs.

    The files are parsed once, into one hash per run and order. Only the list of runs is broadcast.
    """
    agg_exprs = {
        "row_hash": "max(_source_row_hash)",
        "has_records": "any(is_record)",
        "is_unfit": f"any(defect IS NOT NULL OR {is_malformed('order_items')})",
    }
    records = add_row_hash(extract_records(downloads))
    orders = checkpoint(
        records.groupBy("run_at", F.trim("order_id").alias("order_id")).agg(
            *to_aliased_columns(agg_exprs)
        )
    )
    loadable_runs = (
        orders.groupBy("run_at")
        .agg(F.expr("any(has_records) AND NOT any(is_unfit) AS is_loadable"))
        .where("is_loadable")
        .selectExpr(
            "run_at",
            "lag(run_at) OVER (ORDER BY run_at) AS previous_run",
            "lead(run_at) OVER (ORDER BY run_at) AS next_run",
        )
    )
    snapshots = orders.where("order_id != ''").join(
        F.broadcast(loadable_runs), "run_at"
    )
    old = snapshots.where("next_run IS NOT NULL").selectExpr(
        "next_run AS run_at", "order_id", "row_hash AS old_hash"
    )
    new = snapshots.where("previous_run IS NOT NULL").selectExpr(
        "run_at", "order_id", "row_hash AS new_hash"
    )
    change = """
        CASE WHEN old_hash IS NULL THEN 'added'
             WHEN new_hash IS NULL THEN 'removed'
             ELSE 'changed' END"""
    return (
        merge_aggregates([old, new], ["run_at", "order_id"])
        .where("NOT old_hash <=> new_hash")
        .selectExpr("run_at", "order_id", f"{change} AS change", "old_hash", "new_hash")
    )
