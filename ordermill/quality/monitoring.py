"""Load monitoring: source freshness, drift between runs and late-arriving orders."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import to_micros, utc_date, week_start
from ordermill.functions.money import cast_amount
from ordermill.functions.sql import to_aliased_columns
from ordermill.operators.orders import type_orders
from ordermill.session import union_all

# For a nightly source, warn after one missed delivery and error after two.
WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=48)


def compute_load_drift(history: DataFrame) -> DataFrame:
    """Compute each load run's row count and compare its row hashes with earlier runs.

    A sharp drop in rows suggests a truncated delivery; no first-seen hashes suggests a replay.
    Duplicates are aggregated first, so both windows hold at most one row per run in a partition.
    """
    last_seen_expr = (
        "lag(_loaded_at) OVER (PARTITION BY _source_row_hash ORDER BY _loaded_at)"
    )
    hash_counts = (
        history.groupBy("_source_row_hash", "_loaded_at")
        .agg(F.count("*").alias("copies"))
        .withColumn("seen_at", F.expr(last_seen_expr))
        .groupBy("_loaded_at", "seen_at")
        .agg(*to_aliased_columns({"copies": "sum(copies)", "hashes": "count(*)"}))
    )
    agg_exprs = {
        "row_count": "sum(copies)",
        "distinct_hashes": "sum(hashes)",
        "hashes_first_seen": "sum(if(seen_at IS NULL, hashes, 0))",
        "latest": "max(struct(seen_at, hashes))",
    }
    window = "OVER (ORDER BY _loaded_at)"
    return (
        hash_counts.groupBy("_loaded_at")
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr(
            "*",
            f"if(latest.seen_at = lag(_loaded_at) {window}, latest.hashes, 0) AS kept",
        )
        .selectExpr(
            "_loaded_at",
            "row_count",
            "distinct_hashes",
            f"row_count - lag(row_count) {window} AS row_count_change",
            "distinct_hashes - kept AS hashes_added",
            f"lag(distinct_hashes, 1, 0) {window} - kept AS hashes_dropped",
            "hashes_first_seen",
        )
    )


def source_freshness(
    sources: Mapping[str, tuple[DataFrame, str]],
    as_of: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return each source's age and status, given its DataFrame and delivery timestamp column."""
    latest_deliveries = [
        df.agg(F.lit(name).alias("source"), F.max(timestamp_column).alias("latest_at"))
        for name, (df, timestamp_column) in sources.items()
    ]
    age_us = f"({to_micros(as_of)} - unix_micros(latest_at))"
    status_expr = f"""
        CASE WHEN age_seconds IS NULL OR age_seconds > {error_after.total_seconds()} THEN 'error'
             WHEN age_seconds > {warn_after.total_seconds()} THEN 'warn'
             ELSE 'pass' END"""
    return (
        union_all(latest_deliveries)
        .withColumn(
            "age_seconds", F.expr(f"({age_us} - pmod({age_us}, 1000000)) DIV 1000000")
        )
        .withColumn("status", F.expr(status_expr))
    )


def summarize_late_arriving_orders(feed: DataFrame) -> DataFrame:
    """Aggregate orders by load run and weeks late, showing which reported weeks a run affects."""
    days_late = (
        f"datediff({week_start(utc_date('_loaded_at'))}, {week_start('order_date')})"
    )
    agg_exprs = {
        "row_count": "count(*)",
        "order_count": "count(DISTINCT order_id)",
        "header_total": cast_amount("sum(order_total)"),
    }
    return (
        type_orders(feed)
        .groupBy("_loaded_at", F.expr(f"{days_late} DIV 7 AS weeks_late"))
        .agg(*to_aliased_columns(agg_exprs))
    )
