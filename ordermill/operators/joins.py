"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A hash table of this many integer keys takes tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join on ``keys`` (inner or any left join) so that AQE can split skewed partitions.

    Spark splits a skewed join partition across tasks only if both sides come directly from a
    shuffle and no downstream step relies on the join's partitioning. Neither holds next to an
    aggregation on the same key, which is how most inputs are built here. Adding the hash of the
    keys to the join condition restores both. Spark still decides whether to broadcast a side.
    """
    right_keys = [f"_right_{key}" for key in keys]
    eq_op = "<=>" if nulls_match else "="
    key_types = _common_key_types(left, right, keys)
    conditions = [
        f"{_hash_expr(keys, key_types)} = {_hash_expr(right_keys, key_types)}"
    ]
    conditions += [
        f"{key} {eq_op} {right_key}" for key, right_key in zip(keys, right_keys)
    ]
    renamed_right = right.withColumnsRenamed(dict(zip(keys, right_keys)))
    return left.join(renamed_right, F.expr(" AND ".join(conditions)), how).drop(
        *right_keys
    )


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) rows matching a single column of integer ids.

    Counts the ids and broadcasts them if there are few enough, to avoid shuffling wide rows.
    """
    (key,) = ids.columns
    if ids.count() <= MAX_BROADCAST_KEYS:
        ids = F.broadcast(ids)
    return skew_aware_join(df, ids, [key], how)


def as_of_join(df: DataFrame, versions: DataFrame, key: str, at: str) -> DataFrame:
    """Join each row to its key's version with the latest ``valid_from`` on or before ``at``.

    A range join would compare every row of a key with every version. Instead, only the distinct
    lookup dates are merged into the key's timeline, whose size is bounded by the number of calendar
    days, and the result is equi-joined back. Rows with no matching version get nulls.
    """
    value_cols = [name for name in versions.columns if name not in (key, "valid_from")]
    version_starts = versions.select(
        key, F.col("valid_from").alias(at), F.struct(*value_cols).alias("version")
    )
    lookup_dates = df.select(key, at).dropna().distinct()
    active_version = F.last("version", ignorenulls=True).over(
        Window.partitionBy(key).orderBy(at)
    )
    resolved = (
        lookup_dates.unionByName(version_starts, allowMissingColumns=True)
        .withColumn("in_force", active_version)
        .where("version IS NULL")
        .select(key, at, "in_force.*")
    )
    return skew_aware_join(df, resolved, [key, at], "left")


def merge_aggregates(dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge aggregates that have one row per ``keys`` and no other columns in common.

    Equivalent to a null-safe full outer join, implemented as one union and one aggregation.
    Without keys, combines single-row totals into one row.
    """
    combined, *remaining = dfs
    if not remaining:
        return combined
    for df in remaining:
        combined = combined.unionByName(df, allowMissingColumns=True)
    agg_exprs = [
        F.max(name).alias(name) for name in combined.columns if name not in keys
    ]
    return combined.groupBy(*keys).agg(*agg_exprs)


def _common_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[str]:
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        left = left.select(*keys).union(right.select(*keys))
    return [left.schema[key].dataType.simpleString() for key in keys]


def _hash_expr(columns: Sequence[str], types: Sequence[str]) -> str:
    """Build a hash expression, casting first because a value's hash depends on its type."""
    casts = (
        f"cast({column} AS {data_type})" for column, data_type in zip(columns, types)
    )
    return f"xxhash64({', '.join(casts)})"
