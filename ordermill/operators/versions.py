"""Deduplicate versioned rows and build SCD Type 2 validity periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import skew_aware_join


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregate rather than a window, so each map task emits one candidate per key and a
    skewed key costs no more than any other.
    """
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    latest_expr = (
        f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS winner"
    )
    return df.groupBy(*keys).agg(F.expr(latest_expr)).select(*keys, "winner.*")


def latest_per_key_with_binary_hash(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Run :func:`latest_per_key`, shuffling the row hash as binary, which sorts the same as hex."""
    packed = df.withColumn("_source_row_hash", F.unhex("_source_row_hash"))
    latest = latest_per_key(packed, keys, order_by)
    return latest.withColumn("_source_row_hash", F.lower(F.hex("_source_row_hash")))


def filter_new_or_newer(
    incoming: DataFrame,
    existing: DataFrame | None,
    keys: Sequence[str],
    order_by: Sequence[str],
    in_place: bool = False,
) -> DataFrame:
    """Return incoming rows that have a new key or are newer than the existing row by ``order_by``.

    The existing row is attached as the ``replaced`` struct, which is null for new keys. If the keys
    are unique and non-null, set ``in_place`` to use a plain join that preserves partitioning.
    """
    existing = incoming.where("false") if existing is None else existing
    existing_by_key = existing.selectExpr(*keys, "struct(*) AS replaced")
    new_version = ", ".join(order_by)
    old_version = ", ".join(f"replaced.{name}" for name in order_by)
    if in_place:
        joined = incoming.join(existing_by_key, list(keys), "left")
    else:
        joined = skew_aware_join(
            incoming, existing_by_key, keys, "left", nulls_match=True
        )
    return joined.where(
        f"replaced IS NULL OR struct({new_version}) > struct({old_version})"
    )


def build_scd2_periods(
    df: DataFrame, keys: Sequence[str], date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build numbered, contiguous SCD Type 2 periods, one for each change in ``tracked_cols``.

    Expects at most one row per key and date, so each window is bounded by the number of calendar
    days. ``date_col`` becomes ``valid_from``; ``valid_to`` is exclusive, and null for current rows.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    state = F.struct(*tracked_cols)
    return (
        df.withColumn("is_repeat", state.eqNullSafe(F.lag(state).over(window)))
        .where("NOT is_repeat")
        .drop("is_repeat")
        .withColumns(
            {
                "version_number": F.row_number().over(window).cast("bigint"),
                "valid_to": F.lead(date_col).over(window),
            }
        )
        .withColumn("is_current", F.col("valid_to").isNull())
        .withColumnRenamed(date_col, "valid_from")
    )
