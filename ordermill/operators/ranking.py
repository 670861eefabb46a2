"""Ranking and top-n selection, per group and global."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import skew_aware_join

# Each amount bucket spans under 1% of its value. A decimal(38,2) has fewer than 22,000 buckets.
BUCKETS_PER_LOG_UNIT = 128
TOP_N_SALT_BUCKETS = 256


def rank_within_partition(
    df: DataFrame, partition_cols: Sequence[str], measure_col: str, rank_col: str
) -> DataFrame:
    """Rank by ``measure_col`` descending, nulls last. Ties share a rank and leave a gap.

    Each partition is sorted by a single task, so use this on aggregates such as products per week.
    """
    window = Window.partitionBy(*partition_cols).orderBy(F.desc_nulls_last(measure_col))
    return df.withColumn(rank_col, F.rank().over(window).cast("bigint"))


def flag_top_sellers(ranked: DataFrame, n: int = 1) -> DataFrame:
    """Flag rows with a ``revenue_rank`` of at most ``n``, including ties."""
    return ranked.withColumn("is_top_seller", F.col("revenue_rank") <= n)


def rank_with_running_total(
    df: DataFrame, amount_col: str, rank_col: str, running_total_col: str
) -> DataFrame:
    """Add a global rank and running total by a descending, non-null amount. Ties share both.

    A global window would sort everything in one task. Instead, rows are aggregated per amount and
    accumulated within narrow logarithmic buckets. Only the bucket totals, whose count is bounded
    by the decimal type, are accumulated globally and broadcast back.
    ``df`` is read three times and should be materialized or checkpointed.
    """
    bucket_expr = f"floor(signum({amount_col}) * log1p(abs({amount_col})) * {BUCKETS_PER_LOG_UNIT})"
    amount_totals = (
        df.groupBy(amount_col)
        .agg(F.count("*").alias("n"), F.sum(amount_col).alias("total"))
        .withColumn("band", F.expr(bucket_expr))
    )
    bucket_offsets = (
        amount_totals.groupBy("band")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .selectExpr(
            "band",
            "sum(n) OVER (ORDER BY band DESC) - n AS n_above",
            "sum(total) OVER (ORDER BY band DESC) - total AS total_above",
        )
    )
    bucket_window = f"OVER (PARTITION BY band ORDER BY {amount_col} DESC)"
    ranked_amounts = amount_totals.join(F.broadcast(bucket_offsets), "band").selectExpr(
        amount_col,
        f"n_above + sum(n) {bucket_window} - n + 1 AS {rank_col}",
        f"total_above + sum(total) {bucket_window} AS {running_total_col}",
    )
    return skew_aware_join(df, ranked_amounts, [amount_col])


def top_n_with_ties(
    df: DataFrame, group_cols: Sequence[str], order_by: Column, id_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, including ties.

    ``id_col`` identifies rows within a group. A salted first pass prunes each group, so that no
    task has to sort all of it.
    """
    for salt_cols in ([F.pmod(F.xxhash64(id_col), F.lit(TOP_N_SALT_BUCKETS))], []):
        rank = F.rank().over(
            Window.partitionBy(*group_cols, *salt_cols).orderBy(order_by)
        )
        df = df.withColumn("place", rank).where(F.col("place") <= n)
    return df.drop("place")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    id_col: str,
    limit_col: str,
) -> DataFrame:
    """Return the top rows of each group, up to the limit in ``limit_col`` (null means no limit).

    ``id_col`` identifies rows within a group. A salted first pass prunes each group, so that no
    task has to sort all of it. Groups without a limit stay spread across partitions.
    """
    id_hash = F.xxhash64(id_col)
    is_unlimited = F.col(limit_col).isNull()
    for n_buckets in (TOP_N_SALT_BUCKETS, 1):
        salt = F.when(is_unlimited, id_hash).otherwise(
            F.pmod(id_hash, F.lit(n_buckets))
        )
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols, salt).orderBy(*order_by)
        )
        df = df.withColumn("place", row_number).where(
            is_unlimited | (F.col("place") <= F.col(limit_col))
        )
    return df.drop("place")
