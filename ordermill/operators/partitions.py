"""Partitioning helpers for parallelism and data skipping."""

from pyspark.sql import DataFrame


def get_target_partition_count(df: DataFrame) -> int | None:
    """Return the core count if scanning ``df`` would leave at least half idle, else ``None``."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return None if df.rdd.getNumPartitions() > cores // 2 else cores


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions. Large inputs are never shuffled here.

    Parsing costs far more than reading, and a Parquet row group cannot be split across tasks, so an
    input with only a few row groups is worth shuffling first.
    """
    target_partitions = get_target_partition_count(df)
    return df.repartition(target_partitions) if target_partitions else df


def cluster_by(df: DataFrame, column: str) -> DataFrame:
    """Cluster rows by ``column`` before a write, so that filters on it skip most row groups.

    Unlike a repartition, a rebalance splits a skewed value across tasks.
    """
    return df.hint("rebalance", column).sortWithinPartitions(column)
