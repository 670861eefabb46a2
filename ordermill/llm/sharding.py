"""A seeded, uniform shuffle of a corpus into shards balanced by row count.

This is a two-pass external shuffle. The first pass distributes the records into small buckets by a
seeded hash. The second runs a Fisher-Yates shuffle on each bucket and writes it. The concatenated
buckets form a uniformly random permutation, which is split into shards.

Implemented entirely with Spark expressions. The records cross the network once.
"""

import json
import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.frames import let, with_struct_fields, temp_column_name
from ordermill.operators.joins import filter_by_ids
from ordermill.session import get_shuffle_partitions
from ordermill.storage.folders import checkpoint


def shuffle_into_shards(
    documents: DataFrame,
    n_shards: int,
    seed: int = 0,
    *,
    bucket_rows: int = 256,
    bucket_bytes: int = 16 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot`` (consecutive from 0 within each shard).

    Shard row counts differ by at most one, so with too few rows some shards are empty. On average,
    a bucket holds at most ``bucket_rows`` rows and ``bucket_bytes`` of text. The order depends only
    on these limits, the seed, and the ids and texts, not on the partitioning or the cluster.

    All rows are preserved, including nulls and duplicates, and identical texts are distributed like
    any others. Input position is only used as a salt when more than ``bucket_rows`` rows have the
    same id and text. Empty input returns no rows. The input must not change while it is read.
    """
    if min(n_shards, bucket_rows, bucket_bytes) < 1:
        raise ValueError("n_shards, bucket_rows and bucket_bytes must be at least 1")
    key_col, bucket_col, task_col, offset_col, index_col, size_col = (
        temp_column_name() for _ in range(6)
    )
    keyed = documents.withColumn(
        key_col, F.xxhash64(F.lit(seed).cast("long"), id_col, text_col)
    )
    keys = checkpoint(keyed.select(key_col, F.octet_length(text_col).alias("bytes")))
    n_rows, n_bytes = keys.selectExpr("count(*)", "coalesce(sum(bytes), 0)").first()
    skewed_keys = (
        keys.groupBy(key_col)
        .count()
        .where(F.col("count") > bucket_rows)
        .select(key_col)
    )
    if not skewed_keys.isEmpty():
        keys = keyed = _salt_skewed_keys(keyed, checkpoint(skewed_keys))

    n_buckets = max(
        1, math.ceil(n_rows / bucket_rows), math.ceil(n_bytes / bucket_bytes)
    )
    n_tasks = min(n_buckets, get_shuffle_partitions(documents.sparkSession))
    partition_exprs = {
        bucket_col: F.pmod(key_col, F.lit(n_buckets)),
        task_col: F.expr(
            f"int(pmod({key_col}, {n_buckets}) * {n_tasks} div {n_buckets})"
        ),
    }
    # Each task gets consecutive buckets, so per-task row counts are enough for global offsets.
    counts = dict(keys.groupBy(partition_exprs[task_col]).count().collect())
    offsets = list(
        accumulate((counts.get(task_id, 0) for task_id in range(n_tasks)), initial=0)
    )
    task_offset = F.from_json(F.lit(json.dumps(offsets)), "array<long>")[
        F.col(task_col)
    ]

    bucket_window = Window.partitionBy(task_col, bucket_col)
    bucketed = (
        keyed.withColumns(partition_exprs)
        .repartitionById(n_tasks, task_col)
        .withColumn(index_col, F.row_number().over(bucket_window.orderBy(key_col)) - 1)
        .withColumn(size_col, F.count("*").over(bucket_window))
        .withColumn(
            offset_col,
            F.rank().over(Window.partitionBy(task_col).orderBy(bucket_col)) - 1,
        )
    )
    bucket_seed = F.xxhash64(F.lit(seed).cast("long"), bucket_col)
    position = (
        task_offset
        + F.col(offset_col)
        + fisher_yates(F.col(index_col), F.col(size_col), bucket_seed)
    )
    assignment = let(position, lambda pos: _shard_and_slot(pos, n_rows, n_shards))
    return with_struct_fields(bucketed, assignment).drop(
        key_col, bucket_col, task_col, offset_col, index_col, size_col
    )


def write_shards(shuffled: DataFrame, path: str) -> DataFrame:
    """Write one ``shard=N`` directory per shard to a new path, and read the rows back.

    Reading a shard's files in name order yields its rows in slot order.
    """
    shuffled.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
    return shuffled.sparkSession.read.schema(shuffled.schema).parquet(path)


def fisher_yates(index: Column, size: Column, seed: Column) -> Column:
    """Return the new position of the row at ``index`` in a Fisher-Yates shuffle of ``size`` rows.

    Step i swaps the row at i with one at an index from 0 to i, chosen by hashing ``seed`` and i.
    Each row tracks only its own position, so a bucket is never collected into an array. Steps
    before ``index`` cannot move the row and are skipped.
    """

    def swap(pos: Column, step: Column) -> Column:
        target = F.pmod(F.xxhash64(seed, step), step + 1)
        return F.when(pos == step, target).when(pos == target, step).otherwise(pos)

    return F.aggregate(
        F.sequence(index.cast("long"), size - 1), index.cast("long"), swap
    )


def _salt_skewed_keys(df: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Salt the skewed keys. Salted rows are checkpointed so task retries see the same salts."""
    (key_col,) = skewed_keys.columns
    salted_key = F.xxhash64(key_col, F.monotonically_increasing_id())
    salted_rows = checkpoint(
        filter_by_ids(df, skewed_keys).withColumn(key_col, salted_key)
    )
    return filter_by_ids(df, skewed_keys, "left_anti").union(salted_rows)


def _shard_and_slot(position: Column, n_rows: int, n_shards: int) -> Column:
    shard = F.call_function("div", position * n_shards, F.lit(max(n_rows, 1)))
    start = F.call_function("div", shard * n_rows + (n_shards - 1), F.lit(n_shards))
    return F.struct(shard.cast("int").alias("shard"), (position - start).alias("slot"))
