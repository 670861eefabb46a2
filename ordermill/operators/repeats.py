"""Detect duplicate order ids and join on them without skew.

Nearly all ids are unique, and the lines of those orders need no join. Duplicates are rare, but n
headers sharing an id each match the lines of all n, so the join output grows quadratically while
its input stays small. AQE only considers input size and would not split these partitions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordermill.functions.sql import to_aliased_columns
from ordermill.session import get_shuffle_partitions
from ordermill.storage.folders import checkpoint

# Target header pairs per join task, and the maximum tasks per shuffle partition (minimum is one).
PAIRS_PER_TASK = 100_000
MAX_TASKS_PER_PARTITION = 4
# Size limit for a broadcast hash table of duplicate ids, and the per-entry overhead beyond the id.
MAX_BROADCAST_BYTES = 256 << 20
BYTES_PER_ENTRY = 96


@dataclass(frozen=True)
class RepeatedIds:
    """Duplicate order ids with ``n_headers``, total header pairs and estimated broadcast size."""

    counts: DataFrame
    n_pairs: float
    n_bytes: int

    @classmethod
    def among(cls, orders: DataFrame) -> "RepeatedIds":
        """Find the duplicate ids in ``orders`` without shuffling any other column."""
        counts = orders.groupBy("order_id").agg(F.count("*").alias("n_headers"))
        duplicates = counts.where("n_headers > 1 AND order_id IS NOT NULL")
        observation = Observation()
        metrics = {
            "n_pairs": "coalesce(sum(pow(n_headers, 2)), 0)",
            "n_bytes": f"coalesce(sum(octet_length(order_id) + {BYTES_PER_ENTRY}), 0)",
        }
        return cls(
            checkpoint(duplicates.observe(observation, *to_aliased_columns(metrics))),
            **observation.get,
        )

    def split(
        self, orders: DataFrame, set_aside: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Split orders by id into known non-duplicates and possible duplicates, without a shuffle.

        If there are too many ids to broadcast, every order with a non-null id is treated as a
        possible duplicate, since filtering would cost more than joining them all. Otherwise,
        ``set_aside`` checkpoints the duplicates so that later steps do not each rescan all orders.
        """
        if self.n_bytes > MAX_BROADCAST_BYTES:
            return orders.where("order_id IS NULL"), orders.where(
                "order_id IS NOT NULL"
            )
        ids = F.broadcast(self.counts.select("order_id"))
        unique, duplicates = (
            orders.join(ids, "order_id", how) for how in ("left_anti", "left_semi")
        )
        return unique, checkpoint(duplicates) if set_aside else duplicates

    def join(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        """Inner join on ``order_id``, salted to balance the output rows across tasks.

        Each id gets salt buckets in proportion to its header pairs. Its headers are spread over the
        buckets, identical ones round-robin, and its lines are replicated to every bucket.
        """
        if self.n_pairs <= PAIRS_PER_TASK:
            return lines.join(headers, "order_id")
        min_tasks = get_shuffle_partitions(lines.sparkSession)
        pairs_per_task = max(
            PAIRS_PER_TASK,
            math.ceil(self.n_pairs / (MAX_TASKS_PER_PARTITION * min_tasks)),
        )
        n_tasks = max(min_tasks, math.ceil(self.n_pairs / pairs_per_task))
        salt_counts = self.counts.selectExpr(
            "order_id", f"ceil(pow(n_headers, 2) / {pairs_per_task}) slices"
        )
        # Safe to broadcast: each hot key fills more than one task, so they are fewer than tasks.
        hot_keys = F.broadcast(salt_counts.where("slices > 1"))

        def repartition_with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            return (
                df.join(hot_keys, "order_id", "left")
                .fillna(1, "slices")
                .withColumn("slice", F.expr(salt_expr))
                .withColumn(
                    "task", F.expr(f"int(pmod(hash(order_id) + slice, {n_tasks}))")
                )
                .select(*df.columns, "task")
                .repartitionById(n_tasks, "task")
            )

        header_counts = headers.groupBy(*headers.columns).count()
        numbered = header_counts.selectExpr(
            *headers.columns, "explode(sequence(1, count)) AS copy"
        )
        salted_headers = repartition_with_salt(
            numbered, f"pmod(hash({', '.join(headers.columns)}) + copy, slices)"
        )
        replicated_lines = repartition_with_salt(
            lines, "explode(sequence(0, slices - 1))"
        )
        return replicated_lines.join(
            salted_headers.hint("merge"), ["task", "order_id"]
        ).drop("task", "copy")


def broadcast_if_small(df: DataFrame, id_col: str) -> DataFrame:
    """Checkpoint ``df`` and broadcast it if it fits. Assumes one small row per id in ``id_col``."""
    observation = Observation()
    size_expr = F.expr(
        f"coalesce(sum(octet_length({id_col}) + {BYTES_PER_ENTRY}), 0) AS n_bytes"
    )
    checkpointed = checkpoint(df.observe(observation, size_expr))
    return (
        F.broadcast(checkpointed)
        if observation.get["n_bytes"] <= MAX_BROADCAST_BYTES
        else checkpointed
    )
