"""Tests that shards are balanced, complete, reproducible and uniformly shuffled."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermill.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from ordermill.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import configured, collect_sorted_rows


def assert_shards_balanced_and_contiguous(shuffled_df, n_rows, n_shards):
    positions = collect_sorted_rows(shuffled_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, slot) for shard in range(n_shards) for slot in range(shard_sizes[shard])
    ]
    assert len(positions) == n_rows
    assert {shard_sizes[shard] for shard in range(n_shards)} <= {
        n_rows // n_shards,
        n_rows // n_shards + 1,
    }


def test_fisher_yates_matches_in_place_shuffle(spark):
    swap_index_col = F.pmod(F.xxhash64(F.lit(7), "id"), F.col("id") + 1)
    rows = (
        spark.range(50)
        .select(swap_index_col, fisher_yates(F.col("id"), F.lit(50), F.lit(7)))
        .collect()
    )
    permutation = list(range(50))
    for i, (j, _) in enumerate(rows):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    assert [position for _, position in rows] == [
        permutation.index(row) for row in range(50)
    ]


def test_bucket_permutations_are_uniformly_distributed(spark):
    positions_col = F.array(
        *(fisher_yates(F.lit(row), F.lit(3), F.col("id")) for row in range(3))
    )
    counts = [
        count
        for _, count in spark.range(12_000).groupBy(positions_col).count().collect()
    ]
    assert counts == pytest.approx([2000] * 6, rel=0.08)


def test_order_depends_on_seed_but_not_partitioning(spark):
    documents_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id < 1000, 'same', id || '') text"
    )

    def get_shuffled_ids(df, seed):
        shuffled_df = shuffle_into_shards(df, 7, seed, bucket_rows=40)
        return [
            doc_id
            for *_, doc_id in collect_sorted_rows(
                shuffled_df, "shard", "slot", "doc_id"
            )
        ]

    baseline_ids = get_shuffled_ids(documents_df, 1)
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert get_shuffled_ids(documents_df.repartition(5), 1) == baseline_ids
    assert sorted(baseline_ids) == list(range(3000))
    for other_ids in (range(3000), get_shuffled_ids(documents_df, 2)):
        assert (
            abs(np.corrcoef(np.argsort(baseline_ids), np.argsort(other_ids))[0, 1])
            < 0.06
        )


def test_shard_files_preserve_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        (None, "a"),
        (None, None),
    ]
    rows += [(5, "b")] * 90
    documents_df = add_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string"),
        "slot",
        "bucket",
    )
    shuffled_df = shuffle_into_shards(documents_df, 4, bucket_rows=3)
    stored_df = write_shards(shuffled_df, str(tmp_path / "shards"))
    preserved_columns = ("doc_id", "text", "bucket")
    assert collect_sorted_rows(stored_df, *preserved_columns) == collect_sorted_rows(
        documents_df, *preserved_columns
    )
    assert_shards_balanced_and_contiguous(stored_df, len(rows), 4)
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    documents_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'a' AS text"
    )
    shuffled_df = shuffle_into_shards(documents_df, 5)
    assert_shards_balanced_and_contiguous(shuffled_df, 30_000, 5)
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_sorted_rows(
            shuffled_df, "spark_partition_id()", "slot"
        )
    )
    assert max(partition_sizes.values()) < 1.2 * 30_000 / 8


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    shuffled_df = shuffle_into_shards(
        create_documents_df(spark, ["a", "b", "c"]), 2, bucket_rows=1
    )
    plan = shuffled_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange"), "Python" in plan) == (1, False)


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards_leaves_some_shards_empty(spark, tmp_path, n_rows):
    shuffled_df = shuffle_into_shards(create_documents_df(spark, ["a"] * n_rows), 16)
    assert_shards_balanced_and_contiguous(
        write_shards(shuffled_df, str(tmp_path / "shards")), n_rows, 16
    )
