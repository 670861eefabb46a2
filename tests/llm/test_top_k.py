"""Histogram-based top-k selection returns the same results as a full sort of the scores."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ordermill.llm.top_k import quantize, top_k_search
from ordermill.session import create_local_dataframe
from tests.llm.support import add_conflicting_columns
from tests.support import collect_sorted_rows


def run_top_k_search(spark, queries, candidates, k, **options):
    schema = "vec_id long, embedding array<long>"
    dfs = (
        create_local_dataframe(spark, rows, schema) for rows in (queries, candidates)
    )
    conflicting_dfs = (
        add_conflicting_columns(df, "id", "score", "low", "tile") for df in dfs
    )
    return collect_sorted_rows(top_k_search(*conflicting_dfs, k, **options))


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query_vector in sorted(queries):
        other_candidates = [
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in other_candidates
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("spread", "k", "bin_bits"),
    [(1, 25, 2), (1000, 7, 8), (400_000_000, 200, 16)],
    ids=["mostly ties", "several passes", "beyond doubles and fewer than k"],
)
def test_results_match_brute_force(spark, spread, k, bin_bits):
    rng = random.Random(spread)
    vectors = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(4)])
        for vec_id in range(-20, 60)
    ]
    vectors += [(vec_id, vectors[0][1]) for vec_id in range(60, 100)]
    actual = run_top_k_search(
        spark, vectors[::3], vectors, k, block_rows=32, bin_bits=bin_bits
    )
    assert actual == brute_force_top_k(vectors[::3], vectors, k)


def test_handles_nulls_duplicate_ids_and_mixed_dimensions(spark):
    valid_rows = [(1, [3, 4]), (2, [5]), (3, []), (4, [0, -2, 9]), (2, [5])]
    invalid_rows = [(None, [9, 9]), (5, None), (6, [9, None])]
    actual = run_top_k_search(
        spark, [*valid_rows, *invalid_rows, (1, [9, 9])], valid_rows + invalid_rows, 3
    )
    assert actual == brute_force_top_k(valid_rows[:4], valid_rows, 3)


def test_zero_vectors_tie_and_self_match_can_be_included(spark):
    zero_vectors = [(vec_id, [0]) for vec_id in range(5)]
    assert run_top_k_search(
        spark, zero_vectors[:1], zero_vectors, 2, skip_own_id=False
    ) == [(0, 1, 0, 0), (0, 2, 1, 0)]


@pytest.mark.parametrize(("n_queries", "n_candidates"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_queries_or_other_candidates(
    spark, n_queries, n_candidates
):
    assert (
        run_top_k_search(spark, [(1, [1])] * n_queries, [(1, [1])] * n_candidates, 3)
        == []
    )


def test_raises_on_potential_score_overflow(spark):
    with pytest.raises(ValueError, match="62 bits"):
        run_top_k_search(spark, [(1, [2**40])], [(2, [2**40])], 1)


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantized_df = create_local_dataframe(spark, zip(vectors), "v array<float>").select(
        quantize(F.col("v"))
    )
    assert [vector for (vector,) in quantized_df.collect()] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
    ]
