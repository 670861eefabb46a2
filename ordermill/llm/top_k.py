"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are partitioned into blocks, and each task scores a pair of blocks. The full
score matrix is never stored or sorted. Each pass aggregates a histogram per query and narrows its
score range to the bin containing the kth score, until the bin width is 1. A final pass selects the
candidates above that threshold, plus enough ties to reach k.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ordermill.session import ship_library
from ordermill.storage.folders import checkpoint

# Query batch size, which bounds the score matrix a task holds in memory.
QUERIES_PER_MATMUL = 128
# Doubles represent integers exactly up to 2**53, and the score range must fit in a long.
MAX_EXACT_DOUBLE_INT = 1 << 53
MAX_SCORE = 1 << 62
# With more block pairs than this, a task scores several pairs sequentially.
MAX_TASKS = 100_000


class _ScoreBlock(NamedTuple):
    """Scores of a query batch (rows) against a candidate block (columns, by ascending id)."""

    query_ids: np.ndarray
    candidate_ids: np.ndarray
    low: np.ndarray  # lower bound of each query's score range
    wanted: np.ndarray  # number of results each query still needs from its range
    excess: np.ndarray  # score minus ``low``; negative for excluded self-matches


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or non-finite."""
    values = vector.cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 8192,
    bin_bits: int = 11,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Ids and components are integers; see :func:`quantize`. The result has ``query_id``, ``rank``
    (1-based), the candidate's id and ``score``. Ties are broken by ascending id.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Duplicate candidates get consecutive ranks, while duplicate query ids are deduplicated to their
    minimum vector. Other columns are ignored, and the result is empty if either input is empty.
    Raises ``ValueError`` if the vector norms are large enough for a score to exceed 62 bits.
    """
    if min(k, block_rows, bin_bits) < 1:
        raise ValueError("k, block_rows and bin_bits must be at least 1")
    ship_library(queries.sparkSession)
    candidates = _select_valid_vectors(candidates, id_col, vector_col)
    query_vectors = _select_valid_vectors(queries, id_col, vector_col).groupBy(
        F.col("id").alias("query_id")
    )
    query_vectors = checkpoint(query_vectors.agg(F.min("vector").alias("vector")))
    (n_queries, query_norm), (n_candidates, candidate_norm) = map(
        _get_vector_stats, (query_vectors, candidates)
    )
    bound = math.ceil(query_norm * candidate_norm * (1 + 1e-9))
    if bound >= MAX_SCORE:
        raise ValueError(
            "scores could exceed 62 bits; quantize the vectors more coarsely"
        )
    block_join = _BlockCrossJoin(
        candidates,
        n_query_blocks=max(1, math.ceil(n_queries / block_rows)),
        n_candidate_blocks=max(1, math.ceil(n_candidates / block_rows)),
        number_type=np.float64 if bound < MAX_EXACT_DOUBLE_INT else np.int64,
        skip_own_id=skip_own_id,
    )

    ranges = query_vectors.withColumns(
        {"low": F.lit(-bound).cast("long"), "wanted": F.lit(k).cast("long")}
    )
    for shift in reversed(range(0, (2 * bound).bit_length(), bin_bits)):
        histogram_fn = partial(_build_histograms, shift, 1 << bin_bits)
        counts = block_join.scan(ranges, histogram_fn, "query_id", "bin", "n")
        ranges = checkpoint(_narrow_score_ranges(ranges, counts, shift))
    top_candidates = block_join.scan(
        ranges, _select_top_candidates, "query_id", "id", "score"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = top_candidates.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_col), "score"
    )
    return ranked.where(F.col("rank") <= k)


@dataclass(frozen=True)
class _BlockCrossJoin:
    """Cross join of query blocks and candidate blocks. Neither side is broadcast."""

    candidates: DataFrame
    n_query_blocks: int
    n_candidate_blocks: int
    number_type: type
    skip_own_id: bool

    def scan(
        self,
        ranges: DataFrame,
        reduce_fn: Callable[[_ScoreBlock], list[np.ndarray]],
        *output_cols: str,
    ) -> DataFrame:
        """Score every block pair and return the output of ``reduce_fn`` as long columns."""
        score_fn = partial(_score_blocks, self.number_type, self.skip_own_id)
        schema = pa.schema(dict.fromkeys(output_cols, pa.int64()))

        def process_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            batches = map(reduce_fn, score_fn(queries, candidates))
            return pa.Table.from_batches(
                [pa.record_batch(batch, schema) for batch in batches], schema
            )

        n_rows = self.n_query_blocks
        n_cols = self.n_candidate_blocks
        row_offset = f"pmod(xxhash64(query_id), {n_rows}) * {n_cols}"
        col_offset = f"pmod(xxhash64(id, vector), {n_cols})"
        query_groups = self._deal(
            ranges, f"sequence({row_offset}, {row_offset} + {n_cols - 1})"
        )
        candidate_groups = self._deal(
            self.candidates, f"sequence({col_offset}, {n_rows * n_cols - 1}, {n_cols})"
        )
        return query_groups.cogroup(candidate_groups).applyInArrow(
            process_tile, ", ".join(f"{c} long" for c in output_cols)
        )

    def _deal(self, rows: DataFrame, tile_ids_expr: str) -> GroupedData:
        replicated = rows.withColumn(
            "tile", F.explode(F.expr(tile_ids_expr).cast("array<int>"))
        )
        n_tiles = self.n_query_blocks * self.n_candidate_blocks
        return replicated.repartitionById(min(n_tiles, MAX_TASKS), "tile").groupBy(
            "tile"
        )


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed = rows.select(
        F.col(id_col).cast("long"), F.col(vector_col).cast("array<long>")
    )
    return typed.toDF("id", "vector").where(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )


def _get_vector_stats(rows: DataFrame) -> tuple[int, float]:
    """Return the vector count and the maximum L2 norm."""
    norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    return tuple(rows.selectExpr("count(*)", f"coalesce(max({norm}), 0)").first())


def _score_blocks(
    number_type: type, skip_own_id: bool, queries: pa.Table, candidates: pa.Table
) -> Iterator[_ScoreBlock]:
    candidates = candidates.sort_by("id")
    candidate_ids = candidates["id"].to_numpy()
    candidate_matrix = _to_matrix(candidates["vector"], number_type)
    for start in range(0, len(queries), QUERIES_PER_MATMUL):
        batch = queries.slice(start, QUERIES_PER_MATMUL)
        query_ids, low, n_remaining = (
            batch[name].to_numpy() for name in ("query_id", "low", "wanted")
        )
        query_matrix = _to_matrix(batch["vector"], number_type)
        n_dims = min(query_matrix.shape[1], candidate_matrix.shape[1])
        excess = (query_matrix[:, :n_dims] @ candidate_matrix[:, :n_dims].T).astype(
            np.int64
        ) - low[:, None]
        if skip_own_id:
            excess[query_ids[:, None] == candidate_ids] = -1
        yield _ScoreBlock(query_ids, candidate_ids, low, n_remaining, excess)


def _to_matrix(vectors: pa.ChunkedArray, number_type: type) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), number_type)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _build_histograms(shift: int, n_bins: int, scores: _ScoreBlock) -> list[np.ndarray]:
    """Count the scores per bin, pruning bins below this block's local kth score."""
    bins = scores.excess >> shift
    row_idx, col_idx = np.nonzero((bins >= 0) & (bins < n_bins))
    counts = np.bincount(
        row_idx * n_bins + bins[row_idx, col_idx], minlength=len(bins) * n_bins
    )
    counts = counts.reshape(-1, n_bins)
    n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    row_idx, bin_idx = np.nonzero((counts > 0) & (n_above < scores.wanted[:, None]))
    return [scores.query_ids[row_idx], bin_idx, counts[row_idx, bin_idx]]


def _narrow_score_ranges(ranges: DataFrame, counts: DataFrame, shift: int) -> DataFrame:
    """Narrow each query's score range to the lowest bin that contains a top-k result."""
    histograms = counts.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
    bin_window = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    threshold_bins = (
        histograms.withColumn("above", F.sum("n").over(bin_window) - F.col("n"))
        .join(ranges.select("query_id", "wanted"), "query_id")
        .where("above < wanted")
        .groupBy("query_id")
        .agg(F.min("bin").alias("bin"), F.max("above").alias("above"))
    )
    return ranges.join(threshold_bins, "query_id").selectExpr(
        "query_id",
        "vector",
        f"low + shiftleft(bin, {shift}) AS low",
        "wanted - above AS wanted",
    )


def _select_top_candidates(scores: _ScoreBlock) -> list[np.ndarray]:
    """Select candidates above the kth score, plus up to ``wanted`` ties by ascending id."""
    is_tie = scores.excess == 0
    is_selected_tie = is_tie & (is_tie.cumsum(axis=1) <= scores.wanted[:, None])
    row_idx, col_idx = np.nonzero((scores.excess > 0) | is_selected_tie)
    score = scores.excess[row_idx, col_idx] + scores.low[row_idx]
    return [scores.query_ids[row_idx], scores.candidate_ids[col_idx], score]
