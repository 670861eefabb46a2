"""Build each document's set of word n-grams ("shingles"), in ascending document frequency.

Shingles are 64-bit hashes. Two optimisations keep the ordered sets small. A shingle unique to one
document sorts first and cannot match, so it only counts towards the set size. Shingles that occur
in exactly the same documents are adjacent in the order and always match together, so they are
collapsed into one *run*, weighted by the number of shingles in it.
"""

import math
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ordermill.llm.arrays import (
    GOLDEN_GAMMA,
    find_group_starts,
    to_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from ordermill.llm.blocks import BLOCK_SCHEMA, BlockShuffle
from ordermill.llm.frames import Batches, map_chunks
from ordermill.llm.words import hash_words
from ordermill.storage.folders import checkpoint

# Minimum document frequency within a chunk for a shingle to be reported as a hot candidate.
MIN_CHUNK_FREQUENCY = 4
# Maximum number of hot shingles to broadcast, at 16 bytes each. The rest are counted as usual.
MAX_HOT_SHINGLES = 1_000_000


class ShingleSets(NamedTuple):
    """Per-document inputs to the similarity join."""

    sizes: DataFrame  # doc_id, n_shingles, and a fingerprint that is the same for equal sets
    shared: DataFrame  # doc_id, and the runs shared with other documents, rarest first, weighted


class _HotShingles(NamedTuple):
    hashes: np.ndarray  # sorted ascending
    holders: np.ndarray

    def find(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hot entries in ``shingles`` and their document frequencies."""
        positions = np.searchsorted(self.hashes, shingles)
        in_bounds = np.flatnonzero(positions < len(self.hashes))
        hot_indices = in_bounds[
            self.hashes[positions[in_bounds]] == shingles[in_bounds]
        ]
        return hot_indices, self.holders[positions[hot_indices]]


def rare_first_sets(
    texts: DataFrame,
    n_words: int,
    shard_size: int = 1_000_000,
    hot_holders: int = 10_000,
) -> ShingleSets:
    """Shingle ``text`` for each unique ``doc_id``, and order each set by document frequency.

    Each task counts about ``shard_size`` shingles. Hot shingles, those in at least ``hot_holders``
    documents, are detected in a first pass and then partitioned by document to avoid skew.
    """
    schema = (
        "doc_id long, n_shingles long, fingerprint binary, frequent map<long, long>"
    )
    summaries = checkpoint(
        map_chunks(texts, partial(_summarize_shingle_sets, n_words), schema)
    )
    total = summaries.selectExpr("coalesce(sum(n_shingles), 0)").first()[0]
    shuffle = BlockShuffle(max(1, math.ceil(total / shard_size)))
    hot = texts.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(summaries, hot_holders)
    )

    by_shingle = map_chunks(
        texts, partial(_emit_postings, n_words, shuffle, hot), BLOCK_SCHEMA
    )
    by_document = shuffle.reduce(by_shingle, 2, partial(_find_runs, shuffle, hot))
    schema = "doc_id long, runs array<long>, weights array<long>"
    shared = shuffle.reduce(by_document, 4, _order_runs, schema)
    return ShingleSets(summaries.drop("frequent"), shared)


def compute_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles in one flat array, and the count per text.

    A text with fewer than ``n_words`` words yields one shingle, and one with no words yields none.
    """
    words = hash_words(texts)
    text_offsets = sizes_to_offsets(words.per_text + n_words)
    padded = np.zeros(text_offsets[-1], np.uint64)
    padded[concat_ranges(text_offsets[:-1], words.per_text)] = words.distinct[
        words.codes
    ]
    n_windows = np.maximum(words.per_text - n_words + 1, words.per_text > 0)
    starts = concat_ranges(text_offsets[:-1], n_windows)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(n_words):
        hashes *= GOLDEN_GAMMA
        hashes += padded[step:][starts]
    for start, end in pairwise(sizes_to_offsets(n_windows).tolist()):
        hashes[start:end].sort()
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    unique_indices = find_group_starts(text_indices, hashes)
    return hashes[unique_indices], np.bincount(
        text_indices[unique_indices], minlength=len(texts)
    )


def _summarize_shingle_sets(n_words: int, chunks: Batches) -> Batches:
    """Compute set sizes and fingerprints. A chunk's frequent shingles go in its first row."""
    for chunk in chunks:
        shingles, sizes = compute_shingles(chunk["text"], n_words)
        spans = pairwise(sizes_to_offsets(sizes).tolist())
        distinct, doc_freqs = np.unique(shingles.view(np.int64), return_counts=True)
        frequent = doc_freqs >= MIN_CHUNK_FREQUENCY
        offsets = [0] + [np.count_nonzero(frequent)] * len(chunk)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "fingerprint": [
                    xxh3_128_digest(shingles[start:end]) for start, end in spans
                ],
                "frequent": pa.MapArray.from_arrays(
                    offsets, distinct[frequent], doc_freqs[frequent]
                ),
            }
        )


def _find_hot_shingles(summaries: DataFrame, hot_holders: int) -> _HotShingles:
    chunk_counts = summaries.select(F.explode("frequent").alias("shingle", "holders"))
    total_counts = chunk_counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders")
    )
    hot = checkpoint(total_counts.where(F.col("holders") >= hot_holders))
    if hot.count() > MAX_HOT_SHINGLES:
        hot = hot.orderBy(F.desc("holders"), "shingle").limit(MAX_HOT_SHINGLES)
    hashes, doc_freqs = (
        column.to_numpy().view(np.uint64) for column in hot.toArrow().columns
    )
    order = np.argsort(hashes)
    return _HotShingles(hashes[order], doc_freqs[order])


def _emit_postings(
    n_words: int, shuffle: BlockShuffle, hot: Broadcast[_HotShingles], chunks: Batches
) -> Batches:
    """Emit (document, shingle) postings, sharded by shingle, or by document for hot shingles."""
    for chunk in chunks:
        shingles, sizes = compute_shingles(chunk["text"], n_words)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sizes)
        shard_keys = mix64(shingles)
        hot_indices, _ = hot.value.find(shingles)
        shard_keys[hot_indices] = mix64(doc_ids[hot_indices])
        yield shuffle.scatter(shard_keys % shuffle.n_shards, [doc_ids, shingles])


def _find_runs(
    shuffle: BlockShuffle,
    hot: Broadcast[_HotShingles],
    _shard: int,
    records: np.ndarray,
) -> Batches:
    """Hash each shared shingle's posting list into a run id, and emit it for each document."""
    doc_ids, shingles = records.take(np.argsort(records[1]), axis=1)
    starts = find_group_starts(shingles)
    sizes = np.diff(starts, append=len(shingles))
    doc_freqs = np.repeat(sizes, sizes).astype(np.uint64)
    runs = np.repeat(np.add.reduceat(mix64(doc_ids), starts), sizes)
    # This task sees only part of a hot shingle's posting list, so that shingle gets its own run.
    hot_indices, hot_doc_freqs = hot.value.find(shingles)
    doc_freqs[hot_indices], runs[hot_indices] = hot_doc_freqs, shingles[hot_indices]
    shared = doc_freqs > 1
    entries = [
        doc_ids[shared],
        doc_freqs[shared],
        runs[shared],
        np.ones(shared.sum(), np.uint64),
    ]
    merged = _merge_runs(np.array(entries))
    yield shuffle.scatter(mix64(merged[0]) % shuffle.n_shards, merged)


def _order_runs(_shard: int, records: np.ndarray) -> Batches:
    doc_ids, _, runs, weights = _merge_runs(records).view(np.int64)
    starts = find_group_starts(doc_ids)
    offsets = np.append(starts, len(doc_ids))
    yield pa.record_batch(
        {
            "doc_id": doc_ids[starts],
            "runs": to_list_array(runs, offsets),
            "weights": to_list_array(weights, offsets),
        }
    )


def _merge_runs(entries: np.ndarray) -> np.ndarray:
    """Sort and group entries by document, document frequency and run, and sum their weights."""
    entries = entries.take(np.lexsort(entries[2::-1]), axis=1)
    starts = find_group_starts(*entries[:3])
    return np.vstack(
        [entries[:3].take(starts, axis=1), np.add.reduceat(entries[3], starts)]
    )
