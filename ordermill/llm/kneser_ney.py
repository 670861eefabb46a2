"""Train an interpolated modified Kneser-Ney language model and score document perplexity.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).

Counting takes one shuffle per n-gram order, from highest to lowest. Each shuffle is pre-aggregated
map-side and partitioned by the hash of the full n-gram, so frequent words and contexts do not cause
skew. Each reducer writes its shard as sorted hash arrays and emits partial counts for the next
lower order. No n-grams are pruned. Scoring memory-maps the arrays and needs no shuffle.
"""

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    find_group_starts,
    hash_rows,
    sizes_to_offsets,
    concat_ranges,
)
from ordermill.llm.blocks import BLOCK_SCHEMA, BlockShuffle
from ordermill.llm.frames import Batches, map_chunks
from ordermill.llm.hash_arrays import HashArrays
from ordermill.llm.words import hash_words
from ordermill.storage.folders import Folder, arrow_location, create_scratch_folder

# Special token ids: out-of-vocabulary word, start-of-text padding and end of text.
UNKNOWN, START, END = range(3)
FIRST_WORD_ID = 3
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Additive smoothing constant for the unigram baseline.
BASELINE_PSEUDO_COUNT = 0.1
# Highest-order n-grams store only a count. Lower orders store a continuation count (distinct
# predecessors) and four context counters: the total count of following words, the part of that
# total from words with a count above 1, and the number of following words with counts of 2 and 3+.
N_COUNTERS = 5
# Chunks to pre-aggregate before shuffling word counts. This leaves about one word per 50 bytes.
CHUNKS_PER_AGGREGATION = 8
BYTES_PER_NEW_WORD = 50


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model: handles to its count tables, plus discounts and corpus statistics."""

    vocabulary: HashArrays  # count and id of each word
    grams: Sequence[HashArrays]  # count tables for unigrams, bigrams and so on
    discounts: Sequence[Sequence[float]]  # one set per order
    empty_context: Sequence[
        int
    ]  # counters for the empty context shared by all unigrams
    n_texts: int
    n_tokens: int
    n_distinct_tokens: int

    @classmethod
    def load(cls, folder: str) -> "KneserNeyModel":
        """Load a model from a URI or absolute path, even if it was moved after training."""
        model_uri = (f"file:{folder}" if folder.startswith("/") else folder).rstrip("/")
        fs, path = arrow_location(model_uri)
        with fs.open_input_stream(f"{path}/model.json") as file:
            metadata = json.loads(file.read())
        tables = metadata.pop("vocabulary"), *metadata.pop("grams")
        vocabulary, *ngram_tables = (
            HashArrays(**table).moved_into(model_uri) for table in tables
        )
        return cls(vocabulary, ngram_tables, **metadata)

    def _save(self, folder: str) -> None:
        fs, path = arrow_location(folder)
        with fs.open_output_stream(f"{path}/model.json") as file:
            file.write(json.dumps(asdict(self)).encode())


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    *,
    folder: str | None = None,
    text_col: str = "text",
    shard_size: int = 750_000,
) -> KneserNeyModel:
    """Count all n-grams in the corpus and save the model to a folder shared by the executors.

    Each text is tokenized into ASCII-lowercased words followed by an end token. A null or empty
    text yields only the end token, and duplicate rows are counted each time. Empty input gives an
    empty vocabulary. ``folder`` must be new or empty; the default is a scratch folder that lasts
    until the application exits. ``shard_size`` is the approximate number of n-grams a task holds
    in memory and does not affect scores.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents.sparkSession
    model_dir = (
        Folder(spark, folder).qualified() if folder else create_scratch_folder(spark)
    )
    if model_dir.count():
        raise FileExistsError(f"{model_dir.path} is not empty")
    # Workers cache memory-mapped shards by path, so every training run needs unique paths.
    run_id = uuid.uuid4().hex

    texts = documents.select(F.col(text_col).alias("text"))
    n_texts, n_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    n_shards = max(1, math.ceil(n_bytes / BYTES_PER_NEW_WORD / shard_size))
    vocabulary = HashArrays((model_dir / f"words-{run_id}").path, n_shards, width=2)
    n_words, n_distinct = _store_vocabulary(texts, vocabulary)

    shuffle = BlockShuffle(max(1, math.ceil((n_words + n_texts) / shard_size)))
    ngram_tables = [
        HashArrays((model_dir / f"{n}-grams-{run_id}").path, shuffle.n_shards, width)
        for n, width in enumerate([N_COUNTERS] * (order - 1) + [1], start=1)
    ]
    blocks = map_chunks(
        texts,
        partial(_count_highest_order_ngrams, shuffle, vocabulary, ngram_tables),
        BLOCK_SCHEMA,
    )
    for n in range(order, 0, -1):
        reducer = partial(_store_and_count_lower_order, shuffle, ngram_tables[:n])
        blocks = shuffle.reduce(blocks, n + ngram_tables[n - 1].width, reducer)
    blocks.write.format("noop").mode("append").save()

    counts_of_counts = _compute_counts_of_counts(spark, ngram_tables)
    total, n1, n2, *n3_plus = counts_of_counts[0]
    model = KneserNeyModel(
        vocabulary=vocabulary,
        grams=ngram_tables,
        discounts=[estimate_discounts(*counts[1:5]) for counts in counts_of_counts],
        empty_context=[total, total - n1, n2, sum(n3_plus)],
        n_texts=n_texts,
        n_tokens=n_words + n_texts,
        n_distinct_tokens=n_distinct + min(n_texts, 1),
    )
    model._save(model_dir.path)
    return model


def score_documents(
    documents: DataFrame,
    model: KneserNeyModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each full text, returning one row per input row, including null and duplicate ids.

    Returns the id, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10
    probability of the text), ``perplexity`` and ``base_score`` (the log10 probability under a
    smoothed unigram model). A null or empty text is scored as a single end token. All
    out-of-vocabulary words map to the same token. Other input columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"""id {texts.schema["id"].dataType.simpleString()}, n_tokens long, n_known long,
        base_score double, score double, perplexity double"""
    return map_chunks(texts, partial(_score_chunks, model), schema).withColumnRenamed(
        "id", id_col
    )


def estimate_discounts(*counts_of_counts: int) -> list[float]:
    """Estimate an order's three discounts from the number of n-grams with counts of 1 to 4."""
    if all(counts_of_counts):
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        discounts = [
            n - (n + 1) * scale * counts_of_counts[n] / counts_of_counts[n - 1]
            for n in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(FALLBACK_DISCOUNTS)


def _store_vocabulary(texts: DataFrame, vocabulary: HashArrays) -> tuple[int, int]:
    """Count words, assign ids and write the vocabulary. Return total and distinct word counts."""
    shuffle = BlockShuffle(vocabulary.n_shards)

    def count_words(chunks: Batches) -> Batches:
        hashed = (hash_words(chunk["text"]) for chunk in chunks)
        chunk_counts = (
            np.array([words.distinct, np.bincount(words.codes)], np.uint64)
            for words in hashed
        )
        for batch in batched(chunk_counts, CHUNKS_PER_AGGREGATION):
            hashes, counts = _sum_word_counts(np.hstack(batch))
            yield shuffle.scatter(vocabulary.shard_of(hashes), [hashes, counts])

    def store_shard(shard: int, records: np.ndarray) -> Batches:
        hashes, counts = _sum_word_counts(records)
        # Assign small ids to frequent words to reduce shuffle size.
        ranks = np.argsort(np.argsort(counts, kind="stable")[::-1])
        ids = FIRST_WORD_ID + ranks * vocabulary.n_shards + shard
        vocabulary.write_shard(shard, hashes, np.array([counts, ids], np.uint64))
        yield pa.record_batch(
            {"total": [int(counts.sum())], "different": [len(counts)]}
        )

    blocks = map_chunks(texts, count_words, BLOCK_SCHEMA)
    shard_stats = shuffle.reduce(blocks, 2, store_shard, "total long, different long")
    return tuple(shard_stats.groupBy().sum().first())


def _sum_word_counts(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = records.take(np.argsort(records[0]), axis=1)
    starts = find_group_starts(hashes)
    return hashes[starts], np.add.reduceat(counts, starts)


def _build_token_stream(
    ids: np.ndarray, n_words: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Add START padding and END to each text. Return the stream and its non-padding positions."""
    starts = sizes_to_offsets(n_words + order)[:-1] + order - 1
    stream = np.full(len(ids) + order * len(n_words), START, np.uint64)
    stream[concat_ranges(starts, n_words)] = ids
    stream[starts + n_words] = END
    return stream, concat_ranges(starts, n_words + 1)


def _count_highest_order_ngrams(
    shuffle: BlockShuffle,
    vocabulary: HashArrays,
    tables: Sequence[HashArrays],
    chunks: Batches,
) -> Batches:
    order = len(tables)
    for chunk in chunks:
        words = hash_words(chunk["text"])
        _, ids = vocabulary.look_up(words.distinct)
        stream, positions = _build_token_stream(ids[words.codes], words.per_text, order)
        ngrams = np.array([stream[positions - lag] for lag in reversed(range(order))])
        yield _pack_ngrams_for_shuffle(
            shuffle, tables[-1], ngrams, [np.ones(len(positions), bool)]
        )


def _store_and_count_lower_order(
    shuffle: BlockShuffle, tables: Sequence[HashArrays], shard: int, records: np.ndarray
) -> Batches:
    """Write a shard of the last table and emit suffix and context counts for the order below."""
    n = len(tables)
    hashes, ngrams, counters = _aggregate_ngrams(records[:n], records[n:])
    tables[-1].write_shard(shard, hashes, counters)
    if n == 1:
        return
    count = counters[0]
    zeros = np.zeros(len(hashes), bool)
    # Padding aside, a sequence occurs equally often as a suffix and as a context of highest-order
    # n-grams. Emitting the total with the suffix lets the many singletons skip the context record.
    is_highest_order = len(counters) == 1
    suffix_total = count if is_highest_order else zeros
    context_total = count * (ngrams[-2] == START) if is_highest_order else count
    yield _pack_ngrams_for_shuffle(
        shuffle, tables[-2], ngrams[1:], [count > 0, suffix_total, zeros, zeros, zeros]
    )
    context_counters = [
        zeros,
        context_total,
        count * (count > 1),
        count == 2,
        count > 2,
    ]
    emit_mask = (context_total > 0) | (count > 1)
    yield _pack_ngrams_for_shuffle(
        shuffle,
        tables[-2],
        ngrams[:-1, emit_mask],
        [counter[emit_mask] for counter in context_counters],
    )


def _aggregate_ngrams(
    ngrams: np.ndarray, counters: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by n-gram and return the ascending hashes, distinct n-grams and summed counters."""
    hashes = hash_rows(ngrams)
    order = np.argsort(hashes)
    starts = find_group_starts(hashes[order])
    sums = np.array(
        [
            np.add.reduceat(counter[order], starts, dtype=np.uint64)
            for counter in counters
        ]
    )
    return hashes[order[starts]], ngrams.take(order[starts], axis=1), sums


def _pack_ngrams_for_shuffle(
    shuffle: BlockShuffle,
    table: HashArrays,
    ngrams: np.ndarray,
    counters: Sequence[np.ndarray],
) -> pa.RecordBatch:
    """Pre-aggregate n-grams and partition them by shard, sorted by leading words for compression."""
    hashes, ngrams, counters = _aggregate_ngrams(ngrams, counters)
    order = np.argsort(ngrams[0] << 32 | ngrams[:2][-1])
    columns = [column[order] for column in (*ngrams, *counters)]
    return shuffle.scatter(table.shard_of(hashes[order]), columns)


def _compute_counts_of_counts(
    spark: SparkSession, tables: Sequence[HashArrays]
) -> list[list[int]]:
    """Return each order's total count, then its number of n-grams with counts 1, 2, 3, 4 and 5+."""

    def compute_shard_stats(batches: Batches) -> Batches:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for level, table in enumerate(tables):
                counts = table.first_counts(shard)
                stats = [
                    counts.sum(),
                    *np.bincount(np.minimum(counts, 5), minlength=6)[1:],
                ]
                yield pa.record_batch(
                    {"level": [level] * 6, "place": range(6), "n": stats}
                )

    shard_stats = spark.range(tables[0].n_shards).mapInArrow(
        compute_shard_stats, "level long, place long, n long"
    )
    rows = sorted(shard_stats.groupBy("level", "place").sum("n").collect())
    return [[n for level, _, n in rows if level == i] for i in range(len(tables))]


def _score_chunks(model: KneserNeyModel, chunks: Batches) -> Batches:
    baseline_total = model.n_tokens + BASELINE_PSEUDO_COUNT * (
        model.n_distinct_tokens + 1
    )
    for chunk in chunks:
        words = hash_words(chunk["text"])
        counts, ids = model.vocabulary.look_up(words.distinct).take(words.codes, axis=1)
        counts = np.insert(counts, np.cumsum(words.per_text), model.n_texts)
        stream, positions = _build_token_stream(ids, words.per_text, len(model.grams))
        n_tokens = words.per_text + 1
        sum_per_text = partial(np.add.reduceat, indices=sizes_to_offsets(n_tokens)[:-1])
        score = sum_per_text(
            np.log10(_interpolate_probabilities(model, stream, positions))
        )
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "n_tokens": n_tokens,
                "n_known": sum_per_text(counts > 0, dtype=np.int64),
                "base_score": sum_per_text(
                    np.log10((counts + BASELINE_PSEUDO_COUNT) / baseline_total)
                ),
                "score": score,
                "perplexity": 10 ** (-score / n_tokens),
            }
        )


def _interpolate_probabilities(
    model: KneserNeyModel, stream: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Interpolate token probabilities at ``positions``, starting from the uniform distribution."""
    probability = np.full(len(positions), 1 / (model.n_distinct_tokens + 1))
    context_counters = np.array(model.empty_context)
    for n, (table, discounts) in enumerate(zip(model.grams, model.discounts), start=1):
        counters = table.look_up(
            hash_rows(np.roll(stream, lag) for lag in reversed(range(n)))
        )
        count, (total, repeated_total, *counts_of_counts) = (
            counters[0, positions],
            context_counters,
        )
        discounted_count = count - np.array([0, *discounts])[np.minimum(count, 3)]
        backoff_mass = sum(
            map(np.multiply, discounts, (total - repeated_total, *counts_of_counts))
        )
        np.divide(
            discounted_count + backoff_mass * probability,
            total,
            out=probability,
            where=total > 0,
        )
        context_counters = counters[1:].take(positions - 1, axis=1)
    return probability
