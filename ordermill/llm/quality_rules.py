"""Quality filtering with count-based heuristics and a likelihood ratio against trusted text.

Word unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted on
trusted documents and one on the raw corpus; see Xie et al., "Data Selection for Language Models
via Importance Resampling" (2023). A document's score is its log-likelihood ratio under the two
models, per n-gram. A fixed threshold replaces resampling.

Implemented entirely with Spark expressions. Fitting shuffles one row per bucket and task, and
scoring needs no shuffle.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.frames import array_sum, let, with_struct_fields
from ordermill.llm.words import WHITE_SPACE, split_words
from ordermill.operators.joins import merge_aggregates
from ordermill.storage.folders import checkpoint

# The characters that count as symbols.
SYMBOL_PATTERN = "[#*$%&|<>]"
# Fixed-point scale for log ratios, so that their sum is free of floating-point rounding error.
LOG_RATIO_SCALE = 1000


def fit_log_ratios(
    trusted: DataFrame,
    raw: DataFrame,
    *,
    n_buckets: int = 1 << 16,
    pseudo_count: float = 20.0,
    text_col: str = "text",
) -> list[int]:
    """Return each bucket's log ratio of trusted to raw relative n-gram frequency, in thousandths.

    Every row of both tables is counted, including duplicates. The larger corpus is scaled down to
    the size of the smaller before ``pseudo_count`` is added, so a bucket that is rare in both has a
    log ratio near zero. If either corpus has no words, all log ratios are zero.
    """

    def count_ngrams(documents: DataFrame, count_col: str) -> DataFrame:
        words = documents.select(split_words(F.col(text_col)).alias("words"))
        next_words = F.slice("words", 2, F.size("words"))
        pairs = words.select(
            F.inline(F.arrays_zip("words", next_words)).alias("word", "next")
        )
        buckets = F.array(*_hash_ngram_buckets(F.col("word"), F.col("next"), n_buckets))
        ngrams = pairs.select(F.explode(buckets).alias("bucket"))
        return ngrams.groupBy("bucket").agg(F.count("*").alias(count_col))

    merged = merge_aggregates(
        [count_ngrams(trusted, "trusted"), count_ngrams(raw, "raw")], ["bucket"]
    )
    counts = checkpoint(merged.fillna(0))
    n_trusted, n_raw = counts.agg(F.sum("trusted"), F.sum("raw")).first()
    if not n_trusted or not n_raw:
        return [0] * n_buckets
    target_size = min(n_trusted, n_raw)
    smoothed_trusted = F.col("trusted") * (target_size / n_trusted) + pseudo_count
    smoothed_raw = F.col("raw") * (target_size / n_raw) + pseudo_count
    log_ratio = F.round(F.log(smoothed_trusted / smoothed_raw) * LOG_RATIO_SCALE).cast(
        "int"
    )
    ratio_by_bucket = dict(counts.select("bucket", log_ratio).collect())
    return [ratio_by_bucket.get(bucket, 0) for bucket in range(n_buckets)]


def apply_quality_rules(
    documents: DataFrame,
    log_ratios: Sequence[int],
    *,
    min_log_ratio: float = -0.1,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text_col: str = "text",
) -> DataFrame:
    """Evaluate the quality rules on each full text, adding or replacing these columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once;
    - ``base_failed``: too few words, or too many repeated words;
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams, in nats;
    - ``kept``: the base rules pass, and ``log_ratio`` is at least ``min_log_ratio``.

    The default threshold is slightly negative because good text scores about zero in a clean
    corpus. A null text is treated as empty: its counts and ratio are 0, and it has too few words.
    Identical texts get the same result, and empty input returns no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Catalyst constant-folds this, whereas a list literal would cost one JVM call per bucket.
    ratio_lookup = F.from_json(F.lit(json.dumps(list(log_ratios))), "array<long>")

    def mean_log_ratio(words: Column) -> Column:
        def score_ngrams(word: Column, index: Column) -> Column:
            unigram, bigram = _hash_ngram_buckets(
                word, F.get(words, index + 1), len(log_ratios)
            )
            return ratio_lookup[unigram] + ratio_lookup[bigram]

        total = array_sum(F.transform(words, score_ngrams))
        return total / F.greatest(F.size(words), F.lit(1)) / (2 * LOG_RATIO_SCALE)

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        ratio = mean_log_ratio(words).alias("log_ratio")
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()), ratio
        )

    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_struct_fields(
        documents, let(split_words(text), compute_metrics)
    ).withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("log_ratio") >= min_log_ratio)}
    )


def _hash_ngram_buckets(
    word: Column, next_word: Column, n_buckets: int
) -> tuple[Column, Column]:
    """Return the unigram and bigram buckets. The last word is paired with an empty string."""
    bigram = F.hash(word, F.coalesce(next_word, F.lit("")))
    return F.pmod(F.hash(word), n_buckets), F.pmod(bigram, n_buckets)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    return let(non_blank, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting makes equal trigrams adjacent, so the cost is O(n log n) rather than O(n^2). Longs sort
    fastest, so each trigram's hash and position are first packed into a long. Only trigrams with a
    duplicate hash are compared word by word.
    """

    def encode_trigram(third_word: Column, pos: Column) -> Column:
        return (
            F.shiftleft(F.hash(words[pos], words[pos + 1], third_word).cast("long"), 32)
            + pos
        )

    def decode_trigram(candidate: Column) -> Column:
        pos = candidate.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(F.slice(words, pos + 1, 3).alias("words"), pos.alias("at"))

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda pos, i: F.least(pos - F.get(starts, i - 1), F.lit(3))
        )
        return array_sum(increments)

    trigrams = F.transform(F.slice(words, 3, F.size(words)), encode_trigram)
    candidates = _find_duplicates_by_key(
        trigrams, lambda trigram: F.shiftright(trigram, 32)
    )
    repeated = _find_duplicates_by_key(
        F.transform(candidates, decode_trigram), lambda trigram: trigram["words"]
    )
    return let(F.sort_array(repeated["at"]), count_covered_words)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by that key first."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = F.get(sorted_items, index - 1)
            next_item = F.get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), select_duplicates)
