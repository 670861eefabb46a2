"""Language identification by rank-order profiles of character n-grams.

See Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most
frequent n-grams of a language or a document, most frequent first. The out-of-place distance is the
sum of the absolute differences between each n-gram's rank in the document and in the language.
"""

from collections.abc import Mapping, Sequence
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.arrays import find_group_starts, concat_ranges
from ordermill.llm.frames import Batches, map_chunks, with_computed_fields
from ordermill.llm.words import utf8_values
from ordermill.storage.folders import checkpoint

UNDETERMINED = "und"
# Bits per Unicode code point. Up to three code points can be packed losslessly into a long.
CODE_POINT_BITS = 21
BOUNDARY = ord(" ")
# Long texts are processed in segments of this many characters to bound memory usage.
SEGMENT_CHARS = 100_000
# Sanity check: more labels than there are written languages means the wrong column was passed.
MAX_LANGUAGES = 2_000

type Profiles = Mapping[str, Sequence[int]]
type Counts = tuple[np.ndarray, np.ndarray]


def train_profiles(
    documents: DataFrame,
    profile_size: int = 1000,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> Profiles:
    """Build a profile of the most frequent character 1- to 3-grams for each language.

    Texts are not truncated or deduplicated. Rows with a null language or no letters are ignored.
    Frequency ties are broken by code point.
    """
    texts = (
        documents.select(F.col(lang_col).cast("string"), text_col)
        .toDF("lang", "text")
        .dropna()
    )
    partial_counts = map_chunks(
        texts, _count_by_language, "lang string, gram long, n long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Spark applies the rank limit within each task first, so large languages do not cause skew.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top_grams = checkpoint(
        counts.withColumn("rank", rank).where(F.col("rank") <= profile_size)
    )
    if top_grams.where("rank = 1").count() > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} names more than {MAX_LANGUAGES} languages")
    ranked_grams = F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    return dict(top_grams.groupBy("lang").agg(ranked_grams).collect())


def identify_languages(
    documents: DataFrame,
    profiles: Profiles,
    document_grams: int = 300,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``lang_pred`` (the language of the nearest profile) and ``lang_score``.

    N-grams are counted over the full text, and the ``document_grams`` most frequent are compared.
    The score is 1 if all their ranks match the profile, and 0 if none appears in it. Ties are broken
    by language name. The result is ``und`` with score 0 if the text is null or has no letters, or
    if there are no profiles. Preserves all rows and requires no shuffle.
    """
    matcher = documents.sparkSession.sparkContext.broadcast(
        _ProfileMatcher(profiles, document_grams)
    )

    def predict_batch(texts: pa.Array) -> dict[str, pa.Array]:
        matches = [matcher.value.nearest(text) for text in utf8_values(texts)]
        return {
            "lang_pred": pa.array([language for language, _ in matches], pa.string()),
            "lang_score": pa.array([score for _, score in matches], pa.float64()),
        }

    return with_computed_fields(
        documents, text_col, predict_batch, "lang_pred string, lang_score double"
    )


def count_ngrams(text: bytes) -> Counts:
    """Return the distinct n-grams of a UTF-8 text in ascending order, and their counts.

    Words are lowercased runs of letters. N-grams may include word boundaries but never span words.
    """
    padded = f" {text.decode(errors='replace').lower()}  "
    starts = range(0, len(padded) - 2, SEGMENT_CHARS)
    segments = (padded[start : start + SEGMENT_CHARS + 2] for start in starts)
    return reduce(_merge_counts, map(_count_segment, segments))


def _count_segment(segment: str) -> Counts:
    """Count the n-grams in a segment, using its first and last characters only as context."""
    code_points = np.frombuffer(segment.encode("utf-32-le"), "<u4").astype(np.int64)
    is_letter = _get_letter_mask()[code_points]
    code_points[~is_letter] = BOUNDARY
    unigrams = code_points[1:-1]
    in_word = is_letter[1:-1]
    bigrams = code_points[:-2] << CODE_POINT_BITS | unigrams
    trigrams = bigrams << CODE_POINT_BITS | code_points[2:]
    grams = np.concatenate(
        [unigrams[in_word], bigrams[in_word | is_letter[:-2]], trigrams[in_word]]
    )
    grams.sort()
    starts = find_group_starts(grams)
    return grams[starts], np.diff(starts, append=len(grams))


def _merge_counts(*parts: Counts) -> Counts:
    grams, counts = map(np.concatenate, zip(*parts))
    unique_grams, inverse_indices = np.unique(grams, return_inverse=True)
    return unique_grams, np.bincount(inverse_indices, counts).astype(np.int64)


class _ProfileMatcher:
    """Index of all profiles as (n-gram, language, rank) entries, sorted by n-gram."""

    def __init__(self, profiles: Profiles, document_grams: int) -> None:
        self.languages = sorted(profiles)
        self.document_grams = document_grams
        self.penalty = max([document_grams, *map(len, profiles.values())])
        entries = sorted(
            (gram, lang_idx, rank)
            for lang_idx, language in enumerate(self.languages)
            for rank, gram in enumerate(profiles[language])
        )
        self.grams, self.owners, self.ranks = (
            np.array(entries, np.int64).reshape(-1, 3).T.copy()
        )

    def nearest(self, text: bytes) -> tuple[str, float]:
        """Return the best-matching language and its score.

        N-grams missing from a profile incur the full penalty, so only matches need to be scored.
        """
        grams, counts = count_ngrams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        top_grams = grams[np.argsort(-counts, kind="stable")[: self.document_grams]]
        starts = self.grams.searchsorted(top_grams)
        n_entries = self.grams.searchsorted(top_grams, "right") - starts
        entry_idx = concat_ranges(starts, n_entries)
        rank_diffs = np.abs(
            self.ranks[entry_idx] - np.repeat(np.arange(len(top_grams)), n_entries)
        )
        scores = np.bincount(
            self.owners[entry_idx], self.penalty - rank_diffs, len(self.languages)
        )
        best_idx = scores.argmax()
        return self.languages[best_idx], scores[best_idx] / (
            self.penalty * len(top_grams)
        )


def _count_by_language(chunks: Batches) -> Batches:
    for chunk in chunks:
        texts = utf8_values(chunk["text"])
        languages = chunk["lang"].dictionary_encode()
        for lang_idx, language in enumerate(languages.dictionary):
            grams, counts = count_ngrams(
                b" ".join(texts[languages.indices.to_numpy() == lang_idx])
            )
            labels = pa.repeat(language, len(grams))
            yield pa.record_batch({"lang": labels, "gram": grams, "n": counts})


@cache
def _get_letter_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, that is true for letters."""
    return np.char.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))
