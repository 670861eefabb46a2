"""A quality classifier trained on pairwise preferences between documents.

In the Bradley-Terry model each document has a strength, and one is preferred to another with
probability ``sigmoid(difference of strengths)``. Here strength is linear in the text features, so
the weights are fitted with a logistic loss on feature differences. Preferences do not determine an
intercept, so the decision threshold is set at a quantile of the corpus's strengths.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import sizes_to_offsets
from ordermill.llm.frames import with_computed_fields
from ordermill.llm.text_features import FEATURES, measure
from ordermill.llm.words import utf8_values
from ordermill.operators.joins import skew_aware_join
from ordermill.storage.folders import checkpoint

# The score of a document whose strength equals the model threshold.
KEEP_SCORE_THRESHOLD = 0.3
# Histogram bins per unit of asinh(strength). Strengths up to a million need fewer than 30,000
# bins, regardless of the number of documents.
BINS_PER_UNIT = 1024
RIDGE_PENALTY = 1e-5
MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityModel:
    """The weights for ``FEATURES`` and the strength below which documents are rejected."""

    weights: Sequence[float]
    quantile: float
    threshold: float


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    quantile: float | None = None,
    max_pairs: int = 50_000,
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``, ``quality``) to rank label 1 above label 0.

    The weights are fitted on at most ``max_pairs`` pairs, sampled by hash. The threshold is the
    given ``quantile`` of the strengths of all ``documents`` (``doc_id``, ``text``), by default the
    one that minimises misclassifications. Null and conflicting labels are ignored, as are labels of
    texts that are missing or have no words. Unless both classes occur, any text with words is kept.
    """
    features = _extract_valid_features(documents)
    doc_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    labelled = checkpoint(skew_aware_join(features, doc_labels, ["doc_id"], "left"))
    positives, negatives = (
        _sample_distinct_features(labelled.where(F.col("label") == label), max_pairs)
        for label in (1, 0)
    )
    differences = _sample_pair_differences(positives, negatives, max_pairs)
    if quantile is None and not len(differences):
        quantile = 0.0
    return _calibrate_threshold(fit_bradley_terry(differences), labelled, quantile)


def train_from_preferences(
    documents: DataFrame,
    preferences: DataFrame,
    quantile: float,
    *,
    max_pairs: int = 50_000,
) -> QualityModel:
    """Train as in :func:`train_quality_model`, on preference pairs (``winner_id``, ``loser_id``).

    Pairs are deduplicated. A pair is ignored if either document is null, missing or has no words.
    """
    features = _extract_valid_features(documents)
    features_by_id = features.groupBy("doc_id").agg(F.max("features"))
    pairs = preferences.select("winner_id", "loser_id")
    for side in ("winner", "loser"):
        pairs = skew_aware_join(
            pairs, features_by_id.toDF(f"{side}_id", side), [f"{side}_id"]
        )
    differences = pairs.select(
        F.zip_with("winner", "loser", lambda a, b: a - b).alias("features")
    )
    weights = fit_bradley_terry(_sample_distinct_features(differences, max_pairs))
    return _calibrate_threshold(
        weights, features.withColumn("label", F.lit(None)), quantile
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the columns ``features``, ``strength``, ``score`` (0 to 1) and ``kept``.

    Scoring depends only on the text, so identical texts score the same and no shuffle is needed. A
    text is kept if its score is at least ``KEEP_SCORE_THRESHOLD``. A text that is null or has no
    words gets null features and strength, scores 0 and is rejected.
    """
    with_strength = _with_features(documents, text_col).withColumn(
        "strength", _compute_strength(model.weights)
    )
    log_odds = (
        F.col("strength")
        - model.threshold
        + math.log(KEEP_SCORE_THRESHOLD / (1 - KEEP_SCORE_THRESHOLD))
    )
    scored = with_strength.withColumn(
        "score", F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
    )
    return scored.withColumn("kept", F.col("score") >= KEEP_SCORE_THRESHOLD)


def fit_bradley_terry(differences: np.ndarray) -> list[float]:
    """Fit weights to ``winner - loser`` feature differences.

    Minimises the mean logistic loss with a ridge penalty, using Newton's method.
    """
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    if not n_pairs:
        return weights.tolist()
    scale = np.sqrt(np.mean(differences**2, axis=0)) + 1e-3
    scaled = differences / scale
    for _ in range(MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = RIDGE_PENALTY * weights - scaled.T @ error_prob / n_pairs
        hessian = (scaled.T * (error_prob * (1 - error_prob))) @ scaled / n_pairs
        step = np.linalg.solve(hessian + RIDGE_PENALTY * np.eye(n_features), gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return (weights / scale).tolist()


def _with_features(documents: DataFrame, text_col: str) -> DataFrame:
    def compute_features(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "features": pa.array(
                map(measure, utf8_values(texts)), pa.list_(pa.float32())
            )
        }

    return with_computed_fields(
        documents, text_col, compute_features, "features array<float>"
    )


def _extract_valid_features(documents: DataFrame) -> DataFrame:
    features = _with_features(documents, "text").select("doc_id", "features")
    return checkpoint(features.where("features IS NOT NULL"))


def _compute_strength(weights: Sequence[float]) -> Column:
    return sum(F.col("features")[i] * weight for i, weight in enumerate(weights))


def _sample_distinct_features(df: DataFrame, size: int) -> np.ndarray:
    """Sample the ``size`` distinct feature vectors with the lowest hashes.

    Deduplicating first keeps duplicate documents from dominating the sample.
    """
    sample = (
        df.select("features").distinct().orderBy(F.xxhash64("features")).limit(size)
    )
    values = sample.toArrow()["features"].combine_chunks().flatten().to_numpy()
    return values.reshape(-1, len(FEATURES)).astype(float)


def _sample_pair_differences(
    positives: np.ndarray, negatives: np.ndarray, max_pairs: int
) -> np.ndarray:
    """Return the feature differences of random positive-negative pairs, using a fixed seed."""
    n_pairs = min(max_pairs, len(positives) * len(negatives))
    rng = np.random.default_rng(0)
    return rng.choice(positives, n_pairs) - rng.choice(negatives, n_pairs)


def _calibrate_threshold(
    weights: list[float], df: DataFrame, quantile: float | None
) -> QualityModel:
    """Choose a threshold between bins of the strength histogram, so that ties are never split."""
    histogram = df.groupBy(
        F.floor(F.asinh(_compute_strength(weights)) * BINS_PER_UNIT).alias("step")
    ).agg(
        F.count("*"), F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    )
    bins, counts, n_positive, n_negative = map(
        np.asarray, histogram.toArrow().sort_by("step").columns
    )
    if not len(bins):
        return QualityModel(weights, quantile=0.0, threshold=-1.0)
    centres = np.sinh((bins + 0.5) / BINS_PER_UNIT)
    edges = np.concatenate([centres[:1] - 2, centres, centres[-1:] + 2])
    cdf = sizes_to_offsets(counts) / counts.sum()
    if quantile is None:
        errors = (
            sizes_to_offsets(n_positive)
            + n_negative.sum()
            - sizes_to_offsets(n_negative)
        )
    else:
        errors = np.abs(cdf - quantile)
    split = np.lexsort([-np.diff(edges), errors])[0]
    return QualityModel(
        weights, float(cdf[split]), float(edges[split : split + 2].mean())
    )
