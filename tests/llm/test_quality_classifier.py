"""Tests for the quality classifier's pairwise preference training and quantile score threshold."""

import numpy as np
import pytest

from ordermill.llm.quality_classifier import (
    fit_bradley_terry,
    score_quality,
    train_from_preferences,
    train_quality_model,
)
from ordermill.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_low_quality_text,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"
TEXTS = [
    generate_text(n, 60 + n) if n % 4 else generate_low_quality_text(n, 60 + n)
    for n in range(200)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 > 0)) for n in range(100)]
    edge_case_labels = [
        (None, 0),
        (150, None),
        (151, 0),
        (151, 1),
        (3, 1),
        (200, 1),
        (9999, 0),
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, [*TEXTS, None]),
        "features",
        "label",
        "quality",
        "step",
    )
    return train_quality_model(
        documents_df,
        create_local_dataframe(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([1.5, -0.7, 0.0])
    feature_diffs = rng.normal(size=(40_000, 3))
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-feature_diffs @ true_weights))
    fitted_weights = fit_bradley_terry(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_classifies_unlabelled_documents(spark, model):
    predictions = collect_sorted_rows(
        score_quality(create_documents_df(spark, TEXTS), model), "doc_id", "kept"
    )
    assert predictions == [(n, n % 4 > 0) for n in range(200)]
    assert model.quantile == 0.25


@pytest.mark.parametrize("quantile", [0.0, 0.25, 0.6, 1.0])
def test_rejection_rate_matches_quantile(spark, quantile):
    pairs = [(n + 1, n) for n in range(0, 100, 4)] + [(1, 0), (None, 4), (5, 9999)]
    preferences_df = create_local_dataframe(
        spark, pairs, "winner_id long, loser_id long"
    )
    model = train_from_preferences(
        create_documents_df(spark, TEXTS), preferences_df, quantile
    )
    rejected_rows = collect_sorted_rows(
        score_quality(create_documents_df(spark, TEXTS), model).where("NOT kept"),
        "doc_id",
    )
    assert len(rejected_rows) == pytest.approx(200 * quantile, abs=2)
    assert quantile == 0 or {(n,) for n in range(0, 200, 4)} <= set(rejected_rows)


def test_scores_are_valid_for_edge_cases_and_equal_for_duplicates(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000), TEXTS[1], TEXTS[1]]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, texts), "score", "kept", "strength", "note"
    )
    rows = score_quality(documents_df, model).collect()
    assert [(row.score, row.kept) for row in rows[:3]] == [(0.0, False)] * 3
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.3) for row in rows)
    assert [row.kept for row in rows[-3:]] == [True] * 3
    assert (rows[-1].score, rows[-1].note) == (rows[-2].score, "mine")


@pytest.mark.parametrize("labels", [[], [(0, 0), (4, 0)]], ids=["none", "only bad"])
def test_keeps_all_non_empty_texts_without_preference_pairs(spark, labels):
    documents_df = create_documents_df(spark, [*TEXTS[:8], ""])
    model = train_quality_model(
        documents_df, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert score_quality(documents_df, model).where("kept").count() == 8


def test_empty_input_returns_no_rows(spark):
    model = train_quality_model(
        create_documents_df(spark, []),
        create_local_dataframe(spark, [(1, 1)], LABELS_SCHEMA),
    )
    assert score_quality(create_documents_df(spark, []), model).collect() == []
