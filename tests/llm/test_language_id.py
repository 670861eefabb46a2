"""Tests for rank-order language identification against a brute-force reference and unseen text."""

from collections import Counter
from itertools import groupby

import pytest

from ordermill.llm import language_id
from ordermill.llm.language_id import identify_languages, train_profiles
from ordermill.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    (language, generate_text(n, 80, language))
    for language in SYLLABLES
    for n in (1, 2, 3, 3)
]


def get_top_ngrams(texts, limit):
    counts = Counter()
    for text in texts:
        for is_word, letters in groupby((text or "").lower(), str.isalpha):
            word = f" {''.join(letters)} " if is_word else ""
            counts.update(
                word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:limit]


def nearest(text, profile_size, max_document_ngrams):
    if not (ngrams := get_top_ngrams([text], max_document_ngrams)):
        return "und", 0.0
    distances = []
    for language in SYLLABLES:
        profile = get_top_ngrams(
            [text for lang, text in TRAINING_ROWS if lang == language], profile_size
        )
        rank_distances = (
            abs(profile.index(g) - rank) if g in profile else profile_size
            for rank, g in enumerate(ngrams)
        )
        distances.append((sum(rank_distances), language))
    distance, language = min(distances)
    return language, pytest.approx(1 - distance / (profile_size * len(ngrams)))


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        *TRAINING_ROWS,
        (None, generate_text(9)),
        ("north", None),
        ("digits", "123"),
    ]
    return train_profiles(
        add_conflicting_columns(
            create_local_dataframe(spark, rows, LABELLED_SCHEMA), "gram", "rank"
        ),
        120,
    )


def test_distances_match_brute_force(spark, profiles):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3",
        "漢字",
        generate_text(5, 20_000, "east"),
        generate_text(6),
        generate_text(6),
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, texts), "lang_pred", "lang_score"
    )
    rows = identify_languages(documents_df, profiles, 50).collect()
    assert [(row.lang_pred, row.lang_score) for row in rows] == [
        nearest(text, 120, 50) for text in texts
    ]


def test_identifies_language_of_unseen_short_texts(spark, profiles):
    held_out_rows = [
        (language, generate_text(n, 8, language))
        for language in SYLLABLES
        for n in range(50, 100)
    ]
    predictions_df = identify_languages(
        create_local_dataframe(spark, held_out_rows, LABELLED_SCHEMA), profiles
    )
    assert predictions_df.where("lang = lang_pred").count() == len(held_out_rows)


def test_language_is_undetermined_without_training_data(spark):
    empty_df = create_local_dataframe(spark, [], LABELLED_SCHEMA)
    assert identify_languages(empty_df, train_profiles(empty_df)).collect() == []
    predictions_df = identify_languages(create_documents_df(spark, ["word"]), {})
    assert collect_sorted_rows(predictions_df, "lang_pred", "lang_score") == [
        ("und", 0.0)
    ]


def test_too_many_languages_raises_before_collect(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_profiles(create_local_dataframe(spark, TRAINING_ROWS, LABELLED_SCHEMA))
