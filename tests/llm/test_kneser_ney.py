"""Tests that the sharded Kneser-Ney model matches a reference implementation and is normalized."""

import math
import random
from collections import Counter, defaultdict

import pytest

from ordermill.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
    score_documents,
    train_language_model,
)
from ordermill.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
    add_conflicting_columns,
)


def get_ngrams(text, order):
    tokens = [" start"] * (order - 1) + split_words(text, lower=True) + [" end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def build_reference_model(texts, order):
    ngram_counts = [
        Counter(ngram for text in texts for ngram in get_ngrams(text, order))
    ]
    while len(ngram_counts) < order:
        ngram_counts.insert(0, Counter(ngram[1:] for ngram in ngram_counts[0]))
    context_stats, discounts = defaultdict(list), {}
    for n, counts in enumerate(ngram_counts, 1):
        counts_of_counts = Counter(counts.values())
        discounts[n] = [
            0,
            *estimate_discounts(*(counts_of_counts[count] for count in (1, 2, 3, 4))),
        ]
        for ngram, count in counts.items():
            context_stats[ngram[:-1]].append((count, discounts[n][min(count, 3)]))
    context_totals = {
        context: [*map(sum, zip(*pairs))] for context, pairs in context_stats.items()
    }

    def get_probability(ngram):
        if not ngram:
            return 1 / (len(ngram_counts[0]) + 1)
        count, (total, backoff_mass) = ngram_counts[len(ngram) - 1][
            ngram
        ], context_totals.get(ngram[:-1], (1, 1))
        return (
            count
            - discounts[len(ngram)][min(count, 3)]
            + backoff_mass * get_probability(ngram[1:])
        ) / total

    return lambda text: sum(
        math.log10(get_probability(ngram)) for ngram in get_ngrams(text, order)
    )


def score_texts(spark, model, texts):
    return [
        row.score
        for row in score_documents(create_documents_df(spark, texts), model).collect()
    ]


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(9, 0, 1, 1)
        == estimate_discounts(9, 1, 9, 1)
        == [*FALLBACK_DISCOUNTS]
    )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, monkeypatch, order):
    if order == 2:
        monkeypatch.setattr("ordermill.llm.blocks.MAX_DIRECT_SHARDS", 3)
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n % 50, 100) for n in range(60)),
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, training_texts), "word", "n", "shard"
    )
    model = train_language_model(documents_df, order, shard_size=1000)
    texts = [*training_texts, generate_text(99, 30_000), generate_text(1, 20, "east")]
    expected = list(map(build_reference_model(training_texts, order), texts))
    assert score_texts(spark, model, texts) == pytest.approx(expected, rel=1e-9)


def test_text_probabilities_sum_to_one(spark):
    model = train_language_model(
        create_documents_df(spark, ["", "", "", "a", "a", "a a"] * 3)
    )
    texts = prefixes = [""]
    for _ in range(15):
        prefixes = [f"{text} {word}" for text in prefixes for word in ("a", "unknown")]
        texts = texts + prefixes
    assert 0.999 < sum(10**score for score in score_texts(spark, model, texts)) <= 1


def test_outperforms_unigram_baseline_on_held_out_text(spark):
    def generate_markov_text(seed):
        rng = random.Random(seed)
        states = [rng.randrange(40)]
        while len(states) < 60:
            states.append((states[-1] * 7 + rng.randrange(3)) % 40)
        return " ".join(map(str, states))

    model = train_language_model(
        create_documents_df(spark, map(generate_markov_text, range(100)))
    )
    held_out_rows = score_documents(
        create_documents_df(spark, map(generate_markov_text, range(100, 120))), model
    ).collect()
    assert all(
        row.score > row.base_score and row.perplexity < 5 for row in held_out_rows
    )


def test_saved_model_reloads_and_cannot_be_overwritten(spark, tmp_path):
    documents_df = create_documents_df(spark, [generate_text(1)])
    model_dir = str(tmp_path / "my model")
    model = train_language_model(documents_df, folder=model_dir)
    assert KneserNeyModel.load(model_dir) == model
    with pytest.raises(FileExistsError):
        train_language_model(documents_df, folder=model_dir)


def test_moving_model_directory_preserves_scores(spark, tmp_path):
    texts = [generate_text(1), generate_text(2)]
    model_dir = tmp_path / "current"
    train_language_model(create_documents_df(spark, texts), folder=str(model_dir))
    model = KneserNeyModel.load(str(model_dir.rename(tmp_path / "archived")))
    assert score_texts(spark, model, texts) == pytest.approx(
        list(map(build_reference_model(texts, 3), texts))
    )


def test_workers_do_not_use_stale_model_when_path_is_reused(spark, tmp_path):
    model_dir = tmp_path / "current"
    for version in range(2):
        texts = [generate_text(version)] * 32
        model = train_language_model(
            create_documents_df(spark, texts), folder=str(model_dir)
        )
        scored_rows = score_documents(
            create_documents_df(spark, texts).repartition(16), model
        ).collect()
        expected = build_reference_model(texts, 3)(texts[0])
        assert [row.score for row in scored_rows] == pytest.approx(
            [expected] * len(texts)
        )
        model_dir.rename(tmp_path / f"version {version}")


def test_model_trained_on_empty_corpus_scores_every_row(spark):
    model = train_language_model(create_documents_df(spark, []))
    documents_df = create_local_dataframe(
        spark, [(None, "a b"), (1, None), (1, None)], "doc_id int, text string"
    )
    scored_rows = score_documents(
        add_conflicting_columns(documents_df, "id", "score"), model
    ).collect()
    assert scored_rows == [
        (None, 3, 0, 0, 0, 1),
        (1, 1, 0, 0, 0, 1),
        (1, 1, 0, 0, 0, 1),
    ]
    assert score_texts(spark, model, []) == []
