"""Tests for quality rule counts and likelihood-ratio filtering of low-quality text."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.llm.quality_rules import apply_quality_rules, fit_log_ratios
from ordermill.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_low_quality_text,
    generate_text,
    run_reference_sql,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_counts_match_reference_sql(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "A\t", "#\n", "\n", "😀"], k=n))
        for n in range(90)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "x " * 60,
        "a b c\r\na b c\na b c",
        generate_text(1),
        generate_text(1),
        generate_low_quality_text(1),
    ]
    documents_df = create_documents_df(spark, texts)
    expected = run_reference_sql("text_counts", documents=documents_df.toArrow())
    scored_df = apply_quality_rules(
        add_conflicting_columns(documents_df, "n_words", "kept", "words"), [0]
    )
    assert_same_rows(scored_df.select(*expected.column_names).toArrow(), expected)
    assert scored_df.where(
        "kept = base_failed OR log_ratio != 0 OR words != 'mine'"
    ).isEmpty()


def test_long_repetitive_text_is_counted_without_truncation(spark):
    text = " ".join(f"w{n % 100_000}" for n in range(300_000)) + " the end"
    rejected_df = apply_quality_rules(create_documents_df(spark, [text]), [0]).where(
        "NOT kept"
    )
    assert collect_sorted_rows(rejected_df, "n_words", "n_repeat_words") == [
        (300_002, 300_000)
    ]


def test_log_ratio_matches_smoothed_multinomial_reference(spark):
    def get_ngrams(text):
        words = text.split()
        return [(word, None) for word in words] + list(zip(words, [*words[1:], ""]))

    trusted_texts = [generate_text(1), generate_text(2)]
    raw_texts = [
        generate_text(1),
        generate_text(3),
        generate_low_quality_text(4),
        generate_low_quality_text(4),
    ]
    vocabulary = {
        ngram for text in trusted_texts + raw_texts for ngram in get_ngrams(text)
    }
    hashed_df = create_local_dataframe(
        spark, vocabulary, "a string, b string"
    ).withColumn("h", F.hash("a", "b"))
    bucket_by_ngram = {(a, b): value % 64 for a, b, value in hashed_df.collect()}
    trusted_counts, raw_counts = (
        Counter(bucket_by_ngram[g] for t in corpus for g in get_ngrams(t))
        for corpus in (trusted_texts, raw_texts)
    )
    scale = trusted_counts.total() / raw_counts.total()
    expected_ratios = {
        n: math.log((trusted_counts[n] + 2) / (raw_counts[n] * scale + 2))
        for n in range(64)
    }

    documents_df = create_documents_df(spark, raw_texts)
    fitted_ratios = fit_log_ratios(
        create_documents_df(spark, trusted_texts),
        documents_df,
        n_buckets=64,
        pseudo_count=2,
    )
    scores = [
        row.log_ratio
        for row in apply_quality_rules(documents_df, fitted_ratios).collect()
    ]
    expected = [
        sum(expected_ratios[bucket_by_ngram[g]] for g in get_ngrams(text))
        / len(get_ngrams(text))
        for text in raw_texts
    ]
    assert scores == pytest.approx(expected, abs=5e-4)


@pytest.mark.parametrize("junk_every", [5, 1000], ids=["with junk", "without"])
def test_keeps_unseen_prose_and_rejects_low_quality_text(spark, junk_every):
    raw_df = create_documents_df(
        spark,
        [
            generate_text(n) if n % junk_every else generate_low_quality_text(n)
            for n in range(1, 301)
        ],
    )
    trusted_df = create_documents_df(
        spark, [None, *(generate_text(n) for n in range(1000, 1200))]
    )
    scored_df = apply_quality_rules(
        raw_df,
        fit_log_ratios(trusted_df, add_conflicting_columns(raw_df, "bucket", "raw")),
    )
    assert collect_sorted_rows(scored_df, "doc_id + 1", "kept") == [
        (n, n % junk_every > 0) for n in range(1, 301)
    ]
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert [node for node in ("Python", "Exchange") if node in plan] == []


def test_empty_inputs_return_zero_log_ratios_and_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert set(
        fit_log_ratios(empty_df, create_documents_df(spark, [generate_text(1)]))
    ) == {0}
    assert (
        apply_quality_rules(empty_df, fit_log_ratios(empty_df, empty_df)).collect()
        == []
    )
