"""Tests that the prefix-filtered Jaccard join matches a brute-force all-pairs comparison."""

import random
from functools import partial
from itertools import combinations

import pytest

from ordermill.llm import jaccard_join
from ordermill.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from ordermill.llm.shingles import rare_first_sets
from ordermill.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def get_shingles(text, n):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_similar_pairs(texts, percent, n):
    shingle_sets = enumerate(get_shingles(text, n) for text in texts)
    pairs = (
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(shingle_sets, 2)
    )
    return [
        (i, j, n_shared)
        for i, j, n_shared, n_union in pairs
        if n_shared and 100 * n_shared >= percent * n_union
    ]


def generate_near_duplicates(seed):
    """Generate texts by chaining small edits so many pairs fall near the similarity threshold."""
    rng = random.Random(seed)
    footer = generate_text(0, 25).split()
    texts = [
        generate_text(n, rng.randint(3, 120)).split() + footer * (n % 2)
        for n in range(1, 13)
    ]
    for n in range(280):
        words = list(rng.choice(texts))
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randint(0, 2)] = rng.choices(
            [f"new{n}", "ka"], k=rng.randint(0, 2)
        )
        texts.append(words)
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two three FOUR",
        "école école",
    ]


@pytest.fixture
def small_limits(monkeypatch):
    """Lower limits so small inputs exercise shard relays, hot shingles and sliced joins."""
    monkeypatch.setattr("ordermill.llm.blocks.MAX_DIRECT_SHARDS", 3)
    build_sharded_sets = partial(rare_first_sets, shard_size=3500, hot_holders=30)
    monkeypatch.setattr(jaccard_join, "rare_first_sets", build_sharded_sets)
    monkeypatch.setattr(jaccard_join, "SLICE_ENTRIES", 4)


@pytest.mark.parametrize(("percent", "n"), [(80, 5), (50, 2)])
def test_pairs_match_brute_force(spark, small_limits, percent, n):
    texts = generate_near_duplicates(percent)
    members_df, pairs_df = find_similar_pairs(
        create_documents_df(spark, texts), percent / 100, n
    )
    shingle_sets = [get_shingles(text, n) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    assert collect_sorted_rows(members_df) == list(
        zip(range(len(texts)), map(len, shingle_sets), canonical_ids)
    )
    expected = [
        pair
        for pair in brute_force_similar_pairs(texts, percent, n)
        if {*pair[:2]} <= {*canonical_ids}
    ]
    assert (
        collect_sorted_rows(pairs_df, "first_id", "second_id", "n_shared") == expected
    )


def test_groups_match_brute_force(spark, small_limits):
    long_text = generate_text(77, 30_000)
    texts = [*generate_near_duplicates(1), long_text, f"{long_text} more"]
    groups = list(range(len(texts)))
    for i, j, _ in brute_force_similar_pairs(texts, 80, 5):
        groups_to_merge = groups[i], groups[j]
        groups = [
            min(groups_to_merge) if group in groups_to_merge else group
            for group in groups
        ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, texts), "size", "run", "component_id", "count"
    )
    expected = [
        (doc_id, len(get_shingles(text, 5)), groups[doc_id])
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(find_near_duplicate_groups(documents_df)) == expected


def test_large_near_duplicate_group_avoids_quadratic_comparisons(spark, monkeypatch):
    verified_pairs = []
    original_verify = jaccard_join._PrefixIndex.verify

    def verify_spy(index, pairs):
        verified_pairs.extend(collect_sorted_rows(pairs))
        return original_verify(index, pairs)

    monkeypatch.setattr(jaccard_join._PrefixIndex, "verify", verify_spy)
    words = generate_text(1, 200).split()
    near_duplicates = [
        " ".join([*words[: n % 200], f"own{n}", *words[n % 200 + 1 :]])
        for n in range(2000)
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(create_documents_df(spark, near_duplicates)), "doc_id"
    ) == [(0,)]
    assert len(set(verified_pairs)) == len(verified_pairs) < 5 * len(near_duplicates)


def test_keeps_one_intact_row_per_duplicate_id_and_all_null_id_rows(spark):
    threshold_pair = "a b c d e f g h", "a b c d e f g h i"
    expected_rows = [
        ("a", None, "x"),
        ("a", None, "x"),
        ("c", 1, threshold_pair[0]),
        ("e", 3, "z"),
    ]
    duplicate_rows = [
        ("b", 2, threshold_pair[1]),
        ("d", 3, "y"),
        ("e", 3, "z"),
        (None, 3, None),
    ]
    documents_df = create_local_dataframe(
        spark,
        duplicate_rows + expected_rows,
        "component_id string, doc_id int, text string",
    )
    assert collect_sorted_rows(drop_near_duplicates(documents_df)) == expected_rows


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
