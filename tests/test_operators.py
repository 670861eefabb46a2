"""Tests for the skew-resistant operators against plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordermill.operators.components import connected_components, link_by_shared_value
from ordermill.operators.cooccurrence import (
    count_cooccurrences,
    build_weighted_itemsets,
)
from ordermill.operators.joins import as_of_join, merge_aggregates, skew_aware_join
from ordermill.operators.ranking import rank_with_running_total, top_n_per_group
from ordermill.operators.versions import build_scd2_periods, latest_per_key
from ordermill.session import create_local_dataframe
from tests.support import collect_sorted_rows


@pytest.fixture
def draw():
    return random.Random(3)


def test_connected_components_on_chain_star_and_random_graphs(spark, draw):
    chain = draw.sample(range(300), 300)
    node_values = [
        (node, position + offset)
        for position, node in enumerate(chain)
        for offset in (0, 1)
    ]
    node_values += [(node, -1) for node in range(300, 500)] + [(500, None), (501, None)]
    node_values += [
        (draw.randrange(600, 800), draw.randrange(1000, 1200)) for _ in range(220)
    ]
    components = {node: {node} for node, _ in node_values}
    for (src, src_value), (dst, dst_value) in combinations(node_values, 2):
        if (
            src_value is not None
            and src_value == dst_value
            and components[src] is not components[dst]
        ):
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    edges_df = link_by_shared_value(
        create_local_dataframe(spark, node_values, "id int, value int"), "id", "value"
    )
    expected = sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_cooccurrences_count_each_group_once(spark, draw):
    rows = [
        (draw.randrange(60), draw.choice([None, *"aaabbcdefg"])) for _ in range(300)
    ]
    rows += [(None, "a"), (None, "z"), *((99, f"p{n}") for n in range(40))]
    baskets = defaultdict(set)
    for basket_id, product in rows:
        if basket_id is not None and product is not None:
            baskets[basket_id].add(product)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in combinations(sorted(basket), 2)
    )
    itemsets_df = build_weighted_itemsets(
        create_local_dataframe(spark, rows, "id int, product string"), "id", "product"
    )
    assert collect_sorted_rows(count_cooccurrences(itemsets_df)) == sorted(
        (*pair, n) for pair, n in pair_counts.items()
    )


def test_as_of_join_matches_effective_version(spark, draw):
    versions = {(draw.choice("ab"), draw.randrange(5, 20)): n for n in range(10)}
    rows = [
        (n, draw.choice([None, *"abc"]), draw.choice([None, *range(25)]))
        for n in range(200)
    ]

    def get_effective_version(key, day):
        candidates = [
            (k, valid_from)
            for k, valid_from in versions
            if k == key and day and valid_from <= day
        ]
        return versions[max(candidates)] if candidates else None

    history = [(*version_key, number) for version_key, number in versions.items()]
    joined_df = as_of_join(
        create_local_dataframe(spark, rows, "id int, key string, day int"),
        create_local_dataframe(
            spark, history, "key string, valid_from int, number int"
        ),
        key="key",
        at="day",
    )
    assert collect_sorted_rows(joined_df) == [
        (n, key, day, get_effective_version(key, day)) for n, key, day in rows
    ]


def test_global_rank_and_running_total_with_ties_and_outliers(spark, draw):
    amounts = [Decimal(draw.randrange(-3000, 100_000)) / 100 for _ in range(400)]
    amounts += [Decimal(0)] * 200 + [
        Decimal(10**20),
        Decimal(10**20 + 1),
        Decimal(-(10**15)),
    ]
    df = create_local_dataframe(
        spark, enumerate(amounts), "id int, amount decimal(38,2)"
    )
    assert collect_sorted_rows(
        rank_with_running_total(df, "amount", "place", "so_far")
    ) == [
        (
            i,
            amount,
            1 + sum(x > amount for x in amounts),
            sum(x for x in amounts if x >= amount),
        )
        for i, amount in enumerate(amounts)
    ]


def test_top_n_applies_per_group_limit(spark):
    limits = {"few": 3, "many": 700, "all": None}
    rows = [(group, member, n) for group, n in limits.items() for member in range(1000)]
    df = create_local_dataframe(spark, rows, "name string, member int, n int")
    top_n_df = top_n_per_group(df, ["name"], [F.desc("member")], "member", "n")
    assert collect_sorted_rows(top_n_df) == sorted(
        row for row in rows if row[1] >= 1000 - (row[2] or 1000)
    )


def test_latest_per_key_keeps_entire_row_and_ranks_nulls_last(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "undated"),
        (None, None, "only"),
    ]
    df = create_local_dataframe(spark, rows, "key string, day int, note string")
    latest_df = latest_per_key(df, ["key"], ["day"])
    assert collect_sorted_rows(latest_df) == [(None, None, "only"), ("a", 2, None)]


def test_scd2_periods_start_at_each_change_including_reverts(spark):
    rows = [
        ("k", day, value) for day, value in enumerate([None, None, "A", "A", "B", "A"])
    ]
    df = create_local_dataframe(spark, rows, "key string, day int, value string")
    periods_df = build_scd2_periods(df, ["key"], "day", ["value"])
    assert collect_sorted_rows(
        periods_df, "version_number", "value", "valid_from", "valid_to", "is_current"
    ) == [
        (1, None, 0, 2, False),
        (2, "A", 2, 4, False),
        (3, "B", 4, 5, False),
        (4, "A", 5, None, True),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, how):
    left_df = create_local_dataframe(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, x string"
    )
    right_df = create_local_dataframe(
        spark, [(1, "e"), (1, "f"), (3, "g"), (None, "h")], "key int, y string"
    )
    expected_df = left_df.join(right_df, "key", how)
    assert collect_sorted_rows(
        skew_aware_join(left_df, right_df, ["key"], how)
    ) == collect_sorted_rows(expected_df)


def test_skew_aware_join_matches_int_and_bigint_keys(spark):
    left_df = create_local_dataframe(spark, [(1,), (2,)], "key int")
    right_df = create_local_dataframe(
        spark, [(1, "one"), (2**40, "large")], "key bigint, name string"
    )
    assert collect_sorted_rows(skew_aware_join(left_df, right_df, ["key"])) == [
        (1, "one")
    ]


def test_merge_aggregates_matches_null_keys(spark):
    left_df = create_local_dataframe(spark, [(None, 1), ("a", 2)], "key string, x int")
    right_df = create_local_dataframe(spark, [(None, 3), ("b", 4)], "key string, y int")
    expected = [(None, 1, 3), ("a", 2, None), ("b", None, 4)]
    assert (
        collect_sorted_rows(merge_aggregates([left_df, right_df], ["key"])) == expected
    )
