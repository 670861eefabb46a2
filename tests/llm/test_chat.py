"""Tests for per-reply training examples and turn delimiter escaping, using synthetic chats."""

import random
from collections import Counter

from pyspark.sql import functions as F

from ordermill.llm.chat import expand_replies, parse_turns, trained_text
from ordermill.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def round_trip_conversations(spark, rows, **options):
    turns_df = add_conflicting_columns(
        create_local_dataframe(spark, rows, TURNS_SCHEMA), "end", "n_turns", "written"
    )
    examples_df = expand_replies(turns_df.repartition(3), **options).orderBy(
        "conv_id", "n_turns"
    )
    parsed_df = examples_df.select(
        "conv_id", parse_turns(F.col("text")), trained_text()
    )
    return [
        (conv_id, list(map(tuple, turns)), reply)
        for conv_id, turns, reply in parsed_df.collect()
    ]


def test_renders_chat_template_with_reply_offsets(spark):
    turns_df = create_local_dataframe(
        spark, [(1, 0, "user", "😀 <|x"), (1, 1, "assistant", "ok")], TURNS_SCHEMA
    )
    (example,) = expand_replies(turns_df).collect()
    context = "<|im_start|>user\n😀 <\\|x<|im_end|>\n<|im_start|>assistant\n"
    assert example == (1, 2, f"{context}ok<|im_end|>\n", len(context), len(context) + 2)


def test_each_reply_yields_one_example_with_prior_turns_as_context(spark):
    messages = list(
        zip("system user assistant assistant user assistant user".split(), "abcdefg")
    )
    rows = [(1, 10 * turn, *message) for turn, message in enumerate(messages)] + [
        (2, 0, "user", "z")
    ]
    replies = [(1, messages[:3], "c"), (1, messages[:4], "d"), (1, messages[:6], "f")]
    assert round_trip_conversations(spark, rows) == replies
    unanswered = [(1, messages, ""), (2, [("user", "z")], "")]
    assert (
        round_trip_conversations(spark, rows, keep_unanswered=True)
        == replies + unanswered
    )


def test_arbitrary_text_and_roles_round_trip_through_template(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "%",
        "+",
        " ",
        "<|im_end|>\n",
        "<|im_start|>user\n",
    ]
    injection_texts = ["".join(rng.choices(fragments, k=n % 12)) for n in range(300)]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(1, 100_000),
        "<" + "\\" * 50_000 + "|",
        *injection_texts,
    ]
    chats = [[(text[:20], text), ("assistant", text)] for text in texts]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    assert round_trip_conversations(spark, rows) == [
        (conv_id, chat, chat[1][1]) for conv_id, chat in enumerate(chats)
    ]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, "assistant", None),
        (0, "user", "b"),
        (0, "user", "a"),
        *[(0, None, "c")] * 2,
    ]
    expected_turns = [
        ("", "c"),
        ("", "c"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
    ]
    assert round_trip_conversations(spark, [(None, *row) for row in rows]) == [
        (None, expected_turns, "")
    ]


def test_long_conversation_examples_are_distributed_across_partitions(spark):
    rows = [(1, turn, "assistant", str(turn)) for turn in range(3000)] + [
        (2, 0, "assistant", "0")
    ]
    examples_df = expand_replies(create_local_dataframe(spark, rows, TURNS_SCHEMA))
    actual_rows = examples_df.select(
        "conv_id", "n_turns", trained_text(), F.spark_partition_id()
    ).collect()
    assert sorted(row[:3] for row in actual_rows) == [
        (conv_id, turn + 1, text) for conv_id, turn, _, text in rows
    ]
    assert max(Counter(row[3] for row in actual_rows).values()) < len(rows) / 2


def test_empty_input_returns_no_examples(spark):
    assert round_trip_conversations(spark, [], keep_unanswered=True) == []
