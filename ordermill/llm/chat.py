"""Convert chat conversations into training examples, one per reply with prior turns as context.

Each turn is formatted as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.
To prevent special-token injection, ``<|`` in the text is escaped with a backslash after the ``<``.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import get_shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Output size is quadratic in a conversation's turn count, so cap its examples per task.
EXAMPLES_PER_TASK = 256


def escape(text: Column) -> Column:
    r"""Escape ``<|`` as ``<\|``, ``<\|`` as ``<\\|``, and so on, leaving other text unchanged."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`, restoring the exact original text."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def expand_replies(
    turns: DataFrame, *, trained_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per reply in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``n_turns`` (turns in the example), the formatted ``text``, and
    ``loss_start`` and ``loss_end``, the zero-based code point offsets of the last reply. Loss
    should be computed on that span only. Turns after the last reply are dropped, unless
    ``keep_unanswered`` is set, which emits them in an extra example with an empty loss span.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows count as
    separate turns. Null roles and texts are treated as empty strings, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. Empty input gives empty output.

    Each turn is shuffled once. Examples are then sliced from the transcript, with long
    conversations spread across tasks. The last example contains the full transcript, which must
    fit in a single column value.
    """
    filled = turns.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    body = escape(F.col("text"))
    formatted = F.concat(
        F.lit(TURN_START), F.url_encode("role"), F.lit("\n"), body, F.lit(TURN_END)
    )
    is_reply = F.col("role") == trained_role
    is_last = F.lead(F.lit(True)).over(turn_window).isNull()
    turns_with_offsets = filled.select(
        "conv_id",
        formatted.alias("written"),
        F.row_number().over(turn_window).cast("long").alias("n_turns"),
        F.sum(F.length(formatted)).over(cumulative_window).alias("end"),
        F.when(is_reply, F.length(body)).otherwise(0).alias("trained"),
        (is_reply | (is_last & F.lit(keep_unanswered))).alias("ends_example"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "written")))[
        "written"
    ]
    cut_point = F.when(F.col("ends_example"), F.struct("n_turns", "end", "trained"))
    conversations = turns_with_offsets.groupBy("conv_id").agg(
        F.concat_ws("", sorted_turns).alias("transcript"),
        F.collect_list(cut_point).alias("cuts"),
    )
    reply_counts = filled.where(is_reply).groupBy("conv_id").count()
    if not reply_counts.where(F.col("count") > EXAMPLES_PER_TASK).isEmpty():
        conversations = _split_skewed_conversations(conversations)
    loss_end = F.col("end") - len(TURN_END)
    return conversations.select("conv_id", "transcript", F.inline("cuts")).select(
        "conv_id",
        "n_turns",
        F.left("transcript", "end").alias("text"),
        (loss_end - F.col("trained")).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted transcript into an array of each turn's original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body_length = F.length(turn) - F.length(role) - 1 - len(TURN_END)
        body = F.substring(turn, F.length(role) + 2, body_length)
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def trained_text() -> Column:
    """Extract the original reply text from the loss span of an :func:`expand_replies` example."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return unescape(F.substring("text", start + 1, end - start))


def _split_skewed_conversations(conversations: DataFrame) -> DataFrame:
    """Split the ``cuts`` of long conversations into slices and repartition them to reduce skew."""
    is_skewed = F.size("cuts") > EXAMPLES_PER_TASK
    slices = (
        conversations.where(is_skewed)
        .withColumn(
            "first", F.expr(f"explode(sequence(1, size(cuts), {EXAMPLES_PER_TASK}))")
        )
        .withColumn("cuts", F.slice("cuts", "first", EXAMPLES_PER_TASK))
        .repartition(
            get_shuffle_partitions(conversations.sparkSession), "conv_id", "first"
        )
    )
    return conversations.where(~is_skewed).union(slices.drop("first"))
