r"""Training examples from conversations: one for each assistant reply, with all turns before it as context.

Turns are formatted once, in order (``format_turns``), and an example names its
part of them: everything up to and including its reply, of which only the reply
is trained. ``example_texts`` writes each example out with its whole context.

A formatted turn is ``<|im_start|>role\ntext<|im_end|>\n``. Control strings
that occur inside a text get a backslash after their ``<``, one more than they
have, so they neither end a turn nor get lost.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, STOP = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(STOP) + r"\n", re.DOTALL)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("~"), F.lit("~0")), F.lit("\n"), F.lit("~1"))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, as they were before formatting."""
    [turn] = read_turns(formatted)
    return turn


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of an example, as they were before formatting."""
    return [(unescape(role.replace("~1", "\n").replace("~0", "~")), unescape(said)) for role, said in _TURN.findall(text)]


def format_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, formatted, start, example, loss_start, loss_stop``, ordered within each conversation.

    ``start`` is the turn's place in the formatted conversation, in
    characters. If the turn is an assistant's, it is the reply of example
    number ``example``: the conversation from 0 to ``loss_stop``, with the loss
    on ``loss_start`` to ``loss_stop``; otherwise these are null. Turns with
    the same number are ordered by role and text and repeated rows are kept as
    turns. Null roles and texts count as empty, a null turn comes first, and
    rows without a conv_id form one conversation.
    """
    order = ["turn", "role", "text"]
    turns = (
        conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", *order)
    )
    opening = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    parts = turns.select("conv_id", *order, F.char_length(opening).alias("lead"), F.concat(opening, escape(F.col("text")), F.lit(STOP + "\n")).alias("formatted"))
    so_far = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.char_length("formatted")
    trained = F.col("role") == TRAINED_ROLE
    placed = parts.select(
        "conv_id", "role", "lead", "formatted",
        (F.count("*").over(so_far) - 1).alias("position"),
        (F.sum(size).over(so_far) - size).alias("start"),
        (F.sum(trained.cast("long")).over(so_far) - 1).alias("reply"),
    )
    return placed.select(
        "conv_id", "position", "formatted", "start",
        F.when(trained, F.col("reply")).alias("example"),
        F.when(trained, F.col("start") + F.col("lead")).alias("loss_start"),
        F.when(trained, F.col("start") + size - len(STOP) - 1).alias("loss_stop"),
    )


def example_texts(turns: DataFrame, rest: bool = False) -> DataFrame:
    """``conv_id, example, text, loss_start, loss_stop, whole``: every example of ``format_turns`` written out.

    ``whole`` tells whether no turn follows the text. With ``rest``, a
    conversation that does not end with a reply gets one more row, with all
    its turns and nothing to train. Rows are in order within a conversation.
    The result grows with the square of a conversation's length; a task holds
    one conversation's text at a time.
    """
    in_order = Window.partitionBy("conv_id").orderBy("position")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.select(
        "conv_id", "example", "loss_start", "loss_stop",
        F.collect_list("formatted").over(so_far).alias("context"),
        F.lead("position").over(in_order).isNull().alias("whole"),
    )
    wanted = F.col("example").isNotNull() | (F.col("whole") & F.lit(rest))
    return rows.where(wanted).select("conv_id", "example", F.array_join("context", "").alias("text"), "loss_start", "loss_stop", "whole")
