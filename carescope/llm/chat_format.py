"""Turn conversations into training examples, one for each assistant turn.

An example holds all turns up to a reply, and only that reply is to be learned: its place is given by ``loss_start``
and ``loss_chars``.  Turns after the last reply would be in no example, so a conversation that ends with them gets one
more, with nothing to learn.

A turn is written as ``<|turn|>role<|says|>text<|end|>``.  Strings in roles and texts that look like the template's marks, or
like the turn and sequence marks of common vocabularies, get a backslash after their first character (one more, if some
stand there already), so no text can open or close a turn, and every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
ASSISTANT = "assistant"
#: What may follow the first character of a control string: <|...|>, <s>, </s>, [INST] and [/INST].
REST = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*+)" + REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + REST, "$1$2$3")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row for each assistant turn of ``turns`` (conv_id, turn, role, text): ``conv_id``, ``n_turns`` (turns in the example),
    ``text``, ``loss_start`` and ``loss_chars`` (code points of ``text``, the first being 0), and ``whole`` (no turn follows).

    Turns that share a number are put in the order of their roles and texts, those without one come first.  A null
    role or text is an empty one.  Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    said = F.struct("turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    conversations = turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))
    written = F.transform("said", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS), escape(t["text"]), F.lit(END)))
    replies = F.transform("said", lambda t: F.when(t["role"] == ASSISTANT, F.char_length(escape(t["text"]))))
    ends = F.filter(F.sequence(F.lit(1), F.size("written")), lambda n: (n == F.size("written")) | F.get("replies", n - 1).isNotNull())
    examples = (
        conversations.select("conv_id", written.alias("written"), replies.alias("replies"))
        .select("conv_id", "written", "replies", F.explode(ends).alias("n_turns"))
        .select(
            "conv_id",
            "n_turns",
            F.array_join(F.slice("written", 1, F.col("n_turns")), "").alias("text"),
            F.coalesce(F.get("replies", F.col("n_turns") - 1), F.lit(0)).alias("loss_chars"),
            (F.col("n_turns") == F.size("written")).alias("whole"),
        )
    )
    start = F.char_length("text") - len(END) - F.col("loss_chars")
    return examples.select("conv_id", "n_turns", "text", start.alias("loss_start"), "loss_chars", "whole")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as structs (role, text)."""
    written = F.filter(F.split(text, r"<\|end\|>"), lambda t: t != "")
    parts = F.transform(written, lambda t: F.split(F.substring(t, len(TURN) + 1, 2**31 - 1), r"<\|says\|>"))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say: ``conv_id``, ``turns`` (role, text), ``learned`` (the texts to be learned, in
    order) and ``formatted_chars`` (of all its examples)."""
    learned = unescape(F.expr("substring(text, loss_start + 1, loss_chars)"))
    read = examples.select(
        "conv_id",
        F.char_length("text").cast("long").alias("chars"),
        F.struct("n_turns", learned.alias("learned"), F.when(F.col("whole"), read_turns(F.col("text"))).alias("turns")).alias("e"),
    )
    by_conv = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("e")).alias("e"), F.sum("chars").alias("formatted_chars"))
    return by_conv.select("conv_id", F.element_at("e.turns", -1).alias("turns"), F.col("e.learned").alias("learned"), "formatted_chars")
