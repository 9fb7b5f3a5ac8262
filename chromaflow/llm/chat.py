"""Conversations formatted as training text, with Spark expressions only.

A conversation is sorted by turn, neighbouring turns of one role are merged into a block, and the blocks are
joined::

    <|im_start|>user<|im_sep|>first text<|im_sep|>second text<|im_end|><|im_start|>assistant<|im_sep|>...

In roles and texts a backslash is doubled and ``<|`` becomes ``<\\|``, so the control strings above occur only where
the template puts them, and every turn can be read back as it was.  A conversation's text is one value and is put
together in one task; its turns arrive there partly collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def format_conversations(df: DataFrame, trained_role: str = "assistant", key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """``(key, text, segments)`` of every conversation of ``df``, whose rows are turns.

    ``segments`` cuts ``text`` into pieces of ``(text, trained)``: the loss of a model trained on it counts where
    ``trained`` is true, which is in the texts of ``trained_role`` and nowhere else.  Turns with the same number are
    ordered by role and text, a NULL number comes first; a repeated row is a turn of its own.  NULL roles and texts
    are empty.  Rows with a NULL key form one conversation.  Other columns are ignored.
    """
    turns = (df.select(df[key].alias("key"), F.struct(df[turn].alias("turn"), F.coalesce(df[role], F.lit("")).alias("role"),
                                                      F.coalesce(df[text], F.lit("")).alias("text")).alias("t"))
             .groupBy("key").agg(F.sort_array(F.collect_list("t")).alias("turns")))

    def pieces(t: Column, i: Column) -> Column:
        before, after = F.get("turns", i - 1)["role"], F.get("turns", i + 1)["role"]
        opened = F.when(F.coalesce(before == t["role"], F.lit(False)), "").otherwise(F.concat(F.lit(START), escape(t["role"])))
        closed = F.when(F.coalesce(after == t["role"], F.lit(False)), "").otherwise(END)
        piece = lambda value, trained: F.struct(value.alias("text"), trained.alias("trained"))
        return F.array(piece(F.concat(opened, F.lit(SEPARATOR)), F.lit(False)), piece(escape(t["text"]), t["role"] == trained_role),
                       piece(closed, F.lit(False)))

    cut = turns.select("key", F.filter(F.flatten(F.transform("turns", pieces)), lambda p: p["text"] != "").alias("segments"))
    return cut.select(F.col("key").alias(key), F.array_join(F.transform("segments", lambda p: p["text"]), "").alias("text"), "segments")


def read_turns(text: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation, in order and unescaped."""
    blocks = F.filter(F.split(text, r"<\|im_end\|>"), lambda b: b != "")
    parts = F.transform(blocks, lambda b: F.split(F.substr(b, F.lit(len(START) + 1)), r"<\|im_sep\|>"))
    return F.flatten(F.transform(parts, lambda p: F.transform(
        F.slice(p, F.lit(2), F.size(p) - 1), lambda t: F.struct(unescape(p[0]).alias("role"), unescape(t).alias("text")))))
