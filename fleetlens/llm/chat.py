"""Renders conversations for training, so that the text reads back exactly.

A turn is ``<|start|>ROLE<|text|>TEXT<|end|>``. Before a conversation is accepted, its
rendering is parsed again and compared with the turns it came from. Content that holds a
control string fails that comparison; it is escaped and rendered anew, and accepted once
the parser recovers the same turns.

Control strings are this template's and those of other common templates, so no text can
pose as markup of either. Escaping puts a backslash behind the first character of a
control string, and one more where backslashes stand there already; reading removes one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string: <|...  <s>  </s>  [INST]  [/INST]
TAIL = r"(?=\||/?s>|/?INST\])"
CONTROL = rf"[<\[]{TAIL}"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){TAIL}", r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\{TAIL}", "$1")


def parse_turns(rendered: Column) -> Column:
    """The turns of a rendered conversation as an array of (role, text).

    A turn that breaks the template, or holds a bare control string, reads as null.
    """
    turns = F.split(rendered, r"<\|end\|>")
    parts = F.transform(F.slice(turns, 1, F.size(turns) - 1),
                        lambda turn: F.split(turn, r"<\|(?:start|text)\|>"))
    return F.transform(parts, lambda p: F.when(
        (F.size(p) == 3) & (p[0] == "") & ~F.concat(p[1], F.lit("\n"), F.get(p, F.lit(2))).rlike(CONTROL),
        F.struct(unescape(p[1]).alias("role"), unescape(F.get(p, F.lit(2))).alias("text"))))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(START), t["role"], F.lit(TEXT), t["text"], F.lit(END))), "")


def _segments(turns: Column, shown: Column, trained_role: str) -> Column:
    """The rendering in pieces, each with whether a model is trained to write it."""
    both = F.zip_with(turns, shown, lambda t, s: F.struct(
        t["role"].alias("said_by"), s["role"].alias("role"), s["text"].alias("text")))
    return F.flatten(F.transform(both, lambda t: F.array(
        F.struct(F.concat(F.lit(START), t["role"], F.lit(TEXT)).alias("text"), F.lit(False).alias("loss")),
        F.struct(t["text"].alias("text"), (t["said_by"] == trained_role).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))


def format_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text",
                         trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` text and ``segments``.

    ``segments`` joined give ``formatted``; those with ``loss`` are the escaped texts of
    the trained role. Turns are ordered by their number, equal numbers by role and text,
    missing ones first. Null roles and texts count as empty. Rows without a conversation
    id form one conversation.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    gathered = (rows.groupBy(F.col(conv_col).alias("conv"))
                .agg(F.sort_array(F.collect_list(turn)).alias("rows"))
                .select("conv", F.transform("rows", lambda r: F.struct(
                    r["role"].alias("role"), r["text"].alias("text"))).alias("turns")))

    same = F.coalesce(parse_turns(F.col("draft")) == F.col("turns"), F.lit(False))
    escaped = F.transform("turns", lambda t: F.struct(
        escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    checked = (gathered.withColumn("draft", _render(F.col("turns"))).withColumn("plain", same)
               .withColumn("shown", F.when(F.col("plain"), F.col("turns")).otherwise(escaped))
               .withColumn("draft", F.when(F.col("plain"), F.col("draft")).otherwise(_render(F.col("shown")))))
    proven = F.when(F.col("plain") | same, F.col("draft")).otherwise(
        F.raise_error(F.lit("a conversation does not read back as it was")).cast("string"))
    return checked.select(F.col("conv").alias(conv_col), proven.alias("formatted"),
                          _segments(F.col("turns"), F.col("shown"), trained_role).alias("segments"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from their own text and mask."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                       lambda s: unescape(s["text"])), "")
    return (formatted.withColumn("turns", parse_turns(F.col("formatted"))).withColumn("trained", trained)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"),
                    F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
