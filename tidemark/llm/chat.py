"""Chat formatting: one training text per conversation, with the parts that training learns from marked.

The turns of a conversation are collected, sorted and joined into one text
with array functions.  Neighbouring turns of one role share a header:

    <|start|>user<|text|>Hello<|next|>Anyone there?<|end|>
    <|start|>assistant<|text|>Yes.<|end|>

In roles and texts a backslash is doubled and ``<|`` becomes ``<\\|``, so no
text can imitate a mark and reading back restores every turn exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>\n"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def format_chats(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """(conv_id, segments) from (conv_id, turn, role, text); other columns are ignored.

    ``segments`` is an array of (text, loss).  Joined, the texts are the
    formatted conversation; ``loss`` marks those to learn from, which are the
    texts of ``learn_role`` without any mark.  Turns are ordered by turn, then
    role and text.  A null role or text is an empty one; repeated rows are
    turns of their own.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def part(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def parts(t: Column, i: Column) -> Column:
        begins = ~F.get("turns", i - 1)["role"].eqNullSafe(t["role"])
        ends = ~F.get("turns", i + 1)["role"].eqNullSafe(t["role"])
        header = F.when(begins, F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT))).otherwise(NEXT)
        return F.array(
            part(header, F.lit(False)),
            part(escape(t["text"]), t["role"] == learn_role),
            part(F.when(ends, END).otherwise(""), F.lit(False)),
        )

    return chats.select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments"))


def joined_text(segments: Column | str) -> Column:
    """The formatted conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column | str) -> Column:
    """Everything under the loss mask, unescaped."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation was made of."""

    def turns(run: Column) -> Column:
        at = F.instr(run, TEXT)
        role = F.substring(run, F.lit(len(START) + 1), at - len(START) - 1)
        texts = F.split(F.substring(run, at + len(TEXT), F.length(run)), r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    runs = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda run: run != "")
    return F.flatten(F.transform(runs, turns))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe what reads back from the result.

    conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per
    turn), loss_chars and loss_sha256 (of the text to learn from) and
    formatted_chars.  An archive check: equal digests mean equal conversations.
    """
    chats = format_chats(turns).select("conv_id", joined_text("segments").alias("formatted"), learned_text("segments").alias("learned"))
    read = chats.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
