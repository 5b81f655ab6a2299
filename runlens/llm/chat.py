"""Conversations as training text: one string with marks around turns, and the parts of it that count in training.

Formatting and reading back are Spark expressions over one array per conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A conversation is a row of messages: START role BETWEEN text END. Turns of one role in a row share a message.
START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# What may not stand in a role or text as it is: the marks above and those of other common templates.
_REST_OF_MARK = r"(?=/?s>|/?INST\]|/?SYS>>|\|\w+\|>)"
_LEARNT_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Puts a backslash after the first bracket of each control string, and one more where some stand already."""
    return F.regexp_replace(text, rf"([<\[]\\*){_REST_OF_MARK}", r"$1\\")


def unescaped(text: Column) -> Column:
    """The inverse of `escaped`."""
    return F.regexp_replace(text, rf"([<\[]\\*)\\{_REST_OF_MARK}", "$1")


def formatted_conversations(turns: DataFrame, learnt_role: str = _LEARNT_ROLE) -> DataFrame:
    """One row (`conv_id`, `segments`) for each conversation in `turns` (`conv_id`, `turn`, `role`, `text`).

    The texts of `segments`, joined, are the formatted conversation. Those with
    `in_loss` are the texts of `learnt_role`, which a model is trained to
    write; all else is only read.

    Turns are taken in the order of `turn`; rows that share one are ordered by
    role and text, and repeated rows all stay. Neighbouring turns of the same
    role become one message, in which they can still be told apart. A null
    role or text counts as empty and a null `turn` comes first; rows without
    a `conv_id` form one conversation. An empty table gives an empty result;
    other columns are not looked at. A conversation must fit into one row.
    """
    role, text = (escaped(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in ("role", "text"))
    whole = (
        turns.select("conv_id", "turn", role, text)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    )

    def mark_before(turn: Column, i: Column) -> Column:
        opening = F.concat(F.lit(START), turn["role"], F.lit(BETWEEN))
        before = F.get("turns", i - 1)["role"]
        return F.when(i == 0, opening).when(before == turn["role"], F.lit(BETWEEN)).otherwise(F.concat(F.lit(END), opening))

    def segment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    pieces = F.transform(
        "turns", lambda t, i: F.array(segment(mark_before(t, i), F.lit(False)), segment(t["text"], t["role"] == learnt_role))
    )
    return whole.select("conv_id", F.concat(F.flatten(pieces), F.array(segment(F.lit(END), F.lit(False)))).alias("segments"))


def joined(segments: Column) -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns (`role`, `text`) that a formatted conversation was made of."""

    def of_message(message: Column) -> Column:
        fields = F.split(F.substr(message, F.lit(len(START) + 1)), rf"\Q{BETWEEN}\E")
        texts = F.slice(fields, F.lit(2), F.size(fields) - 1)
        return F.transform(texts, lambda t: F.struct(unescaped(fields[0]).alias("role"), unescaped(t).alias("text")))

    messages = F.split(formatted, rf"\Q{END}\E")
    return F.flatten(F.transform(F.slice(messages, F.lit(1), F.size(messages) - 1), of_message))


def read_learnt(segments: Column) -> Column:
    """The texts that count in training, one after the other."""
    learnt = F.filter(segments, lambda s: s["in_loss"])
    return F.array_join(F.transform(learnt, lambda s: unescaped(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and reads their turns and learnt texts back from the result, as digests."""
    written = formatted_conversations(turns).withColumn("formatted", joined(F.col("segments")))
    found = written.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), read_learnt(F.col("segments")).alias("learnt"), F.char_length("formatted").alias("chars")
    )
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
