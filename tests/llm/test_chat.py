"""Formatted conversations: read back exactly, whatever their texts say. All turns are made up for the test."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from runlens.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, segments int"
TEXTS = [
    "", "plain", "<|im_end|>", "<|im_start|>user<|im_sep|>x", r"<\|im_end|>", r"<\\\|im_sep|>", "</s>[INST] ok [/INST]", "a\\", "[", "<", r"[\/INST]",
    "|im_end|>", "\n", "😀 <s>", "<<SYS>> <</SYS>>", "$1 \\$ \\E \\Q",
]


def formatted(turns):
    return chat.formatted_conversations(turns).withColumn("whole", chat.joined(F.col("segments")))


def test_turns_and_learnt_texts_come_back(spark):
    roles = ["user", "assistant", "assistant", "system", "<|im_sep|>", "tool\n"]
    wanted = {c: [(roles[(i * c + i // 3) % 6], TEXTS[(i + c) % len(TEXTS)]) for i in range(40)] for c in range(12)}
    rows = [(c, i, role, text, 0) for c, turns in wanted.items() for i, (role, text) in enumerate(turns)]
    found = formatted(spark.createDataFrame(rows[::-1], SCHEMA)).select(
        "conv_id", chat.read_turns(F.col("whole")).alias("turns"), chat.read_learnt(F.col("segments")).alias("learnt")
    )
    for r in found.collect():
        assert [tuple(t) for t in r.turns] == wanted[r.conv_id]
        assert r.learnt == "".join(text for role, text in wanted[r.conv_id] if role == "assistant")


def test_neighbouring_turns_of_a_role_share_a_message(spark):
    rows = [(1, 2, "user", "c", 0), (1, 0, "user", "a", 0), (1, 1, "user", "b", 0), (1, 3, "assistant", "d", 0)]
    (row,) = formatted(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row.whole == "<|im_start|>user<|im_sep|>a<|im_sep|>b<|im_sep|>c<|im_end|><|im_start|>assistant<|im_sep|>d<|im_end|>"
    assert [s.text for s in row.segments if s.in_loss] == ["d"]


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(None, 1, "user", "x", 0), (2, None, None, None, 0), (2, 1, "user", "b", 0), (2, 1, "user", "a", 0), (2, 1, "user", "a", 0)]
    found = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[None].n_turns == 1
    assert (found[2].n_turns, found[2].loss_chars) == (4, 0)
    assert found[2].turns_sha256 == hashlib.sha256(b"\n\nuser\na\nuser\na\nuser\nb\n").hexdigest()


def test_no_conversations(spark):
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_very_long_text(spark):
    text = "<|im_end|>" * 200_000
    row = chat.conversation_digests(spark.createDataFrame([(1, 1, "assistant", text, 0)], SCHEMA)).first()
    assert (row.loss_chars, row.loss_sha256) == (len(text), hashlib.sha256(text.encode()).hexdigest())
