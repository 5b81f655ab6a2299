"""Aligned tokens against both tokenizers' own libraries and a plain search for overlaps."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from pathlib import Path

import sentencepiece
from tokenizers import Tokenizer

from runlens.llm import queries, token_alignment
from runlens.llm.token_automaton import byte_letters

# Made-up texts with odd letters, spaces and names of special tokens.
ODD = [
    None, "", " ", "\n", "a", "a b", "  two  spaces ", "tab\t\ttab \n\n x", "<|endoftext|>", "<s> x</s>", "ÀÉ é nbsp em line \x85 \x1c\x1d x",
    "数字１２３ ½ ²", "😀👍🏽 zero", "\x00\x01", "▁ marks ▁", "1234567890 12,5", "aaaa" * 9, "I'll they've", "﻿x", "ﬁ é",
]


def brute_force(texts: list[str | None]) -> list[tuple]:
    folder = Path(os.environ["TOKENIZER_DIR"])
    first = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=str(folder / "piece_bpe_32k.model"))
    letters = byte_letters()

    def piece(i: int) -> bytes:
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    def ranges(labels: list[bytes]) -> list[tuple[int, int]]:
        ends = [sum(map(len, labels[: i + 1])) for i in range(len(labels))]
        return [(e - len(label), e) for e, label in zip(ends, labels)]

    found = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_labels = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_labels = [piece(i) for i in b]
        if not text or not b"".join(a_labels) == b"".join(b_labels) == (" " + text).encode():
            a, b, a_labels, b_labels = [], [], [], []
        a_ranges, b_ranges = ranges(a_labels), ranges(b_labels)
        ends = sorted({e for _, e in a_ranges} & {e for _, e in b_ranges})
        groups = [
            ([i for i, r in zip(a, a_ranges) if start < r[1] <= end], [i for i, r in zip(b, b_ranges) if start < r[1] <= end])
            for start, end in zip([0, *ends], ends)
        ]
        links = [(i, j) for i, r in zip(a, a_ranges) for j, s in zip(b, b_ranges) if r[0] < s[1] and s[0] < r[1]]
        found.append((len(a), len(b), groups, links))
    docs = Counter(pair for *_, links in found for pair in set(links))
    highest = defaultdict(int)
    for (i, _), n in docs.items():
        highest[i] = max(highest[i], n)
    rows = []
    for n_a, n_b, groups, links in found:
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        rows.append((n_a, n_b, len(groups), len(links), sum(docs[p] == highest[p[0]] for p in links), sum(docs[p] for p in links), digest))
    return rows


def test_odd_texts_and_stored_documents(spark, odd, scratch):
    stored = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    texts = ODD + [t if t is None or len(t) < 1500 else t[:1500] for t in stored[::15]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.repartition(5).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in queries.aligned_tokenizers(spark, scratch).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts)


def test_groups_hold_the_tokens_between_common_ends(spark):
    files = queries.tokenizer_file("byte_bpe_50k.json"), Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    docs = spark.createDataFrame([(3, "unhappiness", 1), (3, "unhappiness", 2), (None, "x", 3)], "doc_id long, text string, pairs int")
    rows = token_alignment.aligned_tokens(docs, *files).collect()
    assert sorted((r.id or 0, sum(len(g.a) for g in r.groups)) for r in rows) == [(0, 1), (3, rows[0].n_a), (3, rows[0].n_a)]
    assert token_alignment.aligned_tokens(docs.limit(0), *files).count() == 0


def test_blocks_without_tokens(spark, scratch):
    spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert sorted(map(tuple, queries.aligned_tokenizers(spark, scratch).collect())) == [(1, *[0] * 6, ""), (2, *[0] * 6, "")]


def test_very_long_texts(spark):
    files = queries.tokenizer_file("byte_bpe_50k.json"), Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    docs = spark.createDataFrame([(1, "a" * 300_000), (2, " " * 300_000 + "x"), (3, "ab, " * 400_000)], "doc_id long, text string")
    rows = token_alignment.aligned_tokens(docs, *files).select("id", "n_a", "n_b").collect()
    assert all(r.n_a > 0 and r.n_b > 0 for r in rows)
