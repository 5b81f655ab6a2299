"""Removal of repeated passages against a brute-force search of all strings."""

from __future__ import annotations

import hashlib
import random

import pytest

from runlens.llm import queries, substrings


def brute_force(rows: list[tuple[int, str | None]], length: int) -> dict[int, tuple[bytes, int]]:
    first: dict[bytes, int] = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            s = data[at : at + length]
            first[s] = min(i, first.get(s, i))
    result = {}
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - length + 1):
            if first[data[at : at + length]] < i:
                gone[at : at + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        result[i] = bytes(b for b, g in zip(data, gone) if not g), spans
    return result


def odd_rows(seed: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    letters = "ab é"
    words = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passage, base = words(90), words(400)
    texts = [None, "", "a", "a" * 300, "a" * 49, "a" * 50, base, base, base[:200] + "X" + base[200:], passage, passage[5:80]]
    texts += [words(rng.randint(0, 300)) + passage[rng.randint(0, 30) :] + words(rng.randint(0, 99)) for _ in range(25)]
    texts += [base[rng.randint(0, 150) :] + passage for _ in range(8)] + ["ab" * 300, "ba" * 200]
    rng.shuffle(texts)
    return [(i * i - 40, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("length,block_bytes,piece", [(50, 8_000_000, 1_000_000), (50, 900, 130), (16, 2500, 90), (37, 2500, 64)])
def test_matches_brute_force(spark, monkeypatch, length, block_bytes, piece):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(substrings, "_PIECE", piece)
    rows = odd_rows(length)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.document.doc_id: (bytes(r.kept), len(r.spans)) for r in substrings.without_repeats(docs, min_bytes=length).collect()}
    assert found == brute_force(rows, length)


def test_whole_characters_and_other_columns(spark):
    shared = "é" * 60
    rows = [(1, shared, "x"), (2, "è" + shared[:-1] + "é", None), (3, "n" + shared + "ê", "y"), (None, shared, "z"), (3, "same id", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    found = substrings.without_repeats(docs, min_bytes=51, whole_characters=True).collect()
    texts = sorted((r.document.kept or "", bytes(r.kept).decode()) for r in found)
    assert texts == [("", "è"), ("x", shared), ("y", "nê"), ("y", "same id"), ("z", shared)]
    assert substrings.without_repeats(docs.limit(0)).count() == 0


def test_query_digests(spark, odd):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    wanted = brute_force(docs, 50)
    found = queries.repeated_passages_removed(spark, odd).collect()
    assert len(found) == len(docs)
    for r in found:
        kept, spans = wanted[r.doc_id]
        assert (r.kept_sha256, r.n_spans) == (hashlib.sha256(kept).hexdigest(), spans)
        assert r.n_removed == r.n_bytes - len(kept)
