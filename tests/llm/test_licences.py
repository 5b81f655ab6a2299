"""Licence notices against a plain comparison of every passage with every notice."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from runlens.llm import licences, queries
from runlens.llm.licence_texts import LICENCE_NOTICES

MIT, APACHE = LICENCE_NOTICES["MIT"][2], LICENCE_NOTICES["Apache-2.0"][1]
SHORT = {name: [text for text in texts if len(text) < 120] for name, texts in LICENCE_NOTICES.items()}


def pairs(text: str) -> list[tuple[str, str]]:
    words = re.findall(r"(?:[^\W_]|\.(?=[^\W_]))+", text.lower())
    return list(zip(words, words[1:]))


def apart(passages: list[tuple], rank) -> list[tuple]:
    kept: list[tuple] = []
    for passage in sorted(passages):
        if not kept or kept[-1][2] < passage[0]:
            kept.append(passage)
        elif rank(passage) > rank(kept[-1]):
            kept[-1] = passage
    return kept


def plain(text: str, notices: dict[str, list[str]]) -> list[tuple]:
    """Start, licence, stop, shared pairs and similarity of each notice in a text."""
    here, found = pairs(text), []
    for name, texts in notices.items():
        for notice in texts:
            wanted, similar = Counter(pairs(notice)), []
            for start in range(len(here)):
                best = (0, 0, 0)
                for stop in range(start, len(here)):
                    common = (Counter(here[start : stop + 1]) & wanted).total()
                    best = max(best, (2 * common / (stop - start + 1 + wanted.total()), -stop, common))
                if best[0] >= 0.8 and here[start] in wanted:
                    similar.append((start, name, -best[1], best[2], best[0]))
            found += apart(similar, lambda p: p[4])
    return apart(found, lambda p: p[3:])


def test_matches_plain_comparison(spark):
    texts = [
        None, "", "\n\n", "MIT", "released under the mit license", "xx\nReleased  under -- the MIT License!\nyy",
        "Copyright 2024 Acme Inc. Licensed under the Apache License, Version 2.0. All rights reserved.",
        "This work is licensed under the GNU General Public License, version 3.", "This work is licensed under the GNU Public License, version 2",
        "Released under the MIT License. " * 3, "nothing to see here\n" * 50, "Licensed under CC BY-NC 4.0.", "so: Licensed under CC BY 4.0 or\nLicensed under CC BY-SA\n4.0",
        "Ünder thé lïcense", "under the under the MIT License under the MIT MIT License", "this project is licensed under the very terms of the MIT license, version 2.0",
    ]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(3, "Licensed under CC BY 4.0", None, 0), (None, texts[4], None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string, pairs int")
    found = sorted((str(r.id), r.first_word, r.last_word, r.licence, round(r.similarity, 9)) for r in licences.licence_notices(docs, notices=SHORT).collect())
    wanted = sorted((str(row[0]), a, b + 1, name, round(s, 9)) for row in rows for a, name, b, _, s in plain(row[1] or "", SHORT))
    assert found == wanted and len(found) >= 12
    assert licences.licence_notices(docs.limit(0)).count() == 0


def test_finds_whole_licences_in_long_texts(spark):
    before = "some words about nothing at all " * 330  # 1980 words: the passage lies across two blocks
    wrapped = re.sub(r"((?:\S+ ){9})", "\\1\n * ", MIT)
    cases = {name: [f"{before}\n{text}\n{before}" for text in texts] for name, texts in LICENCE_NOTICES.items()} | {"edited": [before + wrapped.replace("free of charge", "gratis")]}
    rows = [(name, text) for name, texts in cases.items() for text in texts]
    found = licences.licence_notices(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted(r.id for r in found) == sorted(name for name, _ in rows)
    for row in found:
        assert row.licence == (row.id if row.id != "edited" else "MIT") and row.first_word == 1980
        assert row.similarity == pytest.approx(1) or row.id == "edited"


def test_query_finds_every_known_line(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    known = {notice for texts in LICENCE_NOTICES.values() for notice in texts}
    wanted = Counter(d.doc_id for d in docs for line in (d.text or "").split("\n") if line in known)
    found = Counter(r.doc_id for r in queries.licence_notices(spark, sf001).collect() if r.similarity == pytest.approx(1))
    assert wanted <= found and wanted
