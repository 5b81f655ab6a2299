"""Planted benchmark items, whole and edited; the edits are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from runlens.llm import contamination, queries


def distance_to_part(item: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        previous, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(previous[j] + 1, row[j - 1] + 1, previous[j - 1] + (a != b)))
    return min(row)


def test_closest_part_matches_the_full_table():
    rng = random.Random(1)
    for _ in range(60):
        item = bytes(rng.choices(b"abc", k=rng.randint(1, 40)))
        text = bytes(rng.choices(b"abc", k=rng.randint(0, 90)))
        edits, end = contamination.closest(item, text)
        assert edits == distance_to_part(item, text) == distance_to_part(item, text[:end])


def test_finds_whole_and_edited_items_and_nothing_else(spark):
    rng = random.Random(6)
    letters = "etaoin shrdlu cmfwyp"
    words = lambda n: "".join(rng.choice(letters) for _ in range(n))
    items = [(i, words(rng.choice([30, 60, 90, 150, 250, 390]))) for i in range(60)] + [(60, None), (61, "too short"), (62, "")]
    rows, planted, edited = [], {(2999, 5)}, set()
    for i in range(60):
        text = items[i][1]
        rows.append((i, words(rng.randint(0, 400)) + text + words(rng.randint(0, 300))))
        planted.add((i, i))
        if len(text) >= 90:
            changed = list(text)
            for at in sorted(rng.sample(range(len(text)), len(text) // 40), reverse=True):
                changed[at : at + rng.randint(0, 2)] = rng.choice(letters)
            rows.append((1000 + i, words(200) + "".join(changed) + words(50)))
            edited.add((1000 + i, i))
    rows += [(2000 + i, words(900)) for i in range(60)] + [(2999, items[5][1]), (None, None), (3000, ""), (3001, "\0" * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.contaminated_spans(docs, benchmark).collect()
    pairs = {(r.id, r.item_id) for r in found}
    assert planted <= pairs <= planted | edited
    assert len(pairs & edited) >= 0.9 * len(edited)
    texts = dict(rows)
    for r in found:
        if r.similarity == 1:
            assert texts[r.id].encode()[r.start : r.stop].decode() == items[r.item_id][1]
    assert contamination.contaminated_spans(docs.limit(0), benchmark).count() == 0
    assert contamination.contaminated_spans(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [5, 10, 20])
def test_finds_items_with_edits_down_to_the_least_similarity(spark, percent):
    rng = random.Random(percent)
    words = lambda n: "".join(rng.choices("etaoin shrdlu cmfwyp", k=n))
    items = [(i, words(rng.choice([40, 85, 120, 240, 390]))) for i in range(300)]
    rows = []
    for i, text in items:
        changed = list(text)
        for at in rng.sample(range(len(text)), len(text) * percent // 100):
            changed[at] = rng.choice(["", rng.choice("etaoin"), changed[at] + rng.choice("etaoin")])
        rows.append((i, words(rng.randint(0, 300)) + "".join(changed) + words(rng.randint(0, 300))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    found = contamination.contaminated_spans(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len({r.id for r in found if r.id == r.item_id}) >= 0.99 * len(items)
    assert all(r.id == r.item_id and r.similarity >= 0.8 for r in found)


def test_finds_each_copy_in_a_text(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards brew strong coffee at midnight."
    docs = spark.createDataFrame([(1, item * 3 + " and again " + item)], "doc_id long, text string")
    found = contamination.contaminated_spans(docs, spark.createDataFrame([(7, item), (8, item)], "item_id long, text string")).collect()
    n = len(item)
    assert sorted((r.start, r.stop, r.item_id) for r in found) == [(a, a + n, i) for a in (0, n, 2 * n, 3 * n + 11) for i in (7, 8)]


def test_query_finds_every_item_that_a_document_contains(spark, sf001):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").collect()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    wanted = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in (d.text or "")}
    found = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, sf001).collect()}
    assert wanted and wanted <= found and len(found) < 1.2 * len(wanted) + 3


def test_short_items_are_found_as_whole_words(spark):
    items = ["the answer", "answer", "Zoë", "a+b", "", None, "answer"]
    texts = ["the answer, answers; the answer", "answer", "Zoë said: a+b, not a+bc or ZoëZoë", "the", "", None, "of the\nanswer\0answer"]
    wanted = []
    for i, text in enumerate(texts):
        for n, item in enumerate(items):
            if item and text:
                for match in re.finditer(rf"(?<!\w)(?={re.escape(item)}(?!\w))", text):
                    start = len(text[: match.start()].encode())
                    wanted.append((i, n, start, start + len(item.encode()), 1.0))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.contaminated_spans(docs, benchmark, short_items=True)
    assert sorted(map(tuple, found.collect())) == sorted(wanted) and len(wanted) > 10
    assert contamination.contaminated_spans(docs, benchmark).count() == 0
