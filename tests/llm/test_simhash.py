"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from runlens.llm import queries, simhash
from runlens.llm.components import connected_components


def fingerprint_by_bit(text: str | None) -> int:
    for space in "\t\n\v\f\r":
        text = (text or "").replace(space, " ")
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in text.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_comparing_all(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("red green blue Ärger niño sky sea".split()) for _ in range(80)) for _ in range(12)]
    texts = [*base, *base[:3], None, "", " \t\n", "one", "ONE", "two words", " ", base[0] * 40]
    for text in base[:6]:
        words = text.split()
        for at in (5, 40, 79):
            texts.append(" ".join([*words[:at], "changed", *words[at + 1 :]]))
    rng.shuffle(texts)
    rows = [(7 * i + 3, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = {r.id: (r.fingerprint, r.group_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: fingerprint_by_bit(text) for i, text, _ in rows}
    assert {i: f % 2**64 for i, (f, _) in found.items()} == prints
    assert {i: g for i, (_, g) in found.items()} == groups_by_comparing_all(prints)
    assert len(set(g for _, g in found.values())) < len(rows) - 6
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {g for _, g in found.values()}


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (5, "a b c")], "doc_id long, text string")
    found = sorted((r.id is None, r.id, r.group_id) for r in simhash.near_duplicate_groups(docs).collect() if r.id)
    assert found == [(False, 1, 1), (False, 1, 1), (False, 5, 1)]
    assert sorted(str(r.doc_id) for r in simhash.one_per_group(docs).collect()) == ["1", "None"]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_links_within_distance_are_all_found(spark):
    rng = random.Random(8)
    centre = rng.getrandbits(64)
    values = {centre}
    while len(values) < 300:
        values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    found = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    wanted = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    assert {(r.a, r.b) for r in found} == wanted


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 400)]
    links = [*path, *star, (3, 3), (None, 4), (161, 170), (170, 161)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 400)]} | {161: 161, 170: 161}
    assert found == wanted
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_query_covers_the_table(spark, odd):
    result = queries.near_duplicates(spark, odd)
    assert result.columns == ["doc_id", "fingerprint", "component_id"]
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert result.count() == docs.count()
    assert result.where(F.length("fingerprint") != 16).count() == 0
