"""The exact search against all products."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.llm import queries, top_products


def all_products(rows, asks, k, scale=64):
    whole = {i: [math.floor(scale * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    result = set()
    for q in filter(asks, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]) > 0)
        result |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return result


@pytest.mark.parametrize("cell", [8192, 60])
def test_odd_vectors(spark, monkeypatch, cell):
    monkeypatch.setattr(top_products, "CANDIDATES_PER_CELL", cell)
    monkeypatch.setattr(top_products, "QUERIES_PER_CELL", cell // 4)
    rng = random.Random(4)
    rows = [(i, [rng.choice([-1.0, -0.5, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(6)]) for i in range(250)]
    rows += [(250 + i, [0.5] * 6) for i in range(50)] + [(300, None), (303, []), (306, [1.0, None] * 3), (309, [math.nan] * 6), (312, [math.inf] * 6), (315, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    found = top_products.top_products(vectors, F.col("vec_id") % 3 == 0, 7, 64)
    assert {tuple(r) for r in found.collect()} == all_products(rows, lambda i: i % 3 == 0, 7)
    assert top_products.top_products(vectors.limit(0), F.lit(True), 7, 64).count() == 0


def test_cells_in_tasks_of_their_own(spark, monkeypatch):
    """Large tables keep their shuffle partitions, so every cell must find both of its sides in the same one."""
    monkeypatch.setattr(top_products, "CANDIDATES_PER_CELL", 40)
    monkeypatch.setattr(top_products, "QUERIES_PER_CELL", 20)
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1.0, -0.5, 0.25, 2.0]) for _ in range(5)]) for i in range(200)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        found = {tuple(r) for r in top_products.top_products(vectors, F.col("vec_id") % 4 == 0, 7, 64).collect()}
    finally:
        spark.conf.set(merging, before)
    assert found == all_products(rows, lambda i: i % 4 == 0, 7)


@pytest.mark.parametrize("width, scale", [(3, 64), (600, 64), (3, 2**30)])
def test_tiles_of_uneven_lengths(monkeypatch, width, scale):
    """Bounds may only leave out what cannot be among the best; the largest numbers exceed exact floating point."""
    monkeypatch.setattr(top_products, "_TILE", 16)
    rng = np.random.default_rng(6)
    vectors = np.floor(scale * rng.normal(size=(90, width)) * 2.0 ** rng.integers(-4, 1, (90, 1))).astype(np.int64)
    ids = np.arange(90)
    found = top_products.best_products(ids[::3], vectors[::3], ids, vectors, 7)
    expected = set()
    for q in range(0, 90, 3):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q].tolist(), vectors[i].tolist())), i) for i in range(90) if i != q)
        expected |= {(q // 3, i, -s) for s, i in scores[:7]}
    assert set(zip(*(column.tolist() for column in found))) == expected


def test_query(spark, sf0001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    found = {tuple(r) for r in queries.nearest_vectors(spark, sf0001).collect()}
    assert found == all_products(rows, lambda i: i % 20 == 0, 20)
