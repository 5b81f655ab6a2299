"""Whitened vectors against numpy on the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from runlens.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, offsets int"


def stored(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return queries.whitened_vectors(spark, folder)


def test_query_equals_numpy(spark, scratch):
    made = np.random.default_rng(4).normal(size=(2500, 40)).astype(np.float32) @ np.diag(np.linspace(1, 9, 40)).astype(np.float32)
    odd = [(90001, None, 0), (90002, [None] + [1.0] * 39, 0), (90003, [float("nan")] * 40, 0), (90004, [float("-inf")] * 40, 0)]
    rows = stored(spark, scratch, [(i, v.tolist(), 0) for i, v in enumerate(made)] + odd).collect()
    x = np.floor(64 * made.astype(float)).astype(np.int64) + 1_000_000
    offsets = len(x) * x - x.sum(axis=0)
    centred = offsets / len(x)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    variances, directions = variances[::-1][:32], directions[:, ::-1][:, :32]
    wanted = centred @ directions / np.sqrt(variances)
    found = np.full((len(x), 32), np.nan)
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == len(x) and r.identity_error < 1e-9
        assert r.deviation == (offsets[r.vec_id] ** 2).sum()
        assert np.isclose(r.explained, variances[r.component - 1] / np.trace(centred.T @ centred / len(x)))
    assert len(rows) == found.size
    signs = np.sign((found * wanted).sum(axis=0))
    assert np.allclose(found, wanted * signs, atol=1e-8)


def test_dependent_entries_and_repeated_ids(spark):
    rows = [(None, [1.0, 2.0], 0), (1, [2.0, 4.0], 0), (1, [2.0, 4.0], 0), (3, [5.0, 10.0], 0)]
    found = whitening.whitened(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding").collect()
    assert len(found) == 4 and {len(r.whitened) for r in found} == {1}
    assert abs(sum(r.whitened[0] ** 2 for r in found) / 4 - 1) < 1e-9


def test_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)
    assert [r.whitened for r in whitening.whitened(same, "vec_id", "embedding").collect()] == [[], []]
    assert whitening.whitened(same.limit(0), "vec_id", "embedding").count() == 0


def test_lengths_must_agree(spark):
    with pytest.raises(ValueError, match="between 1 and 2"):
        whitening.whitened(spark.createDataFrame([(1, [1.0], 0), (2, [1.0, 2.0], 0)], SCHEMA), "vec_id", "embedding")
