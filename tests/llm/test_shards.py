"""Shards are whole, gapless and even, also with one key for a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from runlens.llm import queries, shards


def check(rows, count, total_rows, tolerance):
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r)
    assert sum(map(len, by_shard.values())) == total_rows
    sizes = [sum(r.size for r in by_shard.get(s, [])) for s in range(count)]
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by_shard.values())
    assert max(sizes) - min(sizes) <= tolerance * sum(sizes) / count + 2 * max(r.size for r in rows)
    return by_shard


@pytest.mark.parametrize("hot", [False, True])
def test_even_gapless_and_in_order(spark, hot):
    key = F.when(F.lit(hot) & (F.col("id") % 3 == 0), 77).otherwise(F.col("id") * 5)
    rows = spark.range(30_000).select(key.alias("key"), (1 + F.col("id") % 50).alias("size"), F.lit("x").alias("shard"))
    found = shards.sharded(rows, F.col("key"), F.col("size"), shards=8).collect()
    by_shard = check(found, 8, 30_000, 0.03)
    spans = [(min(r.key for r in by_shard[s]), max(r.key for r in by_shard[s])) for s in range(8)]
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_few_rows_nulls_and_none(spark):
    rows = spark.createDataFrame([(None, 5), (None, None), (3, 1), (3, 1)], "key long, size long")
    found = shards.sharded(rows, F.col("key"), F.col("size"), shards=4).collect()
    assert len(found) == 4 and len({(r.shard, r.slot) for r in found}) == 4
    assert shards.sharded(rows.limit(0), F.col("key"), F.col("size")).count() == 0


def test_query(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    found = queries.document_shards(spark, odd).collect()
    check(found, 16, docs.count(), 0.05)
    sizes = {r.doc_id: len((r.text or "").encode()) + 1 for r in docs.collect()}
    assert {r.doc_id: r.size for r in found} == sizes
