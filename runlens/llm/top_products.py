"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_CELL = 8192
QUERIES_PER_CELL = 4096
SEGMENTS = (1, 4, 16)
_TILE = 1024
# Finer bounds pay off only where vectors are much longer than their statistics.
_WIDTH_PER_SEGMENT = 32


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that the product of two rows bounds their inner product.

    The product of two segments is n * mean * mean' plus that of what deviates
    from the means, which is at most n * deviation * deviation'.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [math.sqrt(p.shape[1]) * p.mean(axis=1) for p in parts]
    deviations = [math.sqrt(p.shape[1]) * p.std(axis=1) for p in parts]
    return np.stack([*means, *deviations], axis=1)


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """For each query the `k` other vectors with the largest products, ties to smaller ids: query index, id and product.

    Candidates come in tiles, longest vectors first, so the k-th best product
    so far is soon high. Bounds from ever finer segments discard queries and
    candidates of a tile that cannot reach it, and only what remains is
    multiplied in full, as one matrix.
    """
    queries_f, vectors_f = queries.astype(float), vectors.astype(float)
    reach, lengths = np.linalg.norm(queries_f, axis=1), np.linalg.norm(vectors_f, axis=1)
    # Below this, sums in floating point are exact, and their matrix products many times faster.
    if reach.max() * lengths.max() < 2**52:
        queries, vectors = queries_f, vectors_f
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    segments = [s for s in SEGMENTS if s == 1 or s * _WIDTH_PER_SEGMENT <= queries.shape[1]]
    query_levels = [segment_statistics(queries_f, s) for s in segments]
    slack = 1e-6 + 1e-9 * reach
    lowest = np.iinfo(np.int64).min
    threshold = np.full(len(queries), lowest)
    best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    for at in range(0, len(ids), _TILE):
        tile, tile_ids = vectors[at : at + _TILE], ids[at : at + _TILE]
        least = threshold - slack * (1 + lengths[at])
        rows, columns = np.arange(len(queries)), np.arange(len(tile))
        for ours, count in zip(query_levels, segments):
            possible = ours[rows] @ segment_statistics(tile[columns].astype(float), count).T >= least[rows, None]
            rows, columns = rows[possible.any(axis=1)], columns[possible.any(axis=0)]
            if not len(rows):
                break
        if not len(rows):
            continue
        products = queries[rows] @ tile[columns].T
        products[query_ids[rows, None] == tile_ids[columns]] = lowest
        enough = threshold[rows]
        if len(columns) > k:
            enough = np.maximum(enough, np.partition(products, -k, axis=1)[:, -k].astype(np.int64))
        q, x = np.nonzero((products >= enough[:, None]) & (products > lowest))
        found = rows[q], tile_ids[columns[x]], products[q, x].astype(np.int64)
        q, i, score = map(np.concatenate, zip(best, found))
        order = np.lexsort((i, -score, q))
        q, i, score = q[order], i[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        best = q[rank < k], i[rank < k], score[rank < k]
        full = rank == k - 1
        threshold[q[full]] = score[full]
    return best


def top_products(vectors: DataFrame, queries: Column, k: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `k` largest inner products of each query with the other vectors.

    Components x become the integers floor(scale * x), so products are exact
    (up to 2**63). `queries` chooses the rows that are looked up, against all
    rows. Returns `query_id`, `rank` (from 1), `id` and `score`; ties go to the
    smaller id, and with fewer candidates all are returned.

    Rows without an id or vector, and vectors with null, infinite or NaN
    components take no part. Vectors meet only those of their own length. Rows
    that repeat an id are not matched with each other; as candidates each
    counts, as a query the id is answered once.

    Queries and candidates are dealt into blocks of bounded size that meet in
    a grid of cells; only each cell's best leave it.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    whole = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.forall(vector_col, finite)).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"),
    )
    rows, asking = whole.agg(F.count("*"), F.count_if("asks")).first()
    across, down = max(1, math.ceil(rows / CANDIDATES_PER_CELL)), max(1, math.ceil(asking / QUERIES_PER_CELL))
    # Both sides need keys of one type: equal numbers of other types go to other tasks and never meet.
    column = F.pmod(F.xxhash64("id"), F.lit(across)).cast("int")
    row = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(down)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    wanted = whole.where("asks").dropDuplicates(["id"]).select("id", "vector", row.alias("row"), every(across).alias("column"))
    offered = whole.select("id", "vector", column.alias("column"), every(down).alias("row"))

    def meet(wanted: pa.Table, offered: pa.Table) -> pa.Table:
        ours, theirs = _by_length(wanted), _by_length(offered)
        found = [(np.empty(0, np.int64),) * 3]
        for length in ours.keys() & theirs.keys():
            (query_ids, queries), (ids, candidates) = ours[length], theirs[length]
            if length:
                q, i, score = best_products(query_ids, queries, ids, candidates, k)
                found.append((query_ids[q], i, score))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "id", "score"])

    cells = wanted.groupBy("row", "column").cogroup(offered.groupBy("row", "column"))
    products = cells.applyInArrow(meet, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return products.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _by_length(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    ids = table.column("id").to_numpy()
    lists = table.column("vector").combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    owner = np.repeat(lengths, lengths)
    return {n: (ids[lengths == n], values[owner == n].reshape(-1, n) if n else values[:0]) for n in np.unique(lengths).tolist()}
