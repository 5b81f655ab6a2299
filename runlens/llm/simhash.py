"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.batches import in_pieces
from runlens.llm.components import connected_components
from runlens.session import new_run_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Two halves of a 64-bit fingerprint: with 3 differing bits, one half has at most 1.
SEGMENTS = 2
_SLICE = 200_000


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 of each run of `size` words, repeats included, joined by spaces.

    Only the letters A-Z are lower-cased and only ASCII white space separates
    words. A text with fewer words gives one hash of all of them, one without
    words none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(words) - size + 1)


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """For each array of hashes, the bits that over half of its hashes have set."""
    lengths = np.fromiter(map(len, hashes), np.int64, len(hashes))
    result = np.zeros(len(hashes), np.uint64)
    some = np.flatnonzero(lengths)
    if not len(some):
        return result
    lengths = lengths[some]
    joined = np.concatenate([hashes[i] for i in some])
    # Eight one-byte counters to a 64-bit word: at most 255 hashes are added before counters are widened.
    runs = -(-lengths // 255)
    first_run = np.cumsum(runs) - runs
    starts = np.repeat(np.cumsum(lengths) - lengths, runs) + 255 * (np.arange(runs.sum()) - np.repeat(first_run, runs))
    for bit in range(8):
        counters = np.add.reduceat((joined >> np.uint64(bit)) & np.uint64(0x0101010101010101), starts)
        counts = np.add.reduceat(counters.view(np.uint8).reshape(-1, 8).astype(np.int64), first_run, axis=0)
        for byte in range(8):
            over_half = 2 * counts[:, byte] > lengths
            result[some] |= over_half.astype(np.uint64) << np.uint64(8 * byte + bit)
    return result


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row (`id`, `fingerprint`) for each row of `docs`; a null text counts as empty."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            done, waiting, size = [], [], 0
            for text in batch.column(1):
                hashes = shingle_hashes(text.as_py() or b"", shingle_words)
                waiting.append(hashes)
                size += len(hashes)
                if size > _SLICE:
                    done.append(majority_bits(waiting))
                    waiting, size = [], 0
            done.append(majority_bits(waiting))
            bits = np.concatenate(done).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("body")).mapInArrow(
        per_batch, "id long, fingerprint long"
    )


def hamming_ball(width: int, radius: int) -> list[int]:
    """All masks of `width` bits with at most `radius` of them set."""
    return [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (`a`, `b`) of the distinct values in `fingerprint` that differ in at most `max_distance` bits.

    Multi-index hashing (Norouzi et al.): fingerprints are cut into segments
    and tabled by each segment's value. Two fingerprints within the distance
    agree in some segment up to `max_distance // segments` bits, so every
    fingerprint looks up the small Hamming ball around each of its segments
    and verifies the complete distance of what it finds. Only verified pairs
    leave the join.
    """
    width = 64 // segments
    low_bits = (1 << width) - 1
    ball = F.array(*(F.lit(mask) for mask in hamming_ball(width, max_distance // segments)))

    def segment(i: int) -> F.Column:
        return F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(F.lit(low_bits))

    keyed = distinct.select(
        "fingerprint",
        F.posexplode(F.array(*(segment(i) for i in range(segments)))).alias("segment", "value"),
    )
    table = keyed.select("segment", "value", F.col("fingerprint").alias("b"))
    probes = keyed.select("segment", F.explode(F.transform(ball, lambda m: m.bitwiseXOR(F.col("value")))).alias("value"), F.col("fingerprint").alias("a"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return probes.join(
        table,
        (probes["segment"] == table["segment"]) & (probes["value"] == table["value"]) & (F.col("a") < F.col("b")) & near,
    ).select("a", "b").distinct()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to.

    Returns one row (`id`, `fingerprint`, `group_id`) for each row of `docs`.
    Documents are linked when their fingerprints differ in at most
    `max_distance` bits, and `group_id` is the smallest id that links lead to,
    the document's own included. Copies share a fingerprint, which is searched
    once, so a large group of copies costs no more than one document.

    Null and empty texts have fingerprint 0 and are linked like others. Rows
    with a null id link nothing and have a null `group_id`. An empty table
    gives an empty result; other columns are not looked at.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "fingerprints")
    fingerprints(docs, id_col, text_col, shingle_words).write.parquet(path)
    stored = spark.read.parquet(path)
    distinct = stored.where(F.col("id").isNotNull()).groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct, max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("group_id"))
    grouped = rooted.join(groups, "root").select("fingerprint", "group_id")
    return stored.join(grouped, "fingerprint", "left").select(
        "id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("group_id")).alias("group_id")
    )


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """The rows of `docs` without near-duplicates: of each group, the document with the smallest id stays.

    Of rows that repeat an id one stays. Rows with a null id all stay. The
    columns are those of `docs`.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    first = groups.where(F.col("id") == F.col("group_id")).select(F.col("id").alias("__kept_id")).distinct()
    kept = docs.join(first, docs[id_col] == first["__kept_id"], "left_semi").dropDuplicates([id_col])
    return kept.unionByName(docs.where(docs[id_col].isNull()))
