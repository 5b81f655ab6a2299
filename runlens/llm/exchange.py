"""Questions that blocks of texts put to facts gathered from all blocks.

Some operators must know, for many small pieces of each text, what the whole
corpus holds: whether a piece also stands elsewhere, or how often. One Spark
row per piece would be many times the size of the texts. Here documents are
dealt into blocks of a few megabytes. A block sends its distinct 64-bit keys
as sorted arrays, one row per range of keys. The task of a range merges the
arrays of all blocks and returns an array of answers to each block, in the
order of the block's keys.

A key that every text contains costs one entry for each block, so frequent
pieces make no task large. Texts are shuffled once: every use of a block reads
the same exchange.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Blocks for each range of keys: more make fewer rows and larger tasks.
BLOCKS_PER_RANGE = 4

REQUEST = "key_range int, block long, step int, keys binary, numbers binary"
ANSWER = "block long, step int, key_range int, answers binary, totals binary"
_REQUEST_FIELDS = pa.schema(
    [("key_range", pa.int32()), ("block", pa.int64()), ("step", pa.int32()), ("keys", pa.binary()), ("numbers", pa.binary())]
)
ANSWER_FIELDS = pa.schema(
    [("block", pa.int64()), ("step", pa.int32()), ("key_range", pa.int32()), ("answers", pa.binary()), ("totals", pa.binary())]
)


def in_blocks(docs: DataFrame, id_col: str, text_bytes: int, block_bytes: int) -> tuple[DataFrame, int]:
    """Adds the column `block`, dealing ids evenly by hash, and returns the number of key ranges that suits it."""
    blocks = max(1, math.ceil(text_bytes / block_bytes))
    return docs.withColumn("block", F.pmod(F.xxhash64(id_col), F.lit(blocks))), math.ceil(blocks / BLOCKS_PER_RANGE)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of 64-bit numbers; order matters."""
    h = a * np.uint64(0x9E3779B97F4A7C15)
    h += b
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def to_planes(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, which Spark's compression makes much smaller."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_planes(data: bytes, dtype: str | np.dtype | type) -> np.ndarray:
    dtype = np.dtype(dtype)
    return np.frombuffer(np.frombuffer(data, np.uint8).reshape(dtype.itemsize, -1).T.tobytes(), dtype)


def packed(numbers: np.ndarray) -> bytes:
    """Planes of numbers that are not negative, in the narrowest type that holds them all."""
    dtype = np.min_scalar_type(int(numbers.max(initial=0)))
    return bytes([dtype.itemsize]) + to_planes(numbers.astype(dtype))


def unpacked(data: bytes) -> np.ndarray:
    return from_planes(data[1:], f"u{data[0]}")


def _bounds(ranges: int) -> np.ndarray:
    return np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)


def range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The range to which each 64-bit key belongs."""
    return np.searchsorted(_bounds(ranges), keys, side="right")


def request(
    block: int, step: int, keys: np.ndarray, numbers: np.ndarray | None, ranges: int, first_range: int = 0
) -> pa.Table:
    """Rows that ask about a block's sorted distinct `keys`, each with a number of its own.

    Every range is asked, also those in which the block has no key. Keys of
    another kind take numbers of ranges that begin elsewhere.
    """
    cuts = [0, *np.searchsorted(keys, _bounds(ranges)).tolist(), len(keys)]
    rows = [
        {"key_range": first_range + i, "block": block, "step": step, "keys": to_planes(keys[a:b]), "numbers": b"" if numbers is None else to_planes(numbers[a:b])}
        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ]
    return pa.Table.from_pylist(rows, schema=_REQUEST_FIELDS)


def answered(
    requests: DataFrame,
    number: str | np.dtype | None,
    answer: Callable[[np.ndarray, np.ndarray | None], np.ndarray],
    total: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Answers to all requests: one row for each of their rows.

    `answer(keys, numbers)` gets the entries of all blocks in one range of
    keys, and returns an array with an answer to each. `number` is the numpy
    type of the numbers, None if there are none. `total(keys, answers)` gives
    integer totals of the range, which every block gets with its answers.
    """

    def per_range(table: pa.Table) -> pa.Table:
        keys = [from_planes(x.as_py(), np.uint64) for x in table.column("keys")]
        numbers = None
        if number is not None:
            numbers = np.concatenate([from_planes(x.as_py(), number) for x in table.column("numbers")])
        joined = np.concatenate(keys)
        answers = answer(joined, numbers)
        totals = total(joined, answers).astype(np.int64).tobytes() if total else b""
        parts = np.split(answers, np.cumsum([len(k) for k in keys])[:-1])
        columns = [table.column(c) for c in ("block", "step", "key_range")]
        values = [pa.array(map(to_planes, parts), pa.binary()), pa.array([totals] * len(keys), pa.binary())]
        return pa.Table.from_arrays([*columns, *values], schema=ANSWER_FIELDS)

    return requests.groupBy("key_range").applyInArrow(per_range, ANSWER)


def answers_to(table: pa.Table, step: int, dtype: str | np.dtype | type) -> np.ndarray:
    """What a block's keys of one step were answered, in the order of its keys."""
    rows = [r for r in table.select(["step", "key_range", "answers"]).to_pylist() if r["step"] == step]
    return np.concatenate([from_planes(r["answers"], dtype) for r in sorted(rows, key=lambda r: r["key_range"])])


def totals_of(table: pa.Table, step: int) -> np.ndarray:
    """The sums of the totals of all ranges in one step."""
    rows = table.select(["step", "totals"]).to_pylist()
    return sum(np.frombuffer(r["totals"], np.int64) for r in rows if r["step"] == step)
