"""Removal of passages that an earlier document already has, by prefix doubling."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runlens.llm.exchange import REQUEST, answered, answers_to, in_blocks, mix, request

MIN_BYTES = 50
# Text bytes of a block; a task holds up to fifty times as much while it works.
BLOCK_BYTES = 2_500_000
_PIECE = 500_000


def doubled(names: np.ndarray, have: int, want: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Values for runs of `want` items from values for runs of `have`, joining pairs at growing offsets.

    The last pair may overlap, so `want` need not be a power of two.
    """
    while have < want:
        offset = min(have, want - have)
        names = join(names[:-offset], names[offset:])
        have += offset
    return names


class Passages:
    """The passages of `length` bytes in a block of texts, in runs that share an anchor.

    A passage's anchor is the smallest rank among the strings of half its
    length that it contains. Equal passages have equal anchors, and
    neighbouring passages mostly share one, so a run stands for about a dozen.
    """

    def __init__(self, ids: np.ndarray, texts: list[bytes], length: int) -> None:
        self.ids, self.length = ids, length
        half = (length + 1) // 2
        parts, pieces, size = [], [], 0
        for doc, text in enumerate(texts):
            # A text longer than a piece goes on in the next, which starts with the passages not yet seen.
            for at in range(0, max(1, len(text) - length + 1), _PIECE):
                piece = text[at : at + _PIECE + length - 1]
                if len(piece) >= length:
                    pieces.append((doc, at, piece))
                    size += len(piece)
                if size >= _PIECE:
                    parts.append(self._ranked(pieces, half))
                    pieces, size = [], 0
        if pieces:
            parts.append(self._ranked(pieces, half))
        empty = [np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int32)]
        anchors, self.ranks, self.doc, self.start = map(np.concatenate, zip(*(parts or [empty])))
        first = np.flatnonzero(_changes(anchors) | _changes(self.doc))
        # In periodic texts a run could go on for ever; its first and last passage have to touch.
        within = np.arange(len(anchors), dtype=np.int32)
        within -= np.repeat(first.astype(np.int32), np.diff(np.append(first, len(anchors))))
        self.run_first = np.flatnonzero(within % length == 0)
        self.run_length = np.diff(np.append(self.run_first, len(anchors)))
        self.run_anchor = anchors[self.run_first]
        self.run_id = ids[self.doc[self.run_first]]

    def run_ranks(self, runs: np.ndarray) -> np.ndarray:
        """Ranks of all the bytes that the passages of a run cover."""
        first, length = self.run_first[runs], self.run_length[runs]
        return mix(mix(self.ranks[first], self.ranks[first + length - 1]), length.astype(np.uint64))

    def members(self, runs: np.ndarray) -> np.ndarray:
        """The passages of some runs."""
        length = self.run_length[runs]
        return np.repeat(self.run_first[runs] - np.cumsum(length) + length, length) + np.arange(length.sum())

    def _ranked(self, pieces: list[tuple[int, int, bytes]], half: int) -> tuple[np.ndarray, ...]:
        data = np.frombuffer(b"".join(p for _, _, p in pieces), np.uint8).astype(np.uint64)
        for width in (1, 2, 4):
            data = data[:-width] | (data[width:] << np.uint64(8 * width))
        ranks = doubled(data, 8, half, mix)
        anchors = doubled(ranks, 1, self.length - half + 1, np.minimum)
        passages = doubled(ranks, half, self.length, mix)
        sizes = np.array([len(p) for _, _, p in pieces])
        counts = sizes - self.length + 1
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = within + np.repeat(np.cumsum(sizes) - sizes, counts)
        docs, offsets = np.array([(d, o) for d, o, _ in pieces], np.int32).T
        return anchors[at], passages[at], np.repeat(docs, counts), (within + np.repeat(offsets, counts)).astype(np.int32)


class Question:
    """The distinct keys of a block (or pairs of key and rank), each with the smallest document id that has it."""

    def __init__(self, ids: np.ndarray, keys: np.ndarray, ranks: np.ndarray | None = None) -> None:
        order = np.lexsort((ids, keys) if ranks is None else (ids, ranks, keys))
        sorted_keys = keys[order]
        new = _changes(sorted_keys)
        if ranks is not None:
            sorted_ranks = ranks[order]
            new |= _changes(sorted_ranks)
            self.ranks = sorted_ranks[new]
        self.keys, self.first_id = sorted_keys[new], ids[order][new]
        last = np.append(np.flatnonzero(new)[1:], len(keys)) - 1
        self.in_several = ids[order][last[: len(self.keys)]] != self.first_id
        self.entry = np.empty(len(keys), np.int64)
        self.entry[order] = np.cumsum(new) - 1
        self.is_first = self.first_id[self.entry] == ids


def _changes(values: np.ndarray) -> np.ndarray:
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def _in_other_blocks(keys: np.ndarray, numbers: None) -> np.ndarray:
    """Step 1: whether more than one block has the key."""
    _, entry, count = np.unique(keys, return_inverse=True, return_counts=True)
    return (count[entry] > 1).astype(np.uint8)


_SHARED, _OPEN = 1, 2
_RUN = np.dtype([("rank", np.uint64), ("id", np.int64)])


def _runs_elsewhere(keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Step 2: whether an earlier document shares the run, or its anchor also has other surroundings."""
    order = np.lexsort((numbers["id"], numbers["rank"], keys))
    keys, ranks = keys[order], numbers["rank"][order]
    new_key = _changes(keys)
    first = new_key | _changes(ranks)
    anchor = np.cumsum(new_key) - 1
    kinds = np.bincount(anchor, first)
    result = np.empty(len(keys), np.uint8)
    result[order] = np.where(~first, _SHARED, np.where(kinds[anchor] > 1, _OPEN, 0))
    return result


def _earlier_elsewhere(keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Step 3: whether a document with a smaller id has the passage."""
    order = np.lexsort((numbers, keys))
    result = np.empty(len(keys), np.uint8)
    result[order] = ~_changes(keys[order])
    return result


def without_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
) -> DataFrame:
    """Each document without the passages that documents with smaller ids have.

    A byte is removed when a string of `min_bytes` bytes (16 at least) covers
    it that also starts in a document with a smaller id. Overlaps count, and
    strings are judged on the input, not on what is left of it. With
    `whole_characters` a UTF-8 character stays unless all its bytes go.

    Returns one row for each row of `docs`: `document` (a struct of all its
    other columns), `n_bytes`, `spans` (the removed runs as an array of start
    and stop byte) and `kept` (the remaining bytes). A null text counts as
    empty. Rows that repeat an id do not remove each other's text. Rows with
    a null id keep their text and remove none.

    The method is prefix doubling. Ranks of short strings are joined in pairs
    at growing offsets into ranks of longer ones, Spark sorts the ranks of all
    documents by range, and strings that are unique drop out before the next,
    longer step:

    1. anchors, ranks of strings of half the length;
    2. whole runs of passages around an anchor that documents share;
    3. the single passages of runs whose anchor has different surroundings.

    Ranks are 64-bit hashes instead of places in a total order, as only
    equality matters; two different strings share one with a chance of 2**-64.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be 16 or more")
    others = [c for c in docs.columns if c != text_col]
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("body"),
        F.struct(*others).alias("document"),
    )
    texts, ranges = in_blocks(texts, "id", texts.agg(F.sum(F.length("body"))).first()[0] or 0, BLOCK_BYTES)
    result = StructType.fromDDL("n_bytes long, spans array<struct<start:long,stop:long>>, kept binary")
    schema = StructType([texts.schema["document"], *result.fields])
    fields = to_arrow_schema(schema)

    def work(table: pa.Table, answers: pa.Table | None, step: int) -> pa.Table:
        """The block's question for `step`, or its documents after the last."""
        ids = table.column("id").fill_null(np.iinfo(np.int64).min).to_numpy()
        known = table.column("id").is_valid().to_numpy()
        bodies = table.column("body").to_pylist()
        found = Passages(ids, [b if k else b"" for b, k in zip(bodies, known)], min_bytes)
        block = table.column("block")[0].as_py()
        read = lambda n: answers_to(answers, n, np.uint8)

        asked = Question(found.run_id, found.run_anchor)
        if step == 1:
            return request(block, 1, asked.keys, None, ranges)
        runs = np.flatnonzero((read(1).astype(bool) | asked.in_several)[asked.entry])

        asked = Question(found.run_id[runs], found.run_anchor[runs], found.run_ranks(runs))
        if step == 2:
            numbers = np.empty(len(asked.keys), _RUN)
            numbers["rank"], numbers["id"] = asked.ranks, asked.first_id
            return request(block, 2, asked.keys, numbers, ranges)
        said = read(2)[asked.entry]
        shared = (said == _SHARED) | ~asked.is_first
        single = found.members(runs[(said == _OPEN) & ~shared])

        asked = Question(ids[found.doc[single]], found.ranks[single])
        if step == 3:
            return request(block, 3, asked.keys, asked.first_id, ranges)
        earlier = read(3).astype(bool)[asked.entry] | ~asked.is_first
        covered = np.concatenate([found.members(runs[shared]), single[earlier]])
        return _cut(table, bodies, found.doc[covered], found.start[covered], min_bytes, whole_characters, fields)

    one = answered(texts.groupBy("block").applyInArrow(lambda t: work(t, None, 1), REQUEST), None, _in_other_blocks)
    two = one.union(answered(_with(texts, one, lambda t, a: work(t, a, 2), REQUEST), _RUN, _runs_elsewhere))
    three = two.union(answered(_with(texts, two, lambda t, a: work(t, a, 3), REQUEST), "i8", _earlier_elsewhere))
    return _with(texts, three, lambda t, a: work(t, a, 4), schema)


def _with(texts: DataFrame, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str | StructType) -> DataFrame:
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(work, schema)


def _cut(table: pa.Table, bodies: list[bytes], doc: np.ndarray, start: np.ndarray, length: int, whole: bool, fields: pa.Schema) -> pa.Table:
    sizes = np.fromiter(map(len, bodies), np.int64, len(bodies))
    ends = np.cumsum(sizes)
    change = np.zeros(int(sizes.sum()) + 1, np.int32)
    at = (ends - sizes)[doc] + start
    np.add.at(change, at, 1)
    np.add.at(change, at + length, -1)
    gone = np.cumsum(change[:-1]) > 0
    data = np.frombuffer(b"".join(bodies), np.uint8)
    if whole and len(data):
        begins = np.flatnonzero((data & 0xC0) != 0x80)
        widths = np.diff(np.append(begins, len(data)))
        gone = np.repeat(np.logical_and.reduceat(gone, begins), widths)
    spans, kept = [], []
    for body, end, size in zip(bodies, ends.tolist(), sizes.tolist()):
        mask = gone[end - size : end]
        if not mask.any():
            spans.append([])
            kept.append(body)
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
        spans.append([{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()])
        kept.append(data[end - size : end][~mask].tobytes())
    arrays = [table.column("document").combine_chunks(), pa.array(sizes), pa.array(spans, fields.field("spans").type), pa.array(kept, pa.binary())]
    return pa.Table.from_arrays(arrays, names=fields.names)
