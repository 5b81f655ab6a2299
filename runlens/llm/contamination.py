"""Benchmark items in documents, found by edit distance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.batches import in_pieces

MIN_SIMILARITY = 0.8
TARGET_RECALL = 0.99
# Bytes of a gram, by the shortest item it suits.
GRAMS = ((80, 7), (24, 3))
# Shared grams are counted for so many neighbouring bytes at once.
BLOCK = 32
_CELL_BITS = 16
# Items that are looked for at once.
_GROUP = 256
_TRIALS = 1000
_SEED = 20
_PIECE = 1_000_000


def gram_cells(data: np.ndarray, n: int) -> np.ndarray:
    """A cell number for every `n` neighbouring bytes."""
    count = max(len(data) - n + 1, 0)
    mixed = np.zeros(count, np.uint32)
    for i in range(n):
        mixed = mixed * np.uint32(0x9E3779B1) + data[i : count + i]
    return (mixed * np.uint32(0x85EBCA6B) >> np.uint32(32 - _CELL_BITS)).astype(np.int32)


@lru_cache(maxsize=10_000)
def surviving_grams(size: int, n: int, min_similarity: float, recall: float) -> int:
    """How many grams of an item are left, in a share `recall` of cases, after as many random edits as `min_similarity` allows."""
    tried = min(size, 1000)
    edits = most_edits(tried, min_similarity)
    order = np.random.default_rng([_SEED, tried, n]).random((_TRIALS, tried))
    edited = order < np.partition(order, edits, axis=1)[:, edits : edits + 1] if edits < tried else np.ones_like(order, bool)
    before = np.pad(np.cumsum(edited, axis=1), ((0, 0), (1, 0)))
    left = np.quantile((before[:, n:] == before[:, :-n]).sum(axis=1), 1 - recall, method="lower")
    return max(1, int(left * size / tried))


def most_edits(size: int, min_similarity: float) -> int:
    return int(size * (1 - min_similarity) + 1e-9)


class GramTable:
    """Finds parts of texts that share enough grams with an item to be an edited copy of it.

    Each cell of grams has one bit for every item. The bits met in a block of
    text are added up for 64 items at a time, as binary numbers whose digits
    lie in separate words.
    """

    def __init__(self, items: list[bytes], n: int, min_similarity: float, recall: float) -> None:
        self.items, self.n = items, n
        self.edits = [most_edits(len(item), min_similarity) for item in items]
        self.least = [surviving_grams(len(item), n, min_similarity, recall) for item in items]
        bits = np.zeros((1 << _CELL_BITS, -(-len(items) // 64) * 64), np.uint8)
        for i, item in enumerate(items):
            bits[gram_cells(np.frombuffer(item, np.uint8), n), i] = 1
        self.table = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
        # Two fifths of an item are enough to tell most other text from it.
        slices = [(i, item[at : at + 64]) for i, item in enumerate(items) for at in range(0, max(1, len(item) * 2 // 5), 64)]
        self.slice_item = np.array([i for i, _ in slices])
        self.slice_size = np.array([len(part) for _, part in slices])
        self.slice_masks = np.zeros((len(slices), 256), np.uint64)
        for row, (_, part) in enumerate(slices):
            for at, byte in enumerate(part):
                self.slice_masks[row, byte] |= np.uint64(1 << at)

    def shared(self, data: np.ndarray) -> np.ndarray:
        """For every item, a running sum over the blocks of `data` of the grams it shares."""
        padded = np.concatenate([data, np.zeros(self.n - 1 + -len(data) % BLOCK, np.uint8)])
        cells = np.ascontiguousarray(gram_cells(padded, self.n).reshape(-1, BLOCK).T)
        digits: list[list[np.ndarray]] = [[] for _ in range(BLOCK.bit_length() + 1)]
        for some in cells:
            digits[0].append(self.table.take(some, axis=0))
            for low, high in zip(digits, digits[1:]):
                if len(low) < 3:
                    break
                a, b, c = low
                either = a ^ b
                low[:] = [either ^ c]
                high.append(a & b | either & c)
        counts = np.zeros((self.table.shape[1] * 8, 8, cells.shape[1]), np.uint8)
        for place, words in enumerate(digits):
            for word in words:
                packed = np.ascontiguousarray(word.view(np.uint8).T)
                for bit in range(8):
                    counts[:, bit] += (packed >> np.uint8(bit) & np.uint8(1)) << np.uint8(place)
        sums = np.zeros((len(self.items), cells.shape[1] + 1), np.int32)
        np.cumsum(counts.reshape(-1, cells.shape[1])[: len(self.items)], axis=1, dtype=np.int32, out=sums[:, 1:])
        return sums

    def candidates(self, data: np.ndarray) -> list[tuple[int, int, int]]:
        """Items and the parts of `data` that may hold them; parts for the same item do not overlap."""
        found = []
        for item, sums in enumerate(self.shared(data)):
            # So many blocks hold an item with all its edits, wherever it begins.
            width = min(-(-(len(self.items[item]) + self.edits[item]) // BLOCK) + 1, len(sums) - 1)
            enough = np.flatnonzero(sums[width:] - sums[:-width] >= self.least[item])
            if len(enough):
                cuts = np.flatnonzero(np.diff(enough // width)) + 1
                firsts, lasts = enough[np.r_[0, cuts]], enough[np.r_[cuts, len(enough)] - 1]
                found.append(np.stack([np.full(len(firsts), item), firsts * BLOCK, np.minimum((lasts + width) * BLOCK, len(data))]))
        merged: list[tuple[int, int, int]] = []
        if found:
            places = np.concatenate(found, axis=1)
            for item, start, stop in places[:, self.least_edits(data, *places) <= np.array(self.edits)[places[0]]].T.tolist():
                if merged and merged[-1][0] == item and start <= merged[-1][2]:
                    start = merged.pop()[1]
                merged.append((item, start, stop))
        return merged

    def least_edits(self, data: np.ndarray, items: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """A lower bound on the edits that turn each item into a part of its place: the sum of those for some slices of it.

        The same steps as in `closest`, for all slices at once.
        """
        first = np.searchsorted(self.slice_item, items)
        count = np.searchsorted(self.slice_item, items, "right") - first
        place = np.repeat(np.arange(len(items)), count)
        # Longest first, so that those still read stand in front.
        order = np.argsort(-(stops - starts)[place], kind="stable")
        place = place[order]
        row = (np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum()))[order]
        begin, length, one = starts[place], (stops - starts)[place], np.uint64(1)
        top = (self.slice_size[row] - 1).astype(np.uint64)
        plus, minus = np.full(len(row), ~np.uint64(0)), np.zeros(len(row), np.uint64)
        edits = self.slice_size[row].copy()
        best = edits.copy()
        left = np.searchsorted(-length, -np.arange(length.max()), "left")
        for step, n in enumerate(left.tolist()):
            if n < len(plus):
                plus, minus, edits = plus[:n], minus[:n], edits[:n]
            equal = self.slice_masks[row[:n], data[begin[:n] + step]]
            diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
            up, down = minus | ~(diagonal | plus), plus & diagonal
            edits = edits + (up >> top[:n] & one).view(np.int64) - (down >> top[:n] & one).view(np.int64)
            up, down = up << one, down << one
            plus, minus = down | ~(diagonal | up), up & diagonal
            np.minimum(best[:n], edits, out=best[:n])
        return np.bincount(place, best, len(items))


def edits_by_end(item: bytes, text: bytes) -> Iterator[int]:
    """The fewest edits that turn `item` into a part of `text` with each end (bit-parallel, after Myers)."""
    masks: dict[int, int] = {}
    for i, byte in enumerate(item):
        masks[byte] = masks.get(byte, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, edits = full, 0, len(item)
    for byte in text:
        equal = masks.get(byte, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        edits += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        yield edits


def closest(item: bytes, text: bytes) -> tuple[int, int]:
    """The fewest edits that turn `item` into a part of `text`, and where such a part ends first."""
    return min(((edits, end) for end, edits in enumerate(edits_by_end(item, text), 1)), default=(len(item), 0))


def copies(item: bytes, text: bytes, most: int) -> Iterator[tuple[int, int, int]]:
    """Start, stop and edits of each part of `text` that is `item` with at most `most` edits; of overlapping ones, the closest."""
    best = None
    for end, edits in enumerate([*edits_by_end(item, text), most + 1], 1):
        if edits <= most:
            best = min(best or (edits, end), (edits, end))
        elif best:
            edits, stop = best
            _, length = closest(item[::-1], text[max(0, stop - len(item) - edits) : stop][::-1])
            yield stop - length, stop, edits
            best = None


class WordTable:
    """Finds items that stand in a text verbatim, as whole words."""

    # Bytes of letters and digits, those of all characters beyond ASCII included.
    IN_WORD = frozenset(byte for byte in range(256) if byte >= 128 or chr(byte).isalnum())

    def __init__(self, items: Iterable[bytes]) -> None:
        self.automaton = ahocorasick.Automaton()
        for item in items:
            # One character for each byte keeps all positions.
            self.automaton.add_word(item.decode("latin-1"), item)
        self.automaton.make_automaton()

    def places(self, raw: bytes) -> Iterator[tuple[bytes, int, int]]:
        if len(self.automaton):
            for last, item in self.automaton.iter(raw.decode("latin-1")):
                start, stop = last + 1 - len(item), last + 1
                if not self.IN_WORD.intersection(raw[max(start - 1, 0) : start] + raw[stop : stop + 1]):
                    yield item, start, stop


def contaminated_spans(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    min_similarity: float = MIN_SIMILARITY,
    recall: float = TARGET_RECALL,
    short_items: bool = False,
) -> DataFrame:
    """The places where documents hold benchmark items, also edited ones.

    Returns `id`, `item_id`, `start`, `stop` (bytes) and `similarity`, which is
    1 minus the edits for each byte of the item, at least `min_similarity`.
    Edited copies are told by the short runs of bytes (grams) they share with
    an item, wherever they lie; each is then checked by its exact edit distance.
    Of copies with as many random edits as `min_similarity` allows, a share
    `recall` is found, and more of those with fewer edits.

    Items shorter than 24 bytes are too short to tell an edited copy from chance.
    With `short_items` they are found where they stand verbatim as whole words;
    otherwise they are left out, so that a text does not count as a leak for a
    common word. Null and empty items are never found; of equal items all are reported. Null and
    empty texts hold nothing. Rows with null or repeated ids are searched like
    others. `items` goes to every task and must be small, as benchmarks are.
    """
    shortest = 1 if short_items else GRAMS[-1][0]
    rows = items.select(F.col(item_id_col).cast("long"), F.col(item_text_col).cast("binary")).where(F.length(item_text_col) >= shortest).collect()
    ids: dict[bytes, list[int | None]] = {}
    for item_id, text in rows:
        # A zero byte divides texts, so it is read as a one, here and in documents.
        ids.setdefault(bytes(text).replace(b"\0", b"\1"), []).append(item_id)
    groups, upper = [], math.inf
    for least, n in GRAMS:
        some = sorted((t for t in ids if least <= len(t) < upper), key=lambda t: (len(t), t))
        groups += [(some[i : i + _GROUP], n) for i in range(0, len(some), _GROUP)]
        upper = least
    short = [t for t in ids if len(t) < GRAMS[-1][0]]

    def found_in(data: np.ndarray, raw: bytes, begins: np.ndarray, tables: list[GramTable]) -> Iterator[tuple]:
        for table in tables:
            for item, start, stop in table.candidates(data):
                text = table.items[item]
                for doc in range(int(np.searchsorted(begins, start, "right")) - 1, int(np.searchsorted(begins, stop, "left"))):
                    low, high = int(begins[doc]), int(begins[doc + 1]) - 1
                    first = max(low, start)
                    for a, b, edits in copies(text, raw[first : min(high, stop)], table.edits[item]):
                        for item_id in ids[text]:
                            yield doc, item_id, first - low + a, first - low + b, 1 - edits / len(text)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [GramTable(some, n, min_similarity, recall) for some, n in groups]
        words = WordTable(short)
        for batch in in_pieces(batches, size=_PIECE):
            texts = [(t or b"").replace(b"\0", b"\1") for t in batch.column(1).to_pylist()]
            raw = b"\0".join([*texts, b""])
            begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
            found = list(found_in(np.frombuffer(raw, np.uint8), raw, begins, tables)) if raw else []
            for item, start, stop in words.places(raw):
                doc = int(np.searchsorted(begins, start, "right")) - 1
                found += [(doc, item_id, start - int(begins[doc]), stop - int(begins[doc]), 1.0) for item_id in ids[item]]
            rows = batch.column(0).take(pa.array([f[0] for f in found], pa.int64()))
            types = pa.int64(), pa.int64(), pa.int64(), pa.float64()
            others = [pa.array([f[i + 1] for f in found], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([rows, *others], ["id", "item_id", "start", "stop", "similarity"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("body")).mapInArrow(
        per_batch, "id long, item_id long, start long, stop long, similarity double"
    )
