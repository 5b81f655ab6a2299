"""Arrow batches of texts in small pieces, so that Python tasks hold little at a time."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4_000_000

_held: dict[Hashable, Any] = {}


def held(key: Hashable, build: Callable[[], Any]) -> Any:
    """A large helper such as a compiled vocabulary, built once in each Python process.

    Processes outlive their tasks, so only the helper asked for last is kept.
    """
    if key not in _held:
        _held.clear()
        _held[key] = build()
    return _held[key]


def let_go() -> None:
    """Frees the memory of the helper that an earlier task left."""
    _held.clear()


def in_pieces(batches: Iterable[pa.RecordBatch], column: int = 1, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the texts in `column` hold about `size` bytes; a longer text stands alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def int_lists(parts: list[np.ndarray]) -> pa.ListArray:
    """An Arrow column of 32-bit integer lists."""
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    values = np.concatenate(parts).astype(np.int32, copy=False) if parts else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
