"""Tokens of two tokenizers over the same texts, aligned by the bytes they cover."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.batches import held, in_pieces
from runlens.llm.token_automaton import byte_letters

# The word pattern of byte-level BPE vocabularies.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Texts that are aligned at once; their distinct links are counted before they are shuffled.
BLOCK_BYTES = 1_000_000

GROUPS_TYPE = "array<struct<a: array<int>, b: array<int>>>"
ALIGNED_SCHEMA = (
    "block long, place int, id long, n_a long, n_b long, n_groups long, groups {}, "
    "links array<int>, times array<int>, pairs array<long>, docs array<int>"
)


class ByteTokens:
    """A byte-level BPE vocabulary; the names of special tokens are plain text."""

    def __init__(self, definition: str) -> None:
        """`definition` is the text of a tokenizer file in JSON whose merges are in the order of their ids."""
        parsed, letters = json.loads(definition), byte_letters()
        special = {t["content"] for t in parsed["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, bytes]]:
        """Ids of each text and the bytes they stand for."""
        coded = [self.encoding.encode_ordinary(text) for text in texts]
        return [(np.array(ids, np.int64), self.encoding.decode_bytes(ids)) for ids in coded]


class PieceTokens:
    """A SentencePiece vocabulary with single bytes for what it does not hold."""

    def __init__(self, model: bytes) -> None:
        """`model` is the content of a model file."""
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(self.processor.get_piece_size())
        self.labels = [
            bytes([int(self.processor.id_to_piece(i)[1:-1], 16)])
            if self.processor.is_byte(i)
            else self.processor.id_to_piece(i).replace("▁", " ").encode()
            for i in pieces
        ]
        self.sizes = np.fromiter(map(len, self.labels), np.int64, len(pieces))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, bytes]]:
        """Ids of each text and the bytes they stand for, a leading space included."""
        coded = self.processor.encode(texts, num_threads=1)
        return [(np.array(ids, np.int64), b"".join(map(self.labels.__getitem__, ids))) for ids in coded]


@dataclass
class Alignment:
    """Tokens `a` and `b` of some texts, cut into groups at the bytes where tokens of both end.

    `a_group` and `b_group` number each token's group, `a_cuts` and `b_cuts` say
    where groups begin among the tokens, `left` and `right` which tokens
    overlap, in order of `left`.
    """

    a_group: np.ndarray
    b_group: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    left: np.ndarray
    right: np.ndarray


def align(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Alignment:
    """Coalesces the byte ranges of two token sequences that cover the same bytes.

    All tokens are sorted by their start. A group ends where the next start
    reaches the greatest end so far; within groups, each token of the first
    sequence is expanded to the tokens of the second that it overlaps.
    """
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_starts, b_starts = a_ends - a_sizes, b_ends - b_sizes
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((starts,))
    reached = np.maximum.accumulate(ends[order])
    begins = np.ones(len(order), np.int64)
    begins[1:] = starts[order][1:] >= reached[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(begins) - 1
    groups = group[: len(a_sizes)], group[len(a_sizes) :]
    cuts = [np.concatenate([[0], np.cumsum(np.bincount(g, minlength=int(begins.sum())))]) for g in groups]
    first = np.searchsorted(b_ends, a_starts, "right")
    count = np.searchsorted(b_starts, a_ends, "left") - first
    left = np.repeat(np.arange(len(a_sizes)), count)
    right = np.arange(len(left)) + np.repeat(first - np.cumsum(count) + count, count)
    return Alignment(*groups, *cuts, left, right)


def _lists(cuts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), values)


class GroupWriter:
    """Writes groups of token ids as text: `1,2|3;4|5` are the groups (1 2, 3) and (4, 5)."""

    def __init__(self, a_count: int, b_count: int) -> None:
        self.b_names = 2 * a_count
        self.names = [b"%d%s" % (i, mark) for n, last in ((a_count, b"|"), (b_count, b";")) for i in range(n) for mark in (b",", last)]

    def write(self, a_ids: np.ndarray, b_ids: np.ndarray, found: Alignment, text_cuts: np.ndarray) -> list[bytes]:
        """The groups of each text; `text_cuts` says where texts begin among the tokens of both."""
        named = np.empty(len(a_ids) + len(b_ids), np.int64)
        a_at, b_at = np.arange(len(a_ids)), np.arange(len(b_ids))
        named[a_at + found.b_cuts[found.a_group]] = 2 * a_ids + (a_at + 1 == found.a_cuts[found.a_group + 1])
        named[b_at + found.a_cuts[found.b_group + 1]] = self.b_names + 2 * b_ids + (b_at + 1 == found.b_cuts[found.b_group + 1])
        parts = zip(text_cuts.tolist(), text_cuts[1:].tolist())
        return [b"".join(map(self.names.__getitem__, named[i:j].tolist()))[:-1] for i, j in parts]


def _aligned_block(
    block: int, ids: pa.Array, texts: list[str | None], a: ByteTokens, b: PieceTokens, writer: GroupWriter | None
) -> pa.RecordBatch:
    spaced = [" " + (text or "") for text in texts]
    coded_a, coded_b = a.encode(spaced), b.encode([text or "" for text in texts])
    none = np.empty(0, np.int64)
    both = [
        (x, y) if text and joined_x == joined_y == whole.encode() else (none, none)
        for text, whole, (x, joined_x), (y, joined_y) in zip(texts, spaced, coded_a, coded_b)
    ]
    a_ids, b_ids = (np.concatenate([none, *side]) for side in zip(*both))
    a_cuts, b_cuts = (np.cumsum([0, *map(len, side)]) for side in zip(*both))
    found = align(a.sizes[a_ids], b.sizes[b_ids])
    group_cuts = np.append(found.a_group, len(found.a_cuts) - 1)[a_cuts]
    if writer:
        written = writer.write(a_ids, b_ids, found, a_cuts + b_cuts)
        groups = pa.array([hashlib.sha256(text).hexdigest() if text else "" for text in written])
    else:
        sides = [_lists(found.a_cuts, pa.array(a_ids, pa.int32())), _lists(found.b_cuts, pa.array(b_ids, pa.int32()))]
        groups = _lists(group_cuts, pa.StructArray.from_arrays(sides, ["a", "b"]))
    pairs, code = np.unique(a_ids[found.left] << 32 | b_ids[found.right], return_inverse=True)
    text_of = np.searchsorted(a_cuts, found.left, "right") - 1
    held, times = np.unique(text_of * max(len(pairs), 1) + code, return_counts=True)
    text_of, code = np.divmod(held, max(len(pairs), 1))
    cuts = np.searchsorted(text_of, np.arange(len(texts) + 1))
    # The block's first row also has its distinct pairs, and how many of its texts hold each.
    once = np.array([0] + [len(pairs)] * len(texts))
    columns = [
        pa.array(np.full(len(texts), block)),
        pa.array(np.arange(len(texts), dtype=np.int32)),
        ids,
        pa.array(np.diff(a_cuts)),
        pa.array(np.diff(b_cuts)),
        pa.array(np.diff(group_cuts)),
        groups,
        _lists(cuts, pa.array(code, pa.int32())),
        _lists(cuts, pa.array(times, pa.int32())),
        _lists(once, pa.array(pairs)),
        _lists(once, pa.array(np.bincount(code, minlength=len(pairs)), pa.int32())),
    ]
    return pa.RecordBatch.from_arrays(columns, ALIGNED_NAMES)


ALIGNED_NAMES = ["block", "place", "id", "n_a", "n_b", "n_groups", "groups", "links", "times", "pairs", "docs"]


def aligned_tokens(
    docs: DataFrame,
    byte_tokenizer: str,
    piece_model: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    digests: bool = False,
) -> DataFrame:
    """Every text in the tokens of a byte-level BPE (`a`) and a SentencePiece vocabulary (`b`), aligned by bytes.

    `byte_tokenizer` is the text of the first one's file, `piece_model` the
    content of the second one's. Both read the text with a space before it.
    One row for each row of `docs`, null and repeated ids included:

    - `id`, and the counts `n_a` and `n_b` of its tokens and `n_groups` of groups;
    - `groups`: the tokens of both between any two places where both end one,
      or with `digests` the SHA-256 of what `GroupWriter` writes for them;
    - `links` and `times`: which distinct pairs of tokens overlap in the text
      and how often, as numbers of the pairs in the row's block;
    - `block` and `place`, which name the row, and in a block's first row its
      `pairs` (`a` in the upper 32 bits) with the number of `docs` with each.

    Null and empty texts have no tokens, nor do texts that a tokenizer changes.
    An empty table gives an empty result; other columns are not looked at.
    Block numbers depend on how the rows are dealt to tasks, so write the
    result before it is used twice.
    """

    def load() -> tuple[ByteTokens, PieceTokens, GroupWriter]:
        a, b = ByteTokens(byte_tokenizer), PieceTokens(piece_model)
        return a, b, GroupWriter(len(a.sizes), len(b.sizes))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, writer = held((byte_tokenizer, piece_model), load)
        task = TaskContext.get().partitionId()
        for i, piece in enumerate(in_pieces(batches, size=BLOCK_BYTES)):
            yield _aligned_block(task << 32 | i, piece.column(0), piece.column(1).to_pylist(), a, b, writer if digests else None)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        per_batch, ALIGNED_SCHEMA.format("string" if digests else GROUPS_TYPE)
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many texts each pair of tokens overlaps: `pair`, `count`, and `best`, whether no other pair of its `a` has more."""
    held = aligned.select(F.explode(F.arrays_zip("pairs", "docs")).alias("held"))
    counts = held.groupBy(F.col("held.pairs").alias("pair")).agg(F.sum("held.docs").alias("count"))
    first = F.shiftright("pair", 32)
    highest = counts.groupBy(first.alias("a")).agg(F.max("count").alias("highest"))
    return counts.join(highest, first == F.col("a")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def link_support(aligned: DataFrame) -> DataFrame:
    """How well the links of each text are borne out by all texts.

    `aligned` is a written result of `aligned_tokens`. Returns, for each of its
    rows (`block`, `place`), its number of links `n_links`, how many of them
    are the most frequent ones of their first token, `n_best`, and the sum of
    their pairs' counts, `count_sum`.

    Only distinct pairs leave a block, so even a pair that all texts hold is
    one row for each block when the counts are summed and handed back.
    """
    asked = aligned.select("block", F.posexplode("pairs").alias("code", "pair"))
    answers = asked.join(pair_counts(aligned), "pair").select(F.col("block").alias("asked_by"), "code", "count", "best")

    def per_block(texts: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers["code"].to_numpy())
        count, best = answers["count"].to_numpy()[order], answers["best"].to_numpy()[order].astype(np.int64)
        links, times = texts["links"].combine_chunks(), texts["times"].combine_chunks()
        cuts, code, times = links.offsets.to_numpy(), links.values.to_numpy(), times.values.to_numpy().astype(np.int64)

        def summed(values: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[cuts]))

        sums = [summed(times), summed(times * best[code]), summed(times * count[code])]
        return pa.table([texts["block"], texts["place"], *sums], ["block", "place", "n_links", "n_best", "count_sum"])

    texts = aligned.select("block", "place", "links", "times").groupBy("block")
    return texts.cogroup(answers.groupBy("asked_by")).applyInArrow(per_block, "block long, place int, n_links long, n_best long, count_sum long")
