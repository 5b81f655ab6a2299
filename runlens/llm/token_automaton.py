"""Byte-level BPE encoding and decoding with an automaton compiled from the merges."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.batches import held, in_pieces, int_lists

# Unicode white space; Python's own class holds four control characters more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Every boundary of these parts is one between words, and few parts are ever new.
_PARTS = regex.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# The word pattern of byte-level BPE vocabularies.
_WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
# More of these cost less time and more memory, which each of an executor's Python processes takes.
_MOST_KEPT = 300_000
_WORDS_AT_ONCE = 5_000
_TEXT_BYTES = 1_000_000
_TABLE_BITS = 20
_END = 255


def byte_letters() -> dict[str, int]:
    """The letters that vocabulary files write for bytes: visible Latin-1 stands for itself, other bytes follow from U+0100."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """A deterministic automaton whose arcs are tokens and whose paths are exactly the BPE encodings.

    It starts with one state and an arc for each byte, and grows by a gadget
    for each merge, in order of priority. The gadget of the merge of `a` and
    `b` takes the arc `b` away from the state after `a`, so that the pair can
    no longer be read as two tokens. It adds a state after the new token with
    the arcs that the state after `b` has at that time, and an arc to it
    wherever `a` could be read and then `b`.

    A state thus differs from the one it was copied from by the arcs of later
    gadgets. Only the gadgets are stored; an arc is derived from them when it
    is first asked for and then kept in the transition table.
    """

    def __init__(self, definition: str) -> None:
        """`definition` is the text of a tokenizer file in JSON."""
        parsed = json.loads(definition)
        letters = byte_letters()
        spelled = parsed["model"]["vocab"]
        self.labels = {i: bytes(letters[c] for c in token) for token, i in spelled.items()}
        self.count = max(self.labels) + 1
        self._spell(self.labels)
        # Of each token: the merge that made it (-1 for bytes) and its two halves.
        self.made = np.full(self.count, -1)
        self.left, self.right = np.zeros(self.count, np.int64), np.zeros(self.count, np.int64)
        pairs = []
        for order, merge in enumerate(parsed["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            token, a, b = spelled[left + right], spelled[left], spelled[right]
            pairs.append(a * self.count + b)
            if self.made[token] < 0:
                self.made[token], self.left[token], self.right[token] = order, a, b
        self.gadgets = np.argsort(pairs)
        self.pairs = np.array(pairs, np.int64)[self.gadgets]
        # The transition table: a place holds the last pair that was asked for, doubled, plus 1 if it is an arc.
        self.arcs = np.full(1 << _TABLE_BITS, -1)
        added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.labels |= {i: text.encode() for text, i in added.items()}
        self.added = added
        names = "|".join(map(regex.escape, sorted(added, key=len, reverse=True)))
        self.added_pattern = regex.compile(f"({names})") if added else None
        self.parts: dict[str, bytes] = {}

    def _spell(self, labels: dict[int, bytes]) -> None:
        """Makes a tree of the tokens' bytes: node 1 is the root, and 0 stands for no node."""
        nodes = {b"": 1}
        steps = []
        for label in labels.values():
            for end in range(1, len(label) + 1):
                if label[:end] not in nodes:
                    nodes[label[:end]] = len(nodes) + 1
                    steps.append((nodes[label[: end - 1]], label[end - 1], len(nodes)))
        parents, last, found = np.array(steps).T
        # Nodes that others follow come first: the rows of the rest are never written and so take no memory.
        inner = np.zeros(len(nodes) + 1, bool)
        inner[[0, *parents]] = True
        number = np.empty(len(inner), np.int64)
        number[np.argsort(~inner, kind="stable")] = np.arange(len(inner))
        self.tree = np.zeros((len(inner), 256), np.int32)
        self.tree[number[parents], last] = number[found]
        # The end of a word; no UTF-8 text has this byte.
        self.tree[: inner.sum(), _END] = 0
        self.spelled_at = np.full(len(inner), -1)
        self.spelled_at[number[[nodes[label] for label in labels.values()]]] = list(labels)
        self.sizes = np.zeros(self.count, np.int64)
        self.sizes[list(labels)] = list(map(len, labels.values()))

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Whether each of `tokens` can be read after the token in `states`."""
        asked = states * self.count + tokens
        places = (asked * 0x9E3779B1 >> 12) & (len(self.arcs) - 1)
        known = self.arcs[places]
        new = np.flatnonzero(known >> 1 != asked)
        if len(new):
            known[new] = 2 * asked[new] + self._derive(states[new], tokens[new])
            self.arcs[places[new]] = known[new]
        return (known & 1).astype(bool)

    def _derive(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        # Undoes gadgets from the last to the first; `until` is the first gadget that came too late for a pair.
        result = np.zeros(len(states), bool)
        open_, until = np.arange(len(states)), np.full(len(states), len(self.pairs))
        while len(open_):
            pairs = states * self.count + tokens
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            taken = (self.pairs[at] == pairs) & (self.gadgets[at] < until)
            made_state, made_token = self.made[states], self.made[tokens]
            result[open_[~taken & (made_state < 0) & (made_token < 0)]] = True
            # The new arc exists where its first half could be read after this very gadget had taken its arc away;
            # the new state has the arcs of its second half from before the gadget.
            by_token = (made_token >= 0) & (made_token >= made_state)
            until = np.where(by_token, made_token + 1, made_state)
            states, tokens = np.where(by_token, states, self.right[states]), np.where(by_token, self.left[tokens], tokens)
            left = ~taken & ((made_state >= 0) | (made_token >= 0))
            open_, until, states, tokens = open_[left], until[left], states[left], tokens[left]
        return result

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The tokens of each word, as 32-bit integers.

        Reads all words side by side. Every beginning of a word has exactly one
        path, so the last token of each follows from those of shorter ones.
        """
        data = np.frombuffer(bytes([_END]).join([*words, b""]), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        firsts = np.cumsum(lengths + 1) - lengths - 1
        starts, nodes, size, found = np.arange(len(data)), np.ones(len(data), np.int32), 0, []
        while len(starts):
            nodes = self.tree[nodes, data[starts + size]]
            starts, nodes = starts[nodes > 0], nodes[nodes > 0]
            tokens = self.spelled_at[nodes]
            found.append((starts[tokens >= 0], starts[tokens >= 0] + size, tokens[tokens >= 0]))
            size += 1
        starts, ends, tokens = map(np.concatenate, zip(*found))
        # Places within words, from 0.
        place = np.arange(len(data)) - np.repeat(firsts, lengths + 1)
        order = np.argsort(place[ends], kind="stable")
        starts, ends, tokens = starts[order], ends[order], tokens[order]
        cuts = np.cumsum(np.bincount(place[ends])).tolist()
        last = np.zeros(len(data), np.int64)
        for a, b in zip([0, *cuts], cuts):
            start, end, token = starts[a:b], ends[a:b], tokens[a:b]
            fits = (place[start] == 0) | self.has_arc(last[start - 1], token)
            last[end[fits]] = token[fits]
        is_end = np.zeros(len(data), bool)
        at = (firsts + lengths - 1)[lengths > 0]
        while len(at):
            is_end[at] = True
            sizes = self.sizes[last[at]]
            at = (at - sizes)[sizes <= place[at]]
        path = last[is_end].astype(np.int32).tobytes()
        stops = (4 * np.cumsum(is_end)[firsts + lengths]).tolist()
        return [path[a:b] for a, b in zip([0, *stops], stops)]

    def _learn(self, parts: set[str]) -> dict[str, bytes]:
        """The tokens of parts that were not seen before."""
        split = {part: _WORDS.findall(part) for part in parts}
        words = list(set(chain.from_iterable(split.values())))
        known: dict[str, bytes] = {}
        for at in range(0, len(words), _WORDS_AT_ONCE):
            some = words[at : at + _WORDS_AT_ONCE]
            known.update(zip(some, self.encode_words([w.encode() for w in some])))
        return {part: b"".join(map(known.__getitem__, found)) for part, found in split.items()}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the names of added tokens become those tokens."""
        pieces = [self.added_pattern.split(text) if self.added_pattern else [text] for text in texts]
        # Names of added tokens stand at the odd places.
        parts = [[_PARTS.findall(p) if i % 2 == 0 else [p] for i, p in enumerate(split)] for split in pieces]
        plain = set(chain.from_iterable(chain.from_iterable(split[::2] for split in parts)))
        new = plain - self.parts.keys()
        if len(self.parts) > _MOST_KEPT:
            self.parts = {part: self.parts[part] for part in plain - new}
        known = self.parts
        known.update(self._learn(new))
        names = {name: np.int32(i).tobytes() for name, i in self.added.items()}
        coded = (
            b"".join(b"".join(map((names if i % 2 else known).__getitem__, p)) for i, p in enumerate(split)) for split in parts
        )
        return [np.frombuffer(c, np.int32) for c in coded]

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the arcs, one after the other."""
        return b"".join(map(self.labels.__getitem__, ids.tolist())).decode("utf-8", "replace")


def compiled(definition: str) -> TokenAutomaton:
    """The automaton of a tokenizer file, built once in each process."""
    return held(definition, lambda: TokenAutomaton(definition))


def encode_and_decode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and the text they decode to.

    `definition` is the text of a byte-level BPE tokenizer file in JSON. One
    row (`id`, `ids`, `decoded`) for each row of `docs`, null and repeated ids
    included; a null text counts as empty and has no tokens.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(definition)
        for batch in in_pieces(batches, size=_TEXT_BYTES):
            ids = automaton.encode([text or "" for text in batch.column(1).to_pylist()])
            decoded = pa.array(map(automaton.decode, ids), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), int_lists(ids), decoded], ["id", "ids", "decoded"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        per_batch, "id long, ids array<int>, decoded string"
    )
