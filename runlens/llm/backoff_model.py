"""Log-probabilities of texts under an n-gram model of the same corpus."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.exchange import (
    ANSWER,
    ANSWER_FIELDS,
    REQUEST,
    answered,
    answers_to,
    in_blocks,
    mix,
    packed,
    range_of,
    request,
    to_planes,
    totals_of,
    unpacked,
)

# Weight of the word frequencies against the counts of words that followed a word.
PRIOR_WEIGHT = 20.0
BASE_COUNT = 0.1
# Text bytes of a block; a task holds about twenty times as much while it works.
BLOCK_BYTES = 5_000_000
# A word pair whose words have fewer uses than this has all its followers counted by one task.
FOLLOWED_USES = 1_000_000
# No word holds a space, so this names the end of a text (and, as a state, its start).
_END = b" "
_FIELDS = pa.schema(
    [("id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()),
     ("base_score", pa.float64()), ("score", pa.float64())]
)
RESULT = "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"

# What a block tells of a word: uses in its training texts and in its other texts.
_USES = np.dtype([("learnt", np.int64), ("other", np.int64)])
# What it learns: uses in all training texts, the word's number, and how often all uses hold FOLLOWED_USES.
_FACTS = np.dtype([("count", np.int64), ("number", np.int64), ("shares", np.int64)])
_SEQUENCE_FIELDS = pa.schema(
    [("key_range", pa.int32()), ("block", pa.int64()), ("state_steps", pa.binary()), ("words", pa.binary()),
     ("followers", pa.binary()), ("next_words", pa.binary()), ("pair_counts", pa.binary()), ("triple_counts", pa.binary())]
)
_SEQUENCES = (
    "key_range int, block long, state_steps binary, words binary, followers binary, next_words binary, "
    "pair_counts binary, triple_counts binary"
)


class Totals(NamedTuple):
    """Of the training texts: tokens, distinct words, and words seen once and twice."""

    tokens: int
    words: int
    once: int
    twice: int


@dataclass
class BackoffAutomaton:
    """The part of the model that a block of texts can reach.

    Word `i` of the block is a state: what has been read ends with it. An arc
    leads from a state to each word seen after it. Where there is no such arc,
    the failure arc leads to the root, which has an arc for every word. All
    weights are log10 probabilities; each state's arcs, with those it reaches
    by failing, sum to one.
    """

    root: np.ndarray
    failure: np.ndarray
    pairs: np.ndarray
    arcs: np.ndarray

    @classmethod
    def build(
        cls, word_counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, totals: Totals, weight: float
    ) -> BackoffAutomaton:
        """`pairs` holds state * words + next word, in ascending order."""
        if totals.tokens == 0:
            nothing = np.zeros(len(word_counts))
            return cls(nothing, nothing, pairs[:0], nothing[:0])
        # Absolute discounting leaves to unknown words what it takes from known ones.
        discount = (totals.once + 1) / (totals.once + 2 * totals.twice + 2)
        known = word_counts > 0
        shares = np.where(known, word_counts - discount, discount * totals.words) / totals.tokens
        seen = pair_counts > 0
        pairs, pair_counts = pairs[seen], pair_counts[seen]
        state, word = np.divmod(pairs, max(len(word_counts), 1))
        arcs = np.log10((pair_counts + weight * shares[word]) / (word_counts[state] + weight))
        return cls(np.log10(shares), np.log10(weight / (word_counts + weight)), pairs, arcs)

    def weights(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The weight of each move; the word read is the next state."""
        failed = self.failure[states] + self.root[words]
        if not len(self.pairs):
            return failed
        move = states * len(self.root) + words
        at = np.minimum(np.searchsorted(self.pairs, move), len(self.pairs) - 1)
        return np.where(self.pairs[at] == move, self.arcs[at], failed)

    def longer_weights(self, lower: np.ndarray, state_counts: np.ndarray, counts: np.ndarray, weight: float) -> np.ndarray:
        """The weights of moves from states of two words, where `lower` are those from the last word alone.

        Without such an arc in the training texts, this is the failure arc's weight and the lower one.
        """
        return np.log10((counts + weight * 10**lower) / (state_counts + weight))


class Tokens:
    """The texts of a block as word numbers, each text closed by the end sign."""

    def __init__(self, texts: list[bytes | None]) -> None:
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        end = numbers[_END]
        parts = []
        for text in texts:
            words = (text or b"").lower().split()
            words.append(_END)
            parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        self.lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        self.words = np.concatenate(parts)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.states = np.empty_like(self.words)
        self.states[1:] = self.words[:-1]
        self.states[self.starts] = end
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))

    def reorder(self, order: np.ndarray) -> None:
        """Numbers the words anew: `order` lists their present numbers."""
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.words, self.states, self.hashes = place[self.words], place[self.states], self.hashes[order]


class Sequences:
    """The distinct word pairs and triples of a block, and the ranges that count them.

    A pair goes to the range of its hash, and the words that follow it go along,
    so that a triple costs one word. Where a pair may be very frequent, its
    followers are dealt over several ranges, and each of those gets the pair too.
    `entries` are the pairs of all ranges, one range after the other.
    """

    def __init__(self, tokens: Tokens, facts: np.ndarray, ranges: int) -> None:
        """`facts` describes the words of `tokens`, in ascending order of their corpus-wide numbers."""
        size = len(facts)
        self.numbers, self.ranges = facts["number"], ranges
        self.pairs, self.pair_of = np.unique(tokens.states * size + tokens.words, return_inverse=True)
        # A text's first word has no pair before it, so it takes part in no triple.
        self.later = np.ones(len(tokens.words), bool)
        self.later[tokens.starts] = False
        self.before = self.pair_of[np.flatnonzero(self.later) - 1]
        triples, self.triple_of = np.unique(self.before * size + tokens.words[self.later], return_inverse=True)
        pair, follower = np.divmod(triples, size)
        state, word = np.divmod(self.pairs, size)
        home = range_of(mix(*(self.numbers[x].astype(np.uint64) for x in (state, word))), ranges)
        spread = np.minimum(1 + np.minimum(facts["shares"][state], facts["shares"][word]), ranges)
        key_range = (home[pair] + self.numbers[follower] % spread[pair]) % ranges
        count = len(self.pairs)
        away = key_range != home[pair]
        others, other = np.unique(key_range[away] * count + pair[away], return_inverse=True)
        entries = np.concatenate([home * count + np.arange(count), others])
        order = np.argsort(entries)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.entries, self.home = entries[order], place[:count]
        triple_entry = self.home[pair]
        triple_entry[away] = place[count:][other]
        self.by_entry = np.argsort(triple_entry * len(triples) + np.arange(len(triples)))
        self.followers = np.bincount(triple_entry, minlength=len(self.entries))
        self.next_words = self.numbers[follower[self.by_entry]]

    def requests(self, block: int, learnt: np.ndarray) -> pa.Table:
        """Asks every range for its counts, and tells it those of the block's own training texts."""
        pair_counts = np.zeros(len(self.entries), np.int64)
        pair_counts[self.home] = np.bincount(self.pair_of[learnt], minlength=len(self.pairs))
        triple_counts = np.bincount(self.triple_of[learnt[self.later]], minlength=len(self.by_entry))[self.by_entry]
        key_range, pair = np.divmod(self.entries, len(self.pairs))
        state, word = (self.numbers[x] for x in np.divmod(self.pairs[pair], len(self.numbers)))
        cuts = np.searchsorted(key_range, np.arange(self.ranges + 1))
        next_cuts = np.append(0, np.cumsum(self.followers))[cuts]
        rows = []
        for i in range(self.ranges):
            own, following = slice(cuts[i], cuts[i + 1]), slice(next_cuts[i], next_cuts[i + 1])
            steps = np.diff(state[own], prepend=0)
            parts = [steps, word[own], self.followers[own], self.next_words[following], pair_counts[own], triple_counts[following]]
            rows.append([i, block, *map(packed, parts)])
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SEQUENCE_FIELDS)], schema=_SEQUENCE_FIELDS)

    def counts(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The corpus-wide counts of the block's pairs and triples."""
        triple_counts = np.empty(len(self.by_entry), np.int64)
        triple_counts[self.by_entry] = answers_to(answers, 3, np.int64)
        return answers_to(answers, 2, np.int64)[self.home], triple_counts


def _sums(entry: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    sums = np.zeros(entry.max(initial=-1) + 1, np.int64)
    np.add.at(sums, entry, numbers)
    return sums


def _word_facts(keys: np.ndarray, numbers: np.ndarray, followed_uses: int) -> np.ndarray:
    """Counts of words, and their places in a range from the most used word on."""
    distinct, entry = np.unique(keys, return_inverse=True)
    facts = np.empty(len(distinct), _FACTS)
    facts["count"] = _sums(entry, numbers["learnt"])
    uses = facts["count"] + _sums(entry, numbers["other"])
    facts["number"][np.argsort(-uses, kind="stable")] = np.arange(len(distinct))
    facts["shares"] = uses // followed_uses
    return facts[entry]


def _totals(keys: np.ndarray, answers: np.ndarray) -> np.ndarray:
    _, first = np.unique(keys, return_index=True)
    counts = answers["count"][first]
    return np.array([counts.sum(), (counts > 0).sum(), (counts == 1).sum(), (counts == 2).sum()], np.int64)


def _sequence_counts(table: pa.Table) -> pa.Table:
    """Adds up the counts of all blocks in one range: a row of pairs and a row of triples for each block."""
    column = lambda name: [unpacked(x.as_py()) for x in table.column(name)]
    joined = lambda name: np.concatenate(column(name))
    states = [np.cumsum(x, dtype=np.uint64) for x in column("state_steps")]
    pair_cuts = np.cumsum([len(x) for x in states])[:-1]
    # No two pairs of numbers below two billion have the same hash.
    pair = np.unique(mix(np.concatenate(states), joined("words").astype(np.uint64)), return_inverse=True)[1]
    del states
    next_words = column("next_words")
    triple_cuts = np.cumsum([len(x) for x in next_words])[:-1]
    next_words = np.concatenate(next_words).astype(np.int64)
    triples = np.repeat(pair, joined("followers")) * (next_words.max(initial=0) + 1) + next_words
    del next_words
    triple = np.unique(triples, return_inverse=True)[1]
    del triples
    answers = []
    for entry, counts, cuts in ((pair, "pair_counts", pair_cuts), (triple, "triple_counts", triple_cuts)):
        answers += map(to_planes, np.split(_sums(entry, joined(counts).astype(np.int64))[entry], cuts))
    blocks, ranges = (table.column(c).to_pylist() * 2 for c in ("block", "key_range"))
    steps = np.repeat([2, 3], table.num_rows)
    columns = [blocks, steps, ranges, answers, [b""] * len(answers)]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ANSWER_FIELDS)], schema=ANSWER_FIELDS)


def score_texts(
    docs: DataFrame,
    training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    prior_weight: float = PRIOR_WEIGHT,
) -> DataFrame:
    """Scores every text under a model of the texts for which `training` is true.

    Words are separated by ASCII white space, A-Z are lower-cased, and each
    text ends with an end token. Returns one row for each row of `docs`:
    `id`, `n_tokens`, `n_known` (tokens that training texts have),
    `train_tokens` (all tokens of training texts), `base_score` (word
    frequencies with 0.1 added to each count) and `score` (the backoff model),
    both log10 probabilities of the whole text. A word that no training text
    has counts as the unknown word. A null text counts as empty, a null
    `training` as false; null and repeated ids are scored like others. Without
    training texts both scores are 0.

    The model grows with the corpus and no machine holds all of it: a block of
    texts asks for the counts of its own words, then for those of its word pairs
    and triples, builds the automaton from them and follows it from left to right.
    The first answers also number all words of the corpus, frequent ones first.
    Pairs and triples travel as these numbers, which take less than half the
    space of hashes.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("binary").alias("body"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    texts, ranges = in_blocks(texts, "id", texts.agg(F.sum(F.length("body"))).first()[0] or 0, BLOCK_BYTES)

    def count_words(table: pa.Table) -> pa.Table:
        tokens = Tokens(table.column("body").to_pylist())
        learnt = np.repeat(table.column("training").to_numpy(), tokens.lengths)
        uses = np.empty(len(tokens.hashes), _USES)
        uses["learnt"] = np.bincount(tokens.words[learnt], minlength=len(uses))
        uses["other"] = np.bincount(tokens.words[~learnt], minlength=len(uses))
        order = np.argsort(tokens.hashes)
        return request(table.column("block")[0].as_py(), 1, tokens.hashes[order], uses[order], ranges)

    def numbered(table: pa.Table, answers: pa.Table) -> tuple[Tokens, np.ndarray]:
        """The texts and what is known of their words, in ascending order of the numbers that words have in all blocks."""
        tokens = Tokens(table.column("body").to_pylist())
        tokens.reorder(np.argsort(tokens.hashes))
        facts = answers_to(answers, 1, _FACTS)
        facts["number"] = facts["number"] * ranges + range_of(tokens.hashes, ranges)
        order = np.argsort(facts["number"])
        tokens.reorder(order)
        return tokens, facts[order]

    def count_sequences(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, facts = numbered(table, answers)
        learnt = np.repeat(table.column("training").to_numpy(), tokens.lengths)
        return Sequences(tokens, facts, ranges).requests(table.column("block")[0].as_py(), learnt)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, facts = numbered(table, answers)
        sequences = Sequences(tokens, facts, ranges)
        word_counts = facts["count"]
        pair_counts, triple_counts = sequences.counts(answers)
        total = Totals(*totals_of(answers, 1).tolist())
        model = BackoffAutomaton.build(word_counts, sequences.pairs, pair_counts, total, prior_weight)
        scores = model.weights(*np.divmod(sequences.pairs, len(facts)))[sequences.pair_of]
        scores[sequences.later] = model.longer_weights(
            scores[sequences.later], pair_counts[sequences.before], triple_counts[sequences.triple_of], prior_weight
        )
        base = np.log10((word_counts + BASE_COUNT) / (total.tokens + BASE_COUNT * (total.words + 1)))
        per_text = lambda values: np.add.reduceat(values, tokens.starts)
        columns = [
            table.column("id").combine_chunks(),
            tokens.lengths,
            per_text((word_counts > 0)[tokens.words].astype(np.int64)),
            np.full(len(tokens.lengths), total.tokens),
            per_text(base[tokens.words]),
            per_text(scores),
        ]
        return pa.Table.from_arrays([pa.array(c) for c in columns], schema=_FIELDS)

    blocks = texts.groupBy("block")
    word_facts = partial(_word_facts, followed_uses=FOLLOWED_USES)
    words = answered(blocks.applyInArrow(count_words, REQUEST), _USES, word_facts, _totals)
    asked = blocks.cogroup(words.groupBy("block")).applyInArrow(count_sequences, _SEQUENCES)
    counts = asked.groupBy("key_range").applyInArrow(_sequence_counts, ANSWER)
    return blocks.cogroup(words.unionByName(counts).groupBy("block")).applyInArrow(score, RESULT)
