"""Text scores against counts in plain Python, and on held-out documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.llm import backoff_model, queries


def plain_scores(rows, weight):
    split = lambda t: [*(t or "").encode().lower().split(), None]
    words, pairs, triples = Counter(), Counter(), Counter()
    for _, text, training in rows:
        if training:
            tokens = split(text)
            words.update(tokens)
            pairs.update(zip([None, *tokens], tokens))
            triples.update(zip([None, *tokens], tokens, tokens[1:]))
    n, v = words.total(), len(words)
    once, twice = (sum(c == k for c in words.values()) for k in (1, 2))
    d = (once + 1) / (once + 2 * twice + 2)
    share = lambda w: (words[w] - d if words[w] else d * v) / n
    result = {}
    for i, text, _ in rows:
        tokens = split(text)
        base = sum(math.log10((words[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens)
        after_one = lambda v, w: (pairs[v, w] + weight * share(w)) / (words[v] + weight)
        after_two = lambda u, v, w: (triples[u, v, w] + weight * after_one(v, w)) / (pairs[u, v] + weight)
        score = math.log10(after_one(None, tokens[0]))
        score += sum(math.log10(after_two(*three)) for three in zip([None, *tokens], tokens, tokens[1:]))
        result[i] = (len(tokens), sum(words[w] > 0 for w in tokens), n, base, score)
    return result


@pytest.mark.parametrize("block_bytes", [8_000_000, 300])
def test_matches_plain_counts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(backoff_model, "BLOCK_BYTES", block_bytes)
    rng = random.Random(2)
    texts = [" ".join(rng.choice("a B b c Ü ü dd e\tf new".split(" ")) for _ in range(rng.randint(0, 60))) for _ in range(40)]
    texts += [None, "", " \n", "never seen", "a " * 900]
    rows = [(i, t, i % 4 != 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean").repartition(3)
    found = backoff_model.score_texts(docs, F.col("training"), prior_weight=3.0).collect()
    wanted = plain_scores(rows, 3.0)
    assert len(found) == len(rows)
    for r in found:
        n_tokens, n_known, n, base, score = wanted[r.id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n_tokens, n_known, n)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score)


def test_followers_of_frequent_pairs_counted_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(backoff_model, "BLOCK_BYTES", 300)
    monkeypatch.setattr(backoff_model, "FOLLOWED_USES", 40)
    rng = random.Random(5)
    texts = [" ".join(f"of the {rng.choice('abcdefghijk')}" for _ in range(rng.randint(1, 30))) for _ in range(60)]
    rows = [(i, t, i % 3 == 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    found = {r.id: r.score for r in backoff_model.score_texts(docs, F.col("training"), prior_weight=3.0).collect()}
    assert found == pytest.approx({i: wanted[-1] for i, wanted in plain_scores(rows, 3.0).items()})


def shuffled_bytes(plan):
    """What the exchanges of an executed plan wrote; one that is used again counts once."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return shuffled_bytes(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return shuffled_bytes(plan.plan())
    if name == "ReusedExchangeExec":
        return 0
    written = plan.metrics().apply("shuffleBytesWritten").value() if name == "ShuffleExchangeExec" else 0
    return written + sum(shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size()))


def test_exchanges_stay_near_the_size_of_the_texts(spark, monkeypatch):
    monkeypatch.setattr(backoff_model, "BLOCK_BYTES", 500_000)
    rng = np.random.default_rng(7)
    ranks = np.minimum(rng.zipf(1.3, 400_000), 200_000).reshape(1000, 400)
    rows = [(i, " ".join(f"w{x:x}" for x in text)) for i, text in enumerate(ranks.tolist())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = backoff_model.score_texts(docs, F.lit(True))
    assert len(scores.collect()) == len(rows)
    written = shuffled_bytes(scores._jdf.queryExecution().executedPlan())
    assert 0 < written < 2 * sum(len(t) for _, t in rows)


def test_the_moves_from_a_state_sum_to_one():
    tokens = np.array([0, 1, 2, 1, 1, 2, 3, 1, 0, 1, 2, 0])  # 0 ends a text, 4 is unknown
    words = np.bincount(tokens, minlength=5)
    pairs, counts = np.unique(np.append(0, tokens[:-1]) * 5 + tokens, return_counts=True)
    totals = backoff_model.Totals(len(tokens), 4, int((words == 1).sum()), int((words == 2).sum()))
    model = backoff_model.BackoffAutomaton.build(words, pairs, counts, totals, 3.0)
    for state in range(5):
        assert (10 ** model.weights(np.full(5, state), np.arange(5))).sum() == pytest.approx(1)


def test_without_training_texts_and_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, None), (1, None)], "doc_id long, text string")
    found = backoff_model.score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert [(r.base_score, r.score, r.train_tokens) for r in found] == [(0.0, 0.0, 0)] * 3
    assert backoff_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_model_beats_word_frequencies_on_held_out_documents(spark, sf001):
    found = queries.text_scores(spark, sf001)
    assert found.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    row = found.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens"), F.count("*")).first()
    assert row[3] > 50 and row[0] > row[1]
