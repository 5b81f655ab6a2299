"""Properties that must hold however deliveries are split into batches:
merging partial rollup rows gives the rollup of all deliveries, and summed
per-batch figure changes give the figures of the fully merged rollup."""

from __future__ import annotations

from functools import reduce

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runlens.operators import analytics, dashboard
from runlens.operators.rollup import merge_rollup, minute_rollup
from tests.fixtures import GOLDEN_AS_OF, golden_events, naive_rows

ROWS = 11
BATCHES = 3

# Every golden row is delivered once, some twice (a producer retry); each
# delivery lands in one of three batches.
deliveries = st.lists(st.integers(0, ROWS - 1), max_size=3).flatmap(
    lambda repeats: st.tuples(
        st.just(list(range(ROWS)) + repeats),
        st.lists(st.integers(0, BATCHES - 1), min_size=ROWS + len(repeats), max_size=ROWS + len(repeats)),
    )
)


@pytest.fixture(scope="module")
def numbered(spark):
    events = golden_events(spark).withColumn("n", F.monotonically_increasing_id()).cache()
    ids = [r["n"] for r in events.orderBy("n").collect()]
    return events, ids


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(deliveries)
def test_any_split_gives_the_same_rollup_and_figures(numbered, case):
    events, ids = numbered
    rows, batch_of = case

    def frame(indices):
        return reduce(lambda a, b: a.unionByName(b), [events.where(F.col("n") == ids[i]) for i in indices]).drop("n")

    stored = None
    changes = None
    for b in range(BATCHES):
        chosen = [rows[k] for k in range(len(rows)) if batch_of[k] == b]
        if not chosen:
            continue
        rolled = minute_rollup(frame(chosen))
        step = dashboard.figure_changes(rolled, stored if stored is not None else rolled.limit(0))
        changes = step if changes is None else changes.unionByName(step)
        stored = rolled if stored is None else stored.unionByName(rolled)
    want = minute_rollup(frame(rows))
    assert sorted(naive_rows(merge_rollup(stored)), key=repr) == sorted(naive_rows(want), key=repr)
    figures = dashboard.figures_from_changes(changes, GOLDEN_AS_OF)
    assert naive_rows(figures["summary"]) == naive_rows(dashboard.dashboard_summary(want, GOLDEN_AS_OF))
    assert naive_rows(figures["errors"]) == naive_rows(analytics.errors_last_day(want, GOLDEN_AS_OF))
    assert naive_rows(figures["traffic"]) == naive_rows(analytics.traffic_last_hour(want, GOLDEN_AS_OF))
