"""Queries whose result is not fixed to the row: any rows, the newest rows, and
percentiles within a rank error, each held against a plain search."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from runlens.plans import lake_queries
from runlens.sources import tables
from runlens.sources.latency_summaries import latency_percentiles_between, summarise_new_events
from tests.fixtures import epoch_ms


@pytest.fixture(scope="module")
def current(spark, sf001):
    return lake_queries.current_events(spark, sf001).collect()


def assert_percentiles(found, rows, error):
    latencies = defaultdict(list)
    for r in rows:
        latencies[r.model, r.status].append(r.latency_ms)
    assert [(r.model, r.status) for r in found] == sorted(latencies)
    for r in found:
        group = latencies[r.model, r.status]
        n = len(group)
        assert r.events == n
        for q, value in ((0.95, r.p95_latency_ms), (0.99, r.p99_latency_ms)):
            below, through = sum(v < value for v in group), sum(v <= value for v in group)
            assert through > below
            assert below <= q * n + error * n + 1 and through >= q * n - error * n - 1


def test_browse_returns_rows_of_the_table(spark, sf001, current):
    found = lake_queries.browse_events(spark, sf001, n=50).collect()
    assert len(found) == 50 and not Counter(found) - Counter(current)


def test_latest_events_are_the_newest(spark, sf001, current):
    found = lake_queries.latest_events(spark, sf001, n=50).collect()
    newest = sorted((r.event_timestamp for r in current), reverse=True)[:50]
    assert [r.event_timestamp for r in found] == newest and not Counter(found) - Counter(current)


def test_approximate_percentiles(spark, sf001, current):
    assert_percentiles(lake_queries.latency_percentiles_approx(spark, sf001).collect(), current, 0.001)


def test_percentiles_of_a_window_from_summaries(spark, sf001, scratch, current):
    events, commits = tables.agent_events(spark, sf001), tables.commits(spark, sf001)
    # In three updates, as events and late events arrive.
    middle = commits.agg(F.percentile("commit_id", F.lit(0.5))).first()[0]
    for some in (commits.limit(0), commits.where(F.col("commit_id") <= middle), commits):
        summarise_new_events(events, some, scratch)
    assert not summarise_new_events(events, commits, scratch)
    hours = ("2025-03-03 06:00:00", "2025-03-05 18:00:00")
    inside = [r for r in current if epoch_ms(hours[0]) <= r.event_time < epoch_ms(hours[1])]
    assert_percentiles(latency_percentiles_between(spark, scratch, *hours).collect(), inside, 0.002)
    assert lake_queries.latency_window_percentiles(spark, sf001, *hours[::-1]).count() == 0
