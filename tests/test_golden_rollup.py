"""Rollup queries on eleven hand-made events with hand-worked answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from runlens.operators import analytics, dashboard
from runlens.operators.rollup import merge_rollup, minute_rollup
from runlens.schema import ROLLUP_DIMENSIONS, ROLLUP_METRICS
from tests.fixtures import GOLDEN_AS_OF, golden_events, naive_rows, ts

AS_OF = GOLDEN_AS_OF


@pytest.fixture(scope="module")
def rollup(spark):
    return minute_rollup(golden_events(spark)).cache()


def test_rollup_merges_shared_keys(rollup):
    rows = naive_rows(rollup)
    assert len(rows) == 10
    merged = [r for r in rows if r[2] == "task_a"]
    assert merged == [(ts("2024-01-02 11:59:00"), "agent_1", "task_a", "tr_a", "m1", "web_search", "success", 2, 301, 40, 60)]
    assert sum(r[7] for r in rows) == 11


def test_traffic_last_hour_newest_first(rollup):
    got = naive_rows(analytics.traffic_last_hour(rollup, AS_OF))
    assert got == [(ts("2024-01-02 12:05:00"), 1), (ts("2024-01-02 11:59:00"), 3), (ts("2024-01-02 11:01:00"), 1)]


def test_errors(rollup):
    assert naive_rows(analytics.errors_last_day(rollup, AS_OF)) == [("error", 4), ("timeout", 2)]
    assert sorted(naive_rows(analytics.errors_all_time(rollup))) == [("error", 5), ("timeout", 2)]


def test_latency_by_model(rollup):
    got = naive_rows(analytics.latency_by_model(rollup, AS_OF))
    assert [r[0] for r in got] == ["m2", "m1"]
    assert got[0][1] == pytest.approx(2033.8333333, rel=1e-9) and got[0][2] == 6
    assert got[1][1] == pytest.approx(400.0) and got[1][2] == 4
    weighted = dict((r[0], r[1]) for r in naive_rows(analytics.latency_by_model(rollup, AS_OF, weighted=True)))
    assert weighted["m1"] == pytest.approx(337.75)


def test_latency_all_time(rollup):
    got = dict(naive_rows(analytics.latency_all_time(rollup)))
    assert got["m1"] == pytest.approx(512.75)
    assert got["m2"] == pytest.approx(2033.8333333)


def test_model_breakdown_and_usage(rollup):
    got = naive_rows(analytics.model_breakdown(rollup, "m1", AS_OF))
    assert got == [("web_search", "success", 3, 65, 95, 100.0), (None, "error", 1, 50, 0, 1000.0)]
    usage = sorted(naive_rows(analytics.model_usage_all_time(rollup, "m1")), key=str)
    assert usage == sorted([("web_search", 3, 65, 95), ("execute_code", 1, 15, 0), (None, 1, 50, 0)], key=str)
    assert naive_rows(analytics.model_breakdown(rollup, "M1", AS_OF)) == []


def test_agent_breakdown_and_usage(rollup):
    got = sorted(naive_rows(analytics.agent_breakdown(rollup, "agent_1", AS_OF)))
    assert got == sorted(
        [("m1", "success", 2, 150.0, 40, 60), ("m1", "error", 1, 1000.0, 50, 0), ("m2", "error", 1, 303.0, 90, 0)]
    )
    usage = sorted(naive_rows(analytics.agent_usage_all_time(rollup, "agent_3")))
    assert usage == [("m1", "error", 1), ("m2", "error", 2), ("m2", "timeout", 1)]
    assert naive_rows(analytics.agent_usage_all_time(rollup, "agent_o'x")) == [("m1", "success", 1)]


def test_all_models_and_agents_agree_with_single(rollup):
    every = naive_rows(analytics.model_breakdown_all_models(rollup, AS_OF))
    assert sorted([r[1:] for r in every if r[0] == "m1"], key=str) == sorted(
        naive_rows(analytics.model_breakdown(rollup, "m1", AS_OF)), key=str
    )
    agents = naive_rows(analytics.agent_breakdown_all_agents(rollup, AS_OF))
    assert sorted(r[1:] for r in agents if r[0] == "agent_1") == sorted(
        naive_rows(analytics.agent_breakdown(rollup, "agent_1", AS_OF))
    )


def test_dashboard_summary(rollup):
    got = naive_rows(dashboard.dashboard_summary(rollup, AS_OF))
    assert got == [(5, 6, 120.0, "up", 1217, 2, 60.0)]


def test_dashboard_summary_empty(rollup):
    empty = rollup.limit(0)
    assert naive_rows(dashboard.dashboard_summary(empty, AS_OF)) == [(0, 0, 0.0, "down", 0, 0, 0.0)]
    cards = naive_rows(dashboard.dashboard_cards(dashboard.dashboard_summary(empty, AS_OF)))
    assert cards == [("0", "0%", "down", "0 ms", "0")]


def test_dashboard_cards(rollup):
    cards = naive_rows(dashboard.dashboard_cards(dashboard.dashboard_summary(rollup, AS_OF)))
    assert cards == [("5", "120.0%", "up", "1217 ms", "2")]


def test_latency_table_and_error_distribution(rollup):
    assert naive_rows(dashboard.latency_table(rollup, AS_OF)) == [("m2", 2034, 6), ("m1", 400, 4)]
    shares = naive_rows(dashboard.error_distribution(rollup, AS_OF))
    assert [(s, n) for s, n, _ in shares] == [("error", 4), ("timeout", 2)]
    assert shares[0][2] == pytest.approx(2 / 3) and shares[1][2] == pytest.approx(1 / 3)


def test_traffic_series_labels(rollup):
    got = naive_rows(dashboard.traffic_series(rollup, AS_OF))
    assert got == [
        (ts("2024-01-02 11:01:00"), "11:01", 1),
        (ts("2024-01-02 11:59:00"), "11:59", 3),
        (ts("2024-01-02 12:05:00"), "12:05", 1),
    ]


def test_json_export_keeps_nulls_and_utc_times(rollup):
    import json

    rows = naive_rows(dashboard.api_json_export(rollup, AS_OF, "m1", "agent_1"))
    by_route = {}
    for route, text in rows:
        by_route.setdefault(route, []).append(json.loads(text))
    assert {"time_bucket": "2024-01-02T12:05:00.000Z", "requests": 1} in by_route["traffic"]
    null_tool = [o for o in by_route["model"] if o["tool"] is None]
    assert null_tool and set(null_tool[0]) == {
        "tool",
        "status",
        "usage_count",
        "total_input_tokens",
        "total_output_tokens",
        "avg_latency_ms",
    }
    assert len(by_route["agent"]) == 3 and len(by_route["latency"]) == 2


def test_time_zone_of_session_does_not_matter(spark, rollup):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = naive_rows(analytics.traffic_last_hour(rollup, AS_OF))
        labels = [r[1] for r in naive_rows(dashboard.traffic_series(rollup, AS_OF))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[1] for r in got] == [1, 3, 1]
    assert labels == ["11:01", "11:59", "12:05"]


def test_figures_from_batch_changes_equal_direct_figures(spark):
    events = golden_events(spark)
    # Three batches; golden rows 1 and 2 share a key and land in different
    # batches, and the third batch repeats row 2, so merged rows change.
    batches = [
        events.where(F.col("latency_ms").isin(100, 1000, 5000, 400)),
        events.where(F.col("latency_ms").isin(201, 50, 303, 700)),
        events.where(F.col("latency_ms").isin(600, 900, 201)),
    ]
    stored = None
    changes = None
    for batch in batches:
        rolled = minute_rollup(batch)
        prior = stored if stored is not None else rolled.limit(0)
        step = dashboard.figure_changes(rolled, prior)
        changes = step if changes is None else changes.unionByName(step)
        stored = rolled if stored is None else stored.unionByName(rolled)
    figures = dashboard.figures_from_changes(changes, AS_OF)
    assert naive_rows(figures["summary"]) == naive_rows(dashboard.dashboard_summary(stored, AS_OF))
    assert naive_rows(figures["traffic"]) == naive_rows(analytics.traffic_last_hour(stored, AS_OF))
    assert naive_rows(figures["errors"]) == naive_rows(analytics.errors_last_day(stored, AS_OF))
    got = naive_rows(figures["latency"])
    want = naive_rows(analytics.latency_by_model(stored, AS_OF))
    assert [(m, n) for m, _, n in got] == [(m, n) for m, _, n in want]
    assert [a for _, a, _ in got] == pytest.approx([a for _, a, _ in want])


def test_premerged_input_gives_the_same_answers(spark, rollup):
    # The golden rollup split into partial rows: each row as two halves.
    key = ["time_bucket", *ROLLUP_DIMENSIONS]
    upper = [(F.col(m) - F.floor(F.col(m) / 2)).cast("long").alias(m) for m in ROLLUP_METRICS]
    lower = [F.floor(F.col(m) / 2).cast("long").alias(m) for m in ROLLUP_METRICS]
    halves = rollup.select(*key, *upper).unionByName(rollup.select(*key, *lower))
    whole = merge_rollup(halves).cache()
    pairs = [
        (analytics.latency_by_model(halves, AS_OF), analytics.latency_by_model(whole, AS_OF, premerged=True)),
        (analytics.model_breakdown(halves, "m1", AS_OF), analytics.model_breakdown(whole, "m1", AS_OF, premerged=True)),
        (analytics.agent_breakdown_all_agents(halves, AS_OF),
         analytics.agent_breakdown_all_agents(whole, AS_OF, premerged=True)),
        (dashboard.dashboard_summary(halves, AS_OF), dashboard.dashboard_summary(whole, AS_OF, premerged=True)),
        (analytics.latency_all_time(halves), analytics.latency_all_time(whole, premerged=True)),
    ]
    for split, direct in pairs:
        assert sorted(naive_rows(split), key=repr) == sorted(naive_rows(direct), key=repr)
    assert sorted(naive_rows(dashboard.dashboard_summary(halves, AS_OF))) == [(5, 6, 120.0, "up", 1217, 2, 60.0)]
