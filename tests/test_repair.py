"""Events missing from the raw table, copies within it, and dead letters with a sound body."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from runlens.operators import history
from runlens.plans import lake_queries, wire_queries
from runlens.schema import EVENT_FIELDS
from runlens.sources.lake import EventTable

ROW = "event_time long, agent_id string, task_id string, trace_id string, model string, tool string, status string, "
ROW += "latency_ms long, input_tokens int, output_tokens int, error_code string"


def events(spark, *rows):
    """Made-up events that differ in the agent, the tool and the error code."""
    full = [(1000, agent, "t", None, "m", tool, "error", 5, 1, 2, code) for agent, tool, code in rows]
    return spark.createDataFrame(full, ROW)


def test_missing_events_counts_copies(spark):
    good = events(spark, ("a", None, None), ("a", None, "E1"), ("a", None, None), ("b", "x", None), ("B", "x", None))
    current = events(spark, ("a", None, "E9"), ("b", "x", None), ("b", "x", None), ("c", None, None))
    found = history.missing_events(good, current).collect()
    assert sorted((r.agent_id, r.error_code) for r in found) == [("B", None), ("a", "E1"), ("a", "E1")]
    assert {r.event_timestamp.timestamp() for r in found} == {1.0}


def test_one_row_per_event_keeps_the_earliest_commit(spark):
    rows = events(spark, ("a", None, None), ("a", None, "E1"), ("a", "x", None), ("z", None, None))
    rows = rows.withColumn("event_timestamp", F.timestamp_millis("event_time")).withColumn(
        "commit_id", F.when(F.col("agent_id") == "z", 9).when(F.col("error_code") == "E1", 1).otherwise(2).cast("long")
    )
    at = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    commits = spark.createDataFrame([(1, at + dt.timedelta(hours=1)), (2, at)], "commit_id long, committed_at timestamp")
    found = history.one_row_per_event(rows, commits).collect()
    assert sorted((r.tool or "", r.error_code, r.commit_id) for r in found) == [("", "E1", 2), ("x", None, 2)]


def test_backfill_appends_once(spark, sf0001, scratch):
    table = EventTable(spark, scratch).create_if_missing()
    table.add_column("error_code", "string")
    good = wire_queries.decode_versions(spark, sf0001).select(*EVENT_FIELDS).collect()
    first = lake_queries.backfill_missing_events(spark, sf0001, location=scratch)
    assert sorted(map(str, first.select(*EVENT_FIELDS).collect())) == sorted(map(str, good))
    assert lake_queries.backfill_missing_events(spark, sf0001, location=scratch).count() == 0
    assert EventTable(spark, scratch).current().count() == len(good)


def test_recovered_letters_are_sound_and_appended(spark, sf001, scratch):
    table = EventTable(spark, f"{scratch}/table").create_if_missing()
    table.add_column("error_code", "string")
    found = lake_queries.recover_dead_letters(spark, sf001, location=f"{scratch}/table", out=f"{scratch}/letters").collect()
    letters = {(r.partition, r.offset): r for r in wire_queries.split_dead_letters(spark, sf001).collect()}
    wanted = {k for k, r in letters.items() if r.reason in ("bad_magic", "unknown_schema")}
    assert wanted and {(r.partition, r.offset) for r in found} >= wanted
    for r in found:
        value = bytes(letters[r.partition, r.offset].value)
        assert r.agent_id.encode() in value[5:] and r.model.encode() in value[5:]
    assert EventTable(spark, f"{scratch}/table").current().count() == len(found)
    left = spark.read.parquet(f"{scratch}/letters").where("not recovered").count()
    assert left + len(found) == wire_queries.split_dead_letters(spark, sf001).count()


def test_maintenance_in_place(spark, sf0001, scratch):
    lake_queries.backfill_missing_events(spark, sf0001, location=EventTable(spark, scratch).attach(
        f"{sf0001}/agent_events.parquet", f"{sf0001}/commits.parquet").root)
    before = EventTable(spark, scratch).current()
    rows = sorted(map(str, before.collect()))
    first = lake_queries.maintain_event_table(spark, sf0001, location=scratch).collect()
    assert first[-1].total_rows == len(rows)
    assert sorted(map(str, EventTable(spark, scratch).current().collect())) == rows
    assert lake_queries.maintain_event_table(spark, sf0001, location=scratch).collect() == first
