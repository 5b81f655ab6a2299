"""Updates of the raw table keep its history, and a second one writes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from runlens.plans import lake_queries
from runlens.sources import tables
from runlens.sources.lake import EventTable
from tests.oracle import spark_rows


def attached(spark, folder: str, root: str) -> EventTable:
    return EventTable(spark, root).attach(tables.table_path(folder, "agent_events"), tables.table_path(folder, "commits"))


def test_updates_keep_history_and_settle(spark, odd, scratch):
    table = attached(spark, odd, scratch)
    at = lake_queries.TRAVEL_TIME
    others = [c for c in table.columns() if c not in ("model", "tool", "status")]
    before = sorted(spark_rows(table.as_of(at).select(others)), key=str)
    for job in (lake_queries.unify_spellings, lake_queries.fill_event_costs):
        first = sorted(spark_rows(job(spark, odd, location=scratch)), key=str)
        changes = len(EventTable(spark, scratch).changes())
        assert sorted(spark_rows(job(spark, odd, location=scratch)), key=str) == first
        assert len(EventTable(spark, scratch).changes()) == changes
        assert sorted(spark_rows(EventTable(spark, scratch).as_of(at).select(others)), key=str) == before


def test_only_days_with_changes_are_written(spark, odd, scratch):
    table = attached(spark, odd, scratch)
    table.compact()
    day = F.to_date(F.timestamp_millis("event_time")) == F.lit("2025-03-03").cast("date")
    table.update(lambda rows: rows.withColumn("changed", day & (F.col("tool") != "x")).withColumn("tool", F.when(day, "x").otherwise(F.col("tool"))))
    assert table.changes()[-1]["detail"]["days"] == ["2025-03-03"]
    assert table.current().where(day).select("tool").distinct().collect() == [("x",)]
    assert table.current().count() == lake_queries.current_events(spark, odd).count()
