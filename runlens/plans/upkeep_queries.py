"""Upkeep of the rollup store: compaction, and repair of hours that drifted from the raw table.

Both change a store in place. Without ``location`` they first fill a new store
under the session's shared folder with the stored ``rollup_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators.history import current_events
from runlens.operators.rollup import minute_rollup
from runlens.plans import lake_queries, rollup_queries
from runlens.session import new_run_dir
from runlens.sources import tables
from runlens.sources.rollup_store import RollupStore

REPAIR_FROM = "2025-03-04 00:00:00"
REPAIR_TO = "2025-03-05 00:00:00"


def _store(spark: SparkSession, folder: str, location: str | None) -> RollupStore:
    if location:
        return RollupStore(spark, location)
    store = RollupStore(spark, new_run_dir(spark, "rollup-store"))
    store.write(tables.rollup_rows(spark, folder))
    return store


def rollup_store_compaction(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Sum the store's partial rows so that each key is one row, hour by hour; returns the rows as stored."""
    store = _store(spark, folder, location)
    store.compact()
    return store.read(merged=False)


ROLLUP_STORE_COMPACTION_SQL = rollup_queries.MERGE_ROLLUP_ROWS_SQL


def repair_rollup_hours(
    spark: SparkSession, folder: str, from_hour=REPAIR_FROM, to_hour=REPAIR_TO, location: str | None = None
) -> DataFrame:
    """Replace the store's hours from ``from_hour`` up to ``to_hour`` by a rollup of the raw table.

    Other hours are not written again, except to sum partial rows that came
    since the last compaction. Returns the whole store, one row per key.
    """
    store = _store(spark, folder, location)
    events = current_events(tables.agent_events(spark, folder), tables.commits(spark, folder))
    store.replace_hours(minute_rollup(events, for_storage=True), from_hour, to_hour)
    return store.read(merged=False)


REPAIR_ROLLUP_HOURS_SQL = f"""
WITH bounds AS (SELECT TIMESTAMPTZ '{REPAIR_FROM}+00' AS first, TIMESTAMPTZ '{REPAIR_TO}+00' AS after)
SELECT r.* FROM ({lake_queries.MINUTE_ROLLUP_SQL}) r, bounds WHERE time_bucket >= first AND time_bucket < after
UNION ALL
SELECT r.* FROM ({rollup_queries.MERGE_ROLLUP_ROWS_SQL}) r, bounds WHERE time_bucket < first OR time_bucket >= after
"""
