"""Stored hourly summaries of latency, from which percentiles of any span of hours follow.

A summary is a KLL sketch of the latencies of one event hour, model and status.
Sketches merge without losing accuracy, so the rank error does not depend on
how many hours are asked for, and no raw event is read to answer.

Each update writes the summaries of newly committed events, late ones too,
under ``through=<commit>``, the newest commit it covers. Commits must be
recorded in the order of their ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.columns import hour_floor, utc_literal
from runlens.operators.history import recorded
from runlens.sources.files import child_names, path_exists

# Values that a sketch keeps at its top level: a rank error well under 0.1 %.
SKETCH_SIZE = 6000
SUMMARY_SCHEMA = "event_hour timestamp, model string, status string, events long, latencies binary"


def _finished(spark: SparkSession, path: str) -> list[str]:
    return [n for n in sorted(child_names(spark, path, "through=")) if path_exists(spark, f"{path}/{n}/_SUCCESS")]


def summarise_new_events(events: DataFrame, commits: DataFrame, path: str) -> bool:
    """Add the events of commits since the last update to the summaries at
    ``path``. Returns whether there were new commits."""
    spark = events.sparkSession
    finished = _finished(spark, path)
    done = int(finished[-1].partition("=")[2]) if finished else -1
    newest = commits.agg(F.max("commit_id")).first()[0]
    if newest is None or newest <= done:
        return False
    fresh = recorded(events, commits.where((F.col("commit_id") > done) & (F.col("commit_id") <= newest)))
    summaries = fresh.groupBy(hour_floor(F.col("event_timestamp")).alias("event_hour"), "model", "status").agg(
        F.count("latency_ms").alias("events"), F.kll_sketch_agg_bigint("latency_ms", SKETCH_SIZE).alias("latencies")
    )
    summaries.repartitionByRange("event_hour").write.mode("overwrite").parquet(f"{path}/through={newest:019d}")
    return True


def latency_percentiles_between(spark: SparkSession, path: str, since: str | dt.datetime, until: str | dt.datetime) -> DataFrame:
    """95th and 99th percentile of latency per model and status for the whole
    hours from ``since`` up to but not including ``until``."""
    folders = [f"{path}/{name}" for name in _finished(spark, path)]
    stored = spark.read.schema(SUMMARY_SCHEMA)
    rows = stored.parquet(*folders) if folders else spark.createDataFrame([], SUMMARY_SCHEMA)
    merged = (
        rows.where((F.col("event_hour") >= utc_literal(since)) & (F.col("event_hour") < utc_literal(until)) & (F.col("events") > 0))
        .groupBy("model", "status")
        .agg(F.sum("events").alias("events"), F.kll_merge_agg_bigint("latencies", SKETCH_SIZE).alias("latencies"))
    )
    percentile = lambda q: F.kll_sketch_get_quantile_bigint("latencies", F.lit(q))
    return merged.select(
        "model", "status", "events", percentile(0.95).alias("p95_latency_ms"), percentile(0.99).alias("p99_latency_ms")
    ).orderBy("model", "status")
