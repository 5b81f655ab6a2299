"""Storage layout of the raw table: UTC event day and agent_id hash bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import agent_bucket, utc_date
from runlens.schema import AGENT_BUCKETS

PARTITION_COLUMNS = ["event_date", "agent_bucket"]


def with_partition_columns(events: DataFrame, buckets: int = AGENT_BUCKETS) -> DataFrame:
    """Add event_date (UTC day of event_timestamp) and agent_bucket."""
    return events.withColumn("event_date", utc_date(F.col("event_timestamp"))).withColumn(
        "agent_bucket", agent_bucket(F.col("agent_id"), buckets)
    )


def write_partitioned(events: DataFrame, path: str, mode: str = "append", partitions: int | None = None) -> None:
    """Write events into one folder per (event_date, agent_bucket).

    Rows are first range-partitioned on the layout keys and the event time,
    so a folder receives files from few tasks, and a hot agent bucket (one
    agent may hold a large share of all rows) is split over several tasks
    instead of landing in one. ``partitions`` sets the number of write tasks
    (the session's shuffle partitions by default).
    """
    laid_out = with_partition_columns(events) if "agent_bucket" not in events.columns else events
    keys = [*PARTITION_COLUMNS, "event_time"]
    (
        (laid_out.repartitionByRange(partitions, *keys) if partitions else laid_out.repartitionByRange(*keys))
        .write.mode(mode)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )
