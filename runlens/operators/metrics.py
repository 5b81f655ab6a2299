"""Pipeline health metrics: consumer lag, throughput, ingestion lag and
latency percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.columns import hour_floor

PARTITION_KEY = ["topic", "partition"]
# The magic byte and the schema id before a record's body.
HEADER_BYTES = 5


def latest_consumer_commits(offsets: DataFrame) -> DataFrame:
    """Per (group_id, topic, partition), the offset of the latest commit by
    time; among commits at the same time, the greatest offset. A commit that
    moved backwards after a restart still counts when it is the latest."""
    latest = F.max(F.struct("committed_at", "committed_offset"))
    return offsets.groupBy("group_id", *PARTITION_KEY).agg(
        latest["committed_offset"].alias("committed_offset")
    )


def log_ends(records: DataFrame) -> DataFrame:
    """Per topic partition: log end offset (greatest offset + 1) and the
    newest record time. Partial aggregation leaves one row per partition and
    task before the shuffle."""
    return records.groupBy(*PARTITION_KEY).agg(
        (F.max("offset") + 1).alias("log_end_offset"), F.max("timestamp").alias("newest_at")
    )


def consumer_lag(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records each group still has to read, per topic partition."""
    ends = log_ends(records).select(*PARTITION_KEY, "log_end_offset")
    return (
        latest_consumer_commits(offsets)
        .join(ends, PARTITION_KEY, "left")
        .select(
            "group_id",
            "topic",
            "partition",
            "log_end_offset",
            "committed_offset",
            (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"),
        )
        .orderBy("group_id", "topic", "partition")
    )


def consumer_time_lag(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """How far behind in time each group is, per topic partition.

    last_consumed_at is the time of the record just before the committed
    offset. Only the records at those offsets are looked up: a semi join
    against the few (partition, offset) pairs wanted, so the topic log is
    scanned once and never shuffled whole.
    """
    latest = latest_consumer_commits(offsets)
    wanted = latest.select(*PARTITION_KEY, (F.col("committed_offset") - 1).alias("offset")).distinct()
    consumed = (
        records.join(wanted, [*PARTITION_KEY, "offset"], "left_semi")
        .groupBy(*PARTITION_KEY, "offset")
        .agg(F.max("timestamp").alias("last_consumed_at"))
        .withColumn("committed_offset", F.col("offset") + 1)
        .drop("offset")
    )
    ends = log_ends(records)
    caught_up = F.col("committed_offset") >= F.col("log_end_offset")
    lag_ms = F.when(caught_up, F.lit(0).cast("long")).otherwise(
        F.unix_millis("newest_at") - F.unix_millis("last_consumed_at")
    )
    return (
        latest.join(consumed, [*PARTITION_KEY, "committed_offset"], "left")
        .join(ends, PARTITION_KEY, "left")
        .select("group_id", "topic", "partition", "last_consumed_at", "newest_at", lag_ms.alias("lag_ms"))
        .orderBy("group_id", "topic", "partition")
    )


def event_throughput(events: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Events per second in each fixed window aligned to 1970-01-01 UTC.

    ``interval`` is a Spark interval string such as '1 hour' or '30 seconds'.
    Empty windows are absent.
    """
    counted = (
        events.groupBy(F.window("event_timestamp", interval).alias("w"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "events",
        )
    )
    length = (F.unix_micros("window_end") - F.unix_micros("window_start")) / F.lit(1_000_000)
    return counted.withColumn("events_per_second", F.col("events") / length).orderBy("window_start")


def ingestion_lag(events: DataFrame, commits: DataFrame) -> DataFrame:
    """Per recorded commit: rows, mean and largest (commit time - event time)
    in milliseconds. Future-stamped rows give negative lags and are kept.

    Rows are first reduced to one row per commit (count, exact sum and
    minimum of event milliseconds); only those small rows meet the commit log.
    """
    event_ms = F.unix_millis("event_timestamp")
    per_commit = events.groupBy("commit_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(event_ms.cast("decimal(38,0)")).alias("_sum_ms"),
        F.min(event_ms).alias("_min_ms"),
    )
    log = commits.select("commit_id", "committed_at")
    commit_ms = F.unix_millis("committed_at")
    total_lag = commit_ms.cast("decimal(38,0)") * F.col("events") - F.col("_sum_ms")
    return (
        log.join(per_commit, "commit_id")
        .select(
            "commit_id",
            "committed_at",
            "events",
            (total_lag / F.col("events")).cast("double").alias("mean_lag_ms"),
            (commit_ms - F.col("_min_ms")).alias("max_lag_ms"),
        )
        .orderBy("committed_at", "commit_id")
    )


def latency_percentiles(events: DataFrame) -> DataFrame:
    """Exact 95th and 99th percentile of latency_ms per model and status,
    interpolating linearly at q * (n - 1).

    The exact percentile aggregate keeps a count per distinct value, so its
    state grows with the distinct latencies of a group, not its rows.
    """
    p = F.percentile(F.col("latency_ms"), F.array(F.lit(0.95), F.lit(0.99)))
    return (
        events.groupBy("model", "status")
        .agg(F.count(F.lit(1)).alias("events"), p.alias("_p"))
        .select(
            "model",
            "status",
            "events",
            F.col("_p")[0].alias("p95_latency_ms"),
            F.col("_p")[1].alias("p99_latency_ms"),
        )
        .orderBy("model", "status")
    )


# Relative rank error of the approximate percentiles is 1 / accuracy.
APPROX_ACCURACY = 10_000


def latency_percentiles_approx(events: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate 95th and 99th percentile of latency_ms per model and
    status, each an observed value whose rank is within n / accuracy of the
    exact rank. State per group is a bounded sketch."""
    p = F.percentile_approx(F.col("latency_ms"), [0.95, 0.99], accuracy)
    return (
        events.groupBy("model", "status")
        .agg(F.count(F.lit(1)).alias("events"), p.alias("_p"))
        .select(
            "model",
            "status",
            "events",
            F.col("_p")[0].cast("long").alias("p95_latency_ms"),
            F.col("_p")[1].cast("long").alias("p99_latency_ms"),
        )
        .orderBy("model", "status")
    )


def topic_retries(records: DataFrame) -> DataFrame:
    """Records a producer wrote again: the same key and value as a record
    at an earlier offset of the same topic partition. Each repeat is listed
    with the offset of the first copy. Damaged values that end within their
    header say nothing about an event and are left out.

    The shuffle carries the 32-byte SHA-256 digest of the value instead of
    the value, and groups are single records or a few copies, so no group is
    large.
    """
    keyed = records.where(F.length("value") > HEADER_BYTES).select(
        "topic",
        "partition",
        "offset",
        "key",
        F.unhex(F.sha2(F.col("value"), 256)).alias("_digest"),
    )
    first = F.min("offset").over(Window.partitionBy("topic", "partition", "key", "_digest"))
    return (
        keyed.withColumn("first_offset", first)
        .where(F.col("offset") > F.col("first_offset"))
        .select("topic", "partition", "offset", "key", "first_offset")
    )


def dead_letter_summary(dead_letters: DataFrame) -> DataFrame:
    """Dead-letter records per UTC hour of the record time, reason and
    header schema id."""
    return (
        dead_letters.groupBy(
            hour_floor(F.col("timestamp")).alias("hour"), F.col("reason"), F.col("schema_id")
        )
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy("hour", "reason", F.col("schema_id").asc_nulls_first())
    )
