"""Reading the raw table through its commit log.

The raw table is append-only and every row carries the commit that wrote
it. A version of the table is the set of rows of recorded commits up to a
commit time; rows whose commit is not in the log were left by failed writes
and are never visible. These functions take the landed rows and the commit
log as DataFrames; the log is small next to the rows, so the planner
broadcasts it when its size is under the broadcast threshold and falls back
to a sort-merge join otherwise.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.columns import agent_bucket, utc_date, utc_literal
from runlens.schema import COMMIT_SCHEMA, EVENT_FIELDS, RAW_COLUMNS

Instant = str | dt.datetime


class NoVersionError(LookupError):
    """No table version exists at the requested time."""


def _columns(rows: DataFrame) -> list[str]:
    extra = [c for c in rows.columns if c not in RAW_COLUMNS and c not in ("event_date", "agent_bucket")]
    return [c for c in RAW_COLUMNS if c in rows.columns] + extra


def recorded(rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Rows whose commit is in ``commits``; repeats kept, columns unchanged."""
    ids = commits.select(F.col("commit_id").alias("_cid"))
    return rows.join(ids, rows["commit_id"] == ids["_cid"], "left_semi").select(*_columns(rows))


def current_events(rows: DataFrame, commits: DataFrame) -> DataFrame:
    """The table as it stands: rows of recorded commits only, no deduplication."""
    return recorded(rows, commits)


def commits_until(commits: DataFrame, at: Instant) -> DataFrame:
    return commits.where(F.col("committed_at") <= utc_literal(at))


def time_travel_read(
    rows: DataFrame, commits: DataFrame, at: Instant, history: DataFrame | None = None
) -> DataFrame:
    """The table as it stood at commit time ``at``.

    Raises ``NoVersionError`` when no retained version is that old. ``history``
    is the retained part of the commit log (all of it unless snapshots were
    expired); rows of expired commits still belong to later versions.
    """
    retained = commits_until(history if history is not None else commits, at)
    if retained.limit(1).count() == 0:
        raise NoVersionError(f"no table version committed at or before {at}")
    return recorded(rows, commits_until(commits, at))


def running_total(
    df: DataFrame, value: str, out: str, order: list[str], chunk: F.Column
) -> DataFrame:
    """Running sum of ``value`` in ``order``, computed in two levels.

    Rows are ranked within chunks (a coarse, monotone function of the order,
    such as the day), and each chunk adds the total of all earlier chunks.
    Only the per-chunk totals, one row per chunk, pass through a single task.
    """
    keyed = df.withColumn("_chunk", chunk)
    inner = Window.partitionBy("_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = keyed.withColumn("_within", F.sum(value).over(inner))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy("_chunk")
        .agg(F.sum(value).alias("_chunk_total"))
        .withColumn("_before", F.coalesce(F.sum("_chunk_total").over(earlier), F.lit(0)))
        .select("_chunk", "_before")
    )
    return (
        within.join(offsets, "_chunk")
        .withColumn(out, (F.col("_within") + F.col("_before")).cast("long"))
        .drop("_chunk", "_within", "_before")
    )


def list_snapshots(rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Each recorded commit with the rows it added and the running row total,
    ordered by commit time, then commit id."""
    added = rows.groupBy("commit_id").agg(F.count(F.lit(1)).alias("added_rows"))
    log = commits.select(*[f.name for f in COMMIT_SCHEMA.fields])
    per_commit = log.join(added, "commit_id", "left").withColumn(
        "added_rows", F.coalesce(F.col("added_rows"), F.lit(0)).cast("long")
    )
    totals = running_total(
        per_commit, "added_rows", "total_rows", ["committed_at", "commit_id"], utc_date(F.col("committed_at"))
    )
    return totals.select(
        "commit_id", "committed_at", "run_id", "batch_id", "added_rows", "total_rows"
    ).orderBy("committed_at", "commit_id")


def browse(rows: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows, for a quick look."""
    return rows.limit(n)


def latest_events(rows: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest rows by event timestamp, newest first.

    Each task keeps its own top ``n`` before the final merge, so only
    ``n`` rows per task move.
    """
    return rows.orderBy(
        F.col("event_timestamp").desc(), F.col("commit_id").desc(), F.col("agent_id"), F.col("task_id")
    ).limit(n)


def agent_day_events(rows: DataFrame, agent_id: str, day: str | dt.date) -> DataFrame:
    """Rows of one agent on one UTC day.

    On a table laid out by day and agent bucket the partition predicates
    prune every other folder; on any table the time range and the agent
    equality reach the Parquet scan as pushed filters.
    """
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    cond = (
        (F.col("agent_id") == F.lit(agent_id))
        & (F.col("event_timestamp") >= utc_literal(start))
        & (F.col("event_timestamp") < utc_literal(start + dt.timedelta(days=1)))
    )
    if "event_date" in rows.columns:
        cond = cond & (F.col("event_date") == F.lit(day))
    if "agent_bucket" in rows.columns:
        cond = cond & (F.col("agent_bucket") == agent_bucket(F.lit(agent_id)))
    return rows.where(cond)


def replayed_commits(rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Recorded commits that repeat rows of an earlier recorded commit with
    the same batch id, as a writer restart that replays its last batch
    leaves them: replayed_rows counts the commit's rows that have an
    identical row (all event columns) in such an earlier commit, replay_of
    is the earliest of those commits, rows is the commit's row count.

    Rows are matched by an equality join on (batch id, row content), so only
    copies of the same row meet; no pairs of different rows are formed.
    """
    event_columns = [c for c in RAW_COLUMNS if c != "commit_id"]
    log = commits.select("commit_id", "committed_at", "run_id", "batch_id")
    keyed = rows.join(log, "commit_id").select(
        "commit_id",
        "committed_at",
        "batch_id",
        F.xxhash64(*event_columns).alias("_h"),
        F.struct(*event_columns).alias("_row"),
    )
    earlier = keyed.select(
        F.col("batch_id").alias("_b"),
        F.col("_h").alias("_eh"),
        F.col("_row").alias("_erow"),
        F.col("commit_id").alias("_ecommit"),
        F.col("committed_at").alias("_eat"),
    )
    matched = (
        keyed.join(
            earlier,
            (keyed["batch_id"] == earlier["_b"])
            & (keyed["_h"] == earlier["_eh"])
            & keyed["_row"].eqNullSafe(earlier["_erow"])
            & (F.struct(earlier["_eat"], earlier["_ecommit"]) < F.struct(keyed["committed_at"], keyed["commit_id"])),
        )
        .groupBy("commit_id", "_h", "_row")
        .agg(F.min(F.struct("_eat", "_ecommit")).alias("_first"))
    )
    per_commit = matched.groupBy("commit_id").agg(
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.min("_first").alias("_first"),
    )
    # Count the commit's rows (with repeats) whose content matched.
    copies = keyed.join(matched.select("commit_id", "_h", "_row"), ["commit_id", "_h", "_row"], "left_semi")
    replayed = copies.groupBy("commit_id").agg(F.count(F.lit(1)).alias("replayed_rows"))
    totals = rows.groupBy("commit_id").agg(F.count(F.lit(1)).alias("rows"))
    return (
        log.join(per_commit, "commit_id")
        .join(replayed, "commit_id")
        .join(totals, "commit_id")
        .select(
            "commit_id",
            "committed_at",
            "run_id",
            "batch_id",
            F.col("_first._ecommit").alias("replay_of"),
            F.col("replayed_rows").cast("long").alias("replayed_rows"),
            F.col("rows").cast("long").alias("rows"),
        )
        .orderBy("committed_at", "commit_id")
    )


def write_failures(rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Failed writes, which left rows under a commit id that was never recorded.

    Per failed write: its rows, the first and last event time, and how many of
    the rows no recorded commit has (`lost_rows`; error_code is not compared).
    Only recorded rows that equal a failed one leave the scan of the table.
    """
    failed = rows.join(commits.select("commit_id"), "commit_id", "left_anti")

    def same(a: DataFrame, b: DataFrame) -> F.Column:
        return reduce(and_, (a[c].eqNullSafe(b[f"_{c}"]) for c in EVENT_FIELDS))

    def renamed(df: DataFrame) -> DataFrame:
        return df.select(*(F.col(c).alias(f"_{c}") for c in EVENT_FIELDS)).distinct()

    current, wanted = recorded(rows, commits).select(*EVENT_FIELDS), renamed(failed)
    landed = renamed(current.join(wanted, same(current, wanted), "left_semi"))
    lost = failed.join(landed, same(failed, landed), "left_anti").groupBy("commit_id").agg(F.count("*").alias("lost"))
    found = failed.groupBy("commit_id").agg(
        F.count("*").alias("failed_rows"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
    )
    return found.join(lost, "commit_id", "left").select(*found.columns, F.coalesce("lost", F.lit(0)).alias("lost_rows"))


def one_row_per_event(rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Recorded rows without the copies that retries and replayed batches left.

    Rows are copies when all event fields are equal, nulls included. The commit
    is the earliest that has the event; error_code is the greatest of any copy,
    as a copy written before the column existed has none. Copies are reduced
    within each task before the shuffle.
    """
    log = commits.select("commit_id", "committed_at")
    first = F.min(F.struct("committed_at", "commit_id", "event_timestamp")).alias("first")
    return (
        rows.join(log, "commit_id")
        .groupBy(*EVENT_FIELDS)
        .agg(first, F.max("error_code").alias("error_code"))
        .select(*EVENT_FIELDS, "first.event_timestamp", "error_code", "first.commit_id")
    )


def missing_events(good: DataFrame, current: DataFrame) -> DataFrame:
    """Events that ``good`` has more often than ``current``, as often as they are missing.

    Events are the same when all event fields are equal, nulls included. Both
    sides are counted in one aggregation, so only one row for each event and
    task moves. error_code is the greatest of the event's good records.
    """
    wanted = good.select(*EVENT_FIELDS, "error_code", F.lit(1).alias("n"))
    present = current.select(*EVENT_FIELDS, F.lit(None).cast("string").alias("error_code"), F.lit(-1).alias("n"))
    counted = wanted.unionAll(present).groupBy(*EVENT_FIELDS).agg(F.sum("n").alias("n"), F.max("error_code").alias("error_code"))
    return (
        counted.where(F.col("n") > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
        .select(*EVENT_FIELDS, F.timestamp_millis("event_time").alias("event_timestamp"), "error_code")
    )


def task_outcomes(events: DataFrame) -> DataFrame:
    """Attempts, success, duration and use of every task of an agent.

    An event that was delivered repeatedly counts once. Any status but exactly
    'success' is a failed attempt.
    """
    succeeded = F.col("status") == "success"
    return (
        events.dropDuplicates(EVENT_FIELDS)
        .groupBy("agent_id", "task_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(~succeeded).alias("failed_attempts"),
            F.bool_or(succeeded).alias("succeeded"),
            F.min("event_timestamp").alias("first_event_at"),
            F.max("event_timestamp").alias("last_event_at"),
            F.sum("latency_ms").alias("total_latency_ms"),
            F.sum("input_tokens").alias("total_input_tokens"),
            F.sum("output_tokens").alias("total_output_tokens"),
        )
    )
