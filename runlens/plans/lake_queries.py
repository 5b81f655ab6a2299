"""Queries and maintenance jobs over the raw table and the topic.

The stored raw table is ``agent_events`` with its commit log ``commits``;
the topic log is ``wire_records`` with the consumer groups' offset commits in
``consumer_offsets``. Jobs that change a table or write a layout do so in a
new folder under the session's shared folder and return what they wrote,
read back. Defaults: the time-travel instant is 2025-03-04 12:00:00 UTC, the
expiry cutoff 2025-03-03 00:00:00 UTC, the agent 'agent_7' on 2025-03-05.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.operators import history, metrics, repairs
from runlens.operators.layout import PARTITION_COLUMNS, write_partitioned
from runlens.operators.reconcile import reconcile_raw_and_rollup as reconcile
from runlens.operators.rollup import minute_rollup as build_minute_rollup
from runlens.plans import wire_queries
from runlens.schema import EVENT_FIELDS, FOUR_DIMENSIONS, RAW_COLUMNS, RAW_SCHEMA, ROLLUP_DIMENSIONS
from runlens.session import new_run_dir
from runlens.sources import tables, wire
from runlens.sources.files import write_tasks
from runlens.sources.lake import COMPACTION_TARGET_BYTES, EventTable
from runlens.sources.latency_summaries import latency_percentiles_between, summarise_new_events
from runlens.sources.rollup_store import read_rollup, write_rollup

TRAVEL_TIME = "2025-03-04 12:00:00"
EXPIRY_CUTOFF = "2025-03-03 00:00:00"
DAY_AGENT = "agent_7"
DAY = "2025-03-05"

_RAW = ", ".join(RAW_COLUMNS)
_CURRENT_SQL = f"""
  SELECT {_RAW} FROM agent_events
  WHERE commit_id IN (SELECT commit_id FROM commits)
"""


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return history.current_events(tables.agent_events(spark, folder), tables.commits(spark, folder))


def current_events(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table as it stands: rows of recorded commits only."""
    return _current(spark, folder)


CURRENT_EVENTS_SQL = _CURRENT_SQL


def time_travel_read(spark: SparkSession, folder: str, at=TRAVEL_TIME) -> DataFrame:
    """The raw table as it stood at commit time ``at``."""
    return history.time_travel_read(tables.agent_events(spark, folder), tables.commits(spark, folder), at)


TIME_TRAVEL_READ_SQL = f"""
SELECT {_RAW} FROM agent_events
WHERE commit_id IN (SELECT commit_id FROM commits
                    WHERE committed_at <= TIMESTAMPTZ '2025-03-04 12:00:00+00')
"""


def list_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Each recorded commit with rows added and the running row total."""
    return history.list_snapshots(tables.agent_events(spark, folder), tables.commits(spark, folder))


LIST_SNAPSHOTS_SQL = """
SELECT c.commit_id, c.committed_at, c.run_id, c.batch_id,
       COALESCE(a.n, 0)::BIGINT AS added_rows,
       SUM(COALESCE(a.n, 0)) OVER (ORDER BY c.committed_at, c.commit_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total_rows
FROM commits c LEFT JOIN (SELECT commit_id, COUNT(*) AS n FROM agent_events GROUP BY commit_id) a
  ON a.commit_id = c.commit_id
ORDER BY c.committed_at, c.commit_id
"""


def browse_events(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Any ``n`` rows of the raw table as it stands."""
    return history.browse(_current(spark, folder), n)


def latest_events(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` newest rows of the raw table by event timestamp."""
    return history.latest_events(_current(spark, folder), n)


def agent_day_events(spark: SparkSession, folder: str, agent_id=DAY_AGENT, day=DAY) -> DataFrame:
    """All current rows of one agent on one UTC day."""
    rows = history.agent_day_events(tables.agent_events(spark, folder), agent_id, day)
    return history.current_events(rows, tables.commits(spark, folder))


AGENT_DAY_EVENTS_SQL = f"""
SELECT * FROM ({_CURRENT_SQL}) c
WHERE agent_id = 'agent_7'
  AND event_timestamp >= TIMESTAMPTZ '2025-03-05 00:00:00+00'
  AND event_timestamp < TIMESTAMPTZ '2025-03-06 00:00:00+00'
"""


def partition_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Lay the raw rows out by UTC event day and agent bucket; returns the
    written rows with their partition values."""
    out = out or new_run_dir(spark, "partitioned-events")
    tasks = write_tasks(spark, [tables.table_path(folder, "agent_events")])
    write_partitioned(tables.agent_events(spark, folder), out, partitions=tasks)
    schema = T.StructType(
        RAW_SCHEMA.fields
        + [T.StructField("event_date", T.DateType()), T.StructField("agent_bucket", T.IntegerType())]
    )
    return spark.read.schema(schema).parquet(out).select(*RAW_COLUMNS, *PARTITION_COLUMNS)


PARTITION_EVENTS_SQL = f"""
SELECT {_RAW},
       CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date,
       CAST(('0x' || substr(md5(agent_id), 1, 8))::UBIGINT % 32 AS INTEGER) AS agent_bucket
FROM agent_events
"""


def minute_rollup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the six-dimension minute rollup from the current raw rows and
    store it by hour."""
    out = out or new_run_dir(spark, "minute-rollup")
    tasks = write_tasks(spark, [tables.table_path(folder, "agent_events")])
    rollup = build_minute_rollup(_current(spark, folder), ROLLUP_DIMENSIONS, for_storage=True, partitions=tasks)
    write_rollup(rollup, out, clustered=True)
    return read_rollup(spark, out, merged=False)


_BUCKET = "time_bucket(INTERVAL 1 MINUTE, event_timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00')"

MINUTE_ROLLUP_SQL = f"""
SELECT {_BUCKET} AS time_bucket, agent_id, task_id, trace_id, model, tool, status,
       COUNT(*)::BIGINT AS event_count,
       SUM(latency_ms)::BIGINT AS total_latency_ms,
       SUM(input_tokens)::BIGINT AS total_input_tokens,
       SUM(output_tokens)::BIGINT AS total_output_tokens
FROM ({_CURRENT_SQL}) c
GROUP BY ALL
"""


def minute_rollup_four_dims(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The minute rollup over agent, model, tool and status only.

    A busy agent has many events for each of these keys, so they are summed
    in every task before any row moves; only sums are laid out by hour.
    """
    out = out or new_run_dir(spark, "minute-rollup-4")
    write_rollup(build_minute_rollup(_current(spark, folder), FOUR_DIMENSIONS), out, dimensions=FOUR_DIMENSIONS)
    return read_rollup(spark, out, merged=False, dimensions=FOUR_DIMENSIONS)


MINUTE_ROLLUP_FOUR_DIMS_SQL = f"""
SELECT {_BUCKET} AS time_bucket, agent_id, model, tool, status,
       COUNT(*)::BIGINT AS event_count,
       SUM(latency_ms)::BIGINT AS total_latency_ms,
       SUM(input_tokens)::BIGINT AS total_input_tokens,
       SUM(output_tokens)::BIGINT AS total_output_tokens
FROM ({_CURRENT_SQL}) c
GROUP BY ALL
"""


def reconcile_raw_and_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Minute-by-minute event counts of the raw table against the rollup."""
    return reconcile(_current(spark, folder), tables.rollup_rows(spark, folder))


RECONCILE_RAW_AND_ROLLUP_SQL = f"""
WITH raw AS (SELECT {_BUCKET} AS minute, COUNT(*) AS n FROM ({_CURRENT_SQL}) c GROUP BY 1),
     rolled AS (SELECT time_bucket AS minute, SUM(event_count) AS n FROM rollup_rows GROUP BY 1)
SELECT COALESCE(raw.minute, rolled.minute) AS minute,
       COALESCE(raw.n, 0)::BIGINT AS raw_events,
       COALESCE(rolled.n, 0)::BIGINT AS rollup_events,
       (COALESCE(raw.n, 0) - COALESCE(rolled.n, 0))::BIGINT AS diff
FROM raw FULL OUTER JOIN rolled ON raw.minute = rolled.minute
ORDER BY 1
"""


def event_throughput(spark: SparkSession, folder: str, interval: str = "1 hour") -> DataFrame:
    """Events per second in each fixed interval of the current raw rows."""
    return metrics.event_throughput(_current(spark, folder), interval)


EVENT_THROUGHPUT_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, event_timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00')
         + INTERVAL 1 HOUR AS window_end,
       COUNT(*)::BIGINT AS events,
       COUNT(*) / 3600.0 AS events_per_second
FROM ({_CURRENT_SQL}) c GROUP BY 1, 2 ORDER BY 1
"""


def ingestion_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per recorded commit: rows, mean and largest event-to-commit delay."""
    return metrics.ingestion_lag(tables.agent_events(spark, folder), tables.commits(spark, folder))


INGESTION_LAG_SQL = """
SELECT c.commit_id, c.committed_at, COUNT(*)::BIGINT AS events,
       AVG(epoch_ms(c.committed_at) - epoch_ms(e.event_timestamp)) AS mean_lag_ms,
       MAX(epoch_ms(c.committed_at) - epoch_ms(e.event_timestamp))::BIGINT AS max_lag_ms
FROM agent_events e JOIN commits c ON e.commit_id = c.commit_id
GROUP BY c.commit_id, c.committed_at
ORDER BY c.committed_at, c.commit_id
"""


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact p95 and p99 of event latency per model and status."""
    return metrics.latency_percentiles(_current(spark, folder))


LATENCY_PERCENTILES_SQL = f"""
SELECT model, status, COUNT(*)::BIGINT AS events,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
       quantile_cont(latency_ms, 0.99) AS p99_latency_ms
FROM ({_CURRENT_SQL}) c GROUP BY model, status ORDER BY model, status
"""


def latency_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p95 and p99 of event latency per model and status."""
    return metrics.latency_percentiles_approx(_current(spark, folder))


def latency_window_percentiles(
    spark: SparkSession, folder: str, from_hour="2025-03-03 06:00:00", to_hour="2025-03-05 18:00:00", location: str | None = None
) -> DataFrame:
    """Approximate p95 and p99 of latency per model and status between two hours.

    Brings the hourly summaries at ``location`` (by default new ones) up to
    date with the raw table, then answers from them alone.
    """
    path = location or new_run_dir(spark, "latency-summaries")
    summarise_new_events(tables.agent_events(spark, folder), tables.commits(spark, folder), path)
    return latency_percentiles_between(spark, path, from_hour, to_hour)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Records each consumer group still has to read, per topic partition."""
    return metrics.consumer_lag(tables.wire_records(spark, folder), tables.consumer_offsets(spark, folder))


_LATEST_OFFSETS_SQL = """
  SELECT group_id, topic, partition,
         arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
  FROM consumer_offsets GROUP BY group_id, topic, partition
"""

CONSUMER_LAG_SQL = f"""
SELECT o.group_id, o.topic, o.partition, e.log_end_offset, o.committed_offset,
       e.log_end_offset - o.committed_offset AS lag
FROM ({_LATEST_OFFSETS_SQL}) o
LEFT JOIN (SELECT topic, partition, MAX("offset") + 1 AS log_end_offset
           FROM wire_records GROUP BY topic, partition) e
  ON o.topic = e.topic AND o.partition = e.partition
ORDER BY o.group_id, o.topic, o.partition
"""


def consumer_time_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far behind in time each consumer group is, per topic partition."""
    return metrics.consumer_time_lag(tables.wire_records(spark, folder), tables.consumer_offsets(spark, folder))


CONSUMER_TIME_LAG_SQL = f"""
WITH o AS ({_LATEST_OFFSETS_SQL}),
     e AS (SELECT topic, partition, MAX("offset") + 1 AS log_end_offset, MAX("timestamp") AS newest_at
           FROM wire_records GROUP BY topic, partition),
     r AS (SELECT topic, partition, "offset", MAX("timestamp") AS ts FROM wire_records
           GROUP BY topic, partition, "offset")
SELECT o.group_id, o.topic, o.partition, r.ts AS last_consumed_at, e.newest_at,
       CASE WHEN o.committed_offset >= e.log_end_offset THEN 0
            ELSE epoch_ms(e.newest_at) - epoch_ms(r.ts) END::BIGINT AS lag_ms
FROM o
LEFT JOIN r ON r.topic = o.topic AND r.partition = o.partition AND r."offset" = o.committed_offset - 1
LEFT JOIN e ON e.topic = o.topic AND e.partition = o.partition
ORDER BY o.group_id, o.topic, o.partition
"""


def _attached_table(spark: SparkSession, folder: str, job: str) -> EventTable:
    table = EventTable(spark, new_run_dir(spark, job))
    return table.attach(tables.table_path(folder, "agent_events"), tables.table_path(folder, "commits"))


def compact_event_table(
    spark: SparkSession, folder: str, target_bytes: int = COMPACTION_TARGET_BYTES
) -> DataFrame:
    """Rewrite the raw table's files near ``target_bytes``; rows and history
    unchanged. Returns the compacted table's rows."""
    return _attached_table(spark, folder, "compacted-events").compact(target_bytes)


COMPACT_EVENT_TABLE_SQL = _CURRENT_SQL


def expire_snapshots(spark: SparkSession, folder: str, older_than=EXPIRY_CUTOFF) -> DataFrame:
    """Forget versions committed before ``older_than``; returns the retained
    commit log."""
    return _attached_table(spark, folder, "expired-events").expire_snapshots(older_than)


EXPIRE_SNAPSHOTS_SQL = """
SELECT commit_id, committed_at, run_id, batch_id FROM commits
WHERE committed_at >= TIMESTAMPTZ '2025-03-03 00:00:00+00'
   OR commit_id = (SELECT commit_id FROM commits ORDER BY committed_at DESC, commit_id DESC LIMIT 1)
"""


def add_event_column(
    spark: SparkSession, folder: str, name: str = "cost_usd", type_name: str = "double"
) -> DataFrame:
    """Add a nullable column to the raw table; existing rows read it as null."""
    table = _attached_table(spark, folder, "evolved-events")
    table.add_column(name, type_name)
    return table.current()


ADD_EVENT_COLUMN_SQL = f"SELECT *, CAST(NULL AS DOUBLE) AS cost_usd FROM ({_CURRENT_SQL}) c"


def trace_lookup(
    spark: SparkSession, folder: str, trace_ids: Iterable[str] | None = None, location: str | None = None
) -> DataFrame:
    """All events of the given traces, by trace and time, whatever their day.

    Ids are compared exactly; unknown ids and an empty list give no rows. By
    default the first and the last trace in code point order are looked up, and
    an unknown one. ``location`` is a raw table whose files have filters of their
    trace ids; without it, one is written from the stored rows first.
    """
    table = EventTable(spark, location) if location else _attached_table(spark, folder, "traced-events")
    if not location:
        table.compact()
    if trace_ids is None:
        ends = table.current().agg(F.min("trace_id"), F.max("trace_id")).first()
        trace_ids = [*(i for i in ends if i is not None), "unknown"]
    return table.traces(trace_ids).orderBy("trace_id", "event_timestamp")


TRACE_LOOKUP_SQL = f"""
WITH c AS ({_CURRENT_SQL})
SELECT * FROM c
WHERE trace_id IN ((SELECT min(trace_id) FROM c), (SELECT max(trace_id) FROM c), 'unknown')
ORDER BY trace_id, event_timestamp
"""


def maintain_event_table(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    target_bytes: int = COMPACTION_TARGET_BYTES,
    older_than=EXPIRY_CUTOFF,
) -> DataFrame:
    """Compact the raw table at ``location`` and expire its old versions, in place;
    returns the versions that remain. Without a location, a new table over the
    stored rows of ``folder`` is maintained."""
    table = EventTable(spark, location) if location else _attached_table(spark, folder, "maintained-events")
    table.compact(target_bytes)
    table.expire_snapshots(older_than)
    return table.snapshots()


MAINTAIN_EVENT_TABLE_SQL = f"""
SELECT * FROM ({LIST_SNAPSHOTS_SQL}) s
WHERE committed_at >= TIMESTAMPTZ '2025-03-03 00:00:00+00'
   OR commit_id = (SELECT commit_id FROM commits ORDER BY committed_at DESC, commit_id DESC LIMIT 1)
ORDER BY committed_at, commit_id
"""


def deduplicate_event_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the raw table with one row per event, by event day and agent bucket;
    returns the rows as written."""
    out = out or new_run_dir(spark, "distinct-events")
    events = history.one_row_per_event(tables.agent_events(spark, folder), tables.commits(spark, folder))
    write_partitioned(events, out, partitions=write_tasks(spark, [tables.table_path(folder, "agent_events")]))
    return spark.read.schema(events.schema).parquet(out).select(events.columns)


DEDUPLICATE_EVENT_TABLE_SQL = f"""
SELECT {", ".join(EVENT_FIELDS)}, MIN(event_timestamp) AS event_timestamp, MAX(error_code) AS error_code,
       arg_min(commit_id, (committed_at, commit_id)) AS commit_id
FROM agent_events JOIN commits USING (commit_id)
GROUP BY {", ".join(EVENT_FIELDS)}
"""


def unify_spellings(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Give each model, tool and status of the raw table one spelling, its most
    frequent one, in place; returns the table's rows. ``location`` is as in
    ``maintain_event_table``."""
    table = EventTable(spark, location) if location else _attached_table(spark, folder, "unified-events")
    replaced = new_run_dir(spark, "replaced-spellings")
    repairs.replaced_spellings(table.current()).write.parquet(replaced)
    spellings = spark.read.parquet(replaced)
    return table.update(lambda rows: repairs.with_spellings(rows, spellings))


_SPELLINGS_SQL = ", ".join(
    f"""{c}_names AS (
  SELECT lower(trim({c}, ' ')) AS name, {c} AS spelling FROM c GROUP BY {c}
  QUALIFY row_number() OVER (PARTITION BY lower(trim({c}, ' ')) ORDER BY COUNT(*) DESC, {c}) = 1)"""
    for c in repairs.NAME_COLUMNS
)
UNIFY_SPELLINGS_SQL = f"""
WITH c AS ({_CURRENT_SQL}), {_SPELLINGS_SQL}
SELECT c.* REPLACE (m.spelling AS model, t.spelling AS tool, s.spelling AS status) FROM c
LEFT JOIN model_names m ON m.name = lower(trim(c.model, ' '))
LEFT JOIN tool_names t ON t.name = lower(trim(c.tool, ' '))
LEFT JOIN status_names s ON s.name = lower(trim(c.status, ' '))
"""


def fill_event_costs(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Write the cost of every event's tokens into the raw table's column
    cost_usd, which is added if missing; returns the table's rows.
    ``location`` is as in ``maintain_event_table``."""
    table = EventTable(spark, location) if location else _attached_table(spark, folder, "priced-events")
    if "cost_usd" not in table.columns():
        table.add_column("cost_usd", "double")
    return table.update(lambda rows: repairs.with_costs(rows, tables.model_prices(spark, folder)))


FILL_EVENT_COSTS_SQL = f"""
SELECT c.*, c.input_tokens * p.input_usd_per_token + c.output_tokens * p.output_usd_per_token AS cost_usd
FROM ({_CURRENT_SQL}) c LEFT JOIN model_prices p ON p.model = c.model
"""


def _append_once(table: EventTable, events: DataFrame, job: str) -> int:
    """Adds events under a commit of their own and returns its id."""
    run = f"{job}-{uuid.uuid4().hex[:12]}"
    return table.append(events, run_id=run, batch_id=0, checkpoint=run)


def backfill_missing_events(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Append the topic's good records that the raw table lacks, as after a lost
    checkpoint, and return the appended rows. ``location`` is as in
    ``maintain_event_table``."""
    table = EventTable(spark, location) if location else _attached_table(spark, folder, "backfilled-events")
    missing = history.missing_events(wire_queries.decode_versions(spark, folder), table.current())
    commit = _append_once(table, missing, "backfill")
    return table.current().where(F.col("commit_id") == commit).select(missing.columns)


def recover_dead_letters(
    spark: SparkSession, folder: str, location: str | None = None, out: str | None = None
) -> DataFrame:
    """Append dead letters whose body is sound to the raw table, and return them.

    ``out`` then holds all dead letters of the topic, those that no schema fits
    under ``recovered=false``. ``location`` is as in ``maintain_event_table``.
    """
    out = out or new_run_dir(spark, "retried-letters")
    registry = wire.registry_of(tables.schema_versions(spark, folder))
    letters = wire.split_dead_letters(wire.classify_records(tables.wire_records(spark, folder), registry))
    tried = wire.retry_dead_letters(letters, registry).withColumn("recovered", F.col("fits").isNotNull())
    tried.write.partitionBy("recovered").parquet(out)
    found = spark.read.schema(tried.schema).parquet(out).where("recovered")
    table = EventTable(spark, location) if location else _attached_table(spark, folder, "recovered-events")
    events = found.select(*EVENT_FIELDS, F.timestamp_millis("event_time").alias("event_timestamp"), "error_code")
    _append_once(table, events, "recovery")
    return found.select("topic", "partition", "offset", F.col("fits").alias("schema_id"), *EVENT_FIELDS, "error_code")


def topic_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Records the producer wrote again at a later offset, with the offset
    of the first copy."""
    return metrics.topic_retries(tables.wire_records(spark, folder))


TOPIC_RETRIES_SQL = """
SELECT topic, "partition", "offset", "key", first_offset FROM (
  SELECT topic, "partition", "offset", "key",
         MIN("offset") OVER (PARTITION BY topic, "partition", "key", value) AS first_offset
  FROM wire_records WHERE octet_length(value) > 5
) WHERE "offset" > first_offset
"""


def replayed_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Commits whose rows repeat an earlier commit of the same batch id."""
    return history.replayed_commits(tables.agent_events(spark, folder), tables.commits(spark, folder))


def write_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failed writes to the raw table and how many of their events were lost."""
    return history.write_failures(tables.agent_events(spark, folder), tables.commits(spark, folder))


_EVENT = ", ".join(EVENT_FIELDS)
WRITE_FAILURES_SQL = f"""
WITH failed AS (SELECT * FROM agent_events WHERE commit_id NOT IN (SELECT commit_id FROM commits)),
landed AS (SELECT DISTINCT hash({_EVENT}) AS h FROM ({_CURRENT_SQL}))
SELECT commit_id, COUNT(*) AS failed_rows, MIN(event_timestamp) AS first_event_at, MAX(event_timestamp) AS last_event_at,
       COUNT(*) FILTER (hash({_EVENT}) NOT IN (SELECT h FROM landed)) AS lost_rows
FROM failed GROUP BY commit_id
"""


def task_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, success, duration and use of every agent task."""
    return history.task_outcomes(_current(spark, folder))


TASK_OUTCOMES_SQL = f"""
SELECT agent_id, task_id, COUNT(*) AS attempts, COUNT(*) FILTER (status <> 'success') AS failed_attempts,
       BOOL_OR(status = 'success') AS succeeded, MIN(event_timestamp) AS first_event_at, MAX(event_timestamp) AS last_event_at,
       CAST(SUM(latency_ms) AS BIGINT) AS total_latency_ms, CAST(SUM(input_tokens) AS BIGINT) AS total_input_tokens,
       CAST(SUM(output_tokens) AS BIGINT) AS total_output_tokens
FROM (SELECT DISTINCT {_EVENT}, event_timestamp FROM ({_CURRENT_SQL}))
GROUP BY agent_id, task_id
"""
