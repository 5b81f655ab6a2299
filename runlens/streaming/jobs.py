"""The streaming jobs. Each micro-batch is handled in ``foreachBatch`` so
that its writes can be made idempotent per batch id: after a restart from
the checkpoint, or when a batch is replayed, the stored result is the same
as if every record had been processed exactly once.

The raw-table writer records each batch as one commit and skips a batch
already committed. The rollup indexer writes each batch's partial rows under
that batch's own name, so a replay replaces rather than adds. Neither sets a watermark: late events are kept,
and a late event adds a partial row to its old minute.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlens.functions.columns import to_utc_datetime
from runlens.operators import dashboard
from runlens.operators.rollup import minute_rollup
from runlens.schema import EVENT_FIELDS
from runlens.sources import wire
from runlens.sources.files import path_exists
from runlens.sources.lake import EventTable
from runlens.sources.rollup_store import RollupStore, hour_label
from runlens.streaming.topic import next_offset

# Trigger interval of the production jobs.
DEFAULT_TRIGGER = {"processingTime": "30 seconds"}
# Micro-batches after which the rollup indexer compacts its stores: an hour's worth.
COMPACT_EVERY = 120


def checkpoint_key(checkpoint: str) -> str:
    """A short stable identity of a checkpoint folder."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


class RenewedCheckpoint(RuntimeError):
    """A checkpoint was replaced by a new one at the same path."""


def claim_target(spark: SparkSession, target: str, checkpoint: str) -> None:
    """Note in ``target`` which query writes there from ``checkpoint``.

    Batch numbers are only comparable within one query, whose id Spark keeps
    in the checkpoint. After a renewal they start again at 0, so new batches
    would be taken for old ones; that stops the job before it writes.
    """
    query = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    note = f"{target}/_writers/{checkpoint_key(checkpoint)}"
    if not path_exists(spark, note):
        spark.createDataFrame([(query,)], "value string").coalesce(1).write.text(note)
    elif spark.read.text(note).first()[0] != query:
        raise RenewedCheckpoint(
            f"{target} holds batches of an earlier checkpoint at {checkpoint}; restore that checkpoint, or write "
            "to a new target with a checkpoint at a new path (a raw table can be resumed from a new path)"
        )


def decoded_events(classified: DataFrame, with_error_code: bool) -> DataFrame:
    """Good records as events, with event_timestamp from event_time (epoch ms)."""
    good = wire.decode_versions(classified)
    cols = [*EVENT_FIELDS, F.timestamp_millis("event_time").alias("event_timestamp")]
    if with_error_code:
        cols.append("error_code")
    return good.select(*cols)


class UndecodableRecord(ValueError):
    """A record failed to decode and the job has no dead-letter sink."""


def _write_dead_letters(classified: DataFrame, path: str | None, batch: str) -> None:
    """Dead letters of one batch, in that batch's own folder (replaced on
    replay). Without a dead-letter folder the job fails fast on the first
    undecodable record instead of dropping it."""
    letters = wire.split_dead_letters(classified)
    if path is None:
        first = letters.select("topic", "partition", "offset", "reason").first()
        if first is not None:
            raise UndecodableRecord(
                f"record {first['topic']}/{first['partition']}@{first['offset']} cannot be decoded: "
                f"{first['reason']}; give a dead-letter folder to route such records"
            )
        return
    letters.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    return writer.start()


def ingest_raw_events(
    stream: DataFrame,
    table: EventTable,
    checkpoint: str,
    registry: dict[int, str],
    dead_letters: str | None = None,
    with_error_code: bool = False,
    trigger: dict | None = None,
    resume: bool = False,
) -> StreamingQuery:
    """Decode topic records and append them to the raw table, one commit per
    micro-batch, laid out by event day and agent bucket.

    With ``with_error_code`` the table carries the version-2 field; it is
    added to the table first when missing, so earlier rows read it as null.
    Undecodable records go to ``dead_letters``; without it the job stops at
    the first one.

    After a checkpoint is lost, ``resume`` lets a new one, at a new path, go on
    behind the last commit: records of partitions read before are skipped up to
    the offsets that the table keeps with its commits. A topic's partitions must
    arrive in the order of their offsets, as they do from Kafka.
    """
    table.create_if_missing()
    if with_error_code and "error_code" not in table.columns():
        table.add_column("error_code", "string")
    run_id = str(uuid.uuid4())
    key = checkpoint_key(checkpoint)
    claimed = set()
    start = table.start_offsets(key, resume)
    if start:
        stream = stream.where(F.col("offset") >= next_offset(start))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not claimed:
            claim_target(table.spark, table.root, checkpoint)
            claimed.add(checkpoint)
        if table.committed_batch(key, batch_id):
            return
        classified = wire.classify_records(batch, registry).persist()
        try:
            # Named for the commit: what a failed attempt left is replaced, also by another checkpoint.
            _write_dead_letters(classified, dead_letters, f"{checkpoint_key(table.root)}-{table.next_commit_id():010d}")
            read: dict[str, dict[str, int]] = {}
            for r in classified.groupBy("topic", "partition").agg(F.max("offset").alias("last")).collect():
                read.setdefault(r["topic"], {})[str(r["partition"])] = r["last"] + 1
            table.append(decoded_events(classified, with_error_code), run_id, batch_id, key, read)
        finally:
            classified.unpersist()

    return _start(stream, handle, checkpoint, trigger, f"raw-events-{key}")


@dataclass
class DashboardTables:
    """Where the refresher keeps its figure changes and result tables, and
    for which instant. ``as_of`` None means the wall-clock time of each batch."""

    folder: str
    as_of: str | dt.datetime | None = None

    def changes(self, spark: SparkSession) -> RollupStore:
        """The figure changes, a few rows per minute that add up like a rollup."""
        columns = dashboard.CONTRIBUTION_COLUMNS
        return RollupStore(spark, f"{self.folder}/changes", columns[1:3], columns[3:])


def record_figure_changes(batch_rollup: DataFrame, store: RollupStore, tag: str, out: DashboardTables) -> None:
    """Store how batch ``tag`` changes the dashboard figures.

    The prior state is the store without this batch's own rows, read only in
    the hours the batch touches, so a replayed batch computes the same
    changes and overwrites them.
    """
    hours = [r[0] for r in batch_rollup.select(hour_label(F.col("time_bucket"))).distinct().collect()]
    prior = store.read(merged=False, hours=hours, without_batch=tag)
    # A few rows per minute touched: one file per batch and hour.
    changes = dashboard.figure_changes(batch_rollup, prior).coalesce(1)
    out.changes(store.spark).write(changes, tag, clustered=True)


def refresh_results(spark: SparkSession, out: DashboardTables) -> None:
    """Overwrite the traffic, errors, latency and summary tables from the
    stored figure changes of the trailing day, a few rows per minute."""
    as_of = to_utc_datetime(out.as_of) if out.as_of else dt.datetime.now(dt.timezone.utc)
    changes = out.changes(spark).read(since=as_of - dt.timedelta(hours=24)).persist()
    try:
        for name, df in dashboard.figures_from_changes(changes, as_of).items():
            df.coalesce(1).write.mode("overwrite").parquet(f"{out.folder}/{name}")
    finally:
        changes.unpersist()


def ingest_rollup(
    stream: DataFrame,
    store: str,
    checkpoint: str,
    registry: dict[int, str],
    dead_letters: str | None = None,
    results: DashboardTables | None = None,
    trigger: dict | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep the per-minute rollup current: each micro-batch's good records
    are rolled up and written as partial rows into the store by hour.

    With ``results``, each batch also records how it changes the dashboard
    figures, and the result tables are rebuilt from those changes and
    overwritten after every batch; no batch rescans the day of rollup rows.

    Every ``compact_every`` batches the partial rows are summed, so a batch
    lists and reads no more in an old store than in a new one.
    """
    key = checkpoint_key(checkpoint)
    spark = stream.sparkSession
    rollups = RollupStore(spark, store)
    claimed = set()

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not claimed:
            claim_target(spark, store, checkpoint)
            claimed.add(checkpoint)
        classified = wire.classify_records(batch, registry).persist()
        try:
            tag = f"{key}-{batch_id:010d}"
            _write_dead_letters(classified, dead_letters, tag)
            # A batch is compacted only after all its parts were written, so a held one needs nothing more.
            if not rollups.holds(tag):
                rollup = minute_rollup(decoded_events(classified, False), for_storage=True).persist()
                rollups.write(rollup, tag, clustered=True)
                if results is not None:
                    record_figure_changes(rollup, rollups, tag, results)
                rollup.unpersist()
        finally:
            classified.unpersist()
        if results is not None:
            refresh_results(spark, results)
        if (batch_id + 1) % compact_every == 0:
            if results is not None:
                results.changes(spark).compact()
            rollups.compact()

    return _start(stream, handle, checkpoint, trigger, f"rollup-{key}")
