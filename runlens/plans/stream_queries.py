"""The streaming jobs run over the stored topic log until it is consumed.

Each job reads ``wire_records`` as a file stream from its first record,
processes everything available in micro-batches, stops, and returns its
final stored result. Outputs and checkpoints go to a new folder under the
session's shared folder. On a cluster the same jobs run continuously on the
Kafka source with the 30-second trigger of ``runlens.streaming.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.schema import EVENT_FIELDS
from runlens.session import new_run_dir
from runlens.sources import tables, wire
from runlens.sources.lake import EventTable
from runlens.sources.rollup_store import read_rollup
from runlens.streaming import jobs
from runlens.streaming.topic import file_stream, next_offset

REPORT_TIME = "2025-03-07 18:00:00"
CATCH_UP = {"availableNow": True}
# Stored bytes of the topic that one micro-batch decodes when a job catches up.
BATCH_BYTES = 32 * 2**30


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return file_stream(spark, tables.table_path(folder, "wire_records"), max_bytes_per_trigger=BATCH_BYTES)


def _registry(spark: SparkSession, folder: str) -> dict[int, str]:
    return wire.registry_of(tables.schema_versions(spark, folder))


def _ingest(spark: SparkSession, folder: str, job: str, with_error_code: bool) -> EventTable:
    run = new_run_dir(spark, job)
    table = EventTable(spark, f"{run}/table")
    query = jobs.ingest_raw_events(
        _topic(spark, folder),
        table,
        f"{run}/checkpoint",
        _registry(spark, folder),
        dead_letters=f"{run}/dead_letters",
        with_error_code=with_error_code,
        trigger=CATCH_UP,
    )
    query.awaitTermination()
    return table


def ingest_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the topic and append good records to a new raw table; returns
    the table's rows."""
    table = _ingest(spark, folder, "ingest-raw", with_error_code=False)
    return table.current().select(*EVENT_FIELDS, "event_timestamp")


def ingest_evolved_events(spark: SparkSession, folder: str) -> DataFrame:
    """The raw-table writer after the record gained error_code: the table
    gets the column, and records are decoded by their writer schema."""
    table = _ingest(spark, folder, "ingest-evolved", with_error_code=True)
    return table.current().select(*EVENT_FIELDS, "event_timestamp", "error_code")


def resume_lost_checkpoint(
    spark: SparkSession, folder: str, reached: dict[str, dict[str, int]] | None = None
) -> DataFrame:
    """The raw-table writer loses its checkpoint midway and goes on with a new one.

    The first run lands each partition's records before the offsets in
    ``reached`` (by topic and partition; the middle of each by default). The
    second knows only what the table keeps with its commits. Returns the table's
    rows: every good record once.
    """
    if reached is None:
        middle = F.floor((F.min("offset") + F.max("offset")) / 2).alias("middle")
        reached = {}
        for r in tables.wire_records(spark, folder).groupBy("topic", "partition").agg(middle).collect():
            reached.setdefault(r["topic"], {})[str(r["partition"])] = r["middle"]
    run = new_run_dir(spark, "resume-raw")
    records = _topic(spark, folder)
    for checkpoint, some in (("lost", records.where(F.col("offset") < next_offset(reached))), ("new", records)):
        jobs.ingest_raw_events(
            some,
            EventTable(spark, f"{run}/table"),
            f"{run}/checkpoint-{checkpoint}",
            _registry(spark, folder),
            dead_letters=f"{run}/dead_letters",
            with_error_code=True,
            trigger=CATCH_UP,
            resume=True,
        ).awaitTermination()
    return EventTable(spark, f"{run}/table").current().select(*EVENT_FIELDS, "event_timestamp", "error_code")


def _rollup(spark: SparkSession, folder: str, job: str, results: bool) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    store = f"{run}/rollup"
    query = jobs.ingest_rollup(
        _topic(spark, folder),
        store,
        f"{run}/checkpoint",
        _registry(spark, folder),
        dead_letters=f"{run}/dead_letters",
        results=jobs.DashboardTables(f"{run}/dashboard", REPORT_TIME) if results else None,
        trigger=CATCH_UP,
    )
    query.awaitTermination()
    return run, store


def ingest_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the minute rollup of the topic current; returns it merged."""
    _, store = _rollup(spark, folder, "ingest-rollup", results=False)
    return read_rollup(spark, store)


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Roll the topic up and refresh the dashboard tables after each batch;
    returns the headline summary table."""
    run, _ = _rollup(spark, folder, "refresh-dashboard", results=True)
    return spark.read.parquet(f"{run}/dashboard/summary")
