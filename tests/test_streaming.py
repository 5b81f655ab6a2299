"""Streaming jobs: after stops, restarts and a replayed batch, the stored
results equal the batch computation over all records, each counted once."""

from __future__ import annotations

import json
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from runlens.operators import analytics, dashboard
from runlens.operators.rollup import minute_rollup
from runlens.plans import stream_queries
from runlens.schema import EVENT_FIELDS
from runlens.sources import tables, wire
from runlens.sources.lake import EventTable
from runlens.sources.rollup_store import RollupStore, read_rollup
from runlens.streaming import jobs
from runlens.streaming.topic import file_stream, kafka_offsets

AS_OF = "2025-03-07 18:00:00"
PARTS = 4


@pytest.fixture(scope="module")
def topic_parts(sf001, tmp_path_factory):
    """The stored topic log cut into four files in offset order."""
    folder = tmp_path_factory.mktemp("topic")
    table = pq.read_table(tables.table_path(sf001, "wire_records"))
    step = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def registry(spark, sf001):
    return wire.registry_of(tables.schema_versions(spark, sf001))


@pytest.fixture(scope="module")
def expected_events(spark, sf001, registry):
    classified = wire.classify_records(tables.wire_records(spark, sf001), registry)
    return jobs.decoded_events(classified, with_error_code=True).cache()


def _feed(source, parts):
    """Make the given parts visible to the stream (copies, in order)."""
    for p in parts:
        target = source / p.name
        if not target.exists():
            target.write_bytes(p.read_bytes())


def _drop_last_checkpoint_commit(checkpoint):
    """Forget the newest finished batch, as after a crash before the
    checkpoint recorded it; the stream then runs that batch again."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return last


def _run(start):
    query = start()
    query.awaitTermination()
    assert query.exception() is None


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _rounded(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_raw_ingest_survives_restart_and_replay(spark, tmp_path, topic_parts, registry, expected_events):
    source = tmp_path / "source"
    source.mkdir()
    checkpoint = str(tmp_path / "checkpoint")
    table = EventTable(spark, str(tmp_path / "table"))

    def start():
        return jobs.ingest_raw_events(
            file_stream(spark, str(source), max_files_per_trigger=1),
            table,
            checkpoint,
            registry,
            dead_letters=str(tmp_path / "dead"),
            with_error_code=True,
            trigger={"availableNow": True},
        )

    _feed(source, topic_parts[:2])
    _run(start)
    assert table.commits().count() == 2
    _feed(source, topic_parts[2:])
    _run(start)
    _drop_last_checkpoint_commit(checkpoint)
    _run(start)
    assert table.commits().count() == PARTS
    got = table.current().select(*EVENT_FIELDS, "event_timestamp", "error_code")
    assert _multiset(got) == _multiset(expected_events)
    dead = spark.read.parquet(str(tmp_path / "dead"))
    assert dead.count() + got.count() == sum(pq.read_metadata(p).num_rows for p in topic_parts)
    snapshots = table.snapshots().collect()
    assert [r["total_rows"] for r in snapshots][-1] == got.count()


@pytest.fixture(scope="module")
def one_day(spark, sf001, tmp_path_factory):
    """A folder of stored tables whose topic log has the records of one day."""
    folder = tmp_path_factory.mktemp("one-day")
    log = pq.read_table(tables.table_path(sf001, "wire_records"))
    days = pc.strftime(log["timestamp"], "%F")
    pq.write_table(log.filter(pc.equal(days, "2025-03-05")), folder / "wire_records.parquet")
    shutil.copy(tables.table_path(sf001, "schema_versions"), folder)
    return str(folder)


@pytest.mark.parametrize("recorded", [True, False], ids=["stopped after a commit", "stopped before recording a commit"])
def test_new_checkpoint_goes_on_behind_the_last_commit(spark, tmp_path, one_day, registry, recorded):
    source = tmp_path / "source"
    source.mkdir()
    root = tmp_path / "table"
    log = pq.read_table(tables.table_path(one_day, "wire_records"))
    third = -(-log.num_rows // 3)

    def land(part, checkpoint, resume):
        pq.write_table(log.slice(part * third, third), source / f"part-{part}.parquet")
        _run(
            lambda: jobs.ingest_raw_events(
                file_stream(spark, str(source)),
                EventTable(spark, str(root)),
                str(tmp_path / checkpoint),
                registry,
                dead_letters=str(tmp_path / "dead"),
                with_error_code=True,
                trigger={"availableNow": True},
                resume=resume,
            )
        )

    land(0, "lost", resume=False)
    if not recorded:
        shutil.rmtree(root / "commits" / "commit_id=0")
    land(1, "new", resume=True)
    # A later start of the new checkpoint needs no word of the resumption.
    land(2, "new", resume=False)
    classified = wire.classify_records(tables.wire_records(spark, one_day), registry)
    got = EventTable(spark, str(root)).current().select(*EVENT_FIELDS, "event_timestamp", "error_code")
    assert _multiset(got) == _multiset(jobs.decoded_events(classified, with_error_code=True))
    place = ["topic", "partition", "offset", "reason"]
    letters = wire.split_dead_letters(classified)
    assert _multiset(spark.read.parquet(str(tmp_path / "dead")).select(place)) == _multiset(letters.select(place))


def test_resumed_table_does_not_depend_on_the_stop(spark, one_day, registry):
    classified = wire.classify_records(tables.wire_records(spark, one_day), registry)
    want = _multiset(jobs.decoded_events(classified, with_error_code=True))
    first = tables.wire_records(spark, one_day).first()
    # One partition is finished, the others are not reached.
    for reached in (None, {first["topic"]: {str(first["partition"]): 10**9}}):
        assert _multiset(stream_queries.resume_lost_checkpoint(spark, one_day, reached)) == want


def test_kafka_offsets_name_every_partition():
    offsets = kafka_offsets({"runs": {"0": 17, "2": 5}, "other": {"1": 9}}, "runs", 4)
    assert json.loads(offsets) == {"runs": {"0": 17, "1": -2, "2": 5, "3": -2}}


def test_rollup_ingest_and_dashboard_refresh(spark, tmp_path, topic_parts, registry, expected_events):
    source = tmp_path / "source"
    source.mkdir()
    checkpoint = str(tmp_path / "checkpoint")
    store = str(tmp_path / "rollup")
    results = jobs.DashboardTables(str(tmp_path / "dashboard"), AS_OF)

    def start():
        return jobs.ingest_rollup(
            file_stream(spark, str(source), max_files_per_trigger=1),
            store,
            checkpoint,
            registry,
            dead_letters=str(tmp_path / "dead"),
            results=results,
            trigger={"availableNow": True},
            compact_every=3,
        )

    _feed(source, topic_parts[:3])
    _run(start)
    _drop_last_checkpoint_commit(checkpoint)
    _run(start)
    _feed(source, topic_parts[3:])
    _run(start)
    want = minute_rollup(expected_events.drop("error_code"))
    got = read_rollup(spark, store)
    assert _multiset(got) == _multiset(want)
    assert RollupStore(spark, store).state().number == 1
    partial = read_rollup(spark, store, merged=False)
    assert partial.agg(F.sum("event_count")).first()[0] == expected_events.count()
    summary = spark.read.parquet(f"{results.folder}/summary")
    assert _multiset(summary) == _multiset(dashboard.dashboard_summary(want, AS_OF))
    for name, direct in [
        ("traffic", analytics.traffic_last_hour(want, AS_OF)),
        ("errors", analytics.errors_last_day(want, AS_OF)),
        ("latency", analytics.latency_by_model(want, AS_OF)),
    ]:
        assert _rounded(spark.read.parquet(f"{results.folder}/{name}")) == _rounded(direct)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_catch_up_jobs_equal_batch_decoding(spark, data_root, name):
    from runlens.plans import stream_queries

    folder = os.path.join(data_root, name)
    registry = wire.registry_of(tables.schema_versions(spark, folder))
    batch = jobs.decoded_events(wire.classify_records(tables.wire_records(spark, folder), registry), True).cache()
    evolved = stream_queries.ingest_evolved_events(spark, folder)
    assert _multiset(evolved) == _multiset(batch)
    raw = stream_queries.ingest_raw_events(spark, folder)
    assert _multiset(raw) == _multiset(batch.drop("error_code"))
    rollup = stream_queries.ingest_rollup(spark, folder)
    assert _multiset(rollup) == _multiset(minute_rollup(batch.drop("error_code")))
    summary = stream_queries.refresh_dashboard(spark, folder)
    direct = dashboard.dashboard_summary(minute_rollup(batch.drop("error_code")), stream_queries.REPORT_TIME)
    assert _multiset(summary) == _multiset(direct)


def test_without_dead_letter_folder_the_job_fails_fast(spark, tmp_path, topic_parts, registry):
    import datetime as dt

    import pyarrow as pa
    from pyspark.errors import StreamingQueryException

    source = tmp_path / "source"
    source.mkdir()
    _feed(source, topic_parts[:1])
    # A made-up record whose value is two bytes long, too short for a header.
    bad = pa.table(
        {
            "key": pa.array([b"agent_1"]),
            "value": pa.array([b"\x00\x00"]),
            "topic": pa.array(["events"]),
            "partition": pa.array([0], pa.int32()),
            "offset": pa.array([1], pa.int64()),
            "timestamp": pa.array([dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(bad, source / "part-bad.parquet")
    query = jobs.ingest_raw_events(
        file_stream(spark, str(source)),
        EventTable(spark, str(tmp_path / "table")),
        str(tmp_path / "checkpoint"),
        registry,
        trigger={"availableNow": True},
    )
    with pytest.raises(StreamingQueryException, match="cannot be decoded"):
        query.awaitTermination()


@pytest.mark.parametrize("kind", ["raw", "rollup"])
def test_a_renewed_checkpoint_stops_before_it_skips_or_replaces(spark, tmp_path, topic_parts, registry, kind):
    from pyspark.errors import StreamingQueryException

    source = tmp_path / "source"
    source.mkdir()
    _feed(source, topic_parts[:1])
    checkpoint, target = tmp_path / "checkpoint", str(tmp_path / "target")

    def start():
        stream = file_stream(spark, str(source))
        options = {"dead_letters": str(tmp_path / "dead"), "trigger": {"availableNow": True}}
        if kind == "raw":
            return jobs.ingest_raw_events(stream, EventTable(spark, target), str(checkpoint), registry, **options)
        return jobs.ingest_rollup(stream, target, str(checkpoint), registry, **options)

    def stored():
        return EventTable(spark, target).current().count() if kind == "raw" else read_rollup(spark, target).agg(F.sum("event_count")).first()[0]

    _run(start)
    before = stored()
    checkpoint.rename(tmp_path / "lost")
    _feed(source, topic_parts)
    with pytest.raises(StreamingQueryException, match="earlier checkpoint"):
        start().awaitTermination()
    assert stored() == before > 0
