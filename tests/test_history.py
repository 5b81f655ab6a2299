"""History of the raw table: versions by commit time, snapshots, compaction,
expiry and schema change, on the eleven golden events written as three
commits, plus an unrecorded commit left by a failed write."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from runlens.operators import history
from runlens.sources.lake import EventTable
from tests.fixtures import golden_events, naive_rows, ts

COMMITS = [
    (0, dt.datetime(2024, 1, 2, 12, 10, 0), "run-a", 0),
    (1, dt.datetime(2024, 1, 2, 12, 10, 30), "run-a", 1),
    (2, dt.datetime(2024, 1, 2, 12, 11, 0), "run-a", 2),
]
# Golden row numbers (1-based) written by each commit; commit 9 is a failed
# write that left a copy of row 1 and was never recorded.
WRITES = {0: [1, 3, 4, 5], 1: [2, 8], 2: [6, 7, 9, 10, 11], 9: [1]}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("stored"))
    events = golden_events(spark).withColumn("row", F.monotonically_increasing_id())
    rows = events.collect()
    out = []
    for commit, numbers in WRITES.items():
        for n in numbers:
            r = rows[n - 1].asDict()
            r.pop("row")
            out.append({**r, "error_code": None, "commit_id": commit})
    schema = "event_time long, agent_id string, task_id string, trace_id string, model string, tool string, " \
        "status string, latency_ms long, input_tokens int, output_tokens int, event_timestamp timestamp, " \
        "error_code string, commit_id long"
    spark.createDataFrame(out, schema).coalesce(1).write.parquet(os.path.join(folder, "agent_events.parquet"))
    commits = [(c, t.replace(tzinfo=dt.timezone.utc), r, b) for c, t, r, b in COMMITS]
    spark.createDataFrame(commits, "commit_id long, committed_at timestamp, run_id string, batch_id long") \
        .coalesce(1).write.parquet(os.path.join(folder, "commits.parquet"))
    return folder


@pytest.fixture()
def table(spark, stored, tmp_path):
    t = EventTable(spark, str(tmp_path / "table"))
    return t.attach(os.path.join(stored, "agent_events.parquet"), os.path.join(stored, "commits.parquet"))


def test_current_excludes_unrecorded_commit(table):
    assert table.current().count() == 11
    assert table.rows().count() == 12


def test_time_travel(table):
    assert table.as_of("2024-01-02 12:10:45").count() == 6
    assert table.as_of("2024-01-02 12:10:00").count() == 4
    with pytest.raises(history.NoVersionError):
        table.as_of("2024-01-02 12:09:00")


def test_snapshots(table):
    got = [(r[0], r[4], r[5]) for r in naive_rows(table.snapshots())]
    assert got == [(0, 4, 4), (1, 2, 6), (2, 5, 11)]


def test_compaction_keeps_rows_and_history(table):
    before = sorted(map(tuple, table.as_of("2024-01-02 12:10:45").collect()))
    table.compact(target_bytes=1024)
    assert table.current().count() == 11
    assert table.rows().count() == 11
    assert sorted(map(tuple, table.as_of("2024-01-02 12:10:45").collect())) == before
    with pytest.raises(history.NoVersionError):
        table.as_of("2024-01-02 12:09:00")
    day_folders = table.spark.read.parquet(f"{table.root}/compacted").select("event_date").distinct()
    assert day_folders.count() == 2


def _files(table):
    return {str(p.relative_to(table.root)) for p in Path(table.root).rglob("*.parquet")}


def test_second_compaction_writes_no_file(table):
    table.compact(target_bytes=1024)
    before = _files(table)
    table.compact(target_bytes=1024)
    assert _files(table) == before


def test_compaction_rewrites_only_days_with_new_rows(table):
    table.compact(target_bytes=1024)
    before = _files(table)
    later = golden_events(table.spark).where("event_timestamp >= '2024-01-02 11:59:30'")
    table.append(later, "later run", 0, "later")
    want = sorted(map(tuple, table.current().collect()), key=repr)
    table.compact(target_bytes=1024)
    assert sorted(map(tuple, table.current().collect()), key=repr) == want
    rewritten = {f for f in _files(table) - before if f.startswith("compacted/")}
    assert rewritten and all(f.startswith("compacted/event_date=2024-01-02/") for f in rewritten)
    assert len(want) == 11 + later.count()


def test_expiry_keeps_rows(table):
    kept = [r[0] for r in naive_rows(table.expire_snapshots("2024-01-02 12:10:15"))]
    assert sorted(kept) == [1, 2]
    with pytest.raises(history.NoVersionError):
        table.as_of("2024-01-02 12:10:10")
    assert table.as_of("2024-01-02 12:10:45").count() == 6
    assert table.current().count() == 11


def test_expiry_always_keeps_the_newest_commit(table):
    kept = [r[0] for r in naive_rows(table.expire_snapshots("2030-01-01 00:00:00"))]
    assert kept == [2]


def test_the_kept_version_outlives_later_appends(spark, table):
    table.expire_snapshots("2030-01-01 00:00:00")
    table.append(golden_events(spark).where(F.col("task_id") == "task_g"), "run-b", 0, "ckpt")
    versions = naive_rows(table.snapshots())
    assert [(r[0], r[5]) for r in versions] == [(2, 11), (10, 12)]
    assert [table.as_of(r[1]).count() for r in versions] == [11, 12]


def test_add_column(table):
    table.add_column("cost_usd", "double")
    rows = table.current()
    assert rows.columns[-2:] == ["commit_id", "cost_usd"]
    assert rows.where(F.col("cost_usd").isNull()).count() == 11
    assert table.as_of("2024-01-02 12:10:45").where(F.col("cost_usd").isNull()).count() == 6
    with pytest.raises(ValueError):
        table.add_column("cost_usd", "double")


def test_agent_day_reads_one_partition(table):
    got = naive_rows(table.partition("agent_3", "2024-01-02"))
    assert sorted(r[2] for r in got) == ["task_h", "task_i"]
    assert all(r[10] >= ts("2024-01-02 00:00:00") for r in got)


def test_appends_after_attach_and_replay_is_skipped(spark, table):
    extra = golden_events(spark).where(F.col("task_id") == "task_g")
    first = table.append(extra, "run-b", 0, "ckpt")
    assert first == 10
    assert table.append(extra, "run-b", 0, "ckpt") is None
    assert table.current().count() == 12
    table.compact(target_bytes=1024)
    table.append(extra, "run-b", 1, "ckpt")
    assert table.current().count() == 13
    assert table.as_of("2024-01-02 12:10:45").count() == 6


def test_failed_write_is_invisible_and_replaced(spark, tmp_path):
    from runlens.operators.layout import PARTITION_COLUMNS, with_partition_columns

    table = EventTable(spark, str(tmp_path / "fresh")).create_if_missing()
    events = golden_events(spark)
    first = events.where(F.col("agent_id") == "agent_1")
    second = events.where(F.col("agent_id") == "agent_2")
    assert table.append(first, "run-a", 0, "ckpt") == 0
    # Rows a crashed attempt at the next commit left behind: written, never
    # recorded.
    orphan = with_partition_columns(events.where(F.col("agent_id") == "agent_3"))
    for name in table.columns():
        if name not in orphan.columns and name != "commit_id":
            orphan = orphan.withColumn(name, F.lit(None).cast("string"))
    orphan.select(*[c for c in table.columns() if c != "commit_id"], *PARTITION_COLUMNS).write.partitionBy(
        *PARTITION_COLUMNS
    ).parquet(str(tmp_path / "fresh" / "data" / "commit_id=1"))
    assert table.current().count() == 4
    assert table.append(second, "run-a", 1, "ckpt") == 1
    got = sorted(r["agent_id"] for r in table.current().collect())
    assert got == ["agent_1"] * 4 + ["agent_2"] * 2
    assert table.create_if_missing().changes()[0]["kind"] == "create"


def test_log_checkpoint_and_data_epochs(spark, tmp_path, monkeypatch):
    from runlens.sources import lake

    monkeypatch.setattr(lake, "LOG_CHECKPOINT_EVERY", 2)
    table = EventTable(spark, str(tmp_path / "epochs")).create_if_missing()
    events = golden_events(spark)
    for batch, agent in enumerate(["agent_1", "agent_2", "agent_3"]):
        table.append(events.where(F.col("agent_id") == agent), "run", batch, "ckpt")
    kinds = [c["kind"] for c in table.changes()]
    assert kinds == ["create", "log_checkpoint"]
    assert table.commits().count() == 3 and table.current().count() == 10
    table.compact(target_bytes=1024)
    table.append(events.where(F.col("agent_id") == "agent_o'x"), "run", 3, "ckpt")
    assert table.current().count() == 11
    compaction = [c for c in table.changes() if c["kind"] == "compact"][-1]
    assert (tmp_path / "epochs" / f"data-after-{compaction['change_id']}").exists()
    assert sorted(r[0] for r in table.commits().collect()) == [0, 1, 2, 3]
    assert table.append(events, "run", 2, "ckpt") is None


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_replayed_commits_match_a_brute_force_count(spark, data_root, name):
    from collections import defaultdict

    from runlens.plans import lake_queries
    from runlens.schema import RAW_COLUMNS

    folder = os.path.join(data_root, name)
    got = sorted(
        (r.commit_id, r.replay_of, r.replayed_rows, r.rows) for r in lake_queries.replayed_commits(spark, folder).collect()
    )
    log = {r.commit_id: r for r in spark.read.parquet(os.path.join(folder, "commits.parquet")).collect()}
    rows = defaultdict(list)
    for r in spark.read.parquet(os.path.join(folder, "agent_events.parquet")).collect():
        if r.commit_id in log:
            rows[r.commit_id].append(tuple(r[c] for c in RAW_COLUMNS if c != "commit_id"))

    def order(c):
        return (log[c].committed_at, c)

    want = []
    for c, mine in rows.items():
        earlier = [d for d in rows if log[d].batch_id == log[c].batch_id and order(d) < order(c)]
        seen = {d: set(rows[d]) for d in earlier}
        repeated = [x for x in mine if any(x in s for s in seen.values())]
        if repeated:
            first = min((d for d in earlier if seen[d] & set(repeated)), key=order)
            want.append((c, first, len(repeated), len(mine)))
    assert got == sorted(want)


def test_trace_lookup_skips_files_without_the_trace(spark, tmp_path):
    traces = [f"{i * 7919 % 60_000:05d}-trace" for i in range(60_000)]
    event = golden_events(spark).where("agent_id = 'agent_1'").drop("trace_id").limit(1)
    ids = spark.createDataFrame([(t,) for t in traces], "trace_id string")
    # One file for each of six days; every day's ids span the whole range.
    day = F.substring("trace_id", 5, 1).cast("int") % 6
    events = event.crossJoin(ids).withColumn("event_timestamp", F.timestamp_seconds(1_700_000_000 + day * 86_400))
    table = EventTable(spark, str(tmp_path / "traced")).create_if_missing()
    table.append(events, "run", 0, "ckpt")
    wanted = [traces[5], traces[5], "12345-TRACE", "unknown"]
    found = table.traces(wanted)
    assert [r["trace_id"] for r in found.collect()] == [traces[5]]
    assert table.traces([]).count() == 0
    assert table.traces(traces[:500]).count() == 500
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = table.traces(wanted)
        found.collect()
        leaves = found._jdf.queryExecution().executedPlan().collectLeaves()
        read = [leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(read) <= 20_000
