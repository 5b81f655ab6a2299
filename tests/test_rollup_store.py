"""Compaction and repair of the rollup store: each event counts once,
whatever order batches, replays, compactions and repairs come in."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from runlens.operators.reconcile import reconcile_raw_and_rollup
from runlens.operators.rollup import merge_rollup, minute_rollup
from runlens.plans import upkeep_queries
from runlens.sources import tables
from runlens.sources.rollup_store import RollupStore
from tests.fixtures import golden_events


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def rollup(spark):
    return minute_rollup(golden_events(spark))


@pytest.fixture()
def store(spark, scratch):
    return RollupStore(spark, f"{scratch}/store")


def written_files(store):
    return {str(p) for p in Path(store.root).rglob("*.parquet")}


def test_one_row_per_key_and_late_events_add_up(store, rollup):
    store.write(rollup, "w-01")
    store.write(rollup.where("agent_id = 'agent_1'"), "w-02")
    want = rows_of(store.read())
    assert store.read(merged=False).count() > len(want)
    assert store.compact()
    assert rows_of(store.read(merged=False)) == rows_of(store.read()) == want
    late = rollup.where("model = 'm2'")
    store.write(late, "w-03")
    want = rows_of(merge_rollup(rollup.union(rollup.where("agent_id = 'agent_1'")).union(late)))
    assert rows_of(store.read()) == want
    store.compact()
    assert rows_of(store.read(merged=False)) == want


def test_second_compaction_writes_nothing(store, rollup):
    store.write(rollup, "w-01")
    assert store.compact()
    files = written_files(store)
    assert not store.compact()
    assert written_files(store) == files


def test_only_touched_hours_are_written_again(store, rollup):
    store.write(rollup, "w-01")
    store.compact()
    before = store.state().hours
    store.write(rollup.where("time_bucket = '2024-01-02 11:59:00'"), "w-02")
    store.compact()
    after = store.state().hours
    assert {h for h in after if after[h] != before[h]} == {"2024-01-02T11"}


def test_a_batch_replayed_after_compaction_counts_once(store, rollup):
    store.write(rollup, "w-01")
    store.write(rollup, "other-01")
    store.write(rollup, "w-02")
    want = rows_of(store.read())
    store.write(rollup, "w-02")
    assert rows_of(store.read()) == want
    store.compact()
    store.write(rollup, "w-02")
    store.write(rollup, "w-01")
    assert rows_of(store.read()) == want
    store.write(rollup, "other-02")
    assert rows_of(store.read()) != want


def test_a_writer_that_began_before_a_compaction_is_heard(spark, store, rollup):
    store.write(rollup, "w-01")
    late = RollupStore(spark, store.root)
    begun = late.state()
    late.state = lambda: begun
    store.compact()
    late.write(rollup, "w-02")
    want = rows_of(merge_rollup(rollup.union(rollup)))
    assert rows_of(store.read()) == want
    store.compact()
    assert rows_of(store.read(merged=False)) == want


def test_unfinished_work_is_not_read(store, rollup):
    store.write(rollup, "w-01")
    want = rows_of(store.read())
    # What a writer, and a compaction before it recorded its state, leave when they are stopped.
    store.write(rollup, "w-02")
    os.remove(f"{store.root}/batches-0/batch=w-02/_SUCCESS")
    store._write_hours(rollup, [])
    assert rows_of(store.read()) == want
    store.compact()
    assert rows_of(store.read(merged=False)) == want


def test_empty_store_and_empty_batch(store, rollup):
    assert store.read().count() == 0 and not store.compact()
    store.write(rollup.limit(0), "w-01")
    store.compact()
    assert store.read().count() == 0


def test_repaired_hours_agree_with_the_raw_table(spark, sf001):
    repaired = upkeep_queries.repair_rollup_hours(spark, sf001)
    events = tables.agent_events(spark, sf001).join(tables.commits(spark, sf001), "commit_id", "left_semi")
    inside = (F.col("minute") >= F.lit("2025-03-04 00:00:00")) & (F.col("minute") < F.lit("2025-03-05 00:00:00"))
    minutes = reconcile_raw_and_rollup(events, repaired)
    assert minutes.where(inside).count() > 0
    assert minutes.where(inside & (F.col("diff") != 0)).count() == 0
    assert minutes.where(~inside & (F.col("diff") != 0)).count() > 0


def test_a_second_repair_changes_nothing(spark, sf001, scratch):
    store = RollupStore(spark, f"{scratch}/store")
    store.write(tables.rollup_rows(spark, sf001))
    first = rows_of(upkeep_queries.repair_rollup_hours(spark, sf001, location=store.root))
    settled = store.state().hours
    assert rows_of(upkeep_queries.repair_rollup_hours(spark, sf001, location=store.root)) == first
    assert all(store.state().hours[h] == v for h, v in settled.items() if not h.startswith("2025-03-04"))


def test_only_whole_hours_are_replaced(store, rollup):
    with pytest.raises(ValueError, match="whole hours"):
        store.replace_hours(rollup, "2024-01-02 11:30:00", "2024-01-02 12:00:00")
