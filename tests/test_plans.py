"""The physical plans are the ones wanted at scale: filters and column
selections reach the Parquet scan, partition filters prune folders, the
rollup queries have no Python step, and a rollup write shuffles once."""

from __future__ import annotations

import contextlib
import io
import re

from runlens.operators import analytics, dashboard, history
from runlens.operators.layout import write_partitioned
from runlens.operators.rollup import minute_rollup
from runlens.plans import lake_queries, rollup_queries
from runlens.sources import tables
from runlens.sources.lake import EventTable
from runlens.sources.rollup_store import read_rollup, write_rollup

AS_OF = "2025-03-07 18:00:00"
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_time_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan(analytics.traffic_last_hour(tables.rollup_rows(spark, sf001), AS_OF))
    assert re.search(r"PushedFilters: \[IsNotNull\(time_bucket\), GreaterThanOrEqual\(time_bucket,", text)
    assert "ReadSchema: struct<time_bucket:timestamp,event_count:bigint>" in text


def test_exact_string_parameters_are_pushed(spark, sf001):
    text = plan(analytics.model_breakdown(tables.rollup_rows(spark, sf001), "atlas-xl", AS_OF))
    assert "EqualTo(model,atlas-xl)" in text
    text = plan(analytics.agent_usage_all_time(tables.rollup_rows(spark, sf001), "agent_o'x"))
    assert "EqualTo(agent_id,agent_o'x)" in text


def test_rollup_queries_have_no_python(spark, sf001):
    for query in (
        rollup_queries.latency_by_model,
        rollup_queries.dashboard_summary,
        rollup_queries.model_breakdown_all_models,
        rollup_queries.agent_breakdown_all_agents,
        rollup_queries.api_json_export,
        lake_queries.list_snapshots,
        lake_queries.ingestion_lag,
        lake_queries.consumer_time_lag,
    ):
        text = plan(query(spark, sf001))
        assert not any(node in text for node in PYTHON_NODES), query.__name__


def test_summary_merges_once(spark, sf001):
    text = plan(dashboard.dashboard_summary(tables.rollup_rows(spark, sf001), AS_OF))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 3


def test_rollup_write_shuffles_once(spark, sf001):
    events = lake_queries.current_events(spark, sf001)
    text = plan(minute_rollup(events, for_storage=True))
    exchanges = re.findall(r"^\(\d+\) (\w*Exchange)", text, re.M)
    assert exchanges.count("Exchange") == 1
    assert "rangepartitioning(time_bucket" in text


def test_commit_log_join_is_planned_small(spark, sf001):
    text = plan(lake_queries.current_events(spark, sf001))
    assert "BroadcastHashJoin LeftSemi" in text
    assert "ReadSchema: struct<commit_id:bigint>" in text


def test_store_reads_prune_hours(spark, sf001, scratch):
    write_rollup(tables.rollup_rows(spark, sf001), f"{scratch}/store")
    text = plan(read_rollup(spark, f"{scratch}/store", since="2025-03-07 17:00:00"))
    assert re.search(r"PartitionFilters: \[.*event_hour.*>= 2025-03-07T17", text)


def test_one_agent_day_reads_one_folder(spark, sf001, scratch):
    write_partitioned(tables.agent_events(spark, sf001), f"{scratch}/events")
    rows = spark.read.parquet(f"{scratch}/events")
    text = plan(history.agent_day_events(rows, "agent_7", "2025-03-05"))
    assert re.search(r"PartitionFilters: \[.*event_date.*agent_bucket.*\]", text)
    assert "EqualTo(agent_id,agent_7)" in text
    table = EventTable(spark, f"{scratch}/table").attach(
        tables.table_path(sf001, "agent_events"), tables.table_path(sf001, "commits")
    )
    table.compact(target_bytes=1 << 20)
    text = plan(table.partition("agent_7", "2025-03-05"))
    assert re.search(r"PartitionFilters: \[.*event_date.*agent_bucket.*\]", text)
