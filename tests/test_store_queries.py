"""Queries over a rollup store folder answer as the same queries over the
rollup rows it holds, for a store of partial rows and for a merged copy."""

from __future__ import annotations

import pytest

from runlens.plans import rollup_queries, store_queries
from runlens.sources import tables
from runlens.sources.rollup_store import write_rollup

AS_OF = "2025-03-07 18:00:00"


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def stores(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("stores"))
    rows = tables.rollup_rows(spark, sf001)
    # The stored rows split over two batches, as two micro-batches would.
    first, second = rows.randomSplit([0.5, 0.5], seed=7)
    write_rollup(first, f"{folder}/partial", batch="a")
    write_rollup(second, f"{folder}/partial", batch="b")
    merged = rollup_queries.merge_rollup_rows(spark, sf001, out=f"{folder}/merged")
    assert merged.count() > 0
    return f"{folder}/partial", f"{folder}/merged"


@pytest.mark.parametrize(
    "name,args",
    [
        ("traffic_last_hour", ()),
        ("errors_last_day", ()),
        ("latency_by_model", ()),
        ("dashboard_summary", ()),
        ("latency_table", ()),
        ("error_distribution", ()),
        ("traffic_series", ()),
    ],
)
def test_store_answers_like_the_rows(spark, sf001, stores, name, args):
    partial, merged = stores
    want = _rows(getattr(rollup_queries, name)(spark, sf001))
    assert _rows(getattr(store_queries, name)(spark, partial, *args, as_of=AS_OF)) == want
    kwargs = {"premerged": True} if name in ("latency_by_model", "dashboard_summary", "latency_table") else {}
    assert _rows(getattr(store_queries, name)(spark, merged, *args, as_of=AS_OF, **kwargs)) == want


def test_breakdowns_from_store(spark, sf001, stores):
    partial, merged = stores
    want = _rows(rollup_queries.model_breakdown(spark, sf001))
    assert _rows(store_queries.model_breakdown(spark, partial, "atlas-xl", AS_OF)) == want
    assert _rows(store_queries.model_breakdown(spark, merged, "atlas-xl", AS_OF, premerged=True)) == want
    want = _rows(rollup_queries.agent_breakdown(spark, sf001))
    assert _rows(store_queries.agent_breakdown(spark, partial, "agent_7", AS_OF)) == want
