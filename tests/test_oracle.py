"""Every query that has a SQL statement beside it returns what that
statement returns in DuckDB, on the stored tables and on the odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from runlens.plans import alert_queries, lake_queries, rollup_queries, upkeep_queries, wire_queries
from tests.oracle import assert_same, duck

MODULES = [alert_queries, rollup_queries, lake_queries, upkeep_queries, wire_queries]
# Queries whose result is ordered, and the column the order is descending on.
DESCENDING = {
    "traffic_last_hour": 0,
    "errors_last_day": 1,
    "latency_by_model": 1,
    "latency_by_model_weighted": 1,
    "model_breakdown": 2,
    "latency_table": None,
    "error_distribution": 1,
}


def _cases():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                if hasattr(module, query):
                    yield pytest.param(getattr(module, query), getattr(module, name), query, id=query)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("query,sql,name", list(_cases()))
def test_query_matches_sql(spark, folder, con, query, sql, name):
    assert_same(query(spark, folder), con, sql, ordered_by=DESCENDING.get(name))


def test_json_export_matches_route_results(spark, sf001):
    import datetime as dt
    import json

    routes = {
        "traffic": rollup_queries.traffic_last_hour(spark, sf001),
        "errors": rollup_queries.errors_last_day(spark, sf001),
        "latency": rollup_queries.latency_by_model(spark, sf001),
        "model": rollup_queries.model_breakdown(spark, sf001),
        "agent": rollup_queries.agent_breakdown(spark, sf001),
    }

    def as_json_value(v):
        if isinstance(v, dt.datetime):
            return v.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.") + f"{v.microsecond // 1000:03d}Z"
        return v

    exported = rollup_queries.api_json_export(spark, sf001).collect()
    for route, result in routes.items():
        got = sorted((json.dumps(json.loads(r["json"]), sort_keys=True) for r in exported if r["route"] == route))
        want = sorted(
            json.dumps({k: as_json_value(v) for k, v in row.asDict().items()}, sort_keys=True)
            for row in result.collect()
        )
        assert got == want, route
