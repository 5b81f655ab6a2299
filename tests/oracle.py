"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "agent_events",
    "commits",
    "rollup_rows",
    "wire_records",
    "consumer_offsets",
    "schema_versions",
    "model_prices",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalise(rows):
    return [tuple(_norm(v) for v in row) for row in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df):
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return normalise(con.execute(sql).fetchall())


def assert_same(df, con, sql, ordered_by: int | None = None, rel=1e-9):
    """Same multiset of rows. When ``ordered_by`` names a column index, the
    Spark rows must also be non-increasing in it as in the SQL's order."""
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    a = sorted(got, key=_key)
    b = sorted(want, key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, (x, y)
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
    if ordered_by is not None:
        col = [r[ordered_by] for r in got]
        assert all(
            col[i] is None or col[i + 1] is None or col[i] >= col[i + 1] for i in range(len(col) - 1)
        ), col
    return got
