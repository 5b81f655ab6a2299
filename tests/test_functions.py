"""Column helpers against plain Python arithmetic on many values at once."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from runlens.functions import (
    agent_bucket,
    hour_floor,
    hour_minute_label,
    minute_floor,
    one_decimal_pct,
    round_half_up,
    truncating_div,
    utc_date,
)
from runlens.operators import analytics


def test_rates_latency_and_division_round_as_specified(spark):
    rng = random.Random(11)
    pairs = [(rng.randrange(0, 5000), rng.randrange(0, 3000)) for _ in range(300)]
    pairs += [(1, 8), (3, 40), (1, 2000), (0, 0), (7, 0), (-7, 2), (-3, 2)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select(
        "a",
        "b",
        one_decimal_pct(F.col("a"), F.col("b")).alias("pct"),
        truncating_div("a", "b").alias("q"),
        round_half_up(F.col("a") / F.lit(8.0)).alias("r"),
    ).collect()
    for a, b, pct, q, r in got:
        if b == 0:
            assert pct == 0.0 and q is None
            continue
        # Integer division truncates toward zero, also for negative totals.
        assert q == int(Decimal(a) / Decimal(b))
        if a >= 0:
            want = (Decimal(100 * a) / Decimal(b)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
            assert Decimal(str(pct)) == want, (a, b, pct)
            assert r == int((Decimal(a) / 8).quantize(Decimal("1"), rounding=ROUND_HALF_UP))


def _as_utc(v: dt.datetime) -> dt.datetime:
    return v.astimezone(dt.timezone.utc) if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)


def test_time_helpers_match_python_in_utc(spark):
    rng = random.Random(5)
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    stamps = [base + dt.timedelta(microseconds=rng.randrange(0, 7 * 86_400_000_000)) for _ in range(200)]
    stamps += [base, base - dt.timedelta(microseconds=1), dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    rows = df.select(
        "ts",
        minute_floor(F.col("ts")).alias("m"),
        hour_floor(F.col("ts")).alias("h"),
        utc_date(F.col("ts")).alias("d"),
        hour_minute_label(F.col("ts")).alias("label"),
    ).collect()
    for ts, m, h, d, label in rows:
        t = _as_utc(ts)
        assert _as_utc(m) == t.replace(second=0, microsecond=0)
        assert _as_utc(h) == t.replace(minute=0, second=0, microsecond=0)
        assert d == t.date()
        assert label == t.strftime("%H:%M")


def test_agent_buckets(spark):
    # Buckets of a few ids, worked out from their MD5 digests.
    rows = spark.createDataFrame([("agent_1",), ("agent_2",), ("agent_3",), ("agent_42",)], "a string")
    got = [r[0] for r in rows.select(agent_bucket(F.col("a"))).collect()]
    assert got == [8, 24, 21, 15]


def test_windows_without_an_instant_end_now(spark):
    hours_ago = lambda n: F.current_timestamp() - F.expr(f"INTERVAL {n} HOURS")
    rows = spark.range(1).select(F.explode(F.array(hours_ago(2), hours_ago(0))).alias("time_bucket"))
    assert analytics.trailing(rows, None, 1).count() == 1
