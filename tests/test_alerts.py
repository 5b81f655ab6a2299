"""Alerts and forecasts on small made-up rows, and the forecast's error on stored ones."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from runlens.operators import alerts
from runlens.plans import alert_queries
from runlens.schema import EVENT_FIELDS, RAW_SCHEMA
from runlens.sources import tables

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def test_calls_count_in_every_hour_they_cross(spark):
    def call(minutes: float, latency_minutes: float, model: str = "m", task: str = "t") -> tuple:
        ended = START + dt.timedelta(minutes=minutes)
        fields = dict.fromkeys(EVENT_FIELDS) | {"event_time": int(ended.timestamp() * 1000), "task_id": task, "model": model, "latency_ms": int(latency_minutes * 60_000)}
        return (*fields.values(), ended, None, 1)

    rows = [
        call(270, 240),  # from 0:30 to 4:30
        call(270, 240),  # a copy
        call(60, 20), call(60, 20, task="u"),  # both end as the second hour begins
        call(90, 5), call(95, 5),  # one begins as the other ends
        call(30, 0, "n"), call(30, -5, "n"),
        call(120, 60, "o"),
    ]
    found = alerts.peak_concurrency(spark.createDataFrame(rows, RAW_SCHEMA)).withColumns({c: F.unix_seconds(c) - int(START.timestamp()) for c in ("hour", "peak_at")})
    assert sorted((r.model, r.hour // 3600, r.peak_calls, r.peak_at // 60) for r in found.collect()) == [
        ("m", 0, 3, 40), ("m", 1, 2, 85), ("m", 2, 1, 120), ("m", 3, 1, 180), ("m", 4, 1, 240), ("o", 1, 1, 60),
    ]


def test_alerts_are_written(spark, sf001, scratch):
    spikes = alert_queries.error_spikes(spark, sf001, out=f"{scratch}/alerts")
    assert spark.read.parquet(f"{scratch}/alerts").count() == spikes.where("score > 3").count()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_forecast_knows_the_daily_cycle(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rollup = tables.rollup_rows(spark, folder)
    forecast = {(r.model, r.hour): r.expected_requests for r in alert_queries.traffic_forecast(spark, folder).collect()}
    past = rollup.where(F.col("time_bucket") < F.lit("2025-03-07 00:00:00+00:00").cast("timestamp"))
    means = {r.model: r.n / 144 for r in past.groupBy("model").agg(F.sum("event_count").alias("n")).collect()}
    assert len(forecast) == 24 * len(means) and min(forecast.values()) >= 0
    hourly = rollup.groupBy("model", F.date_trunc("hour", "time_bucket").alias("hour")).agg(F.sum("event_count").alias("n")).collect()
    actual = {(r.model, r.hour): r.n for r in hourly}
    error = sum(abs(n - actual.get(key, 0)) for key, n in forecast.items())
    flat = sum(abs(means[key[0]] - actual.get(key, 0)) for key in forecast)
    assert error <= flat / 2 or sum(actual.get(key, 0) for key in forecast) < 10_000


def test_forecast_ignores_later_rows_and_empty_tables(spark):
    rows = [("m", START + dt.timedelta(hours=h), 10 if h % 24 == 5 else 0) for h in range(72)]
    rollup = spark.createDataFrame(rows, "model string, time_bucket timestamp, event_count long")
    found = {r.hour: r.expected_requests for r in alerts.traffic_forecast(rollup, START + dt.timedelta(hours=48)).collect()}
    assert sum(found.values()) == pytest.approx(10) and sorted(found.values())[-1] == pytest.approx(10)
    assert alerts.traffic_forecast(rollup, START).count() == 0
