"""Queries that tell when a model's traffic, errors or latency change.

Defaults: latencies of the day before 2025-03-07 18:00:00 UTC are compared with
earlier ones, and the day from 2025-03-07 00:00:00 UTC is forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import alerts
from runlens.operators.history import current_events
from runlens.schema import EVENT_FIELDS
from runlens.session import new_run_dir
from runlens.sources import tables

ALERT_SCORE = 3.0
REPORT_TIME = "2025-03-07 18:00:00"
FORECAST_FROM = "2025-03-07 00:00:00"

_CURRENT_SQL = "SELECT * FROM agent_events WHERE commit_id IN (SELECT commit_id FROM commits)"


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current_events(tables.agent_events(spark, folder), tables.commits(spark, folder))


def error_spikes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Error rate of every model and hour against the 24 hours before; hours that
    score above 3 are written to `out` as alerts."""
    spikes = alerts.error_spikes(tables.rollup_rows(spark, folder))
    spikes.where(F.col("score") > ALERT_SCORE).write.parquet(out or new_run_dir(spark, "error-alerts"))
    return spikes


ERROR_SPIKES_SQL = """
WITH hourly AS (
  SELECT model, time_bucket(INTERVAL 1 HOUR, time_bucket, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hour,
         SUM(event_count)::BIGINT AS n, COALESCE(SUM(event_count) FILTER (status <> 'success'), 0)::BIGINT AS e
  FROM rollup_rows GROUP BY 1, 2),
both_spans AS (
  SELECT h.model, h.hour, h.n, h.e, SUM(b.n) AS bn, SUM(b.e) AS be
  FROM hourly h LEFT JOIN hourly b ON b.model = h.model AND b.hour < h.hour AND b.hour >= h.hour - INTERVAL 24 HOUR
  GROUP BY ALL),
pooled AS (SELECT *, (e + be) / NULLIF(n + bn, 0) AS p FROM both_spans)
SELECT model, hour, n AS events, e AS failures, e / NULLIF(n, 0) AS error_rate, be / NULLIF(bn, 0) AS baseline_rate,
       (e / NULLIF(n, 0) - be / NULLIF(bn, 0)) / NULLIF(sqrt(p * (1 - p) * (1 / NULLIF(n, 0) + 1 / NULLIF(bn, 0))), 0) AS score
FROM pooled
"""


def latency_shift(spark: SparkSession, folder: str, as_of=REPORT_TIME) -> DataFrame:
    """How far each model's latencies of the last 24 hours departed from those before."""
    return alerts.latency_shift(_current(spark, folder), as_of)


LATENCY_SHIFT_SQL = f"""
WITH c AS (SELECT model, status, latency_ms, event_timestamp >= TIMESTAMPTZ '2025-03-06 18:00:00+00' AS recent FROM ({_CURRENT_SQL})),
sizes AS (
  SELECT model, status, COUNT(*) FILTER (recent) AS r, COUNT(*) FILTER (NOT recent) AS e,
         median(latency_ms) FILTER (recent) AS rm, median(latency_ms) FILTER (NOT recent) AS em
  FROM c GROUP BY 1, 2),
shares AS (
  SELECT model, status, COUNT(*) FILTER (recent) OVER w AS r, COUNT(*) FILTER (NOT recent) OVER w AS e
  FROM c WINDOW w AS (PARTITION BY model, status ORDER BY latency_ms RANGE UNBOUNDED PRECEDING))
SELECT s.model, s.status, s.r AS recent_events, s.e AS earlier_events, s.rm AS recent_median_ms, s.em AS earlier_median_ms,
       MAX(abs(h.r / NULLIF(s.r, 0) - h.e / NULLIF(s.e, 0))) AS distance
FROM sizes s JOIN shares h USING (model, status) GROUP BY ALL
"""


def peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """The most calls in flight at once, per model and hour."""
    return alerts.peak_concurrency(_current(spark, folder))


PEAK_CONCURRENCY_SQL = f"""
WITH calls AS (
  SELECT model, MIN(event_timestamp) - latency_ms * INTERVAL 1 MILLISECOND AS started, MIN(event_timestamp) AS ended
  FROM ({_CURRENT_SQL}) WHERE latency_ms > 0 GROUP BY {", ".join(EVENT_FIELDS)}),
starts AS (SELECT model, started, ended, time_bucket(INTERVAL 1 HOUR, started, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hour FROM calls),
instants AS (
  SELECT model, hour, started AS instant FROM starts
  UNION SELECT model, hour, hour FROM
    (SELECT model, unnest(generate_series(hour, ended - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM starts)),
counted AS (
  SELECT i.model, i.hour, i.instant, COUNT(*) AS n
  FROM instants i JOIN calls c ON c.model = i.model AND c.started <= i.instant AND c.ended > i.instant GROUP BY ALL)
SELECT model, hour, MAX(n) AS peak_calls, arg_min(instant, (-n, instant)) AS peak_at FROM counted GROUP BY ALL
"""


def traffic_forecast(spark: SparkSession, folder: str, as_of=FORECAST_FROM) -> DataFrame:
    """Expected requests of every model in each hour of the coming day."""
    return alerts.traffic_forecast(tables.rollup_rows(spark, folder), as_of)
