"""Queries of the analytics API and the dashboard, over the rollup store.

Defaults: the reporting instant is 2025-03-07 18:00:00 UTC, the model
'atlas-xl' and the agent 'agent_7'; `as_of=None` reports up to now. The SQL constants state each result in
DuckDB's dialect over the same tables, with the same default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import analytics, dashboard
from runlens.operators.rollup import merge_rollup
from runlens.sources.rollup_store import read_rollup, write_rollup
from runlens.sources.files import write_tasks
from runlens.sources.tables import model_prices, rollup_rows, table_path
from runlens.session import new_run_dir

REPORT_TIME = "2025-03-07 18:00:00"
REPORT_MODEL = "atlas-xl"
REPORT_AGENT = "agent_7"

# Merged rollup rows, the input of every query that averages per-row means.
_MERGED_SQL = """
  SELECT time_bucket, agent_id, task_id, trace_id, model, tool, status,
         CAST(SUM(event_count) AS BIGINT) AS event_count,
         CAST(SUM(total_latency_ms) AS BIGINT) AS total_latency_ms,
         CAST(SUM(total_input_tokens) AS BIGINT) AS total_input_tokens,
         CAST(SUM(total_output_tokens) AS BIGINT) AS total_output_tokens
  FROM rollup_rows
  GROUP BY time_bucket, agent_id, task_id, trace_id, model, tool, status
"""
_CUT_1H = "TIMESTAMPTZ '2025-03-07 17:00:00+00'"
_CUT_24H = "TIMESTAMPTZ '2025-03-06 18:00:00+00'"


def traffic_last_hour(spark: SparkSession, folder: str, as_of=REPORT_TIME) -> DataFrame:
    """Requests per minute over the trailing hour, newest minute first."""
    return analytics.traffic_last_hour(rollup_rows(spark, folder), as_of)


TRAFFIC_LAST_HOUR_SQL = f"""
SELECT time_bucket, CAST(SUM(event_count) AS BIGINT) AS requests
FROM rollup_rows WHERE time_bucket >= {_CUT_1H}
GROUP BY time_bucket ORDER BY time_bucket DESC
"""


def errors_last_day(spark: SparkSession, folder: str, as_of=REPORT_TIME) -> DataFrame:
    """Failures per status over the trailing 24 hours, largest first."""
    return analytics.errors_last_day(rollup_rows(spark, folder), as_of)


ERRORS_LAST_DAY_SQL = f"""
SELECT status, CAST(SUM(event_count) AS BIGINT) AS error_count
FROM rollup_rows WHERE time_bucket >= {_CUT_24H} AND status <> 'success'
GROUP BY status ORDER BY error_count DESC
"""


def errors_all_time(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per status over the whole rollup, unordered."""
    return analytics.errors_all_time(rollup_rows(spark, folder))


ERRORS_ALL_TIME_SQL = """
SELECT status, CAST(SUM(event_count) AS BIGINT) AS error_count
FROM rollup_rows WHERE status <> 'success' GROUP BY status
"""


def latency_by_model(spark: SparkSession, folder: str, as_of=REPORT_TIME) -> DataFrame:
    """Per model over 24 hours: unweighted mean of per-row latency, requests."""
    return analytics.latency_by_model(rollup_rows(spark, folder), as_of)


LATENCY_BY_MODEL_SQL = f"""
SELECT model,
       AVG(total_latency_ms // NULLIF(event_count, 0)) AS avg_latency_ms,
       CAST(SUM(event_count) AS BIGINT) AS requests
FROM ({_MERGED_SQL}) m WHERE time_bucket >= {_CUT_24H}
GROUP BY model ORDER BY avg_latency_ms DESC
"""


def latency_by_model_weighted(spark: SparkSession, folder: str, as_of=REPORT_TIME) -> DataFrame:
    """Per model over 24 hours: total latency over total events, requests."""
    return analytics.latency_by_model(rollup_rows(spark, folder), as_of, weighted=True)


LATENCY_BY_MODEL_WEIGHTED_SQL = f"""
SELECT model,
       SUM(total_latency_ms)::DOUBLE / NULLIF(SUM(event_count), 0) AS avg_latency_ms,
       CAST(SUM(event_count) AS BIGINT) AS requests
FROM rollup_rows WHERE time_bucket >= {_CUT_24H}
GROUP BY model ORDER BY avg_latency_ms DESC
"""


def latency_all_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, the mean of merged rows' total latency."""
    return analytics.latency_all_time(rollup_rows(spark, folder))


LATENCY_ALL_TIME_SQL = f"""
SELECT model, AVG(total_latency_ms) AS avg_latency_ms
FROM ({_MERGED_SQL}) m GROUP BY model
"""


def model_breakdown(
    spark: SparkSession, folder: str, model=REPORT_MODEL, as_of=REPORT_TIME
) -> DataFrame:
    """One model over 24 hours per tool and status, most used first."""
    return analytics.model_breakdown(rollup_rows(spark, folder), model, as_of)


MODEL_BREAKDOWN_SQL = f"""
SELECT tool, status,
       CAST(SUM(event_count) AS BIGINT) AS usage_count,
       CAST(SUM(total_input_tokens) AS BIGINT) AS total_input_tokens,
       CAST(SUM(total_output_tokens) AS BIGINT) AS total_output_tokens,
       AVG(total_latency_ms // NULLIF(event_count, 0)) AS avg_latency_ms
FROM ({_MERGED_SQL}) m
WHERE model = 'atlas-xl' AND time_bucket >= {_CUT_24H}
GROUP BY tool, status ORDER BY usage_count DESC
"""


def model_breakdown_all_models(spark: SparkSession, folder: str, as_of=REPORT_TIME) -> DataFrame:
    """Every model's per-tool and per-status breakdown over 24 hours."""
    return analytics.model_breakdown_all_models(rollup_rows(spark, folder), as_of)


MODEL_BREAKDOWN_ALL_MODELS_SQL = f"""
SELECT model, tool, status,
       CAST(SUM(event_count) AS BIGINT) AS usage_count,
       CAST(SUM(total_input_tokens) AS BIGINT) AS total_input_tokens,
       CAST(SUM(total_output_tokens) AS BIGINT) AS total_output_tokens,
       AVG(total_latency_ms // NULLIF(event_count, 0)) AS avg_latency_ms
FROM ({_MERGED_SQL}) m WHERE time_bucket >= {_CUT_24H}
GROUP BY model, tool, status
"""


def model_usage_all_time(spark: SparkSession, folder: str, model=REPORT_MODEL) -> DataFrame:
    """One model over all time: usage and tokens per tool."""
    return analytics.model_usage_all_time(rollup_rows(spark, folder), model)


MODEL_USAGE_ALL_TIME_SQL = """
SELECT tool,
       CAST(SUM(event_count) AS BIGINT) AS usage_count,
       CAST(SUM(total_input_tokens) AS BIGINT) AS total_input_tokens,
       CAST(SUM(total_output_tokens) AS BIGINT) AS total_output_tokens
FROM rollup_rows WHERE model = 'atlas-xl' GROUP BY tool
"""


def agent_breakdown(
    spark: SparkSession, folder: str, agent_id=REPORT_AGENT, as_of=REPORT_TIME
) -> DataFrame:
    """One agent over 24 hours per model and status."""
    return analytics.agent_breakdown(rollup_rows(spark, folder), agent_id, as_of)


AGENT_BREAKDOWN_SQL = f"""
SELECT model, status,
       CAST(SUM(event_count) AS BIGINT) AS usage_count,
       AVG(total_latency_ms // NULLIF(event_count, 0)) AS avg_latency_ms,
       CAST(SUM(total_input_tokens) AS BIGINT) AS total_input_tokens,
       CAST(SUM(total_output_tokens) AS BIGINT) AS total_output_tokens
FROM ({_MERGED_SQL}) m
WHERE agent_id = 'agent_7' AND time_bucket >= {_CUT_24H}
GROUP BY model, status
"""


def agent_breakdown_all_agents(spark: SparkSession, folder: str, as_of=REPORT_TIME) -> DataFrame:
    """Every agent's per-model and per-status breakdown over 24 hours."""
    return analytics.agent_breakdown_all_agents(rollup_rows(spark, folder), as_of)


AGENT_BREAKDOWN_ALL_AGENTS_SQL = f"""
SELECT agent_id, model, status,
       CAST(SUM(event_count) AS BIGINT) AS usage_count,
       AVG(total_latency_ms // NULLIF(event_count, 0)) AS avg_latency_ms,
       CAST(SUM(total_input_tokens) AS BIGINT) AS total_input_tokens,
       CAST(SUM(total_output_tokens) AS BIGINT) AS total_output_tokens
FROM ({_MERGED_SQL}) m WHERE time_bucket >= {_CUT_24H}
GROUP BY agent_id, model, status
"""


def agent_usage_all_time(spark: SparkSession, folder: str, agent_id=REPORT_AGENT) -> DataFrame:
    """One agent over all time: event counts per model and status."""
    return analytics.agent_usage_all_time(rollup_rows(spark, folder), agent_id)


AGENT_USAGE_ALL_TIME_SQL = """
SELECT model, status, CAST(SUM(event_count) AS BIGINT) AS usage_count
FROM rollup_rows WHERE agent_id = 'agent_7' GROUP BY model, status
"""


def merge_rollup_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the store's partial rows and write them partitioned by hour.

    Returns the merged rollup read back from where it was written.
    """
    out = out or new_run_dir(spark, "merged-rollup")
    tasks = write_tasks(spark, [table_path(folder, "rollup_rows")])
    write_rollup(merge_rollup(rollup_rows(spark, folder), for_storage=True, partitions=tasks), out, clustered=True)
    return read_rollup(spark, out, merged=False)


MERGE_ROLLUP_ROWS_SQL = _MERGED_SQL


def dashboard_summary(spark: SparkSession, folder: str, as_of=REPORT_TIME) -> DataFrame:
    """The dashboard's headline figures as one row."""
    return dashboard.dashboard_summary(rollup_rows(spark, folder), as_of)


_SUMMARY_PARTS = f"""
  SELECT
    (SELECT COALESCE(SUM(event_count), 0) FROM rollup_rows WHERE time_bucket >= {_CUT_1H})::BIGINT AS n1,
    (SELECT COALESCE(SUM(event_count), 0) FROM rollup_rows
      WHERE time_bucket >= {_CUT_24H} AND status <> 'success')::BIGINT AS e24,
    (SELECT COALESCE(SUM(event_count), 0) FROM rollup_rows WHERE time_bucket >= {_CUT_24H})::BIGINT AS n24,
    (SELECT AVG(avg_latency_ms) FROM ({LATENCY_BY_MODEL_SQL}) l) AS mean_latency,
    (SELECT COUNT(*) FROM ({LATENCY_BY_MODEL_SQL}) l)::BIGINT AS models
"""

DASHBOARD_SUMMARY_SQL = f"""
SELECT n1 AS total_events, e24 AS total_errors,
       CASE WHEN n1 = 0 THEN 0.0 ELSE ((2000 * e24 + n1) // (2 * n1)) / 10.0 END AS error_rate_pct,
       CASE WHEN (CASE WHEN n1 = 0 THEN 0.0 ELSE ((2000 * e24 + n1) // (2 * n1)) / 10.0 END) > 5
            THEN 'up' ELSE 'down' END AS error_trend,
       COALESCE(CAST(FLOOR(mean_latency + 0.5) AS BIGINT), 0) AS avg_latency_ms,
       models AS models_tracked,
       CASE WHEN n24 = 0 THEN 0.0 ELSE ((2000 * e24 + n24) // (2 * n24)) / 10.0 END AS error_rate_24h_pct
FROM ({_SUMMARY_PARTS}) p
"""


def dashboard_cards(spark: SparkSession, folder: str, as_of=REPORT_TIME) -> DataFrame:
    """The four headline cards as display text."""
    return dashboard.dashboard_cards(dashboard.dashboard_summary(rollup_rows(spark, folder), as_of))


DASHBOARD_CARDS_SQL = f"""
SELECT format('{{:,}}', total_events) AS events_text,
       CASE WHEN total_events = 0 THEN '0%' ELSE printf('%.1f%%', error_rate_pct) END AS error_rate_text,
       error_trend,
       CAST(avg_latency_ms AS VARCHAR) || ' ms' AS latency_text,
       CAST(models_tracked AS VARCHAR) AS models_text
FROM ({DASHBOARD_SUMMARY_SQL}) s
"""


def latency_table(spark: SparkSession, folder: str, as_of=REPORT_TIME) -> DataFrame:
    """The dashboard's latency table."""
    return dashboard.latency_table(rollup_rows(spark, folder), as_of)


LATENCY_TABLE_SQL = f"""
SELECT model, CAST(FLOOR(avg_latency_ms + 0.5) AS BIGINT) AS avg_latency_ms,
       COALESCE(requests, 0) AS requests
FROM ({LATENCY_BY_MODEL_SQL}) l ORDER BY l.avg_latency_ms DESC
"""


def error_distribution(spark: SparkSession, folder: str, as_of=REPORT_TIME) -> DataFrame:
    """Each failure status's share of the trailing day's failures."""
    return dashboard.error_distribution(rollup_rows(spark, folder), as_of)


ERROR_DISTRIBUTION_SQL = f"""
SELECT status, error_count, error_count::DOUBLE / SUM(error_count) OVER () AS share
FROM ({ERRORS_LAST_DAY_SQL}) e ORDER BY error_count DESC
"""


def traffic_series(spark: SparkSession, folder: str, as_of=REPORT_TIME) -> DataFrame:
    """The requests-per-minute chart's 30 newest non-empty minutes."""
    return dashboard.traffic_series(rollup_rows(spark, folder), as_of)


TRAFFIC_SERIES_SQL = f"""
SELECT time_bucket, strftime(time_bucket AT TIME ZONE 'UTC', '%H:%M') AS label, requests
FROM ({TRAFFIC_LAST_HOUR_SQL} LIMIT 30) t ORDER BY time_bucket
"""


def api_json_export(
    spark: SparkSession,
    folder: str,
    as_of=REPORT_TIME,
    model=REPORT_MODEL,
    agent_id=REPORT_AGENT,
    out: str | None = None,
) -> DataFrame:
    """The five primary routes' results as JSON objects, written one JSON
    line per result row into a folder per route; returns the written rows."""
    out = out or new_run_dir(spark, "api-json")
    exported = dashboard.api_json_export(rollup_rows(spark, folder), as_of, model, agent_id)
    exported.write.mode("overwrite").partitionBy("route").text(out)
    written = spark.read.text(out).withColumnRenamed("value", "json")
    if "route" not in written.columns:
        # No route has a row, so there are no folders to name them.
        written = written.withColumn("route", F.lit(None).cast("string"))
    return written.select("route", "json")


def daily_token_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Events and tokens per UTC day, agent and model, over all time."""
    return analytics.daily_token_usage(rollup_rows(spark, folder))


DAILY_TOKEN_USAGE_SQL = """
SELECT CAST(time_bucket AT TIME ZONE 'UTC' AS DATE) AS day, agent_id, model,
       CAST(SUM(event_count) AS BIGINT) AS events,
       CAST(SUM(total_input_tokens) AS BIGINT) AS input_tokens,
       CAST(SUM(total_output_tokens) AS BIGINT) AS output_tokens
FROM rollup_rows GROUP BY 1, 2, 3
"""


def model_cost_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and their cost in US dollars per UTC day and model, over all time."""
    return analytics.model_cost_estimate(rollup_rows(spark, folder), model_prices(spark, folder))


MODEL_COST_ESTIMATE_SQL = """
SELECT day, u.model, total_input_tokens, total_output_tokens,
       total_input_tokens * input_usd_per_token + total_output_tokens * output_usd_per_token AS cost_usd
FROM (SELECT CAST(time_bucket AT TIME ZONE 'UTC' AS DATE) AS day, model,
             CAST(SUM(total_input_tokens) AS BIGINT) AS total_input_tokens,
             CAST(SUM(total_output_tokens) AS BIGINT) AS total_output_tokens
      FROM rollup_rows GROUP BY 1, 2) u
LEFT JOIN model_prices p ON u.model = p.model
"""
