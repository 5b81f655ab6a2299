"""The analytics API and dashboard queries over a rollup store folder, as
the streaming rollup indexer keeps it (or a merged copy of it written by
``merge_rollup_rows``).

Each query reads only the hour folders its time window needs. Pass
``premerged=True`` for a merged copy, where each key has one row, to skip
the merge of partial rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from runlens.functions.columns import to_utc_datetime
from runlens.operators import analytics, dashboard
from runlens.sources.rollup_store import read_rollup


def _window(spark: SparkSession, store: str, as_of, hours: float) -> DataFrame:
    since = to_utc_datetime(as_of) - dt.timedelta(hours=hours)
    return read_rollup(spark, store, since=since, merged=False)


def traffic_last_hour(spark: SparkSession, store: str, as_of) -> DataFrame:
    return analytics.traffic_last_hour(_window(spark, store, as_of, 1), as_of)


def errors_last_day(spark: SparkSession, store: str, as_of) -> DataFrame:
    return analytics.errors_last_day(_window(spark, store, as_of, 24), as_of)


def latency_by_model(spark: SparkSession, store: str, as_of, premerged: bool = False) -> DataFrame:
    return analytics.latency_by_model(_window(spark, store, as_of, 24), as_of, premerged=premerged)


def model_breakdown(spark: SparkSession, store: str, model: str, as_of, premerged: bool = False) -> DataFrame:
    return analytics.model_breakdown(_window(spark, store, as_of, 24), model, as_of, premerged=premerged)


def agent_breakdown(spark: SparkSession, store: str, agent_id: str, as_of, premerged: bool = False) -> DataFrame:
    return analytics.agent_breakdown(_window(spark, store, as_of, 24), agent_id, as_of, premerged=premerged)


def dashboard_summary(spark: SparkSession, store: str, as_of, premerged: bool = False) -> DataFrame:
    return dashboard.dashboard_summary(_window(spark, store, as_of, 24), as_of, premerged=premerged)


def latency_table(spark: SparkSession, store: str, as_of, premerged: bool = False) -> DataFrame:
    return dashboard.latency_table(_window(spark, store, as_of, 24), as_of, premerged=premerged)


def error_distribution(spark: SparkSession, store: str, as_of) -> DataFrame:
    return dashboard.error_distribution(_window(spark, store, as_of, 24), as_of)


def traffic_series(spark: SparkSession, store: str, as_of) -> DataFrame:
    return dashboard.traffic_series(_window(spark, store, as_of, 1), as_of)
