"""Questions the analytics API answers from the minute rollup.

Every function takes the rollup's partial rows as stored. Sums are the same
before and after merging, so the count-only queries aggregate the partial
rows directly; the queries that average a per-row mean first merge the rows
of each (minute, six dimensions) key, as the store's own readers do.

The queries that merge take ``premerged=True`` when their input is known to
hold one row per key already, such as a merged copy of the store written by
``merge_rollup_rows``; they then skip the merge and its shuffle.

Time windows are trailing: ``time_bucket >= as_of - hours`` with no upper
bound, the cutoff itself not floored to the minute. String parameters are
compared exactly (case, spaces, quotes and Unicode form all matter).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import truncating_div, utc_date, utc_literal
from runlens.operators.rollup import merge_rollup

Instant = str | dt.datetime


def trailing(rows: DataFrame, as_of: Instant, hours: float) -> DataFrame:
    """Rows whose minute is at or after ``as_of - hours``."""
    return rows.where(F.col("time_bucket") >= utc_literal(as_of, minus_hours=hours))


def failures(rows: DataFrame) -> DataFrame:
    """Rows of any status other than exactly 'success'."""
    return rows.where(F.col("status") != F.lit("success"))


def for_model(rows: DataFrame, model: str) -> DataFrame:
    return rows.where(F.col("model") == F.lit(model))


def for_agent(rows: DataFrame, agent_id: str) -> DataFrame:
    return rows.where(F.col("agent_id") == F.lit(agent_id))


def merged(rows: DataFrame, premerged: bool = False) -> DataFrame:
    """The rows merged per (minute, six dimensions), unless already merged."""
    return rows if premerged else merge_rollup(rows)


def events_sum(name: str) -> Column:
    return F.sum("event_count").cast("long").alias(name)


def row_mean_latency(name: str = "avg_latency_ms") -> Column:
    """Plain mean over merged rows of total latency div event count."""
    return F.avg(truncating_div("total_latency_ms", "event_count")).alias(name)


def traffic_last_hour(rows: DataFrame, as_of: Instant) -> DataFrame:
    """Requests per minute over the trailing hour, newest minute first."""
    return (
        trailing(rows, as_of, 1)
        .groupBy("time_bucket")
        .agg(events_sum("requests"))
        .orderBy(F.col("time_bucket").desc())
    )


def errors_last_day(rows: DataFrame, as_of: Instant) -> DataFrame:
    """Failed executions per status over the trailing 24 hours, largest first."""
    return (
        failures(trailing(rows, as_of, 24))
        .groupBy("status")
        .agg(events_sum("error_count"))
        .orderBy(F.col("error_count").desc(), F.col("status"))
    )


def errors_all_time(rows: DataFrame) -> DataFrame:
    """Failed executions per status over the whole rollup, unordered."""
    return failures(rows).groupBy("status").agg(events_sum("error_count"))


def latency_by_model(
    rows: DataFrame, as_of: Instant, weighted: bool = False, premerged: bool = False
) -> DataFrame:
    """Per model over 24 hours: average latency and requests, slowest first.

    By default the average is the unweighted mean of each merged row's
    truncated mean. With ``weighted=True`` it is total latency over total
    events, a true division that needs no merge.
    """
    recent = trailing(rows, as_of, 24)
    if weighted:
        out = recent.groupBy("model").agg(
            F.try_divide(F.sum("total_latency_ms"), F.sum("event_count")).alias("avg_latency_ms"),
            events_sum("requests"),
        )
    else:
        out = merged(recent, premerged).groupBy("model").agg(row_mean_latency(), events_sum("requests"))
    return out.orderBy(F.col("avg_latency_ms").desc(), F.col("model"))


def latency_all_time(rows: DataFrame, premerged: bool = False) -> DataFrame:
    """Per model, the mean of merged rows' total latency (not divided by count)."""
    return (
        merged(rows, premerged)
        .groupBy("model")
        .agg(F.avg("total_latency_ms").alias("avg_latency_ms"))
    )


def _model_breakdown(merged: DataFrame, keys: list[str]) -> DataFrame:
    return merged.groupBy(*keys).agg(
        events_sum("usage_count"),
        F.sum("total_input_tokens").cast("long").alias("total_input_tokens"),
        F.sum("total_output_tokens").cast("long").alias("total_output_tokens"),
        row_mean_latency(),
    )


def model_breakdown(rows: DataFrame, model: str, as_of: Instant, premerged: bool = False) -> DataFrame:
    """One model over 24 hours, per tool and status, most used first."""
    one_model = merged(for_model(trailing(rows, as_of, 24), model), premerged)
    return _model_breakdown(one_model, ["tool", "status"]).orderBy(
        F.col("usage_count").desc(), F.col("tool").asc_nulls_first(), F.col("status")
    )


def model_breakdown_all_models(rows: DataFrame, as_of: Instant, premerged: bool = False) -> DataFrame:
    """The per-tool and per-status breakdown of every model at once."""
    return _model_breakdown(merged(trailing(rows, as_of, 24), premerged), ["model", "tool", "status"])


def model_usage_all_time(rows: DataFrame, model: str) -> DataFrame:
    """One model over all time: usage and token totals per tool, unordered."""
    return (
        for_model(rows, model)
        .groupBy("tool")
        .agg(
            events_sum("usage_count"),
            F.sum("total_input_tokens").cast("long").alias("total_input_tokens"),
            F.sum("total_output_tokens").cast("long").alias("total_output_tokens"),
        )
    )


def _agent_breakdown(merged: DataFrame, keys: list[str]) -> DataFrame:
    return merged.groupBy(*keys).agg(
        events_sum("usage_count"),
        row_mean_latency(),
        F.sum("total_input_tokens").cast("long").alias("total_input_tokens"),
        F.sum("total_output_tokens").cast("long").alias("total_output_tokens"),
    )


def agent_breakdown(rows: DataFrame, agent_id: str, as_of: Instant, premerged: bool = False) -> DataFrame:
    """One agent over 24 hours, per model and status, unordered."""
    return _agent_breakdown(merged(for_agent(trailing(rows, as_of, 24), agent_id), premerged), ["model", "status"])


def agent_breakdown_all_agents(rows: DataFrame, as_of: Instant, premerged: bool = False) -> DataFrame:
    """The per-model and per-status breakdown of every agent at once."""
    return _agent_breakdown(merged(trailing(rows, as_of, 24), premerged), ["agent_id", "model", "status"])


def agent_usage_all_time(rows: DataFrame, agent_id: str) -> DataFrame:
    """One agent over all time: event counts per model and status, unordered."""
    return for_agent(rows, agent_id).groupBy("model", "status").agg(events_sum("usage_count"))


def daily_token_usage(rows: DataFrame) -> DataFrame:
    """Token use per UTC day, agent and model: events, input and output
    tokens. Sums only, so partial rollup rows need no merge; one partial
    aggregate per task leaves at most one row per (day, agent, model)."""
    return rows.groupBy(
        utc_date(F.col("time_bucket")).alias("day"), F.col("agent_id"), F.col("model")
    ).agg(
        events_sum("events"),
        F.sum("total_input_tokens").cast("long").alias("input_tokens"),
        F.sum("total_output_tokens").cast("long").alias("output_tokens"),
    )


def model_cost_estimate(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Token totals per UTC day and model, and what they cost. The cost is null
    for a model that is not listed under exactly its name or lacks a price.
    Usage is summed first, so one row per day and model meets the price list."""
    usage = rows.groupBy(utc_date(F.col("time_bucket")).alias("day"), "model").agg(
        F.sum("total_input_tokens").cast("long").alias("total_input_tokens"),
        F.sum("total_output_tokens").cast("long").alias("total_output_tokens"),
    )
    cost = F.col("total_input_tokens") * F.col("input_usd_per_token") + F.col("total_output_tokens") * F.col(
        "output_usd_per_token"
    )
    return usage.join(prices, "model", "left").select(
        "day", "model", "total_input_tokens", "total_output_tokens", cost.alias("cost_usd")
    )
