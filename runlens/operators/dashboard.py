"""The dashboard's figures, computed in Spark from the minute rollup.

The dashboard shows headline cards, a latency table, a requests-per-minute
chart and an error pie. Each is a small result derived from the analytics
queries; ``dashboard_summary`` computes all headline figures in one pass over
the trailing day of the rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import (
    hour_minute_label,
    one_decimal_pct,
    round_half_up,
    truncating_div,
    utc_literal,
)
from runlens.operators.analytics import (
    Instant,
    agent_breakdown,
    errors_last_day,
    latency_by_model,
    merged,
    model_breakdown,
    traffic_last_hour,
    trailing,
)
from runlens.operators.rollup import merge_rollup
from runlens.schema import ROLLUP_DIMENSIONS, ROLLUP_METRICS

# Error rate, in percent, above which the trend card shows 'up'.
ERROR_TREND_THRESHOLD_PCT = 5


def dashboard_summary(rows: DataFrame, as_of: Instant, premerged: bool = False) -> DataFrame:
    """The headline figures as exactly one row, also on empty input.

    total_events is the trailing hour's event count, total_errors the
    trailing day's failures, and error_rate_pct their ratio (so it can pass
    100); error_rate_24h_pct divides by the day's events instead. The mean
    latency is the plain mean of the per-model averages of
    ``latency_by_model`` and models_tracked is its row count.

    One scan of the trailing day: the rows are merged once, reduced per model
    with conditional sums, then reduced to one row.
    """
    hour_cut = utc_literal(as_of, minus_hours=1)
    per_model = (
        merged(trailing(rows, as_of, 24), premerged)
        .groupBy("model")
        .agg(
            F.sum(F.when(F.col("time_bucket") >= hour_cut, F.col("event_count"))).alias("n1"),
            F.sum(F.when(F.col("status") != F.lit("success"), F.col("event_count"))).alias("e24"),
            F.sum("event_count").alias("n24"),
            F.avg(truncating_div("total_latency_ms", "event_count")).alias("model_latency"),
        )
    )
    return _summary_from_models(per_model)


def _summary_from_models(per_model: DataFrame) -> DataFrame:
    """The one-row summary from one row per model over the trailing day:
    n1 (events in the last hour), e24 (failures), n24 (events) and
    model_latency (that model's mean latency)."""
    totals = per_model.agg(
        F.coalesce(F.sum("n1"), F.lit(0)).cast("long").alias("total_events"),
        F.coalesce(F.sum("e24"), F.lit(0)).cast("long").alias("total_errors"),
        F.coalesce(F.sum("n24"), F.lit(0)).cast("long").alias("n24"),
        F.avg("model_latency").alias("mean_latency"),
        F.count(F.lit(1)).cast("long").alias("models_tracked"),
    )
    rate = one_decimal_pct(F.col("total_errors"), F.col("total_events"))
    return totals.select(
        "total_events",
        "total_errors",
        rate.alias("error_rate_pct"),
        F.when(rate > F.lit(ERROR_TREND_THRESHOLD_PCT), F.lit("up")).otherwise(F.lit("down")).alias(
            "error_trend"
        ),
        F.coalesce(round_half_up(F.col("mean_latency")), F.lit(0).cast("long")).alias("avg_latency_ms"),
        "models_tracked",
        one_decimal_pct(F.col("total_errors"), F.col("n24")).alias("error_rate_24h_pct"),
    )


# ----- incremental figures -------------------------------------------------
#
# A merged rollup row contributes to the figures through its event count and
# its truncated mean latency q = total div count. When a micro-batch adds
# partial rows, only the keys it touches change, so the figures can be kept
# as sums of per-batch changes: for each touched key, what the merged row
# contributes after the batch minus what it contributed before. Summed over
# all batches, the changes equal the contributions of the fully merged rollup.

CONTRIBUTION_COLUMNS = ["time_bucket", "model", "status", "d_rows", "d_q_sum", "d_q_rows", "d_events"]


def _signed(merged: DataFrame, sign: int) -> DataFrame:
    q = truncating_div("total_latency_ms", "event_count")
    return merged.select(
        "time_bucket",
        "model",
        "status",
        F.lit(sign).cast("long").alias("d_rows"),
        (F.lit(sign) * F.coalesce(q, F.lit(0))).cast("long").alias("d_q_sum"),
        (F.lit(sign) * F.when(q.isNotNull(), 1).otherwise(0)).cast("long").alias("d_q_rows"),
        (F.lit(sign) * F.col("event_count")).cast("long").alias("d_events"),
    )


def figure_changes(batch_rows: DataFrame, prior_rows: DataFrame) -> DataFrame:
    """Per (minute, model, status), how a batch's rollup rows change the
    dashboard figures given the partial rows stored before it.

    Only prior rows whose key the batch touches are read (a null-safe semi
    join), merged, and compared with the merged rows after the batch.
    """
    key = ["time_bucket", *ROLLUP_DIMENSIONS]
    touched = batch_rows.select(*key).distinct()
    cond = [prior_rows[c].eqNullSafe(touched[c]) for c in key]
    before = merge_rollup(prior_rows.join(touched, cond, "left_semi").select(*key, *ROLLUP_METRICS))
    after = merge_rollup(before.unionByName(batch_rows.select(*key, *ROLLUP_METRICS)))
    changes = _signed(after, 1).unionByName(_signed(before, -1))
    return changes.groupBy("time_bucket", "model", "status").agg(
        *[F.sum(c).cast("long").alias(c) for c in CONTRIBUTION_COLUMNS[3:]]
    )


def figures_from_changes(changes: DataFrame, as_of: Instant) -> dict[str, DataFrame]:
    """traffic_last_hour, errors_last_day, latency_by_model and
    dashboard_summary computed from summed figure changes."""
    recent = changes.where(F.col("time_bucket") >= utc_literal(as_of, minus_hours=24))
    hour_cut = utc_literal(as_of, minus_hours=1)
    traffic = (
        recent.where(F.col("time_bucket") >= hour_cut)
        .groupBy("time_bucket")
        .agg(F.sum("d_events").cast("long").alias("requests"), F.sum("d_rows").alias("_rows"))
        .where(F.col("_rows") > 0)
        .drop("_rows")
        .orderBy(F.col("time_bucket").desc())
    )
    errors = (
        recent.where(F.col("status") != F.lit("success"))
        .groupBy("status")
        .agg(F.sum("d_events").cast("long").alias("error_count"), F.sum("d_rows").alias("_rows"))
        .where(F.col("_rows") > 0)
        .drop("_rows")
        .orderBy(F.col("error_count").desc(), F.col("status"))
    )
    per_model = (
        recent.groupBy("model")
        .agg(
            F.sum(F.when(F.col("time_bucket") >= hour_cut, F.col("d_events"))).alias("n1"),
            F.sum(F.when(F.col("status") != F.lit("success"), F.col("d_events"))).alias("e24"),
            F.sum("d_events").alias("n24"),
            F.try_divide(F.sum("d_q_sum").cast("double"), F.sum("d_q_rows")).alias("model_latency"),
            F.sum("d_rows").alias("_rows"),
        )
        .where(F.col("_rows") > 0)
    )
    latency = per_model.select(
        "model", F.col("model_latency").alias("avg_latency_ms"), F.col("n24").cast("long").alias("requests")
    ).orderBy(F.col("avg_latency_ms").desc(), F.col("model"))
    return {
        "traffic": traffic,
        "errors": errors,
        "latency": latency,
        "summary": _summary_from_models(per_model),
    }


def dashboard_cards(summary: DataFrame) -> DataFrame:
    """The four headline cards as display text, from ``dashboard_summary``."""
    return summary.select(
        F.format_number(F.col("total_events"), 0).alias("events_text"),
        F.when(F.col("total_events") == 0, F.lit("0%"))
        .otherwise(F.format_string("%.1f%%", F.col("error_rate_pct")))
        .alias("error_rate_text"),
        F.col("error_trend"),
        F.concat(F.col("avg_latency_ms").cast("string"), F.lit(" ms")).alias("latency_text"),
        F.col("models_tracked").cast("string").alias("models_text"),
    )


def latency_table(rows: DataFrame, as_of: Instant, premerged: bool = False) -> DataFrame:
    """Per model over 24 hours: latency rounded to whole ms, requests (0 if
    missing), in ``latency_by_model``'s order."""
    return (
        latency_by_model(rows, as_of, premerged=premerged)
        .select(
            "model",
            round_half_up(F.col("avg_latency_ms")).alias("avg_latency_ms"),
            F.coalesce(F.col("requests"), F.lit(0).cast("long")).alias("requests"),
            F.col("avg_latency_ms").alias("_exact"),
        )
        .orderBy(F.col("_exact").desc(), F.col("model"))
        .drop("_exact")
    )


def error_distribution(rows: DataFrame, as_of: Instant) -> DataFrame:
    """Each failure status's share of the trailing day's failures.

    The total is a scalar subquery over the few per-status rows, so no
    single-partition window or join is needed.
    """
    errors = errors_last_day(rows, as_of)
    total = errors.select(F.sum("error_count")).scalar()
    return errors.select(
        "status",
        "error_count",
        (F.col("error_count").cast("double") / total).alias("share"),
    ).orderBy(F.col("error_count").desc(), F.col("status"))


def traffic_series(rows: DataFrame, as_of: Instant, points: int = 30) -> DataFrame:
    """The requests chart: the newest ``points`` non-empty minutes of the
    trailing hour, oldest first, labelled 'HH:MM' in UTC."""
    newest = traffic_last_hour(rows, as_of).limit(points)
    return newest.select(
        "time_bucket", hour_minute_label(F.col("time_bucket")).alias("label"), "requests"
    ).orderBy("time_bucket")


# Options that make to_json write every key (nulls as null) and timestamps as
# ISO-8601 UTC text with milliseconds, as the HTTP routes return them.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
}


def as_json_rows(result: DataFrame, route: str) -> DataFrame:
    """One JSON object per result row, keyed by the result's column names."""
    return result.select(
        F.lit(route).alias("route"),
        F.to_json(F.struct(*[F.col(c) for c in result.columns]), JSON_OPTIONS).alias("json"),
    )


def api_json_export(rows: DataFrame, as_of: Instant, model: str, agent_id: str) -> DataFrame:
    """The five primary routes' results as (route, json) rows."""
    routes = [
        ("traffic", traffic_last_hour(rows, as_of)),
        ("errors", errors_last_day(rows, as_of)),
        ("latency", latency_by_model(rows, as_of)),
        ("model", model_breakdown(rows, model, as_of)),
        ("agent", agent_breakdown(rows, agent_id, as_of)),
    ]
    out = None
    for route, result in routes:
        part = as_json_rows(result, route)
        out = part if out is None else out.unionByName(part)
    return out
