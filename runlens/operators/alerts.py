"""Measures that tell when a model's traffic, errors or latency change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.columns import epoch_micros, floor_div, hour_floor, utc_literal
from runlens.schema import EVENT_FIELDS

_HOUR = 3_600_000_000
# Days that the daily cycle of all models counts for beside a model's own.
CYCLE_WEIGHT = 2


def error_spikes(rollup: DataFrame, hours: int = 24) -> DataFrame:
    """Per model and hour, the error rate beside that of the `hours` hours before.

    The score is the difference of both rates in standard errors of equal
    rates; it is null without earlier events, and where all events of both
    spans failed or none did. Rows are summed by hour first, so the window
    passes over one row for each model and hour.
    """
    failed = F.when(F.col("status").eqNullSafe("success"), 0).otherwise(F.col("event_count"))
    hourly = rollup.groupBy("model", hour_floor(F.col("time_bucket")).alias("hour")).agg(
        F.sum("event_count").alias("events"), F.sum(failed).alias("failures")
    )
    before = Window.partitionBy("model").orderBy(floor_div(F.unix_micros("hour"), _HOUR)).rangeBetween(-hours, -1)
    events, failures = F.col("events"), F.col("failures")
    earlier, earlier_failures = F.col("earlier"), F.col("earlier_failures")
    pooled = F.try_divide(failures + earlier_failures, events + earlier)
    variance = pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), events) + F.try_divide(F.lit(1.0), earlier))
    return (
        hourly.select("*", F.sum("events").over(before).alias("earlier"), F.sum("failures").over(before).alias("earlier_failures"))
        .withColumn("error_rate", F.try_divide(failures, events))
        .withColumn("baseline_rate", F.try_divide(earlier_failures, earlier))
        .withColumn("score", F.try_divide(F.col("error_rate") - F.col("baseline_rate"), F.sqrt(variance)))
        .select("model", "hour", "events", "failures", "error_rate", "baseline_rate", "score")
    )


def latency_shift(events: DataFrame, as_of: str | dt.datetime | None = None, hours: int = 24) -> DataFrame:
    """Per model and status, how latencies since `hours` hours before `as_of` differ from earlier ones.

    `distance` is the greatest difference between the shares of recent and of
    earlier events that took no longer than some time: 0 for equal
    distributions, 1 for separate ones, null if one side has no events. Events
    are counted by latency before they meet, so a busy model costs no more than
    its distinct latencies.
    """
    recent = F.col("event_timestamp") >= utc_literal(as_of, minus_hours=hours)
    counts = events.groupBy("model", "status", "latency_ms").agg(F.count_if(recent).alias("recent"), F.count_if(~recent).alias("earlier"))
    group = Window.partitionBy("model", "status")
    so_far = group.orderBy("latency_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda side: F.try_divide(F.sum(side).over(so_far), F.sum(side).over(group))
    middle = lambda side: F.percentile("latency_ms", F.lit(0.5), F.col(side))
    return (
        counts.withColumn("apart", F.abs(share("recent") - share("earlier")))
        .groupBy("model", "status")
        .agg(
            F.sum("recent").alias("recent_events"),
            F.sum("earlier").alias("earlier_events"),
            middle("recent").alias("recent_median_ms"),
            middle("earlier").alias("earlier_median_ms"),
            F.max("apart").alias("distance"),
        )
    )


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Per model and hour, the most calls in flight at one instant, and the first such instant.

    An event is reported when its call ends, so the call began `latency_ms`
    earlier; calls without a latency above 0 are never in flight. An event that was
    delivered repeatedly counts once.

    Starts and ends are summed by instant and followed within each hour; what
    is still in flight at the end of an hour is then carried on by the hour.
    No task reads more of a model than an hour's instants or one row an hour.
    """
    ended = F.unix_micros("event_timestamp")
    calls = events.where(F.col("latency_ms") > 0).dropDuplicates(EVENT_FIELDS)
    started = ended - F.col("latency_ms") * 1000
    hour_of = lambda at: floor_div(at, _HOUR)
    # Every hour also gets its first instant, with no change of its own.
    point = lambda at, change: F.struct(at.alias("at"), F.lit(change).alias("change"))
    points = F.array(point(started, 1), point(ended, -1), point(hour_of(started) * _HOUR, 0), point(hour_of(ended) * _HOUR, 0))
    changes = calls.select("model", F.inline(points)).groupBy("model", "at").agg(F.sum("change").alias("change"))
    within = Window.partitionBy("model", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hourly = (
        changes.withColumn("hour", hour_of(F.col("at")))
        .withColumn("calls", F.sum("change").over(within))
        .groupBy("model", "hour")
        .agg(F.sum("change").alias("change"), F.max(F.struct("calls", (-F.col("at")).alias("order"))).alias("most"))
    )
    by_hour = Window.partitionBy("model").orderBy("hour")
    after = F.sum("change").over(by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = hourly.withColumn("after", after).withColumn("following", F.lead("hour").over(by_hour))
    busy = F.struct("hour", (F.col("after") - F.col("change") + F.col("most.calls")).alias("peak_calls"), (-F.col("most.order")).alias("at"))
    # Hours in which nothing starts or ends, while calls go on.
    quiet = F.when(
        (F.col("after") > 0) & (F.col("following") > F.col("hour") + 1),
        F.transform(
            F.sequence(F.col("hour") + 1, F.col("following") - 1),
            lambda hour: F.struct(hour.alias("hour"), F.col("after").alias("peak_calls"), (hour * _HOUR).alias("at")),
        ),
    )
    return (
        carried.select("model", F.inline(F.concat(F.array(busy), F.coalesce(quiet, F.array().cast("array<struct<hour:bigint,peak_calls:bigint,at:bigint>>")))))
        .where(F.col("peak_calls") > 0)
        .select("model", F.timestamp_micros(F.col("hour") * _HOUR).alias("hour"), "peak_calls", F.timestamp_micros("at").alias("peak_at"))
    )


def traffic_forecast(rollup: DataFrame, as_of: str | dt.datetime | None = None, cycle_weight: float = CYCLE_WEIGHT) -> DataFrame:
    """Expected requests of each model in each of the 24 hours from `as_of`, a whole hour.

    The forecast is the model's mean for the same hour of earlier days. The
    daily cycle of all models together, scaled to the model, counts for
    `cycle_weight` more days: it steadies models with few requests or a short
    past. Models without requests before `as_of` get no rows.
    """
    start = floor_div(F.lit(epoch_micros(as_of)), _HOUR)
    hour = floor_div(F.unix_micros("time_bucket"), _HOUR)
    past = rollup.where(F.col("time_bucket") < utc_literal(as_of)).select("model", hour.alias("hour"), "event_count")
    # One row for each model and hour of the day, counted from the first forecast hour.
    daily = past.groupBy("model", F.pmod(F.col("hour") - start, F.lit(24)).alias("ahead")).agg(
        F.sum("event_count").alias("requests"), F.min("hour").alias("first")
    )
    models = daily.groupBy("model").agg(
        F.sum("requests").alias("total"),
        F.min("first").alias("first"),
        F.map_from_entries(F.collect_list(F.struct("ahead", "requests"))).alias("by_hour"),
    )
    length = start - F.col("first")
    hours = models.select("model", (F.col("total") / length).alias("mean"), length.alias("length"), "by_hour", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))).alias("ahead"))
    own = hours.select(
        "model", "ahead", "mean",
        F.coalesce(F.try_element_at("by_hour", F.col("ahead")), F.lit(0)).alias("requests"),
        floor_div(F.col("length") + F.col("ahead"), 24).alias("days"),
    )
    same_hour = Window.partitionBy("ahead")
    cycle = F.coalesce(F.try_divide(F.sum("requests").over(same_hour), F.sum(F.col("mean") * F.col("days")).over(same_hour)), F.lit(1.0))
    expected = (F.col("requests") + cycle_weight * F.col("mean") * cycle) / (F.col("days") + cycle_weight)
    return own.select(
        "model", F.timestamp_micros((start + F.col("ahead")) * _HOUR).alias("hour"), F.greatest(expected, F.lit(0.0)).alias("expected_requests")
    )
