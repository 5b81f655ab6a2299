"""Minute-by-minute comparison of the raw table with the rollup store.

The two stores consume the topic independently, so their counts can differ
for a while. Each side is reduced to one row per minute before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import minute_floor


def reconcile_raw_and_rollup(events: DataFrame, rollup: DataFrame) -> DataFrame:
    raw = events.groupBy(minute_floor(F.col("event_timestamp")).alias("minute")).agg(
        F.count(F.lit(1)).alias("raw_events")
    )
    rolled = rollup.groupBy(F.col("time_bucket").alias("minute")).agg(
        F.sum("event_count").cast("long").alias("rollup_events")
    )
    return (
        raw.join(rolled, "minute", "full")
        .select(
            "minute",
            F.coalesce("raw_events", F.lit(0)).cast("long").alias("raw_events"),
            F.coalesce("rollup_events", F.lit(0)).cast("long").alias("rollup_events"),
        )
        .withColumn("diff", F.col("raw_events") - F.col("rollup_events"))
        .orderBy("minute")
    )
