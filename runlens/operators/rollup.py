"""The per-minute rollup: build it from events and merge its partial rows.

A rollup row holds one minute and one combination of dimensions with four
additive metrics. Because the metrics are sums, partial rows of the same key
written by different micro-batches merge by summing, and merging before any
per-row arithmetic (the per-row mean latency) is what every reader does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import minute_floor
from runlens.schema import ROLLUP_DIMENSIONS, ROLLUP_METRICS


def clustered_by_time(
    rows: DataFrame, dimensions: Sequence[str] = ROLLUP_DIMENSIONS, partitions: int | None = None
) -> DataFrame:
    """Range-partition rows on the minute and the first two dimensions, into
    ``partitions`` tasks (the session's shuffle partitions by default).

    An aggregate grouped by the minute and all dimensions needs no further
    shuffle after this, and its output comes out in time ranges, so a write
    partitioned by hour produces few files per hour. The extra sort keys let
    a busy minute spread over several tasks.
    """
    keys = ["time_bucket", *list(dimensions)[:2]]
    return rows.repartitionByRange(partitions, *keys) if partitions else rows.repartitionByRange(*keys)


def minute_rollup(
    events: DataFrame,
    dimensions: Sequence[str] = ROLLUP_DIMENSIONS,
    for_storage: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Merge events sharing a UTC minute and all ``dimensions``.

    Null dimension values form their own groups and strings compare exactly.
    By default the aggregate is partial on the map side and hash-shuffled on
    the full key. With ``for_storage`` the rows are range-clustered by time
    instead (see ``clustered_by_time``), ready for an hourly write with a
    single shuffle.
    """
    dims = list(dimensions)
    keyed = events.select(
        minute_floor(F.col("event_timestamp")).alias("time_bucket"),
        *dims,
        "latency_ms",
        "input_tokens",
        "output_tokens",
    )
    if for_storage:
        keyed = clustered_by_time(keyed, dims, partitions)
    return (
        keyed.groupBy("time_bucket", *dims)
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.sum("latency_ms").cast("long").alias("total_latency_ms"),
            F.sum("input_tokens").cast("long").alias("total_input_tokens"),
            F.sum("output_tokens").cast("long").alias("total_output_tokens"),
        )
    )


def merge_rollup(
    rows: DataFrame,
    dimensions: Sequence[str] = ROLLUP_DIMENSIONS,
    for_storage: bool = False,
    partitions: int | None = None,
    metrics: Sequence[str] = ROLLUP_METRICS,
) -> DataFrame:
    """One row per (time_bucket, dimensions): the sums of the partial rows.
    ``for_storage`` clusters by time as in ``minute_rollup``."""
    dims = list(dimensions)
    if for_storage:
        rows = clustered_by_time(rows, dims, partitions)
    return rows.groupBy("time_bucket", *dims).agg(
        *[F.sum(m).cast("long").alias(m) for m in metrics]
    )


def sum_over_dimensions(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Sum rollup rows down to the minute and the ``keep`` dimensions."""
    return merge_rollup(rows, keep)
