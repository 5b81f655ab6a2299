"""The rollup store: additive rows per minute in Parquet, kept by UTC event hour.

Layout under the store's root folder:

    batches-<N>/batch=<writer>-<number>/event_hour=<H>/   partial rows of one micro-batch
    hours/event_hour=<H>/version=<V>/                     an hour with one row per key
    states/state=<N>/                                     which versions count, and which batches they hold

Writers add partial rows. Writing a batch again replaces only that batch, so a
replayed batch is not counted twice. ``compact`` sums the partial rows into
new versions of the hours they touch; other hours stay as they are. The
state it then records names the newest batch of each writer that the hours
hold: a writer's batches come in order, so all up to it are held, and a replay
of one is ignored. Batches after a compaction go to a new folder. So reads list
only the hours they need and the batches since the last compaction, however
old the store is.

The hour is text 'YYYY-MM-DDTHH', which sorts in time order. One compaction or
repair may run at a time, beside any writers and readers. Versions that no
longer count stay on disk until the owner of the store clears them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.functions.columns import floor_div, to_utc_datetime, utc_date, utc_literal
from runlens.operators.rollup import merge_rollup
from runlens.schema import ROLLUP_DIMENSIONS, ROLLUP_METRICS
from runlens.sources.files import child_names, path_exists, write_tasks

HOUR_COLUMN = "event_hour"
BATCH_COLUMN = "batch"
STATE_SCHEMA = "kind string, name string, value string"


def hour_label(ts: Column) -> Column:
    """'YYYY-MM-DDTHH' of a timestamp's UTC hour."""
    hours = F.pmod(floor_div(F.unix_micros(ts), 3_600_000_000), F.lit(24)).cast("int")
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), F.lpad(hours.cast("string"), 2, "0"))


def hour_label_of(value: str | dt.datetime) -> str:
    return to_utc_datetime(value).strftime("%Y-%m-%dT%H")


@dataclass
class StoreState:
    """What the last compaction or repair left: its number, the number of the
    one before it, the version of each hour, and each writer's newest batch
    that the hours hold."""

    number: int = 0
    before: int = 0
    hours: dict[str, str] = field(default_factory=dict)
    held: dict[str, str] = field(default_factory=dict)

    def holds(self, batch: str) -> bool:
        writer, _, number = batch.rpartition("-")
        return writer in self.held and number <= self.held[writer]


class RollupStore:
    """A store of rows keyed by minute and ``dimensions`` whose ``metrics`` add up."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dimensions: Sequence[str] = ROLLUP_DIMENSIONS,
        metrics: Sequence[str] = ROLLUP_METRICS,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dimensions = list(dimensions)
        self.metrics = list(metrics)
        fields = [T.StructField("time_bucket", T.TimestampType())]
        fields += [T.StructField(d, T.StringType()) for d in self.dimensions]
        fields += [T.StructField(m, T.LongType()) for m in self.metrics]
        self.schema = T.StructType(fields)

    # ----- state and batches ----------------------------------------------
    def state(self) -> StoreState:
        folder = f"{self.root}/states"
        numbers = sorted((int(n.partition("=")[2]) for n in child_names(self.spark, folder, "state=")), reverse=True)
        for number in numbers:
            if path_exists(self.spark, f"{folder}/state={number}/_SUCCESS"):
                rows = self.spark.read.schema(STATE_SCHEMA).parquet(f"{folder}/state={number}").collect()
                named = {kind: {r["name"]: r["value"] for r in rows if r["kind"] == kind} for kind in ("hour", "held", "before")}
                return StoreState(number, int(named["before"][""]), named["hour"], named["held"])
        return StoreState()

    def _record(self, before: StoreState, hours: dict[str, str], held: dict[str, str]) -> None:
        rows = [("hour", *h) for h in hours.items()] + [("held", *b) for b in held.items()] + [("before", "", str(before.number))]
        path = f"{self.root}/states/state={before.number + 1}"
        self.spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)

    def _open_batches(self, state: StoreState) -> dict[str, str]:
        """The folders of finished batches that the hours do not hold. A writer that began a batch before the
        last compaction was recorded put it into the folder in use before."""
        found = {}
        for number in sorted({state.before, state.number}):
            folder = f"{self.root}/batches-{number}"
            for name in child_names(self.spark, folder, f"{BATCH_COLUMN}="):
                batch = name.partition("=")[2]
                if not state.holds(batch) and path_exists(self.spark, f"{folder}/{name}/_SUCCESS"):
                    found[batch] = f"{folder}/{name}"
        return found

    def holds(self, batch: str) -> bool:
        """Whether a batch is already part of compacted hours."""
        return self.state().holds(batch)

    # ----- writing --------------------------------------------------------
    def write(self, rows: DataFrame, batch: str = "0", clustered: bool = False) -> None:
        """Add ``rows`` as ``batch``, replacing what was written under its name.

        Batches are named ``<writer>-<number>``, with numbers of equal length
        that grow. A batch that compacted hours hold is left out: it is a replay.

        Unless ``clustered`` says the rows already come in time ranges (as from
        ``minute_rollup`` or ``merge_rollup`` with ``for_storage``), they are
        range-partitioned by minute and the leading dimensions first, so each
        hour lands in few files while a busy hour or minute is still split
        across tasks.
        """
        state = self.state()
        if state.holds(batch):
            return
        if not clustered:
            rows = rows.repartitionByRange("time_bucket", *self.dimensions[:2])
        laid_out = rows.select(*self.schema.fieldNames(), hour_label(F.col("time_bucket")).alias(HOUR_COLUMN))
        path = f"{self.root}/batches-{state.number}/{BATCH_COLUMN}={batch}"
        laid_out.write.mode("overwrite").partitionBy(HOUR_COLUMN).parquet(path)

    def compact(self) -> bool:
        """Sum the open batches into the hours they touch, one row per key.

        Reads and writes only those hours. Returns whether there was anything
        to do; right after a compaction there is not.
        """
        state = self.state()
        batches = self._open_batches(state)
        if not batches:
            return False
        touched = self._hours_of(batches.values())
        held = dict(state.held)
        for batch in batches:
            writer, _, number = batch.rpartition("-")
            held[writer] = max(held.get(writer, ""), number)
        settled = self._settled_paths(state, touched)
        rows = self._union([self._read_hours(settled), self._read_batches(list(batches.values()))])
        tasks = write_tasks(self.spark, [*settled, *batches.values()])
        merged = merge_rollup(rows, self.dimensions, for_storage=True, partitions=tasks, metrics=self.metrics)
        self._record(state, state.hours | self._write_hours(merged, touched), held)
        return True

    def replace_hours(self, rows: DataFrame, since: str | dt.datetime, until: str | dt.datetime) -> None:
        """Replace the hours from ``since`` up to but not including ``until``
        by ``rows``, which have one row per key; all other hours stay.

        Batches that are open now are compacted first, so that what they hold
        of these hours goes too. Events that arrive later add to the new rows.
        """
        first, end = to_utc_datetime(since), to_utc_datetime(until)
        if any((t.minute, t.second, t.microsecond) != (0, 0, 0) for t in (first, end)):
            raise ValueError("only whole hours can be replaced")
        self.compact()
        state = self.state()
        hours = {hour_label_of(first + dt.timedelta(hours=i)) for i in range(int((end - first).total_seconds()) // 3600)}
        chosen = rows.where((F.col("time_bucket") >= utc_literal(first)) & (F.col("time_bucket") < utc_literal(end)))
        written = self._write_hours(chosen, hours)
        self._record(state, {h: v for h, v in state.hours.items() if h not in hours} | written, state.held)

    def _write_hours(self, rows: DataFrame, hours: Collection[str]) -> dict[str, str]:
        """Write a new version of each of ``hours`` that ``rows`` has; returns the versions."""
        version = uuid.uuid4().hex[:12]
        laid_out = rows.select(
            *self.schema.fieldNames(), hour_label(F.col("time_bucket")).alias(HOUR_COLUMN), F.lit(version).alias("version")
        )
        laid_out.write.mode("append").partitionBy(HOUR_COLUMN, "version").parquet(f"{self.root}/hours")
        folder = f"{self.root}/hours/{HOUR_COLUMN}="
        return {h: version for h in hours if path_exists(self.spark, f"{folder}{h}/version={version}")}

    # ----- reading --------------------------------------------------------
    def _hours_of(self, batch_paths: Collection[str]) -> set[str]:
        return {n.partition("=")[2] for p in batch_paths for n in child_names(self.spark, p, f"{HOUR_COLUMN}=")}

    def _settled_paths(self, state: StoreState, hours: Collection[str]) -> list[str]:
        return [f"{self.root}/hours/{HOUR_COLUMN}={h}/version={state.hours[h]}" for h in sorted(hours) if h in state.hours]

    def _read_hours(self, paths: list[str]) -> DataFrame | None:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else None

    def _read_batches(self, paths: list[str], hours: Column | None = None) -> DataFrame | None:
        """Rows of batches; a condition on the hour prunes their folders."""
        parts = []
        for root in sorted({p.rpartition("/")[0] for p in paths}):
            inside = [p for p in paths if p.startswith(f"{root}/")]
            schema = T.StructType([*self.schema.fields, T.StructField(HOUR_COLUMN, T.StringType())])
            rows = self.spark.read.schema(schema).option("basePath", root).parquet(*inside)
            parts.append((rows if hours is None else rows.where(hours)).select(*self.schema.fieldNames()))
        return self._union(parts) if parts else None

    def _union(self, parts: list[DataFrame | None]) -> DataFrame:
        found = [p for p in parts if p is not None]
        return reduce(DataFrame.unionByName, found) if found else self.spark.createDataFrame([], self.schema)

    def read(
        self,
        since: str | dt.datetime | None = None,
        merged: bool = True,
        hours: Collection[str] | None = None,
        without_batch: str | None = None,
    ) -> DataFrame:
        """The stored rows from ``since`` on, or of the given hours, one per key.

        Only hours that open batches touch are merged; others are read as they
        are. With ``merged=False`` partial rows come back as stored.
        """
        state = self.state()
        wanted = F.lit(True)
        chosen = set(state.hours)
        if hours is not None:
            wanted = F.col(HOUR_COLUMN).isin(sorted(hours))
            chosen &= set(hours)
        if since is not None:
            wanted = wanted & (F.col(HOUR_COLUMN) >= F.lit(hour_label_of(since)))
            chosen = {h for h in chosen if h >= hour_label_of(since)}
        batches = [path for batch, path in self._open_batches(state).items() if batch != without_batch]
        partial = self._read_batches(batches, wanted)
        if merged and partial is not None:
            unsettled = chosen & self._hours_of(batches)
            again = self._union([self._read_hours(self._settled_paths(state, unsettled)), partial])
            partial = merge_rollup(again, self.dimensions, metrics=self.metrics)
            chosen -= unsettled
        rows = self._union([self._read_hours(self._settled_paths(state, chosen)), partial])
        return rows if since is None else rows.where(F.col("time_bucket") >= utc_literal(since))


def write_rollup(
    rows: DataFrame,
    path: str,
    batch: str = "0",
    dimensions: Sequence[str] = ROLLUP_DIMENSIONS,
    clustered: bool = False,
) -> None:
    """Write rollup rows into the store at ``path`` as batch ``batch``; see ``RollupStore.write``."""
    RollupStore(rows.sparkSession, path, dimensions).write(rows, batch, clustered)


def read_rollup(
    spark: SparkSession,
    path: str,
    since: str | dt.datetime | None = None,
    merged: bool = True,
    dimensions: Sequence[str] = ROLLUP_DIMENSIONS,
) -> DataFrame:
    """Rows of the store at ``path``; see ``RollupStore.read``."""
    return RollupStore(spark, path, dimensions).read(since, merged)
