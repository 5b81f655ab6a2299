"""The raw event table: Parquet data with a commit log and a change log.

Layout under the table's root folder:

    data/commit_id=<K>/event_date=<D>/agent_bucket=<B>/   rows written by commit K
    commits/commit_id=<K>/                                one commit log row
    changes/change_id=<N>/                                one table change
    compacted/event_date=<D>/version=<V>/agent_bucket=<B>/   a day's rows in files of good size
    data-after-<N>/commit_id=<K>/...                      rows of commits after compaction N
    commit-log-<N>/                                       commit log folded by change N
    commits-after-<N>/commit_id=<K>/                      commit log rows after that

A writer first writes a commit's rows, then its commit log row. Readers see
only rows of recorded commits, so a write that failed before recording is
invisible, and a retried write replaces the folder of the same commit id.
Changes record what happened to the table itself: an attached source of
earlier rows and commits, an added column, an expiry cutoff, a compaction.
The change and commit logs hold one row per operation or micro-batch, so
the small reads of them on the driver do not grow with the data.

A commit also records how far the topic had been read, so that a new
checkpoint can go on there. Files carry Bloom filters of the trace ids.

Where the Iceberg runtime is installed, the same operations are its SQL:
``TIMESTAMP AS OF``, ``<table>.snapshots``, ``CALL rewrite_data_files``,
``CALL expire_snapshots`` and ``ALTER TABLE ... ADD COLUMN``.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.functions.columns import to_utc_datetime, utc_literal
from runlens.operators import history
from runlens.operators.layout import PARTITION_COLUMNS, with_partition_columns
from runlens.schema import COMMIT_SCHEMA, EVENT_SCHEMA
from runlens.sources.files import parquet_bytes, path_exists

# Target size of the files written by compaction.
COMPACTION_TARGET_BYTES = 134_217_728
# The folder that Spark writes rows without a partition value to.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
# Trace ids lie all over a file, where its column ranges rule nothing out.
# The filter's size follows the ids that a file holds.
_FILE_OPTIONS = {
    "parquet.bloom.filter.enabled#trace_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}
# Spark passes so many values of one IN list to the files' filters one by one.
_PUSHED_VALUES = 10
# Commits after which the writer folds the commit log into one file.
LOG_CHECKPOINT_EVERY = 1000

LOG_SCHEMA = T.StructType(
    COMMIT_SCHEMA.fields
    + [
        T.StructField("checkpoint", T.StringType()),
        T.StructField("added_rows", T.LongType()),
        # The next offset of every topic partition, as JSON: {topic: {partition: offset}}.
        T.StructField("next_offsets", T.StringType()),
    ]
)
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)
_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType(), "int": T.IntegerType()}
_TYPE_NAMES = {v.simpleString(): k for k, v in _TYPES.items()}
# Columns every event table has, before any added column.
BASE_FIELDS = EVENT_SCHEMA.fields + [
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("commit_id", T.LongType()),
]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class EventTable:
    """A raw event table rooted at a folder of the shared file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._changes: list[dict] | None = None
        # Writer state: highest commit id, and the newest committed batch id
        # of each checkpoint (a checkpoint's batches commit in order). Read
        # from the logs once and kept current by ``append``.
        self._last_commit: int | None = None
        self._committed: dict[str, int] | None = None
        self._next_offsets: dict[str, dict[str, int]] = {}
        self._since_log_checkpoint = 0

    # ----- the change log -------------------------------------------------
    def changes(self) -> list[dict]:
        """The table's changes in order. Read once per object; this object is
        the table's only writer while it is in use."""
        if self._changes is None:
            path = f"{self.root}/changes"
            if not path_exists(self.spark, path):
                self._changes = []
            else:
                rows = self.spark.read.schema(CHANGE_SCHEMA).parquet(path).orderBy("change_id").collect()
                self._changes = [{**r.asDict(), "detail": json.loads(r["detail"])} for r in rows]
        return list(self._changes)

    def _record_change(self, kind: str, detail: dict) -> int:
        change_id = max([c["change_id"] for c in self.changes()], default=-1) + 1
        row = [(change_id, _now(), kind, json.dumps(detail, sort_keys=True))]
        (
            self.spark.createDataFrame(row, CHANGE_SCHEMA)
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{self.root}/changes/change_id={change_id}")
        )
        self._changes = None
        return change_id

    def create_if_missing(self) -> EventTable:
        """Record the table's creation, with its base columns, unless it has
        any change already."""
        if not self.changes():
            self._record_change("create", {"columns": [f.name for f in BASE_FIELDS]})
        return self

    def attach(self, events_path: str, commits_path: str) -> EventTable:
        """Take earlier rows and their commit log from existing Parquet data,
        read in place and never rewritten. Columns the rows have beyond the
        base columns become columns of the table."""
        events = self.spark.read.parquet(events_path)
        base = {f.name for f in BASE_FIELDS}
        extra = [[f.name, _TYPE_NAMES[f.dataType.simpleString()]] for f in events.schema.fields if f.name not in base]
        # New commits must not reuse the id of a failed write whose rows are
        # in the attached data, or those rows would become visible.
        highest = events.agg(F.max("commit_id")).first()[0]
        detail = {"events": events_path, "commits": commits_path, "columns": extra, "max_commit_id": highest}
        self._record_change("attach", detail)
        return self

    def added_columns(self) -> list[tuple[str, str]]:
        out = []
        for c in self.changes():
            if c["kind"] == "attach":
                out += [(n, t) for n, t in c["detail"]["columns"] if n not in [o[0] for o in out]]
            elif c["kind"] == "add_column":
                out.append((c["detail"]["name"], c["detail"]["type"]))
        return out

    def schema(self) -> T.StructType:
        """Base columns in record order, then error_code if present, the
        commit id, and other added columns in the order they were added."""
        added = [T.StructField(n, _TYPES[t]) for n, t in self.added_columns()]
        first = [f for f in added if f.name == "error_code"]
        rest = [f for f in added if f.name != "error_code"]
        return T.StructType(BASE_FIELDS[:-1] + first + [BASE_FIELDS[-1]] + rest)

    def columns(self) -> list[str]:
        return [f.name for f in self.schema().fields]

    def add_column(self, name: str, type_name: str) -> None:
        """Add a nullable column; rows written before read it as null. No data
        file is rewritten."""
        if name in self.columns():
            raise ValueError(f"column {name} already exists")
        if type_name not in _TYPES:
            raise ValueError(f"unsupported column type {type_name}")
        self._record_change("add_column", {"name": name, "type": type_name})

    # ----- the commit log -------------------------------------------------
    def _latest(self, kind: str) -> dict | None:
        found = [c for c in self.changes() if c["kind"] == kind]
        return found[-1] if found else None

    def _data_folder(self) -> str:
        """Where new commits write rows: a fresh folder after each compaction,
        so readers never list the folders a compaction replaced."""
        last = self._latest("compact")
        return f"{self.root}/data" if last is None else f"{self.root}/data-after-{last['change_id']}"

    def _commits_folder(self) -> str:
        """Where new commit entries go: a fresh folder after each log
        checkpoint, so readers list only the entries since then."""
        last = self._latest("log_checkpoint")
        return f"{self.root}/commits" if last is None else f"{self.root}/commits-after-{last['change_id']}"

    def _compacted_days(self) -> dict[str, str]:
        """The version of each day that was compacted."""
        versions = {}
        for c in self.changes():
            if c["kind"] == "compact":
                versions |= dict.fromkeys(c["detail"]["days"], c["detail"]["version"])
        return versions

    def _compacted_paths(self, days: Iterable[str] | None = None) -> list[str]:
        versions = self._compacted_days()
        chosen = versions if days is None else [d for d in days if d in versions]
        return [f"{self.root}/compacted/event_date={d}/version={versions[d]}" for d in sorted(chosen)]

    def _own_commit_log(self) -> DataFrame | None:
        parts = []
        last = self._latest("log_checkpoint")
        if last is not None:
            parts.append(self.spark.read.schema(LOG_SCHEMA).parquet(last["detail"]["path"]))
        folder = self._commits_folder()
        if path_exists(self.spark, folder):
            parts.append(self.spark.read.schema(LOG_SCHEMA).parquet(folder))
        if not parts:
            return None
        out = parts[0].select(*LOG_SCHEMA.fieldNames())
        for p in parts[1:]:
            out = out.unionByName(p.select(*LOG_SCHEMA.fieldNames()))
        return out

    def checkpoint_log(self) -> None:
        """Fold the table's own commit entries into one file; later entries
        go to a new folder."""
        own = self._own_commit_log()
        if own is None:
            return
        change_id = max([c["change_id"] for c in self.changes()], default=-1) + 1
        path = f"{self.root}/commit-log-{change_id}"
        own.coalesce(1).write.mode("overwrite").parquet(path)
        self._record_change("log_checkpoint", {"path": path})
        self._since_log_checkpoint = 0

    def commit_log(self) -> DataFrame:
        """Every recorded commit, attached ones included."""
        parts = []
        for c in self.changes():
            if c["kind"] == "attach":
                attached = self.spark.read.parquet(c["detail"]["commits"]).select(
                    *[f.name for f in COMMIT_SCHEMA.fields]
                )
                missing = LOG_SCHEMA.fields[len(COMMIT_SCHEMA.fields) :]
                parts.append(attached.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in missing)))
        own = self._own_commit_log()
        if own is not None:
            parts.append(own)
        if not parts:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def commits(self) -> DataFrame:
        return self.commit_log().select(*[f.name for f in COMMIT_SCHEMA.fields])

    def _retained(self) -> Column:
        """Whether no expiry has forgotten a commit. Each forgets what was
        committed before its cutoff, up to the commit that was newest then."""
        order = F.struct("committed_at", "commit_id")
        kept = F.lit(True)
        for c in self.changes():
            if c["kind"] == "expire":
                detail = c["detail"]
                newest = F.struct(
                    utc_literal(detail["kept_at"]).alias("committed_at"), F.lit(detail["kept"]).cast("long").alias("commit_id")
                )
                kept = kept & ((F.col("committed_at") >= utc_literal(detail["older_than"])) | (order >= newest))
        return kept

    def history(self) -> DataFrame:
        """The retained commit log: expired versions removed."""
        return self.commits().where(self._retained())

    def expire_snapshots(self, older_than: str | dt.datetime) -> DataFrame:
        """Forget versions committed before ``older_than``. The version that is
        newest now and every row stay; only reads of older versions stop working."""
        newest = self.commits().agg(F.max(F.struct(F.unix_micros("committed_at"), "commit_id"))).first()[0]
        if newest is not None:
            kept_at = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=newest[0])
            detail = {"older_than": to_utc_datetime(older_than).isoformat(), "kept": newest[1], "kept_at": kept_at.isoformat()}
            self._record_change("expire", detail)
        return self.history()

    # ----- rows -----------------------------------------------------------
    def _read(self, *paths: str, partitioned: bool, base: str | None = None) -> DataFrame:
        fields = list(self.schema().fields)
        if partitioned:
            fields += [T.StructField("event_date", T.DateType()), T.StructField("agent_bucket", T.IntegerType())]
        reader = self.spark.read.schema(T.StructType(fields))
        return (reader.option("basePath", base) if base else reader).parquet(*paths)

    def _uncompacted(self) -> list[DataFrame]:
        """Landed rows that no compaction has rewritten yet."""
        parts = []
        last = self._latest("compact")
        if last is None:
            for c in self.changes():
                if c["kind"] == "attach":
                    parts.append(with_partition_columns(self._read(c["detail"]["events"], partitioned=False)))
        elif path_exists(self.spark, last["detail"]["previous_data"]):
            # A writer that had not yet seen the compaction may have added
            # commits to the folder in use before it.
            late = self._read(last["detail"]["previous_data"], partitioned=True)
            parts.append(late.where(F.col("commit_id") > F.lit(last["detail"]["through_commit"])))
        own = self._data_folder()
        if path_exists(self.spark, own):
            parts.append(self._read(own, partitioned=True))
        return parts

    def rows(self) -> DataFrame:
        """All landed rows, including rows of unrecorded commits, with the
        layout columns when every source has them."""
        parts = self._uncompacted()
        compacted = self._compacted_paths()
        if compacted:
            rows = self._read(*compacted, partitioned=True, base=f"{self.root}/compacted")
            parts.append(rows.select(*self.columns(), *PARTITION_COLUMNS))
        if not parts:
            empty = T.StructType(
                self.schema().fields
                + [T.StructField("event_date", T.DateType()), T.StructField("agent_bucket", T.IntegerType())]
            )
            return self.spark.createDataFrame([], empty)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*self.columns(), *PARTITION_COLUMNS)

    def current(self) -> DataFrame:
        """The table as it stands: rows of recorded commits."""
        return history.recorded(self.rows(), self.commits()).select(*self.columns())

    def as_of(self, at: str | dt.datetime) -> DataFrame:
        """The table as it stood at commit time ``at``; raises when no retained
        version is that old."""
        return history.time_travel_read(self.rows(), self.commits(), at, self.history()).select(*self.columns())

    def snapshots(self) -> DataFrame:
        """The retained versions; running totals count rows of expired ones too."""
        return history.list_snapshots(self.current(), self.commits()).where(self._retained())

    def partition(self, agent_id: str, day: str | dt.date) -> DataFrame:
        """Rows of one agent on one UTC day, reading only that day's folder and
        the agent's bucket."""
        one_day = history.agent_day_events(self.rows(), agent_id, day)
        return history.recorded(one_day, self.commits()).select(*self.columns())

    def traces(self, trace_ids: Iterable[str]) -> DataFrame:
        """Current rows with one of the trace ids, whatever their day.

        Row groups whose Bloom filter or dictionary has none of the ids are not
        read. That needs an equality per id, which Spark only makes of short lists.
        """
        ids = sorted(set(trace_ids))
        lists = [F.col("trace_id").isin(ids[i : i + _PUSHED_VALUES]) for i in range(0, len(ids), _PUSHED_VALUES)]
        while len(lists) > 1:  # in pairs, so that the condition is not nested deeply
            lists = [reduce(Column.__or__, lists[i : i + 2]) for i in range(0, len(lists), 2)]
        found = self.rows().where(lists[0] if lists else F.lit(False))
        return history.recorded(found, self.commits()).select(*self.columns())

    # ----- writing --------------------------------------------------------
    def last_commit_id(self) -> int:
        """The highest commit id in use, recorded or left in attached rows."""
        row = self.commit_log().agg(F.max("commit_id")).first()
        ids = [int(row[0])] if row[0] is not None else []
        ids += [c["detail"]["max_commit_id"] for c in self.changes() if c["kind"] == "attach"]
        return max([i for i in ids if i is not None], default=-1)

    def _load_writer_state(self) -> None:
        if self._committed is None:
            self._last_commit = self.last_commit_id()
            newest = (
                self.commit_log()
                .where(F.col("checkpoint").isNotNull())
                .groupBy("checkpoint")
                .agg(F.max("batch_id").alias("batch_id"))
            )
            self._committed = {r[0]: int(r[1]) for r in newest.collect()}
            offsets = self.commit_log().where(F.col("next_offsets").isNotNull()).agg(F.max_by("next_offsets", "commit_id"))
            self._next_offsets = json.loads(offsets.first()[0] or "{}")
            folder = self._commits_folder()
            self._since_log_checkpoint = (
                self.spark.read.schema(LOG_SCHEMA).parquet(folder).count() if path_exists(self.spark, folder) else 0
            )

    def committed_batch(self, checkpoint: str, batch_id: int) -> bool:
        """Whether micro-batch ``batch_id`` of ``checkpoint`` is committed."""
        self._load_writer_state()
        return batch_id <= self._committed.get(checkpoint, -1)

    def next_commit_id(self) -> int:
        """The id that the next commit gets; a failed attempt's id is used again."""
        self._load_writer_state()
        return self._last_commit + 1

    def start_offsets(self, checkpoint: str, resume: bool = False) -> dict[str, dict[str, int]]:
        """The topic offsets at which ``checkpoint`` takes over from a lost one,
        by topic and partition; empty for one that began with the topic.

        With ``resume``, a checkpoint new to the table takes over where the
        latest commit ended. That is recorded, so it holds for every later start.
        """
        for c in self.changes():
            if c["kind"] == "resume" and c["detail"]["checkpoint"] == checkpoint:
                return c["detail"]["next_offsets"]
        self._load_writer_state()
        if not resume or checkpoint in self._committed:
            return {}
        self._record_change("resume", {"checkpoint": checkpoint, "next_offsets": self._next_offsets})
        return self._next_offsets

    def append(
        self,
        events: DataFrame,
        run_id: str,
        batch_id: int,
        checkpoint: str,
        next_offsets: dict[str, dict[str, int]] | None = None,
    ) -> int | None:
        """Append one micro-batch as one commit; idempotent per (checkpoint,
        batch id).

        A batch already recorded is skipped. Otherwise the rows are written
        to the folder of the next commit id, replacing what a failed attempt
        of the same commit may have left, and the commit is then recorded.
        ``next_offsets`` names the topic partitions that the batch read and
        where to go on in them; the commit records them with all others.
        Returns the commit id, or None when the batch was already committed.
        """
        self._changes = None
        if self.committed_batch(checkpoint, batch_id):
            return None
        commit_id = self.next_commit_id()
        rows = with_partition_columns(events)
        for name in self.columns():
            if name not in rows.columns:
                rows = rows.withColumn(name, F.lit(None).cast(self.schema()[name].dataType))
        rows = rows.drop("commit_id").select(*[c for c in self.columns() if c != "commit_id"], *PARTITION_COLUMNS)
        folder = f"{self._data_folder()}/commit_id={commit_id}"
        (
            rows.repartitionByRange(*PARTITION_COLUMNS, "event_time")
            .write.mode("overwrite")
            .options(**_FILE_OPTIONS)
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(folder)
        )
        added = self._read(folder, partitioned=True).count()
        known = self._next_offsets
        offsets = known | {topic: known.get(topic, {}) | read for topic, read in (next_offsets or {}).items()}
        entry = [(commit_id, _now(), run_id, batch_id, checkpoint, added, json.dumps(offsets, sort_keys=True))]
        (
            self.spark.createDataFrame(entry, LOG_SCHEMA)
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{self._commits_folder()}/commit_id={commit_id}")
        )
        self._last_commit = commit_id
        self._next_offsets = offsets
        self._committed[checkpoint] = batch_id
        self._since_log_checkpoint += 1
        if self._since_log_checkpoint >= LOG_CHECKPOINT_EVERY:
            self.checkpoint_log()
        return commit_id

    def compact(self, target_bytes: int = COMPACTION_TARGET_BYTES) -> DataFrame:
        """Rewrite the days that got new rows into files near ``target_bytes``.

        Writers leave small files, one or more for each commit, day and
        bucket. The days they touched are read with what was compacted of them
        before and written as new versions; other days stay as they are, and
        without new commits nothing is written at all.

        The rows keep their commit ids, so every version of the table reads as
        before; rows of unrecorded commits, which no version shows, are left
        out. Rows are range-partitioned on (day, bucket, event time) into about
        total/target tasks, so each task writes about one target-sized file and
        a large bucket is split over several tasks. Later commits land in a new
        data folder that is read beside the compacted files; replaced folders
        are no longer read or listed.
        """
        return self._rewrite(self._fresh_layout(), lambda rows: rows, target_bytes)

    def update(self, change: Callable[[DataFrame], DataFrame], target_bytes: int = COMPACTION_TARGET_BYTES) -> DataFrame:
        """Replace the table's rows by what ``change`` makes of them.

        ``change`` returns one row for each row, with a boolean column ``changed``.
        Days with changed rows are written as new versions, together with those
        that a compaction would rewrite; other days stay as they are, and without
        a changed row nothing is written. Rows keep their commit ids, so every
        version of the table has its rows as before, with the new values.

        ``change`` is applied twice, so what it looks up must not depend on this table.
        """
        changed = change(with_partition_columns(self.current())).where("changed")
        layout = changed.select(*PARTITION_COLUMNS).distinct().collect()
        return self._rewrite({*layout, *self._fresh_layout()}, change, target_bytes) if layout else self.current()

    def _fresh_layout(self) -> set[Row]:
        """The days and buckets with rows that no compaction has rewritten yet."""
        fresh = [part.select(*PARTITION_COLUMNS) for part in self._uncompacted()]
        return set(reduce(DataFrame.union, fresh).distinct().collect()) if fresh else set()

    def _rewrite(self, layout: set[Row], change: Callable[[DataFrame], DataFrame], target_bytes: int) -> DataFrame:
        """Write new versions of all days in ``layout``, with their recorded rows as ``change`` returns them."""
        through = self.last_commit_id()
        named = F.coalesce(F.col("event_date").cast("string"), F.lit(_NULL_FOLDER))
        days = sorted({_NULL_FOLDER if r["event_date"] is None else str(r["event_date"]) for r in layout})
        if not days:
            return self.current()
        previous_data = self._data_folder()
        recorded = history.recorded(self.rows().where(named.isin(days)), self.commits().where(F.col("commit_id") <= F.lit(through)))
        # Each (day, bucket) folder needs a file of its own, so the write can
        # use up to one task per folder, and no fewer tasks than the target
        # size asks for.
        sources = [*self._compacted_paths(days), *(f for f in self._uncompacted_folders() if path_exists(self.spark, f))]
        cores = self.spark.sparkContext.defaultParallelism
        files = max(math.ceil(parquet_bytes(self.spark, *sources) / target_bytes), min(len(layout), cores), 1)
        version = uuid.uuid4().hex[:12]
        (
            with_partition_columns(change(recorded).select(*self.columns(), F.lit(version).alias("version")))
            .repartitionByRange(files, *PARTITION_COLUMNS, "event_time")
            .sortWithinPartitions(*PARTITION_COLUMNS, "event_time")
            .write.mode("append")
            .options(**_FILE_OPTIONS)
            .partitionBy(PARTITION_COLUMNS[0], "version", *PARTITION_COLUMNS[1:])
            .parquet(f"{self.root}/compacted")
        )
        written = [d for d in days if path_exists(self.spark, f"{self.root}/compacted/event_date={d}/version={version}")]
        detail = {"days": written, "version": version, "through_commit": through, "files": files, "previous_data": previous_data}
        self._record_change("compact", detail)
        return self.current()

    def _uncompacted_folders(self) -> list[str]:
        last = self._latest("compact")
        if last is None:
            return [*(c["detail"]["events"] for c in self.changes() if c["kind"] == "attach"), self._data_folder()]
        return [last["detail"]["previous_data"], self._data_folder()]
