"""The topic's wire format: framed Avro records.

A record's value is a magic byte (0), a 4-byte big-endian schema id and an
Avro binary body written with that schema. Unframing and the header checks are
plain column expressions and stay in the JVM. Bodies have fields of varying
length, which columns cannot address, so decoding and encoding run as
``mapInArrow`` steps: ``runlens.functions.avro_binary`` works on one field of
all records of a batch at a time.

Checks on a record, in order, and the dead-letter reason of the first that
fails: value is null (null_value), shorter than 5 bytes (short_header),
first byte not 0 (bad_magic), schema id not registered (unknown_schema), body
not decoding under that schema using exactly all its bytes (bad_body).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.functions import avro_binary
from runlens.schema import EVENT_FIELDS

# Ship the codec to executors by value, so workers need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[avro_binary.__name__])

MAGIC_BYTE = 0
HEADER_BYTES = 5
# Schema id the encoder writes: version 1 of the event record.
V1_SCHEMA_ID = 1001
# The version-1 event record, as registered.
V1_SCHEMA_JSON = (
    '{"type":"record","name":"ExecutionEvent","namespace":"example.agents","fields":['
    '{"name":"event_time","type":{"type":"long","logicalType":"timestamp-millis"}},'
    '{"name":"agent_id","type":"string"},'
    '{"name":"task_id","type":"string"},'
    '{"name":"trace_id","type":["null","string"],"default":null},'
    '{"name":"model","type":"string"},'
    '{"name":"tool","type":["null","string"],"default":null},'
    '{"name":"status","type":"string"},'
    '{"name":"latency_ms","type":"long"},'
    '{"name":"input_tokens","type":"int"},'
    '{"name":"output_tokens","type":"int"}]}'
)
# Decoded shape shared by all versions: the v1 fields, then error_code (v2).
DECODED_FIELDS = EVENT_FIELDS + ["error_code"]
_SPARK_TYPES = {"long": T.LongType(), "int": T.IntegerType(), "string": T.StringType()}
_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
_DECODED_KINDS = {f.name: f.kind for f in avro_binary.parse_schema(V1_SCHEMA_JSON)} | {"error_code": "string"}


def spread_for_python(df: DataFrame) -> DataFrame:
    """Round-robin the rows over every core when the input has fewer
    partitions than cores, before a CPU-bound Python step. A large input
    already has many splits and passes through unchanged."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input's splits.
        return df
    return df.repartition(cores) if splits < cores else df


def _byte_value(b: Column) -> Column:
    return F.conv(F.hex(b), 16, 10).cast("long")


def unframe_records(records: DataFrame) -> DataFrame:
    """Split each value into magic byte, schema id and body; validates nothing.

    A null value gives three nulls; a value of 1 to 4 bytes gives only its
    magic byte; a value of exactly 5 bytes gives an empty body.
    """
    v = F.col("value")
    n = F.length(v)
    return records.select(
        "topic",
        "partition",
        "offset",
        "key",
        F.when(n >= 1, _byte_value(F.substring(v, 1, 1)).cast("int")).alias("magic_byte"),
        F.when(n >= HEADER_BYTES, _byte_value(F.substring(v, 2, 4))).alias("schema_id"),
        F.when(n >= HEADER_BYTES, F.expr("substring(value, 6)")).alias("body"),
    )


def header_checks(records: DataFrame) -> DataFrame:
    """Add ``schema_id`` (from the header, when present) and ``header_reason``
    (the first failed header check, or null)."""
    v = F.col("value")
    n = F.length(v)
    reason = (
        F.when(v.isNull(), F.lit("null_value"))
        .when(n < HEADER_BYTES, F.lit("short_header"))
        .when(_byte_value(F.substring(v, 1, 1)) != MAGIC_BYTE, F.lit("bad_magic"))
    )
    return records.withColumn(
        "schema_id", F.when(n >= HEADER_BYTES, _byte_value(F.substring(v, 2, 4)))
    ).withColumn("header_reason", reason)


def registry_of(schema_versions: DataFrame) -> dict[int, str]:
    """Schema id to Avro schema text. The registry has one row per schema
    version, so it is read to the driver and shipped with the decode step."""
    return {int(r["schema_id"]): r["schema_json"] for r in schema_versions.select("schema_id", "schema_json").collect()}


def _decoded_struct_fields(names: Sequence[str]) -> list[T.StructField]:
    return [T.StructField(n, _SPARK_TYPES[_DECODED_KINDS[n]]) for n in names]


def _decode_bodies(values: pa.Array, rows: np.ndarray, fields: tuple[avro_binary.Field, ...]):
    """The columns of the bodies in ``rows`` of a value column, which are sound, and which are used to the last byte."""
    data, starts, ends = avro_binary.byte_ranges(values)
    columns, ok, stops = avro_binary.decode(data, starts[rows] + HEADER_BYTES, ends[rows], fields)
    return {f.name: c for f, c in zip(fields, columns)}, ok, ok & (stops == ends[rows])


def _in_place(parts: list[tuple[np.ndarray, pa.Array]], n: int, kind: pa.DataType) -> pa.Array:
    """A column of ``n`` values put together from those of some rows each; other rows are null."""
    order = np.full(n, -1)
    first = 0
    for rows, values in parts:
        order[rows] = first + np.arange(len(rows))
        first += len(rows)
    values = pa.concat_arrays([v.cast(kind) for _, v in parts]) if parts else pa.array([], kind)
    return values.take(pa.array(order, mask=order < 0))


def _decode_by_header(registry: dict[int, str], names: list[str]):
    """mapInArrow body: decode each record by its header's schema id."""
    parsed = {sid: avro_binary.parse_schema(text) for sid, text in registry.items()}
    types = {n: _ARROW_TYPES[_DECODED_KINDS[n]] for n in names}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reasons = np.array(batch.column("header_reason").to_pylist(), object)
            sids = pc.fill_null(batch.column("schema_id"), -1).to_numpy(zero_copy_only=False)
            unread = batch.column("header_reason").is_null().to_numpy(zero_copy_only=False)
            parts = {n: [] for n in names}
            reasons[unread & ~np.isin(sids, list(parsed))] = "unknown_schema"
            for sid, fields in parsed.items():
                rows = np.flatnonzero(unread & (sids == sid))
                columns, _, exact = _decode_bodies(batch.column("value"), rows, fields)
                reasons[rows[~exact]] = "bad_body"
                for n in names:
                    if n in columns:
                        parts[n].append((rows[exact], columns[n].filter(pa.array(exact))))
            arrays = [_in_place(parts[n], batch.num_rows, types[n]) for n in names]
            yield pa.RecordBatch.from_arrays(
                batch.columns + [pa.array(reasons, type=pa.string())] + arrays,
                names=batch.schema.names + ["reason"] + names,
            )

    return run


def classify_records(records: DataFrame, registry: dict[int, str]) -> DataFrame:
    """Every record with ``schema_id``, a dead-letter ``reason`` (null when the
    record is good) and the decoded fields of good records, v1 and v2 alike.

    Each record is decoded with the writer schema its header names; fields a
    version lacks (error_code before v2) come out null. The record's own
    columns pass through the Arrow batches untouched.
    """
    checked = spread_for_python(header_checks(records))
    schema = T.StructType(
        checked.schema.fields
        + [T.StructField("reason", T.StringType())]
        + _decoded_struct_fields(DECODED_FIELDS)
    )
    return checked.mapInArrow(_decode_by_header(registry, list(DECODED_FIELDS)), schema).drop("header_reason")


def decode_versions(classified: DataFrame) -> DataFrame:
    """Good records decoded: topic, partition, offset, schema_id, the v1
    fields and error_code."""
    return classified.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", F.col("schema_id").cast("int").alias("schema_id"), *DECODED_FIELDS
    )


DEAD_LETTER_ROUTE = "dead_letter"
EVENT_ROUTE = "event"


def route_records(classified: DataFrame) -> DataFrame:
    """Classified records with a ``route`` column for a partitioned write:
    dead letters keep their bytes and reason, events their decoded fields."""
    dead = F.col("reason").isNotNull()
    columns = ["topic", "partition", "offset", "timestamp", "schema_id", "reason", *DECODED_FIELDS]
    return classified.select(
        *columns,
        F.when(dead, F.col("key")).alias("key"),
        F.when(dead, F.col("value")).alias("value"),
        F.when(dead, F.lit(DEAD_LETTER_ROUTE)).otherwise(F.lit(EVENT_ROUTE)).alias("route"),
    )


def split_dead_letters(classified: DataFrame, with_time: bool = False) -> DataFrame:
    """Records that cannot be decoded, with their bytes and the reason; with
    ``with_time`` also the record's timestamp."""
    columns = ["topic", "partition", "offset", "key", "value", "schema_id", "reason"]
    return classified.where(F.col("reason").isNotNull()).select(*columns, *(["timestamp"] if with_time else []))


def _decode_by_fit(registry: dict[int, str], kept: list[str]):
    """mapInArrow body: decode each body with the newest schema that fits all its bytes."""
    parsed = [(sid, avro_binary.parse_schema(registry[sid])) for sid in sorted(registry, reverse=True)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, n = batch.column("value"), batch.num_rows
            left = np.flatnonzero(pc.fill_null(pc.greater(pc.binary_length(values), HEADER_BYTES), False).to_numpy(zero_copy_only=False))
            parts: dict[str, list] = {name: [] for name in ("fits", *DECODED_FIELDS)}
            for sid, fields in parsed:
                columns, _, exact = _decode_bodies(values, left, fields)
                columns["fits"] = pa.array(np.full(len(left), sid))
                for name in parts.keys() & columns.keys():
                    parts[name].append((left[exact], columns[name].filter(pa.array(exact))))
                left = left[~exact]
            arrays = [_in_place(parts["fits"], n, pa.int32())]
            arrays += [_in_place(parts[name], n, _ARROW_TYPES[_DECODED_KINDS[name]]) for name in DECODED_FIELDS]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *arrays], [*kept, "fits", *DECODED_FIELDS])

    return run


def retry_dead_letters(letters: DataFrame, registry: dict[int, str]) -> DataFrame:
    """Dead letters with ``fits``, the greatest schema id whose schema decodes the body
    to its last byte whatever the header says, and the fields so decoded.

    ``fits`` and the fields are null where no schema does; those stay dead letters.
    """
    added = [T.StructField("fits", T.IntegerType()), *_decoded_struct_fields(DECODED_FIELDS)]
    return letters.mapInArrow(_decode_by_fit(registry, letters.columns), T.StructType(letters.schema.fields + added))


def _decode_fixed(schema_json: str):
    """mapInArrow body: decode every body with one schema, header unchecked,
    bytes after the last field ignored."""
    fields = avro_binary.parse_schema(schema_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Values without a body start after their end, which leaves nothing to read.
            columns, _, _ = _decode_bodies(batch.column("value"), np.arange(batch.num_rows), fields)
            keep = ["topic", "partition", "offset"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), *columns.values()], [*keep, *columns])

    return run


def decode_events(records: DataFrame, schema_json: str = V1_SCHEMA_JSON) -> DataFrame:
    """Decode every body with one fixed schema, as a job that trusts the
    header would: value from its sixth byte, header not checked, trailing
    bytes ignored, all fields null when the body is missing or too short."""
    fields = avro_binary.parse_schema(schema_json)
    schema = T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
        ]
        + [T.StructField(f.name, _SPARK_TYPES[f.kind]) for f in fields]
    )
    selected = spread_for_python(records.select("topic", "partition", "offset", "value"))
    return selected.mapInArrow(_decode_fixed(schema_json), schema)


# ----- encoding ----------------------------------------------------------


def _encode_batches(schema_json: str, schema_id: int):
    """mapInArrow body: key and framed value of each event."""
    fields = avro_binary.parse_schema(schema_json)
    names = [f.name for f in fields]
    header = bytes([MAGIC_BYTE]) + schema_id.to_bytes(4, "big")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = avro_binary.encode([batch.column(n) for n in names], fields, header)
            yield pa.RecordBatch.from_arrays([batch.column("agent_id").cast(pa.binary()), values], ["key", "value"])

    return run


def encode_events(events: DataFrame, schema_json: str = V1_SCHEMA_JSON, schema_id: int = V1_SCHEMA_ID) -> DataFrame:
    """Topic records of events: key = UTF-8 agent_id, value = magic byte,
    big-endian schema id and the Avro body of the schema's fields, taken
    from the columns of the same names."""
    names = [f.name for f in avro_binary.parse_schema(schema_json)]
    schema = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])
    selected = events.select(*dict.fromkeys(names + ["agent_id"]))
    return spread_for_python(selected).mapInArrow(_encode_batches(schema_json, schema_id), schema)
