"""Queries over the topic's framed Avro records.

Jobs that publish (encoded records) or route (dead letters) write to a new
folder under the session's shared folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.session import new_run_dir
from runlens.operators import metrics
from runlens.sources import tables, wire


def unframe_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's magic byte, schema id and body, unvalidated."""
    return wire.unframe_records(tables.wire_records(spark, folder))


UNFRAME_RECORDS_SQL = """
SELECT topic, "partition", "offset", "key",
       CASE WHEN octet_length(value) >= 1
            THEN ('0x' || substr(hex(value), 1, 2))::UBIGINT END::INTEGER AS magic_byte,
       CASE WHEN octet_length(value) >= 5
            THEN ('0x' || substr(hex(value), 3, 8))::UBIGINT END::BIGINT AS schema_id,
       CASE WHEN octet_length(value) >= 5 THEN unhex(substr(hex(value), 11)) END AS body
FROM wire_records
"""


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every body decoded with the fixed version-1 schema, header unchecked."""
    return wire.decode_events(tables.wire_records(spark, folder))


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    registry = wire.registry_of(tables.schema_versions(spark, folder))
    return wire.classify_records(tables.wire_records(spark, folder), registry)


def decode_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Good records decoded by their writer schema; error_code null for v1."""
    return wire.decode_versions(_classified(spark, folder))


def split_dead_letters(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Route undecodable records to a dead-letter folder and good events to
    another, in one pass over the topic; returns the dead letters as written.

    Each record is decoded once and written under ``route=dead_letter`` or
    ``route=event``, so nothing is cached and no record is decoded twice.
    """
    out = out or new_run_dir(spark, "routed-records")
    records = wire.route_records(_classified(spark, folder))
    records.write.mode("overwrite").partitionBy("route").parquet(out)
    routed = spark.read.schema(records.schema).parquet(out)
    return wire.split_dead_letters(routed.where(F.col("route") == wire.DEAD_LETTER_ROUTE))


def encode_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Encode the raw table's rows as topic records and publish them to a
    folder; returns the published (key, value) records."""
    out = out or new_run_dir(spark, "encoded-records")
    wire.encode_events(tables.agent_events(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dead_letter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable records per hour, reason and schema id."""
    return metrics.dead_letter_summary(wire.split_dead_letters(_classified(spark, folder), with_time=True))
