"""Wire format: bytes written by Apache Avro's own Java encoder decode as
expected, damaged records get the right dead-letter reason, and encoding
reproduces the same bytes."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from runlens.schema import TOPIC_SCHEMA
from runlens.sources import wire
from tests.fixtures import golden_events

# Golden rows 1 and 3, framed with schema id 1; row 3 again with error_code
# 'E42' under schema id 2. Written by the Apache Avro 1.12.1 Java encoder.
ROW1_V1 = bytes.fromhex(
    "000000000190ded4a099630e6167656e745f310c7461736b5f61020874725f61046d3102147765625f73656172636"
    "80e73756363657373c8011428"
)
ROW3_V1 = bytes.fromhex("0000000001a0a3d8a099630e6167656e745f310c7461736b5f6200046d31000a6572726f72d00f6400")
ROW3_V2 = bytes.fromhex(
    "0000000002a0a3d8a099630e6167656e745f310c7461736b5f6200046d31000a6572726f72d00f64000206453432"
)
V2_SCHEMA_JSON = wire.V1_SCHEMA_JSON[:-2] + ',{"name":"error_code","type":["null","string"],"default":null}]}'
REGISTRY = {1: wire.V1_SCHEMA_JSON, 2: V2_SCHEMA_JSON}

ROW1 = (1704196741000, "agent_1", "task_a", "tr_a", "m1", "web_search", "success", 100, 10, 20)
ROW3 = (1704196770000, "agent_1", "task_b", None, "m1", None, "error", 1000, 50, 0)


def records(spark, values):
    now = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    rows = [(b"agent_1", v, "events", 0, i, now) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_unframe_edge_cases(spark):
    got = wire.unframe_records(records(spark, [ROW1_V1, None, ROW1_V1[:2], ROW1_V1[:5], b""])).collect()
    assert (got[0]["magic_byte"], got[0]["schema_id"], bytes(got[0]["body"])) == (0, 1, ROW1_V1[5:])
    assert (got[1]["magic_byte"], got[1]["schema_id"], got[1]["body"]) == (None, None, None)
    assert (got[2]["magic_byte"], got[2]["schema_id"], got[2]["body"]) == (0, None, None)
    assert (got[3]["schema_id"], bytes(got[3]["body"])) == (1, b"")
    assert got[4]["magic_byte"] is None


def test_dead_letter_reasons_in_order(spark):
    values = [
        ROW1_V1,
        None,
        ROW1_V1[:2],
        b"\x01" + ROW1_V1[1:],
        ROW1_V1[:1] + (99).to_bytes(4, "big") + ROW1_V1[5:],
        ROW1_V1[:-3],
        ROW1_V1 + b"\x00",
        ROW3_V2,
    ]
    classified = wire.classify_records(records(spark, values), REGISTRY)
    dead = {r["offset"]: (r["reason"], r["schema_id"]) for r in wire.split_dead_letters(classified).collect()}
    assert dead == {
        1: ("null_value", None),
        2: ("short_header", None),
        3: ("bad_magic", 1),
        4: ("unknown_schema", 99),
        5: ("bad_body", 1),
        6: ("bad_body", 1),
    }
    good = {r["offset"]: tuple(r)[4:] for r in wire.decode_versions(classified).collect()}
    assert good == {0: ROW1 + (None,), 7: ROW3 + ("E42",)}
    letters = wire.split_dead_letters(classified).orderBy("offset").collect()
    assert letters[2]["value"] == b"\x01" + ROW1_V1[1:]


def test_fixed_schema_decode_ignores_header_and_trailing_bytes(spark):
    values = [ROW3_V2, ROW1_V1[:-3], None, b"\x01" + ROW1_V1[1:]]
    got = {r["offset"]: tuple(r)[3:] for r in wire.decode_events(records(spark, values)).collect()}
    assert got[0] == ROW3
    assert got[1] == (None,) * 10 and got[2] == (None,) * 10
    assert got[3] == ROW1


def test_encode_matches_java_bytes(spark):
    golden = golden_events(spark)
    first_and_third = golden.where((F.col("latency_ms") == 100) | (F.col("task_id") == "task_b"))
    encoded = wire.encode_events(first_and_third, schema_id=1)
    got = [bytes(r["value"]) for r in encoded.collect()]
    assert got[0] == ROW1_V1
    assert got[1] == ROW3_V1
    assert bytes(encoded.first()["key"]) == b"agent_1"


def test_encode_then_decode_gives_rows_back(spark):
    # Made-up events with text that needs care: quotes, non-Latin letters,
    # a long id, extreme numbers and nulls.
    rows = [
        (0, "a'b", "t" * 300, None, "M", None, "ok", -1, -(2**31), 2**31 - 1),
        (-(2**62), " агент ", "", "", "é", "", "SUCCESS", 2**62, 0, 0),
        (1741132800000, "é", "task", "tr", "atlas-xl ", "tool", "error", 30000, 7, 0),
    ]
    df = spark.createDataFrame(rows, "event_time long, agent_id string, task_id string, trace_id string, "
                               "model string, tool string, status string, latency_ms long, input_tokens int, "
                               "output_tokens int")
    enc = wire.encode_events(df).withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0))
    enc = enc.withColumn("offset", F.monotonically_increasing_id()).withColumn("timestamp", F.current_timestamp())
    back = wire.decode_versions(wire.classify_records(enc, {wire.V1_SCHEMA_ID: wire.V1_SCHEMA_JSON}))
    assert sorted(tuple(r)[4:14] for r in back.collect()) == sorted(rows)


def test_dead_letter_summary_counts_every_dead_letter(spark):
    from runlens.operators import metrics

    values = [ROW1_V1, None, None, ROW1_V1[:2], ROW1_V1[:-3], ROW3_V2]
    classified = wire.classify_records(records(spark, values), REGISTRY)
    summary = metrics.dead_letter_summary(wire.split_dead_letters(classified, with_time=True))
    got = {(r["reason"], r["schema_id"]): r["records"] for r in summary.collect()}
    assert got == {("null_value", None): 2, ("short_header", None): 1, ("bad_body", 1): 1}
    assert {r["hour"] for r in summary.collect()} == {dt.datetime(2024, 1, 2)}


def test_topic_retries(spark):
    from runlens.operators import metrics

    now = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    rows = [
        (b"agent_1", ROW1_V1, "events", 0, 10, now),
        (b"agent_1", ROW1_V1, "events", 0, 14, now),  # retry of offset 10
        (b"agent_1", ROW1_V1, "events", 0, 19, now),  # second retry of offset 10
        (b"agent_1", ROW1_V1, "events", 1, 3, now),  # same record, other partition
        (b"agent_2", ROW1_V1, "events", 0, 20, now),  # same value, other key
        (b"agent_1", None, "events", 0, 21, now),
        (b"agent_1", None, "events", 0, 22, now),  # null values are not retries
        (None, ROW3_V1, "events", 0, 30, now),
        (None, ROW3_V1, "events", 0, 31, now),  # null keys still compare
    ]
    got = metrics.topic_retries(spark.createDataFrame(rows, TOPIC_SCHEMA)).collect()
    assert sorted((r["partition"], r["offset"], r["first_offset"]) for r in got) == [(0, 14, 10), (0, 19, 10), (0, 31, 30)]
