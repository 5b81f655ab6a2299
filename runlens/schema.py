"""Column lists and schemas of the event record, the raw table and the rollup."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of the version-1 event record, in wire order.
EVENT_FIELDS = [
    "event_time",
    "agent_id",
    "task_id",
    "trace_id",
    "model",
    "tool",
    "status",
    "latency_ms",
    "input_tokens",
    "output_tokens",
]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.LongType()),
        T.StructField("agent_id", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("tool", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("latency_ms", T.LongType()),
        T.StructField("input_tokens", T.IntegerType()),
        T.StructField("output_tokens", T.IntegerType()),
    ]
)

# Raw table columns as landed: the record, its timestamp, the version-2 field
# and the commit that wrote the row.
RAW_COLUMNS = EVENT_FIELDS + ["event_timestamp", "error_code", "commit_id"]

RAW_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("commit_id", T.LongType()),
    ]
)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# Rollup grouping dimensions, in the order the rollup store declares them.
ROLLUP_DIMENSIONS = ["agent_id", "task_id", "trace_id", "model", "tool", "status"]
# The reduced dimension set that drops the near-unique task and trace ids.
FOUR_DIMENSIONS = ["agent_id", "model", "tool", "status"]
ROLLUP_METRICS = ["event_count", "total_latency_ms", "total_input_tokens", "total_output_tokens"]
ROLLUP_KEY = ["time_bucket"] + ROLLUP_DIMENSIONS

# Topic records carry the columns of a Kafka source.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Number of agent_id hash buckets in the raw table's layout.
AGENT_BUCKETS = 32
