"""Small inputs built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = dt.timezone.utc
GOLDEN_AS_OF = "2024-01-02 12:00:30"

# Eleven events around one reporting instant. Each row is here for a reason:
# rows 1-2 share a rollup key (301 div 2 is 150); row 3 has null dimensions;
# rows 4-5 straddle the one-hour cutoff once floored to the minute; rows 6-7
# straddle the 24-hour cutoff; row 8 is in the future and has a quote in its
# agent id; rows 10-11 share a key across a day boundary.
GOLDEN_ROWS = [
    ("2024-01-02 11:59:01.000", "agent_1", "task_a", "tr_a", "m1", "web_search", "success", 100, 10, 20),
    ("2024-01-02 11:59:59.999", "agent_1", "task_a", "tr_a", "m1", "web_search", "success", 201, 30, 40),
    ("2024-01-02 11:59:30.000", "agent_1", "task_b", None, "m1", None, "error", 1000, 50, 0),
    ("2024-01-02 11:01:00.000", "agent_2", "task_c", "tr_c", "m2", "calculator", "timeout", 5000, 60, 0),
    ("2024-01-02 11:00:45.000", "agent_2", "task_d", "tr_d", "m2", "calculator", "success", 400, 70, 80),
    ("2024-01-01 12:01:00.000", "agent_1", "task_e", "tr_e", "m2", None, "error", 303, 90, 0),
    ("2024-01-01 12:00:45.000", "agent_3", "task_f", "tr_f", "m1", "execute_code", "error", 700, 15, 0),
    ("2024-01-02 12:05:00.000", "agent_o'x", "task_g", "tr_g", "m1", "web_search", "success", 50, 25, 35),
    ("2024-01-02 03:00:00.000", "agent_3", "task_h", "tr_h", "m2", "calculator", "timeout", 5000, 11, 0),
    ("2024-01-01 23:59:59.999", "agent_3", "task_i", "tr_i", "m2", "execute_code", "error", 600, 12, 0),
    ("2024-01-02 00:00:00.000", "agent_3", "task_i", "tr_i", "m2", "execute_code", "error", 900, 13, 0),
]

EVENT_DDL = (
    "event_time long, agent_id string, task_id string, trace_id string, model string, tool string, "
    "status string, latency_ms long, input_tokens int, output_tokens int"
)


def epoch_ms(text: str) -> int:
    t = dt.datetime.fromisoformat(text).replace(tzinfo=UTC)
    return int(round(t.timestamp() * 1000))


def golden_events(spark: SparkSession, rows=GOLDEN_ROWS) -> DataFrame:
    data = [(epoch_ms(r[0]),) + tuple(r[1:]) for r in rows]
    df = spark.createDataFrame(data, EVENT_DDL)
    return df.withColumn("event_timestamp", F.timestamp_millis("event_time"))


def ts(text: str) -> dt.datetime:
    """A naive UTC datetime, the form the tests compare timestamps in."""
    return dt.datetime.fromisoformat(text)


def naive_rows(df: DataFrame) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(
            tuple(
                v.astimezone(UTC).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v
                for v in r
            )
        )
    return out
