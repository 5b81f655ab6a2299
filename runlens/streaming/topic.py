"""Streaming sources of topic records, with the columns of a Kafka source.

On a cluster the topic is read with Spark's Kafka source (the connector must
be on the classpath). Without a broker, a folder of Parquet files with the
same columns is read as a file stream; each new file is new input.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.schema import TOPIC_SCHEMA


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """The topic from its earliest offset, carrying on past lost offsets.
    ``starting_offsets`` can name others (see ``kafka_offsets``); Kafka's source
    heeds them only with a new checkpoint.

    A topic has few partitions; ``min_partitions`` (for example the cluster's
    cores) splits each batch's offset ranges into that many tasks, so the
    decode step runs wide without a shuffle.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select(*TOPIC_SCHEMA.fieldNames())


def kafka_offsets(next_offsets: dict[str, dict[str, int]], topic: str, partitions: int) -> str:
    """Kafka's starting offsets for all partitions of a topic: the next one of
    those read before, the earliest of others."""
    known = next_offsets.get(topic, {})
    return json.dumps({topic: {str(p): known.get(str(p), -2) for p in range(partitions)}})


def next_offset(next_offsets: dict[str, dict[str, int]]) -> Column:
    """The offset given for a record's topic and partition; 0 where none is."""
    offsets = F.from_json(F.lit(json.dumps(next_offsets)), "map<string, map<string, bigint>>")
    in_topic = F.try_element_at(offsets, F.col("topic"))
    return F.coalesce(F.try_element_at(in_topic, F.col("partition").cast("string")), F.lit(0))


def file_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Topic records from Parquet files, oldest file first. Each micro-batch can
    be bounded by a number of files or by their bytes, not by both.

    ``path`` is a folder of files, or a single Parquet file, which is read
    as the only match in its folder.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    local = path[len("file:") :] if path.startswith("file:") else path
    if "://" not in path and not os.path.isdir(local) and path.endswith(".parquet"):
        folder, name = os.path.split(local.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def publish_to_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write (key, value) records to a topic with Spark's Kafka sink."""
    (
        records.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
