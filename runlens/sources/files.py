"""Sizes of stored data, for sizing the tasks of jobs that write."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Compressed input bytes per task of a writing job: a Parquet split of this
# size decodes to a shuffle partition of a few hundred MB.
TASK_INPUT_BYTES = 134_217_728


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the cluster's file system."""
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))
    except AttributeError:
        # Without a JVM gateway (Spark Connect), probe with a read.
        try:
            spark.read.format("binaryFile").load(path).limit(0)
        except AnalysisException:
            return False
        return True


def child_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Names of the files and folders directly in ``folder`` that start with
    ``prefix``; none when there is no such folder."""
    if not path_exists(spark, folder):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop_path)
    return [name for name in (status.getPath().getName() for status in listed) if name.startswith(prefix)]


def parquet_bytes(spark: SparkSession, *paths: str) -> int:
    """Total size of the Parquet files under ``paths``, from a file listing
    (the files' contents are not read)."""
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(list(paths))
        .agg(F.sum("length"))
        .first()[0]
    )
    return int(listed or 0)


def write_tasks(spark: SparkSession, paths: Iterable[str], task_bytes: int = TASK_INPUT_BYTES) -> int:
    """Tasks for a job that rewrites the data at ``paths``: one per
    ``task_bytes`` of input, and no fewer than the session's shuffle
    partitions."""
    total = parquet_bytes(spark, *paths)
    try:
        configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        configured = 1
    return max(configured, math.ceil(total / task_bytes), 1)
