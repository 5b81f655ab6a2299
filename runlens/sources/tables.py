"""Readers of the stored tables in a folder of Parquet files.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Readers
return lazy DataFrames, so filters and column selections applied later are
pushed into the scan by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "agent_events",
    "commits",
    "rollup_rows",
    "wire_records",
    "consumer_offsets",
    "schema_versions",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of one stored table."""
    return spark.read.parquet(table_path(folder, name))


def agent_events(spark: SparkSession, folder: str) -> DataFrame:
    """The raw event table as landed, including rows of unrecorded commits."""
    return read_table(spark, folder, "agent_events")


def commits(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table's commit log."""
    return read_table(spark, folder, "commits")


def rollup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup store's partial rows, not yet merged."""
    return read_table(spark, folder, "rollup_rows")


def wire_records(spark: SparkSession, folder: str) -> DataFrame:
    """The topic log with the columns of a Kafka source."""
    return read_table(spark, folder, "wire_records")


def consumer_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Offset commits of the consumer groups."""
    return read_table(spark, folder, "consumer_offsets")


def schema_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The record schema registry."""
    return read_table(spark, folder, "schema_versions")


def model_prices(spark: SparkSession, folder: str) -> DataFrame:
    """US dollars for one input and one output token of each model."""
    return read_table(spark, folder, "model_prices")
