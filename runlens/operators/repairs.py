"""Corrections of stored events. Each marks the rows it alters in a column `changed`."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NAME_COLUMNS = ("model", "tool", "status")


def replaced_spellings(events: DataFrame, columns: Iterable[str] = NAME_COLUMNS) -> DataFrame:
    """The values of `columns` that another spelling of the same name should replace.

    Two values of a column spell one name if only case and outer spaces differ.
    The most frequent spelling stays, of equals the first in code point order.
    Returns `column`, `value` and `spelling`. Events are counted in one pass,
    and only counts of values move.
    """
    columns = list(columns)
    values = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns))
    counts = (
        events.groupBy(*columns).agg(F.count("*").alias("n")).select("n", F.inline(values))
        .where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.sum("n").alias("n"))
    )
    name = Window.partitionBy("column", F.lower(F.trim("value")))
    spelling = F.min(F.struct((-F.col("n")).alias("order"), "value")).over(name)["value"]
    return counts.select("column", "value", spelling.alias("spelling")).where(F.col("value") != F.col("spelling"))


def with_spellings(events: DataFrame, spellings: DataFrame, columns: Iterable[str] = NAME_COLUMNS) -> DataFrame:
    """Events with the spellings of `replaced_spellings` put in place."""
    columns = list(columns)
    for c in columns:
        found = spellings.where(F.col("column") == c).select(F.col("value").alias(c), F.col("spelling").alias(f"new_{c}"))
        events = events.join(found, c, "left")
    changed = reduce(or_, (F.col(f"new_{c}").isNotNull() for c in columns))
    events = events.withColumn("changed", changed)
    return events.withColumns({c: F.coalesce(f"new_{c}", c) for c in columns}).drop(*(f"new_{c}" for c in columns))


def with_costs(events: DataFrame, prices: DataFrame, column: str = "cost_usd") -> DataFrame:
    """Events with the cost of their tokens in `column`; null where the price list lacks the model or a price of it."""
    cost = F.col("input_tokens") * F.col("input_usd_per_token") + F.col("output_tokens") * F.col("output_usd_per_token")
    priced = events.join(prices.select("model", "input_usd_per_token", "output_usd_per_token"), "model", "left")
    priced = priced.withColumn("changed", ~cost.eqNullSafe(F.col(column))).withColumn(column, cost)
    return priced.drop("input_usd_per_token", "output_usd_per_token")
