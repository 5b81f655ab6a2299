"""Even shards of a table by sampled splitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import shared_dir

SHARDS = 16
# Ranges of keys for each shard, and rows of the sample for each range.
RANGES_PER_SHARD = 256
SAMPLES_PER_RANGE = 16
# An overfull range is split into up to so many parts.
PARTS = 256
_GROUP = 64


def sharded(rows: DataFrame, key: Column, size: Column, shards: int = SHARDS, seed: int = 7) -> DataFrame:
    """Adds `shard` (0 to shards - 1) and `slot` (gapless from 0 in each shard) to every row.

    Shards have nearly equal sums of `size` and follow the order of `key`, a
    number. `size` is a whole number of 1 or more.

    A sample in which rows count by their size gives quantiles of the key, and
    these split the rows into many small ranges. A range that came out larger
    than twice its share, be it by chance or because many rows have one key,
    is subdivided by a hash. Ranges are then laid end to end and each goes to
    the shard in which its middle lies, so a shard is off by no more than a
    range at either end. Null keys count as the smallest, a null size as 1.
    An empty table stays empty. Columns of `rows` that are named `shard` or
    `slot` are replaced.
    """
    rows = rows.drop("shard", "slot")
    placed = rows.select(
        F.struct("*").alias("row"),
        F.coalesce(key.cast("long"), F.lit(-(2**63))).alias("key"),
        F.greatest(F.coalesce(size.cast("long"), F.lit(1)), F.lit(1)).alias("size"),
        # Tells rows apart that are equal in everything.
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(PARTS)).alias("part"),
    )
    total = placed.agg(F.sum("size")).first()[0] or 1
    count = shards * RANGES_PER_SHARD
    chance = F.col("size") * (count * SAMPLES_PER_RANGE / total)
    quantiles = [i / count for i in range(1, count)]
    splitters = placed.where(F.rand(seed) < chance).agg(F.percentile_approx("key", quantiles, 100 * count)).first()[0] or []
    # Parts have to stay the same in every pass below, also after an executor is lost.
    shared_dir(rows.sparkSession)
    # A key that comes up twice is frequent and gets a range of its own.
    after_frequent = {a + 1 for a, b in zip(splitters, splitters[1:]) if a == b}
    ranged = placed.withColumn("range", _range_of(F.col("key"), sorted({*splitters, *after_frequent}))).checkpoint()

    share = total / count
    parts = ranged.groupBy("range", "part").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    whole = Window.partitionBy("range")
    overfull = F.sum("size").over(whole) > 2 * share
    parts = parts.withColumn("unit", F.when(overfull, F.col("part")).otherwise(-1))
    units = parts.groupBy("range", "unit").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows"))
    # At most `count` ranges and, as overfull ones are few, a small multiple of that in units.
    order = Window.orderBy("range", "unit")
    middle = F.sum("size").over(order) - F.col("size") / 2
    dealt = units.withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
    before = Window.partitionBy("shard").orderBy("range", "unit").rowsBetween(Window.unboundedPreceding, -1)
    dealt = dealt.select("range", "unit", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_slot"))

    dealt = parts.select("range", "part", "unit").join(dealt, ["range", "unit"])
    place = F.row_number().over(Window.partitionBy("range", "unit").orderBy("key")) - 1
    return (
        ranged.join(dealt, ["range", "part"])
        .withColumn("place", place)
        .select("row.*", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))
    )


def _range_of(key: Column, splitters: list[int]) -> Column:
    """The number of splitters that are not above the key: first among every 64th of them, then within a group."""
    groups = [splitters[i : i + _GROUP] for i in range(0, len(splitters), _GROUP)] or [[]]
    heads = F.lit([g[0] for g in groups[1:]]) if len(groups) > 1 else F.array().cast("array<long>")
    not_above = lambda values: F.size(F.filter(values, lambda v: v <= key))
    group = not_above(heads)
    members = F.array(*(F.array(*(F.lit(v).cast("long") for v in g)).cast("array<long>") for g in groups))
    return group * _GROUP + not_above(F.element_at(members, group + 1))
