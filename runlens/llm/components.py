"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.session import shared_dir


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node that each linked node can reach.

    `links` has the long columns `a` and `b`; direction, repeats and links of
    a node to itself do not matter, and links with a null end are ignored.
    Returns one row (`node`, `root`) for each node that a link to another node
    names; without such links the result is empty.

    Alternates the large-star and small-star steps of Kiveris et al.
    ("Connected Components in MapReduce and Beyond"): each rewires links
    towards the smallest neighbour until every component is a star. Minima are
    aggregated per task before they are shuffled, and a node with very many
    links meets its minimum in a join that adaptive execution can split.
    Every round is checkpointed, so a lost executor costs one round.
    """
    shared_dir(links.sparkSession)
    # From here on every link points from the larger node `a` to the smaller `b`.
    edges = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = _state(edges)
    for _ in range(max_rounds):
        edges = _small_star(_large_star(edges)).checkpoint()
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where(F.col("b") > F.col("a")).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    smaller = edges.join(lowest, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct()
