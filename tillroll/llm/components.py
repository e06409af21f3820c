"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Links (u, v) with the smallest v of each u; a hot u is combined before it moves."""
    return links.join(links.groupBy("u").agg(F.min("v").alias("low")), "u")


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node that each linked node reaches: columns node, root.

    Links are undirected; repeated links, links of a node to itself and links
    with a NULL end are ignored. Nodes without a link to another do not
    appear. Alternates two steps until nothing changes: every node's larger
    neighbours link to its smallest neighbour, then its smaller neighbours
    do. The number of steps grows with the logarithm of the longest chain.
    Each step is checkpointed, so a lost executor costs one step.
    """
    links = (
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        seen = links.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if seen == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                links.select("v", "v").distinct()
            )
        state = seen
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        upward = (
            _smallest_neighbour(both)
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("low", "u").alias("v"))
            .distinct()
        )
        downward = _smallest_neighbour(upward)
        links = (
            downward.where("v != low")
            .select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(downward.select("u", F.col("low").alias("v")))
            .distinct()
            .checkpoint()
        )
