"""Connected components of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from henhouse.session import materialise


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it is connected to.

    ``links`` has two number columns, ``a`` and ``b``; repeated links, both
    directions and links from a node to itself are allowed, rows with a null
    are ignored. Returns ``node`` and ``component`` for nodes that have a link
    to another node.

    Alternates two steps until nothing changes, which takes a number of rounds
    logarithmic in the longest chain: every node hands its larger neighbours
    its smallest neighbour, then its smaller ones. Minima are aggregated before
    they are shuffled, and links are joined back to them, so a node with very
    many links is never gathered in one place. Rounds are written to the shared
    checkpoint folder.
    """
    edges = materialise(links.where("a != b")
                        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                        .distinct(), "component-links")
    before = _signature(edges)
    while before[0]:
        both = edges.select(F.col("high").alias("x"), F.col("low").alias("y")).union(
            edges.select("low", "high"))
        lowest = both.groupBy("x").agg(F.least(F.min("y"), F.first("x")).alias("m"))
        wide = (both.where("y > x").join(lowest, "x")
                .select(F.col("y").alias("x"), F.col("m").alias("y")).distinct())
        lowest = wide.groupBy("x").agg(F.min("y").alias("m"))
        narrow = (wide.join(lowest, "x").where("y != m")
                  .select(F.col("y").alias("high"), F.col("m").alias("low")))
        edges = materialise(narrow.union(lowest).distinct(), "component-links")
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
