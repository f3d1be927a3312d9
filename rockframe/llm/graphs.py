"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rockframe.llm.storage import cut


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links`` (columns a, b; any order).

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to the smallest node it sees, then does so with its smaller ones.
    The links of a component turn into a star around its smallest node in a
    number of rounds that grows with the logarithm of its size. Returns
    ``node, component`` for nodes with a link to another node.
    """
    links = cut(_downwards(links))
    seen = _state(links)
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _downwards(_to_smallest(both, F.col("b") > F.col("a")))
        links = cut(_downwards(_to_smallest(links, F.lit(True))))
        if (now := _state(links)) == seen:
            ends = links.select("b").distinct().select("b", F.col("b").alias("component"))
            return links.unionAll(ends).toDF("node", "component")
        seen = now


def _downwards(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _to_smallest(links: DataFrame, moved) -> DataFrame:
    """Link the ``moved`` neighbours b of every node a, and a itself, to a's smallest neighbour."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (links.where(moved).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionAll(smallest.select("a", F.col("m").alias("b"))))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
