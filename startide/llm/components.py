"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from startide.llm.columns import saved


def _lowest(pairs: DataFrame, include: bool) -> DataFrame:
    """Hang the neighbours of each node on the lowest of them: the higher ones, or (include) the lower ones."""
    lowest = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = pairs.join(lowest, "u")
    if include:  # pairs have u > v: u itself moves along with its lower neighbours
        moved = joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where("u <> v").distinct()


def connected(pairs: DataFrame) -> DataFrame:
    """(node, root) for every node in ``pairs`` (two columns of long): root is its component's lowest node.

    Alternates two steps until nothing moves: every node hangs its higher neighbours, then
    its lower ones, on its lowest neighbour. The number of rounds grows with the logarithm
    of the component size; no step gathers a neighbourhood, so large groups stay spread.
    """
    a, b = pairs.columns
    edges = saved(pairs.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v"))
    mark = F.count("*"), F.bit_xor(F.xxhash64("u", "v"))
    before, now = None, edges.agg(*mark).first()
    while now != before:
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        edges = saved(_lowest(_lowest(both, include=False), include=True))
        before, now = now, edges.agg(*mark).first()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct())
