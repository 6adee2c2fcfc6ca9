"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loomkit.operators.reuse import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """For each node that ``links`` names: ``node`` and ``root``, the smallest node it is connected with.

    ``left`` and ``right`` are the columns that a row links; the direction does not
    matter. Links of a node to itself or to NULL link nothing.

    Every round draws an order of the nodes, merges each node into the first one
    within two links, and goes on with the links that are left between merged nodes.
    A star is done in one round. Of a long chain or circle each round leaves about a
    third, so all rounds together cost little more than the first.
    """

    def between(pairs: DataFrame, name: str) -> tuple[DataFrame, int]:
        once = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        counted = Observation()
        kept = stored(once.observe(counted, F.count(F.lit(1)).alias("links")), name)
        return kept, counted.get.get("links") or 0

    pairs, left_over = between(links.select(F.col(left).alias("a"), F.col(right).alias("b")), "links")
    merges = []
    while left_over or not merges:
        draw = F.lit(len(merges))
        both = pairs.toDF("node", "other").union(pairs.select("b", "a"))
        rank = F.xxhash64("other", draw)
        first = both.groupBy("node").agg(F.min(rank).alias("least"), F.min_by("other", rank).alias("first"))
        own = F.when(F.col("least") < F.xxhash64("node", draw), F.col("first")).otherwise(F.col("node"))
        near = both.join(first.select(F.col("node").alias("other"), own.alias("into")), "other")
        merges.append(stored(near.groupBy("node").agg(F.min_by("into", F.xxhash64("into", draw)).alias("into")), "merged"))
        moved = pairs.join(merges[-1].toDF("a", "to_a"), "a").join(merges[-1].toDF("b", "to_b"), "b")
        pairs, left_over = between(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")), "links")

    ends = merges.pop()
    while merges:
        later = ends.toDF("into", "end")
        ends = merges.pop().join(later, "into", "left").select("node", F.coalesce("end", "into").alias("into"))
    ends = stored(ends, "components")
    return ends.join(ends.groupBy("into").agg(F.min("node").alias("root")), "into").select("node", "root")
