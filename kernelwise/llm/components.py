"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelwise.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Each round links every node's neighbours to the smallest of them: first the larger neighbours,
    then the smaller ones.  Rounds grow with the logarithm of the longest chain; each is checkpointed.
    """
    star = cut_lineage(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .distinct()
    )
    while True:
        both = star.union(star.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("low"))
        large = (
            both.join(lowest, "node")
            .where(F.col("to") > F.col("node"))
            .select(F.col("to").alias("node"), F.col("low").alias("to"))
            .distinct()
        )
        large = cut_lineage(large)
        lowest = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(lowest, "node")
        moved = small.where(F.col("to") != F.col("low")).select(F.col("to").alias("node"), F.col("low").alias("to"))
        nearer = cut_lineage(lowest.select("node", F.col("low").alias("to")).union(moved).distinct())
        done = nearer.count() == star.count() and nearer.exceptAll(star).isEmpty()
        star = nearer
        if done:
            return star.select("node", F.col("to").alias("component"))
