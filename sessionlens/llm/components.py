"""Connected components of a large graph, as repeated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.common import Stage


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Label every node of ``edges`` (a long, b long) with the smallest node it reaches.

    Returns (node, component). Each pass first hangs the larger neighbours of a
    node below the smallest one it knows, then the smaller ones; the edges turn
    into stars after a number of passes logarithmic in the longest chain. Minima
    are aggregated before the shuffle, so a node with very many edges is no
    burden to one task. Only a count goes to the driver."""

    def both_ways(e: DataFrame) -> DataFrame:
        return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def hang(links: DataFrame) -> DataFrame:
        """Connect each ``a``'s neighbours, and itself, to the smallest of them all."""
        least = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        return links.join(least, "a")

    current = stage.keep(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        # Larger neighbours: (neighbour, smallest) for each neighbour above the node.
        up = hang(both_ways(current)).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Smaller neighbours and the node itself.
        down = hang(up.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        low = F.col("low")
        ends = down.select(F.explode(F.array("a", "b")).alias("a"), low.alias("b")).where("a <> b").distinct()
        following = stage.keep(ends, "edges")
        changed = following.join(current, ["a", "b"], "left_anti").limit(1).count()
        stage.drop(current)
        current = following
        if not changed:
            break
    roots = current.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
