"""Connected components of links between numbered nodes, as repeated grouped aggregates.

Each round links every node's neighbours to the smallest of them, first the larger ones, then
the smaller ones, until each component is a star around its smallest node.  A node with very
many links is never gathered in one task: minima are summed up beforehand and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import stored


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Pairs (node, near) with the smallest of each node and all that is near it."""
    smallest = pairs.groupBy("node").agg(F.min("near").alias("least"))
    return pairs.join(smallest, "node").withColumn("least", F.least("node", "least"))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node that is not its own root.

    ``links`` has the columns ``node`` and ``near``; direction and repeats do not matter."""
    links = stored(links.where("node <> near").select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near")).distinct())
    state = None
    while True:
        both = links.union(links.select("near", "node"))
        larger = _towards_smallest(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        down = _towards_smallest(larger.distinct())
        smaller = down.select(F.col("near").alias("node"), F.col("least").alias("near")).union(down.select("node", "least"))
        links = stored(smaller.where("node <> near").distinct())
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("near").alias("root"))
