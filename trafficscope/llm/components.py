"""Connected components of a link table, by alternating star contractions.

Each round links every node to the smallest neighbour, first from its larger
and then from its smaller neighbours, until all links point at the smallest
node of their component.  Only Spark tables hold links and labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trafficscope.llm.frames import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One contraction of links (a, b) with a > b."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; a component is named after its smallest node.

    ``links`` has two integer columns; order, loops and repeats don't matter.
    """
    x, y = (F.col(c) for c in links.columns)
    links = stored(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        links = stored(_star(_star(links, True), False), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == state:
            break
        state = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
