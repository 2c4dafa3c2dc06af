"""Connected components of a graph given as links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b): root is the smallest node it can reach.

    Links are turned towards smaller nodes, alternately for each node's larger and smaller
    neighbours, until every node is linked to its root alone. The number of steps grows with
    the logarithm of the longest path, and each writes at most as many links as it reads."""
    links = stored(links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).filter("low < high").distinct(), "links")
    state = None
    while True:
        # Larger neighbours of a node are linked to its smallest neighbour (or itself).
        smallest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("to"))
        large = links.join(smallest, F.col("low") == F.col("node"), "left").select(F.coalesce("to", "low").alias("low"), "high").distinct()
        # A node and its smaller neighbours are linked to the smallest of them.
        smallest = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("to"))
        small = large.join(smallest, F.col("high") == F.col("node"))
        small = small.select("to", F.explode(F.array("low", "high")).alias("other")).filter("to < other")
        links = stored(small.select(F.col("to").alias("low"), F.col("other").alias("high")).distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(links.select("low", "low").distinct())
