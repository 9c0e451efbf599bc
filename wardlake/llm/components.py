"""Connected components of an undirected graph given as pairs, without holding it anywhere whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.store import join_spread, keep_table


def connected(pairs: DataFrame) -> DataFrame:
    """``node, component`` for every node of the pairs ``a, b``; a component is named by its smallest node.

    Alternates large-star and small-star steps: every node ties its larger, then its smaller neighbours to
    the smallest one it knows. The number of rounds grows with the logarithm of the longest chain. The
    neighbours of one node are dealt over many tasks.
    """
    edges = keep_table(pairs.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("low"))
        large = (join_spread(both, least, "node", "to").where("to > node")
                 .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        low = large.groupBy("node").agg(F.min("to").alias("low"))
        small = join_spread(large, low, "node", "to")
        edges = keep_table(small.where("to <> low").select(F.col("to").alias("node"), F.col("low").alias("to"))
                           .unionByName(low.select("node", F.col("low").alias("to"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("to").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select("node", F.col("to").alias("component")).unionByName(roots)
