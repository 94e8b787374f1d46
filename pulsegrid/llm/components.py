"""Connected components of a graph given as a table of links, by joins and minimum labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.frames import staged


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node of ``links``; null ends are ignored.

    Alternates two steps until nothing changes. First every node points its larger neighbours to the smallest
    node it knows, then it does the same for the smaller ones. The number of rounds grows with the logarithm of
    the longest chain. Minima are pre-aggregated, so a node with any number of links is no burden to one task.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = staged(edges.where("u != v").distinct(), "links")
    nodes = staged(links.select(F.explode(F.array(a, b)).alias("node")).dropna().distinct(), "nodes")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(least.withColumnRenamed("least", "v")).where("u != v").distinct())
        new = staged(small, "links")
        # Done when every node has one link, to a node that has none of its own.
        state = new.agg(F.count("*"), F.count_distinct("u")).first()
        if state[0] == state[1] and new.join(new.select(F.col("v").alias("u")).distinct(), "u", "left_semi").isEmpty():
            break
        edges = new
    return (nodes.join(new.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("component")))
