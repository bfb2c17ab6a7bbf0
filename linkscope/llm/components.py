"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.llm.inputs import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the first two columns.

    Every node is tied to the smallest neighbour in turn for larger and for smaller
    neighbours, until all links lead straight to the smallest node of their component.  The
    number of rounds grows with the logarithm of the longest path.  A node with very many
    neighbours is summed part by part and joined, never gathered.
    """
    a, b = links.columns[:2]
    edges = stored(links.where(links[a] != links[b]).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "edges")
    state = None
    while True:
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")) \
            .unionByName(edges.select(F.col("low").alias("u"), F.col("high").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.unionByName(smallest.where("m < u").select("u", F.col("m").alias("v"))).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("high"), F.col("m").alias("low")) \
            .unionByName(lowest.select(F.col("u").alias("high"), F.col("m").alias("low"))).distinct()
        edges = stored(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    ends = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(ends)
