"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every end of the links ``a``, ``b``; component is its smallest node.

    Each round points every node at the smallest neighbour known, first for its larger
    neighbours and then for its smaller ones, until the graph is one star for each component.
    That takes about the logarithm of the longest path in rounds. Only links are kept, in the
    checkpoint folder, and each step aggregates before it joins, so hubs need no single task.
    """
    stars = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        wide = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        wide = wide.where("a <> b")
        near = wide.groupBy("a").agg(F.min("b").alias("low"))
        stars = staged(wide.join(near, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
            .select("x.a", "x.b").where("a <> b").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(stars.select("b", "b").distinct()))
        before = now
