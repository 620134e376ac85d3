"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.texts import stored


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``links`` (``a, b``): the root is the smallest node
    that links lead to.

    Each round first hangs the larger neighbours of every node on its smallest neighbour,
    then the smaller ones and the node itself. Links only ever move towards the root, so
    their number never grows and the rounds follow the logarithm of the longest chain.
    Every round is written to the shared checkpoint folder.
    """
    now = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Every link now points to a smaller node.
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = stored(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct(), "links")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
