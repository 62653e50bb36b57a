"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with by any path.

    ``links`` has two long columns ``a`` and ``b``; nodes without a link to
    another are left out.  Each round links the larger neighbours of a node to its
    smallest one, then the smaller ones, until every component is a star around
    its smallest node.  The number of rounds grows with the logarithm of the
    longest path, and links never outnumber those given.
    """
    a, b = F.col("a"), F.col("b")
    edges = saved(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    while True:
        both = edges.select("a", "b").unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(b.alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a")
        stars = smaller.where("b != m").select(b.alias("a"), F.col("m").alias("b")).unionByName(
            smallest.select("a", F.col("m").alias("b"))).distinct()
        new = saved(stars, "links")
        sign = lambda e: e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sign(new) == sign(edges):
            break
        edges = new
    return new.select(a.alias("node"), b.alias("component")).unionByName(
        new.select(b.alias("node"), b.alias("component")).distinct())
