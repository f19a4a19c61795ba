"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.session import cut


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)``: each linked node with the smallest node it can reach.

    ``links`` holds integer pairs.  A round points every node's larger neighbours
    at its smallest one, then does the same among the smaller neighbours, until
    every component is a star around its smallest node; the number of rounds
    grows with the logarithm of the longest chain.  Minima are aggregated before
    the shuffle and rows never gather per node, so a node with very many links
    is no single task's burden.  Nodes without a link to another are left out.
    """
    stars = cut(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    )
    state = None
    while True:
        now = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("_low"))
        outer = (
            both.join(low, "a").filter("b > a")
            .select(F.col("b").alias("a"), F.least("a", "_low").alias("b")).distinct()
        )
        low = outer.groupBy("a").agg(F.min("b").alias("_low"))
        inner = outer.join(low, "a").filter("b > _low").select(F.col("b").alias("a"), F.col("_low").alias("b"))
        stars = cut(inner.union(low).distinct())
