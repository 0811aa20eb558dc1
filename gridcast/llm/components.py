"""Connected components of a link table that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in `links` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours, then its smaller ones, are
    linked to its smallest neighbour instead. Every step keeps the components and at most as many links,
    and the links become stars around the smallest nodes after about log(n) rounds.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u != v").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        stars = edges.join(least, "u")
        edges = stored(stars.select("u", F.col("m").alias("v"))
                       .union(stars.where("v != m").select("v", "m")).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .union(edges.select("v", "v").distinct())
