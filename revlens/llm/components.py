"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import store_table


def _settled(edges: DataFrame) -> bool:
    """Whether every id has one link to a smaller id at most, and that one has none itself."""
    links = edges.where("u <> v")
    ends = links.select(F.col("u").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 OR up = 1 AND down = 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected to, for every id of
    ``links`` (a, b).  Links to itself and repeated ones do no harm.

    Links are turned towards smaller ids in two steps a round: first larger neighbours of
    an id are tied to its smallest neighbour, then the smaller ones.  Chains shorten by a
    factor each round, so rounds grow with the logarithm of the longest chain.  They end when
    every id is tied to its component's smallest alone.  Minima are combined before the shuffle,
    and no neighbour list is ever collected."""
    edges = store_table(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while not _settled(edges):
        both = edges.union(edges.select("v", "u").where("u <> v"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v >= u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = store_table(larger, "larger")
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        edges = store_table(smaller.select("u", F.col("m").alias("v")).union(smaller.select("v", "m")).distinct(), "links")
    return edges.where("u <> v").select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
