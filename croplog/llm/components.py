"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplog.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, as (id, component), from links (a, b) between different ids.

    Each step links the larger neighbours of every id to its smallest neighbour, then the smaller ones to their
    smallest, until the links are stars around the smallest ids. Steps grow with the logarithm of the longest path, and
    the number of links never grows. Each step is written to the checkpoint folder, so a lost executor costs one step.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := _shape(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        links = (both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .distinct())
        smallest = links.groupBy("a").agg(F.min("b").alias("root"))
        links = (links.join(smallest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("root").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("link"))
                 .select("link.*").where("a <> b").distinct().checkpoint())
    roots = links.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _shape(links: DataFrame) -> tuple:
    """Equal for two steps only if no link changed: the count and order-free sums over all links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first())
