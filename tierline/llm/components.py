"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.session import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and itself, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = (links.join(least, "a").where("b > low")
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node with a link; a component is named by its smallest node.

    ``links`` has integer columns a and b; links to itself and nulls count for
    nothing.  Large-star and small-star steps alternate until nothing moves,
    about log(nodes) times.  Both aggregate before they join, so a node with
    very many links is never gathered in one task.
    """
    now = scratch.keep(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = mark(now)
    while before[0]:
        moved = scratch.keep(_small_star(_large_star(now)), "links")
        scratch.drop(now)
        now, after = moved, mark(moved)
        if after == before:
            break
        before = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
