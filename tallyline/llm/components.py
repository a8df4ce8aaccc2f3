"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.plans.workspace import checkpoint_root

LINKS_PER_TASK = 250_000


def roots(parents: DataFrame) -> DataFrame:
    """``node, component`` for every ``a`` of a forest in which each node ``a`` names one smaller node ``b``.

    A component is its tree's root. Each round lets every node point where its parent pointed, which halves
    all paths. The roots themselves are not listed.
    """
    links, moved = parents, True
    while moved:
        above = links.select(F.col("a").alias("b"), F.col("b").alias("next"))
        links = links.join(above, "b", "left").select("a", F.coalesce("next", "b").alias("b"), F.isnotnull("next").alias("moved")).checkpoint()
        moved = not links.filter("moved").isEmpty()
        links = links.drop("moved")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def connected(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges (``a``, ``b``, both long); a component is its smallest node.

    Each round links the larger neighbours of a node to its smallest one, and then all smaller ones too, so
    that paths fold up to stars in a few rounds. Directions, repeats and loops in ``edges`` do not matter.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().checkpoint()
    before = None
    while before != (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        before = state
        # Few links need few tasks; each task leaves a shuffle file for every exchange.
        links = links.coalesce(1 + state[0] // LINKS_PER_TASK)
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = small.union(least).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
