"""Connected components of a large graph by alternating large-star and small-star steps.

Both steps keep the components while they hang every node on smaller and smaller neighbours: after
a few rounds each component is a star around its smallest node.  A round is two grouped minima and
joins; no component, however large, has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.session import checkpoint_root


def _with_least(links: DataFrame) -> DataFrame:
    """Links (node, other) with ``least``: the smallest of the node and its others.

    The minima are first dealt out by another value, so the join shuffles both of its sides and
    adaptive execution can split the links of a hub.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least")).repartition(F.xxhash64("node"))
    return links.join(least, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("other", "node"))
    return (_with_least(both).where("other > node and other != least")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    seen = _with_least(edges)
    moved = seen.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.union(seen.select("node", F.col("least").alias("other"))).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which has no smaller one itself."""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("other", F.lit(0), F.lit(1)))
    degrees = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return degrees.where("up + down > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (its first two columns, numbers or text).

    ``component`` is the smallest node that can be reached.  Loops from a node to itself and links
    with a null end are left out; a node with no other link does not appear.  The steps repeat
    until each component is a star around its smallest node.
    """
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    stars = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct().checkpoint()
    while not _all_stars(stars):
        stars = _small_star(_large_star(stars)).checkpoint()
    roots = stars.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return stars.select("node", F.col("other").alias("component")).union(roots)
