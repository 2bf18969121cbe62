"""Connected components of a graph too large for one machine.

Alternating large-star and small-star passes: the first hangs every larger neighbour
of a node on the node's smallest neighbour, the second does the same for the smaller
ones.  Path lengths shrink geometrically, so the number of rounds grows with the
logarithm of the longest chain, not with its length.  Every step is a partially
aggregated minimum and a join; a node with very many neighbours is a skewed join key,
which adaptive execution splits, and never a group held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.session import delete_own_folder, stage_with_path


def _hang_on_smallest(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges (u, v) with the smallest of u and its neighbours beside each, and that minimum alone."""
    low = edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return edges.join(low, "u"), low


def _unsettled(edges: DataFrame) -> DataFrame:
    """Nodes with two parents, or with both a parent and children; none once all trees are stars."""
    ends = edges.select(F.col("u").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        edges.select(F.col("v").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    found = ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return found.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0)))


def connected_components(links: DataFrame, a: str = "a", b: str = "b", rounds: list[int] | None = None) -> DataFrame:
    """(node, component) for every node of a link, the component named by its smallest node.

    Links with a NULL end and links from a node to itself join nothing; a node that
    has no other link is left out.  ``rounds``, if given, gets the number of passes.
    """
    ends = links.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x <> y")
    edges, path = stage_with_path(
        ends.select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v")).distinct(), "component_edges"
    )
    passes = 0
    while not _unsettled(edges).isEmpty():
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large, _ = _hang_on_smallest(both)
        large, between = stage_with_path(
            large.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct(), "component_edges"
        )
        small, low = _hang_on_smallest(large)
        small = small.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        old = path
        edges, path = stage_with_path(
            small.unionByName(low.withColumnRenamed("low", "v")).distinct(), "component_edges"
        )
        delete_own_folder(old)
        delete_own_folder(between)
        passes += 1
    if rounds is not None:
        rounds.append(passes)
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
