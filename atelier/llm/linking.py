"""Groups of similar rows from shared hash buckets, without writing out all pairs of a bucket.

Rows that share a bucket may be similar.  In each turn every bucket has one leader, drawn by
a hash, and the rows of other groups are compared with it; the links that are confirmed merge
groups, and buckets that lie within one group are done.  A row sits in many buckets, so a
turn compares it with many leaders, and large families of variants become one group within a
few turns.  Once turns find few links, the rows left in open buckets are compared with those
of all other groups there, so no link between two groups is missed; a sketch of each row,
checked inside that join, keeps pairs that cannot be links from leaving it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.operators.components import connected_components
from atelier.session import stage


def shared_buckets(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (key, node, ...) whose key holds several nodes.

    Few keys are shared, so they are stored first: while their measured size allows it, Spark then
    sends them to the rows instead of sorting all rows by key.
    """
    ends = members.groupBy("key").agg(F.min("node").alias("_low"), F.max("node").alias("_high"))
    return members.join(stage(ends.where("_low < _high").select("key"), "shared_keys"), "key")


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Rename the groups of ``labels`` (node, component) that links (a, b) between nodes join."""
    of_a = labels.select(F.col("node").alias("a"), F.col("component").alias("x"))
    of_b = labels.select(F.col("node").alias("b"), F.col("component").alias("y"))
    joined = connected_components(links.join(of_a, "a").join(of_b, "b").select("x", "y"), "x", "y")
    renamed = joined.select(F.col("node").alias("component"), F.col("component").alias("_name"))
    merged = labels.join(renamed, "component", "left")
    return stage(merged.select("node", F.coalesce("_name", "component").alias("component")), "groups")


def linked_groups(
    buckets: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    may_link: Callable[[str, str], F.Column],
    sketch: Callable[[DataFrame], DataFrame] | None = None,
    close: Callable[[str, str], F.Column] = lambda a, b: F.lit(True),
    least_gain: int = 1000,
) -> DataFrame:
    """(node, component) for every node of ``buckets``, the rows that ``shared_buckets`` keeps.

    ``confirm`` takes distinct pairs (a, b) and returns those that are links.  ``may_link`` is
    a cheap necessary condition on the other columns of two bucket rows, given their aliases.
    ``sketch`` adds columns to rows (node) for the final comparison, and ``close`` is the
    condition on them that links meet.  Turns go on while they find at least one link for every
    ``least_gain`` rows of open buckets; the number changes the work, not the groups.
    """
    labels = stage(buckets.select("node", F.col("node").alias("component")).distinct(), "groups")
    turn = 0
    while True:
        rows = buckets.join(labels, "node")
        draw = F.struct(F.xxhash64("node", F.lit(turn)), F.struct(*buckets.columns, "component").alias("row"))
        leaders = rows.groupBy("key").agg(
            F.min(draw).alias("first"), F.min("component").alias("_low"), F.max("component").alias("_high")
        )
        leaders = leaders.where("_low < _high").select("key", F.col("first.row").alias("leader"))
        beside = stage(rows.join(leaders, "key"), "open_buckets")
        led = beside.select(F.struct(*buckets.columns, "component").alias("l"), F.col("leader").alias("r"))
        pairs = led.where("l.component <> r.component").where(may_link("l", "r"))
        links = stage(confirm(_ordered(pairs)), "links")
        found = links.count()
        if found:
            labels = _merge(labels, links)
        buckets = beside.select(*buckets.columns)
        if found * least_gain <= buckets.count():
            break
        turn += 1
    rows = buckets.join(labels, "node")
    ends = rows.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
    rest = stage(rows.join(ends.where("_low < _high").select("key"), "key"), "open_buckets")
    if sketch is not None:
        rest = stage(rest.join(sketch(rest.select("node").distinct()), "node"), "open_buckets")
    across = rest.alias("l").join(
        rest.alias("r"), F.expr("l.key = r.key AND l.component < r.component") & may_link("l", "r") & close("l", "r")
    )
    late = stage(confirm(_ordered(across)), "links")
    return labels if late.isEmpty() else _merge(labels, late)


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")).distinct()
