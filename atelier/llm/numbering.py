"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, as column ``name``.

    ``df`` is read twice, so it should be a stored table.  A group may hold any share of
    the rows: it is dealt into as many parts as the session has shuffle partitions, each
    part is numbered by itself in ``order``, and the counts of the parts before it are
    added.  The parts follow a hash of the order columns, so reruns give equal numbers.
    """
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = [f"_group{i}" for i in range(len(group))]
    # NULL group values are compared as a pair of flag and value, so that joins keep them.
    dealt = df.withColumns(
        {k: F.xxhash64(F.col(g).isNull(), F.col(g)) for k, g in zip(keys, group, strict=True)}
        | {"_part": F.pmod(F.xxhash64(*order), F.lit(parts))}
    )
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(*keys, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order))
    return (
        dealt.withColumn("_inside", inside)
        .join(offsets, [*keys, "_part"])
        .withColumn(name, (F.col("_before") + F.col("_inside") - 1).cast("long"))
        .drop(*keys, "_part", "_inside", "_before")
    )
