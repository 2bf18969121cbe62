"""Surrogate ids that never change and never repeat.

New keys are numbered densely in key order, starting above the table's highest id.
Spark has no identity column for Parquet tables, ``monotonically_increasing_id``
depends on the partitioning, and a global ``row_number`` runs in one task.  So the
new keys are staged (range partitioning samples its input before shuffling it, so
a costly input would otherwise be computed twice), range-partitioned and sorted;
each row records its partition and its position in it, and the result is staged
again in the shared checkpoint folder (range bounds are sampled, so a
recomputation could move rows between partitions).  The per-partition counts --
one small row per partition -- give each partition its offset.  Because the numbering follows the key order alone, the same
input gives every key the same id whatever the number of partitions or workers.
A batch of at most ``SINGLE_TASK_LIMIT`` new keys -- a size checked on the staged
input -- is numbered by one ordered window instead, with the same result.

Rows that come in small groups, such as the months of a customer, need not be sorted
themselves: ``assign_ids_by_owner`` numbers the groups by their sizes, in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.session import stage

_PID, _POS, _OFFSET = "_id_partition", "_id_position", "_id_offset"
_ROWS, _BEFORE = "_id_rows", "_id_rows_before"

# Up to this many new keys are numbered by one ordered window in a single task:
# the work is bounded, and it saves the sampling and staging passes.
SINGLE_TASK_LIMIT = 100_000


def assign_ids(
    df: DataFrame,
    order_by: list[str],
    id_col: str,
    base: int = 0,
    num_partitions: int | None = None,
    single_task_limit: int = SINGLE_TASK_LIMIT,
) -> DataFrame:
    """Add ``id_col`` = base + dense rank of ``order_by`` (which must be unique per row)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = stage(df, "id_input")
    if staged.count() <= single_task_limit:
        rank = F.row_number().over(Window.orderBy(*order_by))
        return staged.withColumn(id_col, (F.lit(base) + rank).cast("long"))
    ranged = stage(
        staged
        .repartitionByRange(max(1, n), *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)),
        "id_ranges",
    )
    return (
        _with_offsets(ranged, F.count(F.lit(1)))
        .withColumn(id_col, (F.lit(base) + F.col(_OFFSET) + F.col(_POS) + F.lit(1)).cast("long"))
        .drop(_PID, _POS, _OFFSET)
    )


def _with_offsets(ranged: DataFrame, size: Column) -> DataFrame:
    """Staged ranges with the sum of ``size`` over all earlier partitions."""
    offsets, running = [], 0
    for pid, count in sorted((r[0], r[1]) for r in ranged.groupBy(_PID).agg(size).collect()):
        offsets.append((pid, running))
        running += count
    # One row per partition: the broadcast is bounded by the partition count.
    offset_frame = ranged.sparkSession.createDataFrame(offsets, f"{_PID} int, {_OFFSET} long")
    return ranged.join(F.broadcast(offset_frame), _PID)


def assign_ids_by_owner(df: DataFrame, owner: str, order_by: str, id_col: str) -> DataFrame:
    """``assign_ids`` from 1 in the order of ``owner``, then ``order_by``, for owners with few rows each.

    Only the owners with their numbers of rows are sorted and staged.  The rows, which may be
    wide, are joined to them by owner, where joins on the owner before and after find them again.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = stage(df.groupBy(owner).agg(F.count(F.lit(1)).alias(_ROWS)), "owner_sizes")
    ranged = stage(sizes.repartitionByRange(max(1, n), owner).withColumn(_PID, F.spark_partition_id()), "owner_ranges")
    before = F.sum(_ROWS).over(Window.partitionBy(_PID).orderBy(owner)) - F.col(_ROWS)
    firsts = _with_offsets(ranged, F.sum(_ROWS)).select(owner, (F.col(_OFFSET) + before).alias(_BEFORE))
    place = F.row_number().over(Window.partitionBy(owner).orderBy(order_by))
    return df.join(firsts, owner).withColumn(id_col, (F.col(_BEFORE) + place).cast("long")).drop(_BEFORE)
