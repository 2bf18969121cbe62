"""Craftsmen whose customers overlap most.

Listing every pair of craftsmen under each customer they share grows with the square of a
customer's craftsmen, and a few customers order from nearly everybody.  So no pair is listed.
Craftsmen are dealt into blocks, and each pair of blocks is compared in one group: the group
counts what one craftsman shares with the whole other block at once and returns only the
``top`` most similar ones.  The best of all blocks are then ranked together.

The result is exact.  What is shuffled are the craftsmen's customer lists, once for each block
on the other side, and a group holds the lists of two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.session import stage

# Blocks are as few as these allow: each further one sends all lists once more.
LEAST_BLOCKS = 8
BLOCK_CUSTOMERS = 4_000_000

_FOUND = "craftsman_id long, similar_craftsman_id long, shared_customers long, similarity double"


def similar_craftsmen(orders: DataFrame, top: int = 10, many: int = 200) -> DataFrame:
    """For each craftsman the ``top`` others by shared customers over customers of either.

    Fewer than ``many`` craftsmen are not worth a block of their own.
    """
    bought = orders.select(F.col("craftsman_id").cast("long"), F.col("customer_id").cast("long")).distinct()
    craftsmen = stage(
        bought.where("craftsman_id IS NOT NULL")
        .groupBy("craftsman_id")
        .agg(F.count(F.lit(1)).alias("size"), F.sort_array(F.collect_list("customer_id")).alias("customers")),
        "craftsman_customers",
    )
    count, links = craftsmen.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    wanted = max(LEAST_BLOCKS, math.ceil(links / BLOCK_CUSTOMERS))
    blocks = max(1, min(wanted, math.ceil(count / max(many, 1))))

    own = F.pmod(F.xxhash64("craftsman_id"), F.lit(blocks))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = craftsmen.select("*", own.alias("own"), other)
    left = dealt.select("craftsman_id", "size", "customers", (F.col("own") * blocks + F.col("other")).alias("cell"))
    # Columns of the same origin need other names here, or Spark drops them as unused on this side.
    right = dealt.select(
        F.col("craftsman_id").alias("other_id"), F.col("size").alias("other_size"),
        F.col("customers").alias("other_customers"), (F.col("other") * blocks + F.col("own")).alias("cell"),
    )
    found = left.groupBy("cell").cogroup(right.groupBy("cell")).applyInArrow(_best_of_block(top), _FOUND)
    best = Window.partitionBy("craftsman_id").orderBy(F.desc("similarity"), "similar_craftsman_id")
    return (
        found.withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= top)
        .select("craftsman_id", "position", "similar_craftsman_id", "shared_customers", "similarity")
    )


def _lists(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ids and sizes of a block's craftsmen, all their customers in a row, and how many each has there."""
    ids, sizes, customers, _ = block.sort_by(block.column_names[0]).combine_chunks().columns
    customers = customers.combine_chunks()
    lengths = customers.value_lengths().to_numpy(zero_copy_only=False)
    return ids.to_numpy(), sizes.to_numpy(), customers.flatten().to_numpy(zero_copy_only=False), lengths


def _best_of_block(top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds, for each craftsman of the first block, the ``top`` most similar ones of the second."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        columns = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]]
        if left.num_rows and right.num_rows:
            ids, sizes, customers, lengths = _lists(left)
            other_ids, other_sizes, other_customers, other_lengths = _lists(right)
            # The second block by customer: places[begin:end] are the craftsmen of one.
            order = np.argsort(other_customers, kind="stable")
            places = np.repeat(np.arange(len(other_ids)), other_lengths)[order]
            begins = np.searchsorted(other_customers, customers, "left", order)
            ends = np.searchsorted(other_customers, customers, "right", order)
            stops = np.cumsum(lengths)
            for i, (start, stop) in enumerate(zip((stops - lengths).tolist(), stops.tolist(), strict=True)):
                spans = zip(begins[start:stop].tolist(), ends[start:stop].tolist(), strict=True)
                met = [places[a:b] for a, b in spans if a < b]
                if not met:
                    continue
                shared = np.bincount(np.concatenate(met), minlength=len(other_ids))
                shared[other_ids == ids[i]] = 0
                near = np.flatnonzero(shared)
                similarity = shared[near] / (sizes[i] + other_sizes[near] - shared[near])
                if len(near) > top:
                    likely = similarity >= np.partition(similarity, -top)[-top]
                    near, similarity = near[likely], similarity[likely]
                # Equal ones stay in the order of their ids.
                first = np.argsort(-similarity, kind="stable")[:top]
                row = (np.full(len(first), ids[i]), other_ids[near[first]], shared[near[first]], similarity[first])
                for column, values in zip(columns, row, strict=True):
                    column.append(values)
        names = ["craftsman_id", "similar_craftsman_id", "shared_customers", "similarity"]
        return pa.table([np.concatenate(c) for c in columns], names=names)

    return compare
