"""Shards of nearly equal bytes that keep equal texts together, by Karmarkar-Karp differencing.

Every group of equal texts starts as a partition of its own: all its bytes in one place, the
other places empty.  The two partitions with the largest spread between their fullest and
emptiest place are combined again and again, the fullest place of one with the emptiest of
the other, until one partition is left.  Tasks do this for up to ``CHUNK`` groups at a time;
the partial partitions they arrive at, one small row each, are combined in the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.numbering import number_within
from atelier.session import stage

CHUNK = 50_000


def difference(loads: list[list[int]], places: int) -> list[list[int]]:
    """Combine partial partitions; for each, the final place of each of its places.

    Every partition is a list of ``places`` loads in descending order.
    """
    heap = [(part[-1] - part[0], i, part) for i, part in enumerate(loads)]
    heapq.heapify(heap)
    combined: list[tuple[int, int, list[int]]] = []
    while len(heap) > 1:
        _, a, left = heapq.heappop(heap)
        _, b, right = heapq.heappop(heap)
        sums = [x + y for x, y in zip(left, reversed(right), strict=True)]
        order = sorted(range(places), key=sums.__getitem__, reverse=True)
        sums = [sums[i] for i in order]
        heapq.heappush(heap, (sums[-1] - sums[0], len(loads) + len(combined), sums))
        combined.append((a, b, order))
    final: list[list[int] | None] = [None] * (len(loads) + len(combined))
    if final:
        final[-1] = list(range(places))
    for node in reversed(range(len(combined))):
        a, b, order = combined[node]
        where = final[len(loads) + node]
        final[len(loads) + node] = None
        left, right = [0] * places, [0] * places
        for i, place in zip(order, where, strict=True):
            left[i] = place
            right[places - 1 - i] = place
        final[a], final[b] = left, right
    return final[: len(loads)]


def _place_groups(places: int):
    """Rows (content, bytes) to (content, bytes, chunk, place), ``CHUNK`` groups at a time."""

    def solved(keys: list, sizes: list[int], chunk: int) -> pa.RecordBatch:
        found = difference([[size] + [0] * (places - 1) for size in sizes], places)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(keys, pa.binary()),
                pa.array(sizes, pa.int64()),
                pa.array(np.full(len(keys), chunk)),
                pa.array([where[0] for where in found], pa.int32()),
            ],
            ["content", "bytes", "chunk", "place"],
        )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        keys, sizes = [], []
        for batch in batches:
            keys += batch.column(0).to_pylist()
            sizes += batch.column(1).to_pylist()
            while len(keys) >= CHUNK:
                yield solved(keys[:CHUNK], sizes[:CHUNK], chunk)
                keys, sizes, chunk = keys[CHUNK:], sizes[CHUNK:], chunk + 1
        if keys:
            yield solved(keys, sizes, chunk)

    return place


def _join_chunks(places: int):
    """The partial partitions of all chunks to the shard of each (chunk, place)."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, loads = [], []
        for batch in batches:
            chunks += batch.column(0).to_pylist()
            loads += batch.column(1).to_pylist()
        ranked = [sorted(range(places), key=part.__getitem__, reverse=True) for part in loads]
        found = difference([[p[i] for i in order] for p, order in zip(loads, ranked, strict=True)], places)
        for start in range(0, len(chunks), 1000):
            rows = range(start, min(start + 1000, len(chunks)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([chunks[r] for r in rows for _ in range(places)], pa.int64()),
                    pa.array([i for r in rows for i in ranked[r]], pa.int32()),
                    pa.array([shard for r in rows for shard in found[r]], pa.int32()),
                ],
                ["chunk", "place", "shard"],
            )

    return joined


def balanced_shards(docs: DataFrame, shards: int, row_overhead: int = 8) -> DataFrame:
    """Give every document a shard so that the shards' bytes are nearly equal.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    row of ``docs``: doc_id, size (UTF-8 bytes plus ``row_overhead``), text_crc32, shard
    (from 0) and slot (from 0 without gaps in each shard).  Rows with equal texts share a
    shard, NULL texts counting as empty ones, so a text whose copies exceed an even share
    of all bytes fills a shard of its own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stage(
        docs.select(
            "doc_id",
            (F.octet_length(text) + row_overhead).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.md5(text)).alias("content"),
        ),
        "sized_documents",
    )
    groups = rows.groupBy("content").agg(F.sum("size").alias("bytes"))
    placed = stage(
        groups.sortWithinPartitions(F.desc("bytes"), "content").mapInArrow(
            _place_groups(shards), "content binary, bytes long, chunk long, place int"
        ),
        "placed_groups",
    )
    loads = placed.groupBy("chunk").agg(
        F.array(*[F.sum(F.when(F.col("place") == i, F.col("bytes")).otherwise(0)) for i in range(shards)]).alias("loads")
    )
    final = loads.repartition(1).sortWithinPartitions("chunk").mapInArrow(
        _join_chunks(shards), "chunk long, place int, shard int"
    )
    sharded = stage(
        rows.join(placed.join(final, ["chunk", "place"]).select("content", "shard"), "content"), "sharded_documents"
    )
    return number_within(sharded, ["shard"], ["doc_id", "content"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )
