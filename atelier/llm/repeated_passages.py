"""Removing every byte of a passage that occurs more than once in a corpus.

A passage is a string of ``length`` bytes.  Each start of a passage belongs to an anchor, the
smallest hash among the ``GRAM``-byte strings inside the passage, so equal passages have equal
anchors at equal places wherever they occur.  Neighbouring starts with one anchor form a range,
and only ranges are shuffled: two hashes, one of the bytes that all passages of the range share
and one of all its bytes.  A range whose bytes all occur again is settled.  One whose shared
bytes occur again, but not all, is cut into steps of ``GRAINS`` starts, aligned to the anchor, and
looked at again, down to single passages; this happens only around the places where copies
begin to differ.  Every decision is a count of equal hashes, added up before the shuffle, so a
passage that a third of all documents share is never gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm import text
from atelier.session import broadcast_if_small, stage

GRAM_DOUBLINGS = 7
GRAM = 1 << GRAM_DOUBLINGS
GRAINS = (16, 1)
# Bits that hold a place within a block and the passage that follows it.
_PLACES = 2 * text.BLOCK_BYTES - 1
_RANGES = "near long, whole long, row long, anchor long, low long, high long"


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the ``GRAM`` bytes at every place, built from halves."""
    hashes, size = text.mix(data.astype(np.uint64) + np.uint64(1)), 1
    for k in range(GRAM_DOUBLINGS):
        hashes = hashes[:-size] * np.uint64(pow(0x9E3779B97F4A7C15, 1 << k, 1 << 64)) + hashes[size:]
        size *= 2
    return text.mix(hashes)


def _lowest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The minimum of every ``reach`` values in a row."""
    size = 1
    while 2 * size <= reach:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = reach - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _anchor_ranges(data: np.ndarray, length: int) -> np.ndarray:
    """(anchor place, first start, last start) of each run of starts with one anchor."""
    found = []
    step = text.BLOCK_BYTES
    for begin in range(0, len(data) - length + 1, step):
        part = data[begin : begin + step + length - 1]
        hashes = _gram_hashes(part)
        # The low bits hold the place, counted down, so that of equal hashes the last one is lowest.
        places = np.uint64(_PLACES) - np.arange(len(hashes), dtype=np.uint64)
        lowest = _lowest_in_reach((hashes & ~np.uint64(_PLACES)) | places, length - GRAM + 1)
        lows = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
        highs = np.concatenate([lows[1:], [len(lowest)]]) - 1
        anchors = _PLACES - (lowest[lows] & np.uint64(_PLACES)).astype(np.int64)
        found.append(np.stack([anchors, lows, highs], axis=1) + begin)
    return np.concatenate(found) if found else np.empty((0, 3), np.int64)


class _Hasher:
    """Hashes of any stretch of a text in constant time."""

    def __init__(self, data: np.ndarray):
        values = text.mix(data.astype(np.uint64) + np.uint64(7))
        up = text.powers(len(data) + 1)
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:-1], dtype=np.uint64)])
        self.down = text.powers(len(data) + 1, inverse=True)

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return text.mix((self.total[stop] - self.total[start]) * self.down[start] + (stop - start).astype(np.uint64))


def _batch(parts: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Rows of ranges from (row, near, whole, places) for each text."""
    if not parts:
        columns = [np.empty(0, np.int64)] * 6
    else:
        near, whole = (np.concatenate([p[k] for p in parts]).view(np.int64) for k in (1, 2))
        places = np.concatenate([p[3] for p in parts]).astype(np.int64)
        rows = np.repeat(np.array([p[0] for p in parts], np.int64), [len(p[1]) for p in parts])
        columns = [near, whole, rows, *(np.ascontiguousarray(places[:, k]) for k in range(3))]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["near", "whole", "row", "anchor", "low", "high"])


def _whole_ranges(length: int):
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for row, data in zip(batch.column(0).to_pylist(), text.byte_views(batch.column(1)), strict=True):
                if len(data) >= length:
                    found = _anchor_ranges(data, length)
                    near = _Hasher(data)
                    anchor, low, high = found.T
                    parts.append((row, near(anchor, anchor + GRAM), near(low, high + length), found))
            yield _batch(parts)

    return ranges


def _finer_ranges(length: int, grain: int):
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            pieces = batch.column(2)
            for i, (row, data) in enumerate(zip(batch.column(0).to_pylist(), text.byte_views(batch.column(1)), strict=True)):
                anchor, low, high = np.array([[p["anchor"], p["low"], p["high"]] for p in pieces[i].as_py()]).T
                first, last = (anchor - high) // grain, (anchor - low) // grain
                count = last - first + 1
                which = np.repeat(np.arange(len(anchor)), count)
                step = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + first[which]
                nearest = anchor[which] - step * grain
                farthest = nearest - grain + 1
                starts = np.stack(
                    [anchor[which], np.maximum(low[which], farthest), np.minimum(high[which], nearest)], axis=1
                )
                hashed = _Hasher(data)
                # Every passage of a step holds the bytes from its last start to the end of its first.
                parts.append(
                    (row, hashed(nearest, farthest + length), hashed(starts[:, 1], starts[:, 2] + length), starts)
                )
            yield _batch(parts)

    return ranges


def _settle(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges whose bytes all occur again, and one of each kind of range that may share passages with others.

    The hashes that repeat are few next to all ranges; when they are, no range is shuffled to find
    its own.  Equal ranges collapse before their shuffle either way.
    """
    whole = ranges.groupBy("whole").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("whole")
    repeated = ranges.join(broadcast_if_small(whole)[0], "whole", "left_semi").select("row", "low", "high")
    near = ranges.groupBy("near").agg(F.min("whole").alias("_a"), F.max("whole").alias("_b")).where("_a <> _b")
    near, small = broadcast_if_small(near.select("near"))

    def kinds(of: DataFrame) -> DataFrame:
        return of.groupBy("near", "whole").agg(F.min(F.struct("row", "anchor", "low", "high")).alias("piece"))

    found = kinds(ranges.join(near, "near", "left_semi")) if small else kinds(ranges).join(near, "near", "left_semi")
    return repeated, found.select(F.col("piece.row").alias("row"), "piece")


def _cut(length: int):
    """Texts with their repeated ranges to what is left of them."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for data, ranges in zip(text.byte_views(batch.column(1)), batch.column(2), strict=True):
                covered = np.zeros(len(data) + 1, np.int32)
                for piece in ranges.as_py() or ():
                    covered[piece["low"]] += 1
                    covered[piece["high"] + length] -= 1
                gone = np.cumsum(covered)[:-1] > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
                left = data[~gone].tobytes()
                out.append((len(data), int(gone.sum()), spans, hashlib.sha256(left).hexdigest(), left))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            columns = [pa.array([r[k] for r in out], kind) for k, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            )

    return kept


def drop_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Take out every byte covered by a ``length``-byte string that also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Strings are compared as UTF-8
    bytes, lie within one document, may overlap, and are judged on the texts as they came; all
    occurrences go, the first one too.  Returns one row per row of ``docs``: doc_id, n_bytes,
    n_removed, n_spans (runs removed), kept_sha256 and kept, the remaining bytes, which may begin or
    end inside a character.  NULL texts count as empty.
    """
    if length < 2 * GRAM:
        raise ValueError(f"passages must have at least {2 * GRAM} bytes")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).withColumn("row", F.xxhash64("doc_id", "text"))
    ranges = stage(rows.select("row", "text").mapInArrow(_whole_ranges(length), _RANGES), "passage_ranges")
    repeated, unsettled = _settle(ranges)
    found = [stage(repeated, "repeated_ranges")]
    texts = rows.select("row", "text")
    for grain in GRAINS:
        pieces = unsettled.groupBy("row").agg(F.collect_set("piece").alias("pieces"))
        texts = stage(texts.join(pieces, "row").select("row", "text", "pieces"), "unsettled_texts")
        ranges = stage(texts.mapInArrow(_finer_ranges(length, grain), _RANGES), "passage_ranges")
        texts = texts.drop("pieces")
        repeated, unsettled = _settle(ranges)
        found.append(stage(repeated, "repeated_ranges"))
    spans = found[0].unionByName(found[1]).unionByName(found[2])
    spans = spans.groupBy("row").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    return (
        rows.join(spans, "row", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(
            _cut(length),
            "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
        )
    )
