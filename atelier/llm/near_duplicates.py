"""Near-duplicate documents by circulant MinHash, with every link confirmed exactly.

A document is its set of word shingles.  Two permutations of the 32-bit numbers make the
whole signature: the first scatters the shingle hashes, and the second, shifted by one
more place for each coordinate, orders them anew, so no further hash functions are needed.
Bands of coordinates are bucket keys; documents that share one are compared on their full
shingle sets.  Documents with equal sets are one node from the start.

With 24 bands of 4 coordinates, two documents at a similarity of exactly 0.8 share no
bucket about three times in a million, and more similar ones less often.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm import text
from atelier.llm.linking import linked_groups, shared_buckets
from atelier.session import stage

BANDS = 24
BAND_ROWS = 4
SKETCH_BITS = 4096
FIRST_BITS = 1024
_BLOCK = 1 << 18


def _scatter(items: np.ndarray) -> np.ndarray:
    """The first permutation: where each 64-bit shingle hash lies on the circle of 32-bit numbers."""
    place = (items ^ (items >> np.uint64(32))).astype(np.uint32) * np.uint32(0x85EBCA6B)
    return place ^ (place >> np.uint32(16))


def _reorder(places: np.ndarray) -> np.ndarray:
    """The second permutation, applied in place."""
    places *= np.uint32(0xCC9E2D51)
    places ^= places >> np.uint32(15)
    places *= np.uint32(0x1B873593)
    places ^= places >> np.uint32(13)
    places *= np.uint32(0xC2B2AE35)
    return places


def circulant_values(items: np.ndarray, size: int) -> np.ndarray:
    """What each of ``size`` shifts of the second permutation makes of each item (shifts x items)."""
    return _reorder(_scatter(items) + np.arange(size, dtype=np.uint32)[:, None])


def circulant_minhash(items: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash values of a set of 64-bit hashes, from one permutation shifted ``size`` times."""
    lowest = np.full(size, 0xFFFFFFFF, np.uint32)
    step = max(1, _BLOCK // size)
    for start in range(0, len(items), step):
        np.minimum(lowest, circulant_values(items[start : start + step], size).min(axis=1), out=lowest)
    return lowest


def band_keys(signature: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit bucket key per band; equal values in different bands give different keys."""
    bands = signature.reshape(-1, rows).astype(np.uint64)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for k in range(rows):
        keys = text.mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
    return keys


def _signatures(shingle_words: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, contents, keys = [], [], []
            for data in text.byte_views(batch.column(1)):
                items = text.shingle_set(text.word_hashes(data), shingle_words)
                sizes.append(len(items))
                contents.append(hashlib.blake2b(items, digest_size=16).digest())
                if len(items):
                    keys.append(band_keys(circulant_minhash(items, BANDS * BAND_ROWS)).astype(np.int64))
                else:
                    keys.append(np.empty(0, np.int64))
            bounds = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(bounds, np.concatenate(keys or [np.empty(0, np.int64)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), lists],
                ["doc_id", "n_shingles", "content", "bands"],
            )

    return signed


def _shingle_sets(shingle_words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text.shingle_set(text.word_hashes(d), shingle_words).tobytes() for d in text.byte_views(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.large_binary())], ["node", "items"])

    return sets


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit of each of ``SKETCH_BITS`` MinHash values, packed into whole numbers."""
    for batch in batches:
        bits = [
            np.packbits((circulant_minhash(items.view(np.uint64), SKETCH_BITS) & 1).astype(np.uint8)).view(np.int64)
            for items in text.byte_views(batch.column(1))
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.list_(pa.int64()))], ["node", "bits"])


def _most_different_bits(percent: int, bits: int) -> int:
    """How many of so many sketch bits differ at this similarity, plus four standard deviations."""
    share = (1 - percent / 100) / 2
    return math.ceil(bits * share + 4 * math.sqrt(bits * share * (1 - share)))


def _alike(percent: int):
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(text.byte_views(batch.column(2)), text.byte_views(batch.column(3)), strict=True):
                both = np.sort(np.concatenate([left.view(np.uint64), right.view(np.uint64)]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return compared


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links) and kept (whether that is the document itself).  Words are
    compared without regard to ASCII case.  Texts without words, NULL texts and rows without
    an id link with nothing; such a row is a group of its own and kept.  Repeated rows of one
    document come back as often as they came.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stage(
        rows.mapInArrow(_signatures(shingle_words), "doc_id long, n_shingles long, content binary, bands array<long>"),
        "signatures",
    )
    linkable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = linkable.groupBy("content").agg(F.min("doc_id").alias("node"))
    nodes = linkable.join(firsts, "content").where("doc_id = node")
    buckets = stage(
        shared_buckets(nodes.select("node", "n_shingles", F.explode("bands").alias("key")).distinct()), "buckets"
    )
    candidates = buckets.select("node").distinct()
    texts = rows.join(candidates, rows.doc_id == candidates.node, "left_semi")
    sets = stage(texts.mapInArrow(_shingle_sets(shingle_words), "node long, items binary"), "shingle_sets")

    def confirm(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("node").alias("a"), F.col("items").alias("left"))
        right = sets.select(F.col("node").alias("b"), F.col("items").alias("right"))
        beside = pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right")
        return beside.mapInArrow(_alike(percent), "a long, b long").distinct()

    def sizes_allow(a: str, b: str) -> F.Column:
        return F.expr(
            f"100 * least({a}.n_shingles, {b}.n_shingles) >= {percent} * greatest({a}.n_shingles, {b}.n_shingles)"
        )

    def sketch(open_nodes: DataFrame) -> DataFrame:
        items = sets.join(open_nodes, "node", "left_semi").dropDuplicates(["node"])
        bits = items.mapInArrow(_sketches, "node long, bits array<long>")
        return bits.join(nodes.select("node", "bands").dropDuplicates(["node"]), "node")

    def close(a: str, b: str) -> F.Column:
        # Most pairs fail on the first bits.  Only those are compared in generated code: with all of
        # them it would be one method too long for the JVM to compile.
        first = " + ".join(f"bit_count({a}.bits[{i}] ^ {b}.bits[{i}])" for i in range(FIRST_BITS // 64))
        every = f"aggregate(zip_with({a}.bits, {b}.bits, (x, y) -> bit_count(x ^ y)), 0, (n, x) -> n + x)"
        return F.expr(
            f"{first} <= {_most_different_bits(percent, FIRST_BITS)}"
            f" AND array_min(array_intersect({a}.bands, {b}.bands)) = {a}.key"
            f" AND {every} <= {_most_different_bits(percent, SKETCH_BITS)}"
        )

    groups = linked_groups(buckets, confirm, sizes_allow, sketch, close)
    named = firsts.join(groups, "node", "left").select("content", F.coalesce("component", "node").alias("component_id"))
    linked = linkable.join(named, "content").select("doc_id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
