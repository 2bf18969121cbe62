"""Finding test items inside documents by size-partitioned MinHash containment search.

A short item inside a long document shares almost nothing of the document's shingles, so
MinHash values of whole documents cannot find it.  Items are therefore partitioned by their
number of shingles, and for each partition documents are cut into blocks of that size.  An
item lies within two neighbouring blocks; at 80% containment it shares at least a quarter of
their shingles, so each of ``HASHES`` minima is the item's own with a chance of a quarter,
and all of them miss about once in a million.  Block minima that no item has are dropped
where they are made, by a bitmap of fixed size.  Every candidate is confirmed by the exact
share of the item's shingles that the document holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm import text
from atelier.llm.near_duplicates import circulant_values
from atelier.session import stage

HASHES = 48
SIZE_STEP = 1.5
BITMAP_BITS = 1 << 23


def _partition(size: int) -> int:
    """The number of the size partition of an item; partition p holds up to ``SIZE_STEP ** p`` shingles."""
    part = max(0, round(np.log(size) / np.log(SIZE_STEP)) - 1)
    while _block_length(part) < size:
        part += 1
    return part


def _block_length(part: int) -> int:
    return int(np.ceil(SIZE_STEP**part))


def _minimum_keys(minima: np.ndarray, part: int) -> np.ndarray:
    """64-bit keys of minima (hashes x blocks) that differ by partition and hash number."""
    turn = np.arange(len(minima), dtype=np.uint64)[:, None] + np.uint64(part * HASHES)
    return text.mix(minima.astype(np.uint64) | (turn << np.uint64(32)))


def _bits_set(keys: np.ndarray) -> np.ndarray:
    bitmap = np.zeros(BITMAP_BITS, np.bool_)
    bitmap[(keys % np.uint64(BITMAP_BITS)).astype(np.int64)] = True
    return np.packbits(bitmap, bitorder="little")


def _in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = (keys % np.uint64(BITMAP_BITS)).astype(np.int64)
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1 > 0


def _words(data: np.ndarray) -> np.ndarray:
    return text.word_hashes(text.lower_case(data), text.WORDS_WITHOUT_PUNCTUATION)


def _longs(values: list[np.ndarray]) -> pa.Array:
    return pa.array([v.view(np.int64) for v in values], pa.list_(pa.int64()))


def _describe_items(shingle_words: int):
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, keys, parts = [], [], []
            for data in text.byte_views(batch.column(1)):
                items = text.shingle_set(_words(data), shingle_words)
                part = _partition(len(items)) if len(items) else -1
                sets.append(items)
                parts.append(part)
                lowest = circulant_values(items, HASHES).min(axis=1, keepdims=True) if len(items) else None
                keys.append(np.empty(0, np.uint64) if lowest is None else _minimum_keys(lowest, part).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(parts, pa.int32()), _longs(sets), _longs(keys)],
                ["item_id", "part", "shingles", "minima"],
            )

    return described


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two bitmaps for all items of a task: of their minima and of their shingles."""
    minima, shingles = _bits_set(np.empty(0, np.uint64)), _bits_set(np.empty(0, np.uint64))
    for batch in batches:
        minima |= _bits_set(batch.column(0).flatten().to_numpy().view(np.uint64))
        shingles |= _bits_set(batch.column(1).flatten().to_numpy().view(np.uint64))
    yield pa.RecordBatch.from_arrays([pa.array([minima.tobytes()]), pa.array([shingles.tobytes()])], ["minima", "shingles"])


def _search(shingle_words: int, parts: list[int], known_minima: np.ndarray, known_shingles: np.ndarray):
    """Documents with a block minimum that an item has, with all shingles that items may have."""
    stretch = 1 << 12

    def hits(sequence: np.ndarray) -> np.ndarray:
        found = []
        for part in parts:
            length = _block_length(part)
            step = max(1, stretch // length) * length
            for start in range(0, len(sequence), step):
                piece = sequence[start : start + step]
                blocks = np.minimum.reduceat(circulant_values(piece, HASHES), np.arange(0, len(piece), length), axis=1)
                keys = _minimum_keys(blocks, part).ravel()
                found.append(keys[_in_bitmap(known_minima, keys)])
        return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, minima, shingles = [], [], []
            for row, data in enumerate(text.byte_views(batch.column(1))):
                sequence = text.shingle_sequence(_words(data), shingle_words)
                shared = sequence[_in_bitmap(known_shingles, sequence)]
                if not len(shared):
                    continue
                found = hits(sequence)
                if len(found):
                    rows.append(row)
                    minima.append(found)
                    shingles.append(np.unique(shared))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), _longs(minima), _longs(shingles)],
                ["doc_id", "minima", "held"],
            )

    return searched


def find_test_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Documents that hold at least ``percent`` of the word shingles of a test item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored.  Returns one row per document and item found: doc_id, item_id, item_shingles,
    shared_shingles and containment.  Case and punctuation after a word do not count.  An
    item of fewer words than a shingle is found only in documents that consist of just these
    words.  Items without words are in no document; rows without an id cannot be named and
    are left out.
    """
    described = stage(
        items.where("item_id IS NOT NULL")
        .select("item_id", F.col("text").cast("string"))
        .mapInArrow(
            _describe_items(shingle_words), "item_id long, part int, shingles array<long>, minima array<long>"
        )
        .where("part >= 0"),
        "test_items",
    )
    # At most a few dozen partitions of sizes, and two bitmaps of fixed size from each of eight tasks.
    parts = sorted(r[0] for r in described.select("part").distinct().collect())
    bitmaps = described.select("minima", "shingles").coalesce(8).mapInArrow(_bitmaps, "minima binary, shingles binary")
    minima, shingles = _bits_set(np.empty(0, np.uint64)), _bits_set(np.empty(0, np.uint64))
    for row in bitmaps.toLocalIterator():
        minima |= np.frombuffer(row["minima"], np.uint8)
        shingles |= np.frombuffer(row["shingles"], np.uint8)
    suspects = stage(
        docs.where("doc_id IS NOT NULL")
        .select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(
            _search(shingle_words, parts, minima, shingles), "doc_id long, minima array<long>, held array<long>"
        ),
        "suspect_documents",
    )
    candidates = (
        suspects.select("doc_id", F.explode("minima").alias("key"))
        .join(described.select("item_id", F.explode("minima").alias("key")), "key")
        .select("doc_id", "item_id")
        .distinct()
    )
    shared = F.size(F.array_intersect("shingles", "held")).cast("long")
    return (
        candidates.join(suspects.select("doc_id", "held"), "doc_id")
        .join(described.select("item_id", "shingles"), "item_id")
        .select("doc_id", "item_id", F.size("shingles").cast("long").alias("item_shingles"), shared.alias("shared_shingles"))
        .where(F.col("shared_shingles") * 100 >= F.col("item_shingles") * percent)
        .distinct()
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
    )
