"""Document fingerprints: the smallest shingle hashes of a text (a bottom-k sketch).

The ``SKETCH_SIZE`` smallest of a text's 48-bit shingle hashes are a uniform sample of its
shingles.  The sketches of two parts give that of the whole; two sketches give the
resemblance and the containment of their texts; and one gives the number of distinct
shingles.  A text with no more shingles than that is held whole, so its figures are exact.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm import text

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_SPACE = 1 << 48


def sketch(data: np.ndarray, shingle_words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> np.ndarray:
    """The smallest distinct shingle hashes of a UTF-8 text, ascending."""
    hashes = text.shingle_sequence(text.word_hashes(data), shingle_words) >> np.uint64(16)
    if len(hashes) > 64 * size:
        # All copies of a value stay together below the bound, so nothing distinct is lost.
        hashes = hashes[hashes <= np.partition(hashes, 32 * size)[32 * size]]
        found = np.unique(hashes)
        if len(found) >= size:
            return found[:size]
        hashes = text.shingle_sequence(text.word_hashes(data), shingle_words) >> np.uint64(16)
    return np.unique(hashes)[:size]


def merge(left: np.ndarray, right: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of two parts' shingles taken together."""
    return np.union1d(left, right)[:size]


def distinct_shingles(part: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """The estimated number of distinct shingles."""
    return float(len(part)) if len(part) < size else (size - 1) * _SPACE / float(part[-1])


def resemblance(left: np.ndarray, right: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """The estimated share of common shingles in all shingles of two texts; 1 if both have none."""
    both = merge(left, right, size)
    if not len(both):
        return 1.0
    common = np.intersect1d(left, right, assume_unique=True)
    return float(np.isin(both, common, assume_unique=True).mean())


def containment(part: np.ndarray, whole: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """The estimated share of the first text's shingles that the second one has; 1 if the first has none."""
    if not len(part):
        return 1.0
    # Below the lower of the two last values both sketches are complete.
    ends = [s[-1] for s in (part, whole) if len(s) == size]
    seen = part[part <= min(ends)] if ends else part
    return float(np.isin(seen, whole).mean()) if len(seen) else 0.0


def encode(part: np.ndarray) -> str:
    """A sketch as text: base64 of its values, six bytes each."""
    return base64.b64encode(part.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    """The values of an encoded sketch."""
    six = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 6)
    return np.pad(six, ((0, 0), (2, 0))).copy().view(">u8").ravel().astype(np.uint64)


def _bytes(value: str) -> np.ndarray:
    return np.frombuffer(value.encode(), np.uint8)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row (run, guest, doc_id, text) against the next row of its run; guests are only next rows."""
    held = None
    for batch in batches:
        out: dict[str, list] = {name: [] for name in _RESULT}
        for run, guest, doc_id, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            own = sketch(_bytes(value))
            if held is not None and held[0] == run:
                _, last_id, last, last_sketch = held
                moved = len(last) // 3
                edited = last[: len(last) - moved] + value[:moved]
                edited_sketch = sketch(_bytes(edited))
                row = (
                    last_id,
                    len(last),
                    hashlib.sha256(edited.encode()).hexdigest(),
                    encode(last_sketch),
                    encode(edited_sketch),
                    resemblance(last_sketch, edited_sketch),
                    resemblance(last_sketch, own),
                )
                for name, item in zip(out, row, strict=True):
                    out[name].append(item)
            held = None if guest else (run, doc_id, value, own)
        yield pa.RecordBatch.from_arrays([pa.array(v, _RESULT[n]) for n, v in out.items()], list(out))


_RESULT = {
    "doc_id": pa.int64(),
    "n_chars": pa.int64(),
    "edited_sha256": pa.string(),
    "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(),
    "near_edited": pa.float64(),
    "near_next": pa.float64(),
}


def fingerprint_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited form of it, and compare both with its neighbour.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Documents follow each other
    by descending doc_id (rows without an id last, equal ids by text), and the last is followed by
    the first.  In the edited form the last third of the characters gives way to the first as
    many of the next document.  Returns one row per row of ``docs``; NULL texts count as empty.

    The order is cut into runs at ids drawn from the whole table.  Each run is read in order by
    one task, with a copy of the first document of the next run at its end, so every text is
    shuffled once and no task holds more than two texts.
    """
    spark = docs.sparkSession
    lowest = F.lit(-(1 << 63)).cast("long")
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), lowest).alias("place"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / runs for i in range(1, runs)] or [0.5]
    bounds = rows.agg(F.max("place").alias("top"), F.percentile_approx("place", shares, 10 * runs).alias("cuts")).first()
    if bounds["top"] is None:
        return spark.createDataFrame([], _SCHEMA)
    # One id per run: each is the first document of its run.
    firsts = sorted({bounds["top"], *bounds["cuts"]}, reverse=True)
    first_ids = F.array(*[F.lit(i).cast("long") for i in firsts])
    run = F.size(F.filter(first_ids, lambda first: first >= F.col("place"))) - 1
    guests = rows.where(F.col("place").isin(firsts)).groupBy("place").agg(F.min("text").alias("text"))
    before = F.pmod(F.array_position(first_ids, F.col("place")).cast("int") - 2, F.lit(len(firsts)))
    ordered = (
        rows.select(run.alias("run"), F.lit(False).alias("guest"), "doc_id", "text", "place")
        .unionByName(
            guests.select(
                before.alias("run"), F.lit(True).alias("guest"), F.lit(None).cast("long").alias("doc_id"), "text", "place"
            )
        )
        .repartition(len(firsts), "run")
        .sortWithinPartitions("run", "guest", F.desc("place"), "text")
    )
    return ordered.select("run", "guest", "doc_id", "text").mapInArrow(_compare_neighbours, _SCHEMA)


_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
