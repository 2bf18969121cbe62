"""Language identification by the nearest centroid of TF-IDF character n-grams.

A text is a vector of its byte trigrams, hashed into ``DIMENSIONS`` places and weighted by how
rare each is among all texts.  Every language is described by several centroids, found by
clustering a bounded sample of its texts, since one language holds texts of many kinds.  A
text gets the language of the centroid closest by cosine; how close texts of the sample lie to
their own centroids tells from what distance on a text is rejected as unlike anything learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm import text

DIMENSIONS = 4096
CENTROIDS = 4
UNDETERMINED = "und"
_BLOCK = 1 << 20


def _folded() -> np.ndarray:
    """A-Z as a-z, other ASCII characters as a blank; bytes of other letters stay as they are."""
    table = np.arange(256, dtype=np.uint32)
    table[65:91] = table[97:123]
    table[[b for b in range(128) if not chr(b).isalpha()]] = 32
    return table


_FOLDED = _folded()


def trigram_counts(data: np.ndarray) -> np.ndarray:
    """How often each hashed trigram of letters and blanks occurs; runs of blanks count once."""
    counts = np.zeros(DIMENSIONS)
    for start in range(0, len(data), _BLOCK):
        part = _FOLDED[data[max(0, start - 2) : start + _BLOCK]]
        part = np.concatenate([[32], part, [32]]).astype(np.uint32)
        part = part[np.concatenate([[True], (part[1:] != 32) | (part[:-1] != 32)])]
        if len(part) > 2:
            grams = (part[:-2] * np.uint32(0x10000) + part[1:-1] * np.uint32(0x100) + part[2:]) * np.uint32(0x9E3779B1)
            counts += np.bincount(grams >> np.uint32(20), minlength=DIMENSIONS)
    return counts


def has_letter(data: np.ndarray) -> bool:
    """Whether a UTF-8 text has a letter of any script."""
    if not len(data) or (_FOLDED[data[:256]] != 32)[data[:256] < 128].any() or ((_FOLDED[data] != 32) & (data < 128)).any():
        return bool(len(data))
    return any(c.isalpha() for c in data.tobytes().decode("utf-8", "replace")) if data.max() > 127 else False


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For all texts of a task, in how many each trigram occurs; the last place counts the texts."""
    seen = np.zeros(DIMENSIONS + 1, np.int64)
    for batch in batches:
        for data in text.byte_views(batch.column(0)):
            seen[:DIMENSIONS] += trigram_counts(data) > 0
            seen[DIMENSIONS] += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(seen)], ["place", "texts"])


def _weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Unit vectors of log counts times rarity."""
    vectors = np.log1p(counts) * rarity
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _cluster(rarity: np.ndarray):
    """The centroids of one language's sample, by spherical k-means from far-apart starts."""

    def clustered(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("doc_id")
        vectors = _weigh(
            np.array([trigram_counts(np.frombuffer(t.encode(), np.uint8)) for t in sample["text"]]), rarity
        )
        centres = [_unit(vectors.mean(axis=0))]
        while len(centres) < min(CENTROIDS, len(vectors)):
            centres.append(vectors[(vectors @ np.array(centres).T).max(axis=1).argmin()])
        centres = np.array(centres)
        for _ in range(10):
            nearest = (vectors @ centres.T).argmax(axis=1)
            centres = np.array(
                [_unit(vectors[nearest == k].mean(axis=0)) if (nearest == k).any() else centres[k] for k in range(len(centres))]
            )
        closeness = (vectors @ centres.T).max(axis=1)
        limit = max(0.0, float(closeness.mean() - 4 * closeness.std()))
        return pd.DataFrame(
            {"lang": sample["lang"].iloc[0], "limit": limit, "centre": [c.astype(np.float32).tolist() for c in centres]}
        )

    return clustered


def _unit(vector: np.ndarray) -> np.ndarray:
    return vector / max(float(np.linalg.norm(vector)), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    rarity: np.ndarray
    languages: list[str]
    limits: np.ndarray
    centres: np.ndarray


def learn_languages(labelled: DataFrame, texts_per_language: int = 400) -> LanguageModel:
    """Learn from rows (doc_id, text, lang); those without a language or a text are passed over.

    Rarities count all texts.  Centroids come from at most ``texts_per_language`` texts of each
    language, drawn by a hash of doc_id, and are found by one task for each language.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    totals = known.select("text").mapInArrow(_document_frequencies, "place long, texts long")
    seen = np.zeros(DIMENSIONS + 1)
    for row in totals.groupBy("place").agg(F.sum("texts").alias("texts")).collect():
        seen[row["place"]] = row["texts"]
    rarity = np.log((1 + seen[DIMENSIONS]) / (1 + seen[:DIMENSIONS])) + 0.1
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = known.select("doc_id", "lang").withColumn("_turn", F.row_number().over(drawn)).where(
        F.col("_turn") <= texts_per_language
    )
    # The drawn ids are bounded by the number of languages.
    sample = known.drop("lang").join(F.broadcast(ids.drop("_turn")), "doc_id")
    found = sample.groupBy("lang").applyInPandas(_cluster(rarity), "lang string, limit double, centre array<float>")
    rows = sorted(found.collect(), key=lambda r: r["lang"])
    return LanguageModel(
        rarity,
        [r["lang"] for r in rows],
        np.array([r["limit"] for r in rows]),
        np.array([r["centre"] for r in rows], np.float32).reshape(len(rows), DIMENSIONS),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each text.

    Returns the rows of ``docs`` (doc_id, text; other columns are ignored) as doc_id, lang_pred,
    score (cosine to the nearest centroid) and accepted (whether the text is as close to it as
    texts of that language are).  Texts that are NULL or have no letter are ``und``, with score 0.
    """

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, accepted = [], [], []
            views = list(text.byte_views(batch.column(1)))
            for start in range(0, len(views), 64):
                part = views[start : start + 64]
                closeness = _weigh(np.array([trigram_counts(d) for d in part]), model.rarity).astype(np.float32) @ model.centres.T
                for data, row in zip(part, closeness, strict=True):
                    if not len(row) or not has_letter(data):
                        names.append(UNDETERMINED)
                        scores.append(0.0)
                        accepted.append(False)
                        continue
                    best = int(row.argmax())
                    names.append(model.languages[best])
                    scores.append(min(1.0, max(0.0, float(row[best]))))
                    accepted.append(bool(row[best] >= model.limits[best]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                ["doc_id", "lang_pred", "score", "accepted"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        identified, "doc_id long, lang_pred string, score double, accepted boolean"
    )
