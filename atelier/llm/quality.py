"""Text quality by a factorisation machine over hashed words, structure and size.

The machine weighs every feature and every pair of features: a pair's weight is the product
of two short vectors, one per feature, so pairs never seen together still get one.  The sum
over all pairs equals half of (square of sums minus sum of squares) in each place of the
vectors, so a text is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm import text

WORD_BUCKETS = 1 << 13
RANK = 8
EPOCHS = 12
BATCH = 128

# Kinds of bytes whose share in a text is a feature; every punctuation mark is a kind of its own.
_KINDS = np.zeros(256, np.int64)
_KINDS[65:91], _KINDS[97:123], _KINDS[48:58] = 1, 2, 3
_KINDS[np.frombuffer(text.WHITE_SPACE, np.uint8)] = 4
_KINDS[10] = 5
_KINDS[128:] = 6
_KINDS[np.frombuffer(text.PUNCTUATION, np.uint8)] = 7 + np.arange(len(text.PUNCTUATION))
_SHARES = int(_KINDS.max()) + 1
STRUCTURE = _SHARES + 7
FEATURES = WORD_BUCKETS + STRUCTURE


def _repeated(values: np.ndarray) -> float:
    """The share of values that repeat an earlier one."""
    return 1 - len(np.unique(values)) / len(values) if len(values) else 0.0


def _line_hashes(data: np.ndarray) -> np.ndarray:
    """A hash per line: its words' hashes, summed."""
    ends = np.flatnonzero(data == 10)
    bounds = np.concatenate([[0], ends + 1])
    total = np.concatenate([[0], np.cumsum(text.mix(data.astype(np.uint64) + np.uint64(1)), dtype=np.uint64)])
    stops = np.concatenate([ends, [len(data)]])
    return (total[stops] - total[bounds])[stops > bounds]


def features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the features of a UTF-8 text."""
    words = text.word_hashes(data, text.WORDS_WITHOUT_PUNCTUATION)
    buckets, counts = np.unique(words % np.uint64(WORD_BUCKETS), return_counts=True)
    weights = np.log1p(counts)
    weights /= max(float(np.linalg.norm(weights)), 1e-12)
    kinds = np.zeros(_SHARES)
    np.add.at(kinds, _KINDS, np.bincount(data, minlength=256))
    sizes = np.array([len(data), len(words), np.count_nonzero(data == 10)])
    structure = np.concatenate(
        [
            np.sqrt(kinds / max(1, len(data))),
            np.log1p(sizes) / 10,
            [
                _repeated(words),
                _repeated(_line_hashes(data)),
                min(1.0, len(data) / max(1, len(words)) / 20),
                1.0 if not len(words) else 0.0,
            ],
        ]
    )
    used = np.flatnonzero(structure)
    places = np.concatenate([buckets.astype(np.int32), (WORD_BUCKETS + used).astype(np.int32)])
    return places, np.concatenate([weights, structure[used]]).astype(np.float32)


@dataclass
class FactorisationMachine:
    """Bias, one weight and one vector of ``RANK`` places per feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, places: np.ndarray, values: np.ndarray) -> float:
        """The chance that a text is good, from its features."""
        spread = self.vectors[places] * values[:, None]
        pairs = (spread.sum(axis=0) ** 2 - (spread**2).sum(axis=0)).sum() / 2
        return _chance(self.bias + float(self.weights[places] @ values) + float(pairs))


def _chance(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 1) -> FactorisationMachine:
    """Fit by gradient steps scaled by past gradients; both classes weigh the same in total."""
    draw = np.random.default_rng(seed)
    table = np.concatenate([np.zeros((FEATURES, 1)), draw.normal(0, 0.02, (FEATURES, RANK))], axis=1)
    past, bias, bias_past = np.full(table.shape, 1e-6), 0.0, 1e-6
    good = int(labels.sum())
    if not 0 < good < len(labels):
        return FactorisationMachine(3.0 if good or not len(labels) else -3.0, table[:, 0], np.zeros((FEATURES, RANK)))
    share = np.where(labels == 1, len(labels) / (2 * good), len(labels) / (2 * (len(labels) - good)))
    for _ in range(EPOCHS):
        order = draw.permutation(len(examples))
        for start in range(0, len(order), BATCH):
            part = order[start : start + BATCH]
            places = np.concatenate([examples[i][0] for i in part])
            values = np.concatenate([examples[i][1] for i in part])[:, None]
            sizes = [len(examples[i][0]) for i in part]
            firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            rows = np.repeat(np.arange(len(part)), sizes)
            spread = table[places] * values
            sums = np.add.reduceat(spread, firsts)
            squares = np.add.reduceat(spread[:, 1:] ** 2, firsts)
            raw = bias + sums[:, 0] + (sums[:, 1:] ** 2 - squares).sum(axis=1) / 2
            error = (_chance(raw) - labels[part]) * share[part] / len(part)
            slope = np.concatenate([np.ones((len(places), 1)), sums[rows, 1:] - spread[:, 1:]], axis=1)
            touched, where = np.unique(places, return_inverse=True)
            gradient = np.zeros((len(touched), 1 + RANK))
            np.add.at(gradient, where, slope * values * error[rows, None])
            gradient += 1e-5 * table[touched]
            past[touched] += gradient**2
            table[touched] -= 0.05 * gradient / np.sqrt(past[touched])
            bias_past += error.sum() ** 2
            bias -= 0.05 * error.sum() / np.sqrt(bias_past)
    return FactorisationMachine(bias, table[:, 0].copy(), table[:, 1:].copy())


def learn_quality(docs: DataFrame, labels: DataFrame, most_examples: int = 6000) -> FactorisationMachine:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 poor).

    At most ``most_examples`` labelled documents, drawn by a hash of doc_id, are used.
    Without labels of both kinds every text gets one and the same score.
    """
    drawn = (
        labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_examples)
    )

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(data) for data in text.byte_views(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array([p.tobytes() for p, _ in found], pa.binary()),
                    pa.array([v.tobytes() for _, v in found], pa.binary()),
                ],
                ["doc_id", "quality", "places", "values"],
            )

    examples = (
        docs.select("doc_id", F.col("text").cast("string"))
        .join(F.broadcast(drawn), "doc_id")
        .select(F.col("doc_id").cast("long"), "text", F.col("quality").cast("int"))
        .mapInArrow(described, "doc_id long, quality int, places binary, values binary")
        .collect()
    )
    examples.sort(key=lambda r: (r["doc_id"], r["places"]))
    return train(
        [(np.frombuffer(r["places"], np.int32), np.frombuffer(r["values"], np.float32)) for r in examples],
        np.array([r["quality"] for r in examples]),
    )


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text) from 0 (poor) to 1 (good); NULL texts count as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(model.score(*features(data))) for data in text.byte_views(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        scored, "doc_id long, score double"
    )
