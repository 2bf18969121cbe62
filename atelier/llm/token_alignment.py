"""Which tokens of two tokenizers stand for the same text.

The tokens of both tokenizers cover the same bytes.  Where a token of each ends at the
same byte, the text can be cut; the tokens between two such cuts form a group.  Two
tokens are linked when their bytes overlap.

A text is aligned in parts of limited size.  The two tokenizers can not always be
interrupted at the same place, so a part knows its groups only between its first and its
last common end: the tokens before and after stay open.  Such a fragment joins with the
next one by aligning the open tokens where they meet.  Joining is associative, so the
fragments of a very long text are made in different tasks and joined in a tree, a fixed
number at a time; most texts are one part and need no joining.

A tokenizer may be started anew only where that can not change its tokens.  Both may
before a single space between two other characters; the byte-level one also between an
ASCII letter and a punctuation mark.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.session import broadcast_if_small, stage

PART_CHARACTERS = 1 << 18
JOINED_AT_ONCE = 16
OUTPUT_BYTES = 32 << 20

_SPACE = re.compile(r"(?<=\S) (?=\S)")
_SPACE_OR_MARK = re.compile(r"(?<=\S) (?=\S)|(?<=[A-Za-z])(?=[,.;:!?)\"-])")


Tokens = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # ids and ends of A, ids and ends of B

# ---------------------------------------------------------------- the two tokenizers


def _byte_letters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelTokenizer:
    """A byte-level BPE from a ``tokenizers`` JSON file whose ids follow the order of its merges.

    ``tiktoken``, which needs that order, gives the same tokens several times faster.
    """

    spells_every_text = True
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        if stored["normalizer"] is not None:
            raise ValueError(f"{path} changes texts before it splits them")
        model, special = stored["model"], {t["id"] for t in stored["added_tokens"]}
        merged = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
        ids = [model["vocab"][m.replace(" ", "")] for m in merged]
        if ids != sorted(ids):
            raise ValueError(f"the ids of {path} do not follow the order of its merges")
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in t): i for t, i in model["vocab"].items() if i not in special}
        self.model = tiktoken.Encoding("byte-level", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.size = max(ranks.values()) + 1
        self.bytes = [b""] * self.size
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode_ordinary(text), np.int64)


class PieceTokenizer:
    """A SentencePiece model that puts a space before each text."""

    spells_every_text = False

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.size = self.model.get_piece_size()
        self.bytes = [
            bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(self.model.id_to_piece(list(range(self.size))))
        ]

    def encode(self, text: str) -> np.ndarray:
        """Tokens of a text that begins with a space, which the model adds itself."""
        return self.model.encode_as_numpy(text[1:]).astype(np.int64)


class Side:
    """One tokenizer's tokens as arrays."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.lengths = np.array([len(b) for b in tokenizer.bytes], np.int64)

    def __call__(self, text: str, start: int) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids and end bytes of a text that begins at byte ``start``; None if the tokens don't spell it."""
        ids = self.tokenizer.encode(text) if text else np.empty(0, np.int64)
        if not self.tokenizer.spells_every_text:
            if b"".join(map(self.tokenizer.bytes.__getitem__, ids.tolist())) != text.encode():
                return None
        return ids, start + np.cumsum(self.lengths[ids])


# ---------------------------------------------------------------- fragments

NOTHING: Tokens = tuple(np.empty(0, np.int64) for _ in range(4))


def _joined(x: Tokens, y: Tokens) -> Tokens:
    return tuple(np.concatenate(pair) for pair in zip(x, y, strict=True))


class Fragment(NamedTuple):
    """The alignment of one stretch of a text.

    ``head`` holds the tokens up to the first common end, ``tail`` those after the last
    one, and what lies between is in closed groups: ``text`` writes them down and
    ``pairs`` with ``times`` counts their links.  Without any common end (``cut`` is
    false), all tokens are in ``head``.
    """

    head: Tokens
    cut: bool = False
    tail: Tokens = NOTHING
    text: str = ""
    counts: tuple[int, int, int] = (0, 0, 0)
    pairs: np.ndarray = NOTHING[0]
    times: np.ndarray = NOTHING[0]


class Aligner:
    """Makes and joins fragments for two vocabularies of given sizes."""

    def __init__(self, size_a: int, size_b: int):
        self.size_a, self.size_b = size_a, size_b
        # Each id as written inside and at the end of its side of a group.
        self.written = [f"{i}{mark}" for n, marks in ((size_a, ",|"), (size_b, ",;")) for mark in marks for i in range(n)]

    def _closed(self, tokens: Tokens) -> Fragment:
        """Tokens of both sides that begin at one byte and end at another, in groups."""
        a, a_ends, b, b_ends = tokens
        if not len(a):
            return Fragment(NOTHING, True)
        base = min(a_ends[0], b_ends[0])
        a_ends, b_ends = a_ends - base, b_ends - base
        ends_a, ends_b = np.zeros((2, int(a_ends[-1]) + 1), bool)
        ends_a[a_ends] = ends_b[b_ends] = True
        common = ends_a & ends_b
        through_a, through_b, group = (np.cumsum(x, dtype=np.int32) for x in (ends_a, ends_b, common))
        last_a, last_b = common[a_ends], common[b_ends]
        # Each side's tokens of a group follow all tokens of earlier groups, and B's also those of A.
        before_b = np.concatenate([[0], through_b[common]])
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + before_b[group[a_ends] - last_a]] = a + last_a * self.size_a
        codes[np.arange(len(b)) + through_a[common][group[b_ends] - last_b]] = b + 2 * self.size_a + last_b * self.size_b
        # Between neighbouring ends of either kind lies exactly one pair of overlapping tokens.
        ends = np.flatnonzero(ends_a | ends_b)
        links = (a[through_a[ends] - ends_a[ends]] << 32) | b[through_b[ends] - ends_b[ends]]
        links.sort()
        new = np.flatnonzero(np.concatenate([[True], links[1:] != links[:-1]]))
        times = np.diff(np.append(new, len(links)))
        text = "".join(map(self.written.__getitem__, codes.tolist()))
        return Fragment(NOTHING, True, NOTHING, text, (len(a), len(b), int(group[-1])), links[new], times)

    def fragment(self, tokens: Tokens, from_cut: bool = False) -> Fragment:
        """The alignment of some tokens; ``from_cut`` tells that both sides begin at a cut."""
        a, a_ends, b, b_ends = tokens
        if from_cut and len(a) and len(b) and a_ends[-1] == b_ends[-1]:
            return self._closed(tokens)
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        if not len(common):
            return Fragment(NOTHING, True, tokens) if from_cut else Fragment(tokens)

        def between(low: int, high: int) -> Tokens:
            i, j = np.searchsorted(a_ends, [low, high], "right"), np.searchsorted(b_ends, [low, high], "right")
            return a[i[0] : i[1]], a_ends[i[0] : i[1]], b[j[0] : j[1]], b_ends[j[0] : j[1]]

        first, last, end = int(common[0]), int(common[-1]), int(max(a_ends[-1], b_ends[-1]))
        start = -1 if from_cut else first
        closed = self._closed(between(start, last))
        return closed._replace(head=NOTHING if from_cut else between(-1, first), tail=between(last, end))

    def join(self, x: Fragment, y: Fragment) -> Fragment:
        """The alignment of two neighbouring stretches."""
        middle = self.fragment(_joined(x.tail if x.cut else x.head, y.head), from_cut=x.cut)
        if not middle.cut:
            return middle
        pairs, where = np.unique(np.concatenate([x.pairs, middle.pairs, y.pairs]), return_inverse=True)
        times = np.bincount(where, np.concatenate([x.times, middle.times, y.times]), len(pairs)).astype(np.int64)
        return Fragment(
            x.head if x.cut else middle.head,
            True,
            y.tail if y.cut else middle.tail,
            x.text + middle.text + y.text,
            tuple(map(sum, zip(x.counts, middle.counts, y.counts, strict=True))),
            pairs,
            times,
        )


# ---------------------------------------------------------------- Spark

_RESULT = "doc_id {id}, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"
_OPEN = ["head_a", "head_a_ends", "head_b", "head_b_ends", "tail_a", "tail_a_ends", "tail_b", "tail_b_ends"]


def _rows_out(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of limited size; the last value of each tuple is its size in bytes."""
    held, size = [], 0
    for *row, n_bytes in rows:
        held.append(row)
        size += n_bytes
        if size > OUTPUT_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow_schema(df_schema) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(df_schema)


class _Task:
    """What a task needs to align texts, made once for each Python process."""

    made: dict[tuple[str, str], "_Task"] = {}

    def __init__(self, file_a: str, file_b: str):
        a, b = ByteLevelTokenizer(file_a), PieceTokenizer(file_b)
        self.a, self.b, self.aligner = Side(a), Side(b), Aligner(a.size, b.size)

    @classmethod
    def get(cls, file_a: str, file_b: str) -> "_Task":
        if (file_a, file_b) not in cls.made:
            cls.made[file_a, file_b] = cls(file_a, file_b)
        return cls.made[file_a, file_b]

    def fragment(self, a: str, a_start: int, b: str, b_start: int, first: bool) -> Fragment | None:
        tokens_a, tokens_b = self.a(a, a_start), self.b(b, b_start)
        if tokens_a is None or tokens_b is None:
            return None
        return self.aligner.fragment((*tokens_a, *tokens_b), from_cut=first)


def text_parts(text: str, size: int = PART_CHARACTERS) -> Iterator[tuple[str, int, str, int]]:
    """A text, with a space before it, in parts: the characters and first byte for each tokenizer."""
    text = " " + text
    a = b = a_byte = b_byte = 0
    for target in [*range(size, len(text), size), len(text)]:
        found_a = _SPACE_OR_MARK.search(text, max(target, a)) if target < len(text) else None
        found_b = _SPACE.search(text, max(target, b)) if target < len(text) else None
        next_a, next_b = (m.start() if m else len(text) for m in (found_a, found_b))
        part_a, part_b = text[a:next_a], text[b:next_b]
        if part_a or part_b:
            yield part_a, a_byte, part_b, b_byte
        a, b, a_byte, b_byte = next_a, next_b, a_byte + len(part_a.encode()), b_byte + len(part_b.encode())


def align_tokenizers(docs: DataFrame, file_a: str, file_b: str, part_characters: int = PART_CHARACTERS) -> DataFrame:
    """The groups and links between the tokens of two tokenizers, one row per document.

    ``file_a`` is a byte-level BPE for ``tokenizers`` and reads the text after one added
    space; ``file_b`` is a SentencePiece model that adds that space itself.  Both files must
    be readable from every worker.  Returns ``doc_id``, the numbers of tokens ``n_a`` and
    ``n_b`` and of groups ``n_groups``, the ``groups`` as text (``a1,a2|b1;a3|b2``, ids in
    order), and the linked id pairs (``pairs``: id of A in the upper 32 bits, id of B in the
    lower ones) with how often each occurs (``times``).

    NULL and empty texts have no tokens: zeros, an empty text and no pairs.  So do texts
    that the tokens of either tokenizer do not spell out byte for byte.  Repeated rows
    and ids are aligned each for itself, and other columns of ``docs`` are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    length = F.length("text")
    longest = texts.agg(F.max(length)).first()[0] or 0
    result = _RESULT.format(id=id_type)
    out = _arrow_schema(texts.sparkSession.createDataFrame([], result).schema)

    def whole(batches):
        task = _Task.get(file_a, file_b)

        def rows():
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    spaced = " " + text.as_py()
                    yield _result(doc_id, task.fragment(spaced, 0, spaced, 0, True) if len(spaced) > 1 else None)

        yield from _rows_out(rows(), out)

    if longest < part_characters:
        return texts.mapInArrow(whole, result)
    short = texts.where(length < part_characters).mapInArrow(whole, result)
    long = texts.where(length >= part_characters)
    return short.unionByName(_align_long(long, id_type, file_a, file_b, part_characters, longest))


def _result(doc_id, f: Fragment | None) -> tuple:
    if f is None:
        return doc_id, 0, 0, 0, "", [], [], 100
    return doc_id, *f.counts, f.text[:-1], f.pairs, f.times, len(f.text) + 16 * len(f.pairs)


def _align_long(texts: DataFrame, id_type: str, file_a: str, file_b: str, part_characters: int,
                longest: int) -> DataFrame:
    """Long texts: parts are dealt out to all tasks, aligned, and joined in a tree."""
    spark = texts.sparkSession
    parts = f"row long, doc_id {id_type}, part long, a string, a_start long, b string, b_start long"
    pieces = f"row long, doc_id {id_type}, part long, right boolean, cut boolean, n_a long, n_b long, n_groups long, " \
             f"groups string, pairs array<long>, times array<long>, {', '.join(f'{c} array<long>' for c in _OPEN)}"
    parts_out = _arrow_schema(spark.createDataFrame([], parts).schema)
    pieces_out = _arrow_schema(spark.createDataFrame([], pieces).schema)
    names = pieces_out.names

    def cut(batches):
        def rows():
            for batch in batches:
                for row, doc_id, text in zip(*[batch.column(i) for i in range(3)]):
                    for n, part in enumerate(text_parts(text.as_py(), part_characters)):
                        yield row.as_py(), doc_id.as_py(), n, *part, 2 * len(part[0])

        yield from _rows_out(rows(), parts_out)

    def packed(row, doc_id, part, f: Fragment | None) -> tuple:
        if f is None:
            return row, doc_id, part, False, False, 0, 0, 0, "", *[[]] * (2 + len(_OPEN))
        return row, doc_id, part, True, f.cut, *f.counts, f.text, f.pairs, f.times, *f.head, *f.tail

    def align(batches):
        task = _Task.get(file_a, file_b)

        def rows():
            for batch in batches:
                for r in batch.to_pylist():
                    f = task.fragment(r["a"], r["a_start"], r["b"], r["b_start"], r["part"] == 0)
                    yield *packed(r["row"], r["doc_id"], r["part"], f), 4 * len(r["a"]) + 100

        yield from _rows_out(rows(), pieces_out)

    def unpacked(r) -> Fragment:
        tokens = [np.asarray(getattr(r, c), np.int64) for c in _OPEN]
        return Fragment(tuple(tokens[:4]), r.cut, tuple(tokens[4:]), r.groups, (r.n_a, r.n_b, r.n_groups),
                        np.asarray(r.pairs, np.int64), np.asarray(r.times, np.int64))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        """At most ``JOINED_AT_ONCE`` neighbouring fragments of one text."""
        rows = list(group.sort_values("part").itertuples(index=False))
        first = rows[0]
        whole = None
        if all(r.right for r in rows):
            aligner = _Task.get(file_a, file_b).aligner
            whole = unpacked(first)
            for r in rows[1:]:
                whole = aligner.join(whole, unpacked(r))
        return pd.DataFrame([packed(first.row, first.doc_id, first.part // JOINED_AT_ONCE, whole)], columns=names)

    numbered = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    level = numbered.mapInArrow(cut, parts).repartition("row", "part").mapInArrow(align, pieces)
    count = longest // part_characters + 2
    while count > 1:
        near = F.floor(F.col("part") / JOINED_AT_ONCE)
        level = level.groupBy("row", near).applyInPandas(join, pieces)
        count = -(-count // JOINED_AT_ONCE)
    groups = F.expr("left(groups, greatest(length(groups) - 1, 0))")
    return level.select("doc_id", "n_a", "n_b", "n_groups", groups.alias("groups"), "pairs", "times")


def link_strengths(aligned: DataFrame) -> DataFrame:
    """How strong each document's links are in the whole corpus.

    ``aligned`` is a stored table with a unique column ``row`` and the columns ``pairs``
    and ``times`` of ``align_tokenizers``.  A pair's count is its number of links in all
    documents.  Returns ``row``, ``n_best`` (links whose count is the highest of any pair with
    the same id of B) and ``count_sum`` (counts added up over all links); documents without
    links have no row.
    """
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )
    in_b = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    counts = stage(links.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("b", in_b), "pair_counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    scores, small = broadcast_if_small(
        counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    )
    return links.join(F.broadcast(scores) if small else scores, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count") * F.col("times")).alias("count_sum"),
    )
