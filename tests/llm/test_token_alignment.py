"""The alignment of two tokenizers against one made of whole texts, token by token."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from atelier.llm.queries import tokenizer_alignment
from atelier.llm.token_alignment import (
    Aligner,
    ByteLevelTokenizer,
    PieceTokenizer,
    align_tokenizers,
    text_parts,
)

SCHEMA = "doc_id long, text string, groups string, row string"
# Texts made up for the test.
TEXTS = [
    "It's 12,3 - don't \"stop\", she said; then (quite suddenly) nothing.", "a  b", "\n a \n\nb ", " ", None, "",
    "x <|endoftext|> y <s> </s>", "a▁b is spelled otherwise", "été 漢字テスト 🎉   \x1c end", "w" * 700,
    "the cat, the dog; the end.\n" * 60, "the cat, the dog; the end.\n" * 60, "no▁no " + "word " * 200,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def tokenizers(files):
    return ByteLevelTokenizer(files[0]), PieceTokenizer(files[1])


def aligned(text, tokenizers):
    """Tokens, groups and links of a whole text by comparing all byte ranges."""
    sides = []
    for t in tokenizers if text else ():
        spans, end = [], 0
        for i in t.encode(" " + text).tolist():
            spans.append((end, end := end + len(t.bytes[i]), i))
        if b"".join(t.bytes[i] for *_, i in spans) != (" " + text).encode():
            return [], [], [], Counter()
        sides.append(spans)
    if not sides:
        return [], [], [], Counter()
    a, b = sides
    groups, start = [], 0
    for cut in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
        inside = [",".join(str(i) for _, e, i in side if start < e <= cut) for side in sides]
        groups.append("|".join(inside))
        start = cut
    links = Counter((i, j) for s, e, i in a for t, f, j in b if s < f and t < e)
    return a, b, groups, links


@pytest.mark.parametrize("part", [5, 64, 1 << 18])
def test_every_text_is_aligned_as_a_whole_whatever_the_parts(spark, files, tokenizers, part):
    docs = spark.createDataFrame([(i // 2, t, "theirs", "r") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    got = Counter()
    for r in align_tokenizers(docs, *files, part_characters=part).collect():
        links = tuple(sorted(zip(r["pairs"], r["times"], strict=True)))
        got[r["doc_id"], r["n_a"], r["n_b"], r["n_groups"], r["groups"], links] += 1
    expected = Counter()
    for i, text in enumerate(TEXTS):
        a, b, groups, links = aligned(text, tokenizers)
        pairs = tuple(sorted(((x << 32) + y, n) for (x, y), n in links.items()))
        expected[i // 2, len(a), len(b), len(groups), ";".join(groups), pairs] += 1
    assert got == expected


def test_joining_fragments_is_associative(tokenizers):
    aligner = Aligner(*(t.size for t in tokenizers))
    text = TEXTS[0] + " " + TEXTS[10]
    fragments = []
    for a, a_start, b, b_start in text_parts(text, 4):
        tokens = []
        for t, words, start in zip(tokenizers, (a, b), (a_start, b_start), strict=True):
            ids = t.encode(words).tolist() if words else []
            ends = [start := start + len(t.bytes[i]) for i in ids]
            tokens += [np.array(x, np.int64) for x in (ids, ends)]
        fragments.append(aligner.fragment(tuple(tokens), from_cut=not fragments))
    assert any(not f.cut for f in fragments) and any(len(f.head[0]) for f in fragments)

    def fold(parts):
        whole = parts[0]
        for p in parts[1:]:
            whole = aligner.join(whole, p)
        return whole

    one = fold(fragments)
    for middle in (1, 7, len(fragments) - 1):
        other = aligner.join(fold(fragments[:middle]), fold(fragments[middle:]))
        assert (other.text, other.counts, other.pairs.tolist(), other.times.tolist()) == (
            one.text, one.counts, one.pairs.tolist(), one.times.tolist())


def test_link_counts_cover_all_documents(spark, scratch, tokenizers):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    results = {i: aligned(t, tokenizers) for i, t in enumerate(TEXTS)}
    counts = sum((links for *_, links in results.values()), Counter())
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    got = {r["doc_id"]: r for r in tokenizer_alignment(spark, scratch).collect()}
    for i, (_, _, groups, links) in results.items():
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(n for pair, n in links.items() if counts[pair] == highest[pair[1]])
        total = sum(n * counts[pair] for pair, n in links.items())
        r = got[i]
        assert (r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"]) == (sum(links.values()), best, total, digest)


def test_no_documents_give_no_rows(spark, files):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA), *files).count() == 0
