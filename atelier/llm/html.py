"""The main text of web pages, from flat text blocks and a small decision tree.

A page is read as a flat row of text blocks, cut at block elements.  Each block is described by
its words and link density, those of its neighbours, and what encloses it.  A decision tree
grown from the labelled blocks below tells main text from menus, notices, adverts and the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is not markup: it ends at the closing tag of the same name, and is never text.
_RAW_ENDS = {
    name: re.compile(rf"</{name}(?=[\s/>])", re.I)
    for name in ("script", "style", "noscript", "title", "textarea", "iframe", "noframes", "noembed", "xmp")
}
# Comments, declarations and tags.  A quote counts only after an equals sign, and a tag that never ends
# runs to the end of the page, as in browsers.  No part gives back what it has read, so time is linear.
_TAG = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|[=\"'])*+)(?:>|\Z)",
    re.I | re.S,
)
_NAMED = re.compile(r"(?<![\w-])(?:class|id|role|aria-label)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("template svg select button object canvas".split())
BOILERPLATE_ELEMENTS = frozenset("nav footer aside form header menu dialog".split())
MAIN_ELEMENTS = frozenset("article main".split())
# Words in class, id, role or label that mark what is not main text.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer gdpr login nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "replies reply respond sidebar signup sponsor sponsored subscribe".split()
)
# Words that also name parts of an article or its layout; the form of the block decides.
HINT_WORDS = frozenset("banner header menu modal promotion related share sharing social toolbar widget".split())
# What follows one of these says how an element looks or what stands beside it, not what it is.
STATE_WORDS = frozenset("has with no without show hide".split())

FEATURES = ("words", "link density", "words before", "link density before", "words after", "link density after",
            "in boilerplate element", "in main element")

# Labelled blocks: the features in the order above, then 1 for main text and 0 for the rest.
# An element that only a hint word marks counts as half a boilerplate element.
LABELLED_BLOCKS = (
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0),
    (2, 1.0, 1, 1.0, 2, 1.0, 1, 0, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0),
    (3, 1.0, 2, 1.0, 4, 0.9, 0, 0, 0),
    (12, 0.9, 3, 1.0, 8, 1.0, 0, 0, 0),
    (9, 0.0, 1, 1.0, 7, 0.0, 1, 0, 0),
    (14, 0.0, 1, 1.0, 40, 0.0, 1, 0, 0),
    (60, 0.0, 30, 0.0, 20, 0.0, 1, 0, 0),
    (8, 0.0, 1, 1.0, 90, 0.0, 1, 0, 0),
    (50, 0.0, 60, 0.0, 70, 0.0, 1, 0, 0),
    (10, 0.0, 70, 0.0, 30, 0.0, 1, 1, 0),
    (15, 0.0, 90, 0.0, 2, 1.0, 1, 0, 0),
    (25, 0.1, 60, 0.0, 0, 0.0, 1, 0, 0),
    (30, 0.0, 45, 0.0, 22, 0.0, 1, 1, 0),
    (6, 0.0, 50, 0.0, 80, 0.0, 1, 1, 0),
    (4, 1.0, 70, 0.0, 3, 1.0, 0, 1, 0),
    (2, 1.0, 3, 1.0, 2, 1.0, 0, 1, 0),
    (5, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0),
    (3, 0.0, 0, 0.0, 2, 1.0, 0, 0, 0),
    (2, 0.0, 6, 1.0, 5, 1.0, 0, 0, 0),
    (4, 0.0, 9, 1.0, 3, 1.0, 0, 0, 0),
    (1, 0.0, 20, 0.9, 8, 1.0, 0, 0, 0),
    (7, 0.0, 9, 0.0, 55, 0.0, 0, 1, 1),
    (1, 0.0, 60, 0.0, 40, 0.0, 0, 1, 1),
    (2, 0.0, 12, 0.0, 0, 0.0, 0, 1, 1),
    (55, 0.0, 7, 0.0, 80, 0.0, 0, 1, 1),
    (120, 0.1, 55, 0.0, 60, 0.0, 0, 1, 1),
    (18, 0.3, 70, 0.0, 90, 0.0, 0, 1, 1),
    (3, 0.0, 4, 0.0, 5, 0.0, 0, 1, 1),
    (15, 0.0, 20, 0.0, 3, 0.0, 0, 1, 1),
    (50, 0.0, 30, 0.0, 12, 0.0, 0, 1, 1),
    (4, 0.0, 2, 0.0, 9, 0.0, 0, 1, 1),
    (30, 0.0, 15, 0.0, 1, 1.0, 0, 1, 1),
    (70, 0.0, 40, 0.0, 5, 0.0, 0, 1, 1),
    (1, 0.0, 1, 0.0, 1, 0.0, 0, 1, 1),
    (20, 0.0, 0, 0.0, 25, 0.0, 0, 1, 1),
    (40, 0.0, 5, 0.0, 10, 0.0, 0, 0, 1),
    (80, 0.05, 40, 0.0, 60, 0.1, 0, 0, 1),
    (25, 0.0, 80, 0.0, 30, 0.0, 0, 0, 1),
    (8, 0.0, 30, 0.0, 60, 0.0, 0, 0, 1),
    (30, 0.2, 25, 0.0, 2, 1.0, 0, 0, 1),
    (6, 0.0, 1, 1.0, 50, 0.0, 0, 0, 1),
    (9, 0.0, 8, 0.0, 45, 0.0, 0, 0, 1),
    (2, 0.0, 0, 0.0, 2, 1.0, 0, 1, 1),
    (6, 0.0, 1, 1.0, 3, 1.0, 0, 1, 1),
    (4, 0.0, 55, 0.0, 1, 1.0, 0, 1, 1),
    (12, 0.0, 8, 0.0, 9, 0.9, 0, 1, 1),
    (1, 0.0, 3, 0.0, 4, 1.0, 0, 1, 1),
    (3, 0.0, 40, 0.0, 2, 1.0, 0, 0, 1),
    (14, 0.0, 25, 0.0, 6, 1.0, 0, 0, 1),
    (1, 0.0, 2, 1.0, 3, 1.0, 0, 1, 1),
    (3, 0.0, 9, 1.0, 50, 0.0, 0, 1, 1),
    (12, 0.0, 1, 1.0, 2, 1.0, 0, 1, 1),
    (45, 0.0, 4, 1.0, 0, 0.0, 0, 1, 1),
    (40, 0.0, 1, 1.0, 5, 0.0, 0, 0, 1),
    (60, 0.0, 8, 1.0, 12, 1.0, 0, 0, 1),
    (12, 0.0, 3, 1.0, 30, 0.0, 0, 0, 1),
    (2, 0.0, 0, 0.0, 40, 0.0, 0, 0, 1),
    (3, 0.0, 2, 1.0, 60, 0.0, 0, 0, 1),
    (1, 0.0, 20, 0.0, 50, 0.0, 0, 0, 1),
    (4, 0.0, 12, 0.0, 9, 0.0, 0, 0, 1),
    (2, 0.0, 5, 0.0, 0, 0.0, 0, 0, 1),
    (3, 0.0, 10, 0.0, 4, 1.0, 0, 0, 1),
    (2, 0.0, 0, 0.0, 4, 1.0, 0.5, 0, 0),
    (3, 0.0, 2, 1.0, 2, 1.0, 0.5, 0, 0),
    (4, 0.0, 60, 0.0, 3, 1.0, 0.5, 1, 0),
    (6, 0.0, 30, 0.0, 1, 1.0, 0.5, 0, 0),
    (2, 1.0, 4, 0.0, 2, 1.0, 0.5, 1, 0),
    (9, 1.0, 3, 0.0, 8, 1.0, 0.5, 0, 0),
    (7, 0.0, 0, 0.0, 0, 0.0, 0.5, 0, 1),
    (35, 0.0, 0, 0.0, 0, 0.0, 0.5, 0, 1),
    (60, 0.0, 3, 0.0, 45, 0.0, 0.5, 0, 1),
    (2, 0.0, 50, 0.0, 60, 0.0, 0.5, 1, 1),
    (40, 0.1, 2, 0.0, 35, 0.0, 0.5, 1, 1),
    (6, 0.0, 0, 0.0, 70, 0.0, 0.5, 1, 1),
    (50, 0.0, 40, 0.0, 2, 1.0, 0.5, 1, 1),
    (45, 0.0, 20, 0.0, 1, 1.0, 0.5, 0, 1),
)


def _impurity(labels: np.ndarray) -> float:
    return len(labels) * float(labels.mean() * (1 - labels.mean())) if len(labels) else 0.0


def grow_tree(rows: np.ndarray, labels: np.ndarray):
    """A tree of (feature, bound, at most, above), with the share of main text at its leaves."""
    best = None
    for feature in range(rows.shape[1]):
        levels = np.unique(rows[:, feature])
        for bound in (levels[:-1] + levels[1:]) / 2:
            low = rows[:, feature] <= bound
            left = _impurity(labels[low]) + _impurity(labels[~low])
            if best is None or left < best[0] - 1e-9:
                best = (left, feature, float(bound), low)
    if best is None or best[0] >= _impurity(labels) - 1e-9:
        return float(labels.mean())
    _, feature, bound, low = best
    return feature, bound, grow_tree(rows[low], labels[low]), grow_tree(rows[~low], labels[~low])


@cache
def block_tree():
    """The tree grown from the labelled blocks."""
    table = np.array(LABELLED_BLOCKS, float)
    return grow_tree(table[:, :-1], table[:, -1])


def _is_main(tree, row: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, bound, low, high = tree
        tree = low if row[feature] <= bound else high
    return tree >= 0.5


def _mark(attributes: str) -> float:
    """How far class, id, role or label say that an element is not main text: 1, 0.5 for a hint, or 0."""
    mark = 0.0
    for groups in _NAMED.findall(attributes):
        for name in "".join(groups).lower().split():
            words = re.split(r"[^a-z]+", name)
            said = set(takewhile(lambda word: word not in STATE_WORDS, words))
            if said & BOILERPLATE_WORDS:
                return 1.0
            if said & HINT_WORDS:
                mark = 0.5
    return mark


class _Element(NamedTuple):
    """An open element, and what holds inside it."""

    name: str
    block: str  # the innermost block element
    plain: float  # boilerplate, or half for a hint
    main: bool
    hidden: bool


def _opened(name: str, attributes: str, around: _Element) -> _Element:
    """The element that a tag opens inside another one."""
    block = around.block if name in INLINE else name
    mark = _mark(attributes) if "=" in attributes and name not in ("html", "body") else 0.0
    if name in MAIN_ELEMENTS and not around.main and mark < 1:
        # What surrounds the main element says nothing about it; an article inside it is a part like any other.
        return _Element(name, block, mark, True, around.hidden)
    # The header of an article holds its title; the header of a page does not.
    if name in BOILERPLATE_ELEMENTS and not (name == "header" and around.main):
        mark = 1.0
    return _Element(name, block, max(mark, around.plain), around.main, around.hidden or name in HIDDEN)


def text_blocks(page: str) -> list[tuple[str, float, float, int]]:
    """The blocks of a page in order: text, link density, and whether in boilerplate and in main elements."""
    blocks: list[tuple[str, float, float, int]] = []
    stack = [_Element("", "", 0.0, False, False)]
    open_names: Counter[str] = Counter()
    pieces: list[str] = []
    linked: list[str] = []
    in_link = False

    def finish() -> None:
        if not pieces:
            return
        value = _SPACE.sub(" ", html.unescape("".join(pieces))).strip()
        if value:
            words = value.count(" ") + 1
            links = len(html.unescape(" ".join(linked)).split())
            blocks.append((value, min(1.0, links / words), stack[-1].plain, int(stack[-1].main)))
        pieces.clear()
        linked.clear()

    def close(name: str) -> None:
        # A closing tag also ends what was left open inside its element.
        closed = ""
        while closed != name:
            closed = stack.pop().name
            open_names[closed] -= 1

    def read(piece: str) -> None:
        if piece and not stack[-1].hidden:
            pieces.append(piece)
            if in_link:
                linked.append(piece)

    at = 0
    while tag := _TAG.search(page, at):
        read(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _RAW_ENDS:
            if not tag[1]:
                pieces.append(" ")
                end = _RAW_ENDS[name].search(page, at)
                at = end.start() if end else len(page)
            continue
        if name == "br" or name in HIDDEN:
            pieces.append(" ")
        elif name not in INLINE and not stack[-1].hidden:
            finish()
        if name == "a":
            in_link = not tag[1]
        if tag[1]:
            if open_names[name]:
                close(name)
            continue
        # The next block ends a paragraph that was left open, and the next item a list item.
        if name not in INLINE and name not in HIDDEN and (stack[-1].block == "p" or stack[-1].block == name == "li"):
            close(stack[-1].block)
        if name not in VOID and not tag[3].endswith("/"):
            stack.append(_opened(name, tag[3], stack[-1]))
            open_names[name] += 1
    read(page[at:])
    finish()
    return blocks


def main_text(page: str) -> str:
    """The main text of an HTML page, its blocks joined by blank lines; empty if it has none."""
    blocks = text_blocks(page)
    sizes = [(0, 0.0), *((value.count(" ") + 1, links) for value, links, _, _ in blocks), (0, 0.0)]
    tree = block_tree()
    return "\n\n".join(
        value
        for i, (value, _, plain, main) in enumerate(blocks, 1)
        if _is_main(tree, (*sizes[i], *sizes[i - 1], *sizes[i + 1], plain, main))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html; other columns are ignored).

    Returns page_id, url, text and n_chars (its characters).  White space inside a block is one
    blank, character references are decoded, and a NULL or empty page has an empty text.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")
    ).mapInArrow(extracted, "page_id long, url string, text string, n_chars long")
