"""Measures of texts against plain Python, and the cascade against all rules tried at once."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from atelier.llm.quality_rules import DEFAULT_RULES, MeasuredRule, Rule, apply_rules, measure_texts, order_rules

SCHEMA = "doc_id long, text string, n_words string, _words int"


def texts() -> list[str | None]:
    """Texts made up for the test: repeats that overlap, odd white space, ties, NULLs and empty ones."""
    draw = random.Random(5)
    few = [" ".join(draw.choices("abc", k=draw.randint(1, 40))) for _ in range(60)]
    prose = " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(20_000))
    odd = [None, "", " \t\n", "a a a a a a a", "x\ny\nx\n \n\nx", "\x0b a b\x85c \x1c d\r\n", "#*$%&|<> é 漢字 1 2 3",
           "one two three four five", "GOOD!! WORDS!! " * 30, "same line here\n" * 9, prose, prose + " " + prose[:600]]
    return odd + few + few[:5]


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "theirs", 1) for i, t in enumerate(texts())], SCHEMA).repartition(4)


def test_measures_equal_plain_python(docs):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r["doc_id"]: tuple(r[c] for c in columns) for r in measure_texts(docs).collect()}
    assert got == {i: measures(t) for i, t in enumerate(texts())}


def test_the_order_of_rules_changes_no_verdict(docs):
    measured = measure_texts(docs)
    ordered = order_rules(docs)
    assert {m.rule.name for m in ordered} == {r.name for r in DEFAULT_RULES}
    failed = {r["doc_id"]: r["failed_rule"] for r in apply_rules(measured, ordered).collect()}
    each = measured.select("doc_id", *[F.coalesce(F.expr(r.fails), F.lit(False)).alias(r.name) for r in DEFAULT_RULES]).collect()
    for r in each:
        fails = [m.rule.name for m in ordered if r[m.rule.name]]
        assert failed[r["doc_id"]] == (fails[0] if fails else None)


def test_a_cheap_rule_that_fails_many_comes_first(docs):
    slow = "length(text) > 3 AND regexp_count(repeat(text, 50), '[a-c]') >= 0"
    rules = [Rule("slow", slow), Rule("never", "false"), Rule("cheap", "length(text) > 3")]
    assert [m.rule.name for m in order_rules(docs, rules)][0] == "cheap"


def test_later_rules_are_not_tried_for_failed_texts(docs):
    breaks = Rule("breaks", "raise_error('tried') IS NULL")
    rules = [MeasuredRule(Rule("all", "true"), 1.0, 1.0), MeasuredRule(breaks, 0.0, 1.0)]
    assert apply_rules(measure_texts(docs), rules).where("failed_rule = 'all'").count() == len(texts())


def test_no_documents(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert apply_rules(measure_texts(nothing), order_rules(nothing)).count() == 0
