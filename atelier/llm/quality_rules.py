"""Rules that tell unusable texts, tried in the order that finds them at the least cost.

A text is kept only if no rule fails it, so as soon as one does, the others need not
be tried.  Each rule is first run over a sample: the share of texts it fails, divided
by the time it takes, decides its place in the cascade.  The order changes the work, and
never which texts are kept.

The measures of a text are plain numbers, all computed for every text.  Everything here is
made of Spark's own functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.session import scratch_scope, stage

WHITE_SPACE = " \t\n\v\f\r"
SAMPLE_ROWS = 4000
WINDOW = 5


class Rule(NamedTuple):
    """A named SQL condition on the text and its measures under which a text is unusable."""

    name: str
    fails: str


class MeasuredRule(NamedTuple):
    """A rule with the share of sampled texts it fails and its seconds over the sample."""

    rule: Rule
    rejected: float
    seconds: float


DEFAULT_RULES = [
    Rule("few words", "n_words < 10"),
    Rule("repeated passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("repeated lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("word length", "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words"),
    Rule("capitals", r"regexp_count(text, r'\p{Lu}') > 0.4 * word_chars"),
    Rule("digits", r"regexp_count(text, r'\p{Nd}') > 0.3 * word_chars"),
    Rule("punctuation", r"regexp_count(text, r'\p{P}') > 0.2 * word_chars"),
    Rule(
        "words without letters",
        r"regexp_count(text, r'(?<![^\x20\x09-\x0D])[^\p{L}\x20\x09-\x0D]+(?![^\x20\x09-\x0D])') > 0.3 * n_words",
    ),
    Rule("unfinished lines", r"regexp_count(text, r'(?m)(\.\.\.|…)[\x20\x09\r]*$') > 0.3 * n_lines"),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of five words which the text holds at least twice.

    Runs are compared by 64-bit hashes.  Only texts with two equal hashes are sorted to find where they are.
    """
    count = F.size(words)
    runs = F.transform(F.sequence(F.lit(0), count - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(hashes: Column) -> Column:
        places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(found: Column) -> Column:
            same = F.filter(found, lambda x, i: F.coalesce(F.get(found, i - 1)["h"] == x["h"], F.lit(False))
                            | F.coalesce(F.get(found, i + 1)["h"] == x["h"], F.lit(False)))
            start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
            return F.aggregate(
                F.sort_array(F.transform(same, lambda x: x["i"])), start,
                lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
            )["n"]

        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(places, repeated)).otherwise(0)

    return F.when(count >= WINDOW, _let(runs, covered)).otherwise(0)


def measure_texts(docs: DataFrame) -> DataFrame:
    """The documents with the measures of their whole texts.

    ``n_words`` and ``word_chars`` (characters in words, which are runs of characters other than
    ASCII white space), ``n_symbols`` (``#*$%&|<>``), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words`` (words in a run of five
    that occurs at least twice).  All are 0 for NULL, empty and blank texts.  A column of
    the same name is replaced; all others stay.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        return F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
                        _repeated_words(w).alias("n_repeat_words"))

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))

    measured = docs.withColumns({"_words": _let(words, of_words), "_lines": _let(lines, of_lines)})
    found = {c: F.col(f"_words.{c}") for c in ("n_words", "word_chars", "n_repeat_words")}
    found |= {c: F.col(f"_lines.{c}") for c in ("n_lines", "n_dup_lines")}
    found["n_symbols"] = F.regexp_count(text, F.lit(r"[#*$%&|<>]"))
    return measured.withColumns({c: v.cast("long") for c, v in found.items()}).drop("_words", "_lines")


def _fails(rule: Rule) -> Column:
    return F.coalesce(F.expr(rule.fails), F.lit(False))


def order_rules(docs: DataFrame, rules: list[Rule] = DEFAULT_RULES, sample_rows: int = SAMPLE_ROWS) -> list[MeasuredRule]:
    """The rules in the order of texts failed per second, measured over about ``sample_rows`` texts.

    The sample only sets the order, so its size bounds nothing but the precision of the estimates.
    """
    total = docs.count()
    if not total:
        return [MeasuredRule(r, 0.0, 0.0) for r in rules]
    with scratch_scope():
        share = min(1.0, sample_rows / total)
        sample = stage(measure_texts(docs.select("text").sample(share, 7)), "rule_sample")
        size = max(sample.count(), 1)

        def seconds_and_fails(condition: Column) -> tuple[float, int]:
            began = time.perf_counter()
            fails = sample.agg(F.count_if(condition)).first()[0]
            return time.perf_counter() - began, fails

        # Reading the texts costs the same for every rule; the first run also compiles.
        reading = min(seconds_and_fails(F.length("text") < 0)[0] for _ in range(3))
        measured = []
        for rule in rules:
            runs = [seconds_and_fails(_fails(rule)) for _ in range(2)]
            cost = max(min(s for s, _ in runs) - reading, 1e-4)
            measured.append(MeasuredRule(rule, runs[0][1] / size, cost))
    return sorted(measured, key=lambda m: (-m.rejected / m.seconds, m.seconds))


def apply_rules(measured_docs: DataFrame, rules: list[MeasuredRule]) -> DataFrame:
    """Measured documents with ``failed_rule``: the first rule of the cascade that fails them, else NULL.

    A ``CASE`` stops at its first true condition, so later rules are not evaluated for texts
    that an earlier one has failed.  A condition that is NULL fails nothing.
    """
    first, *others = rules
    cascade = F.when(_fails(first.rule), first.rule.name)
    for m in others:
        cascade = cascade.when(_fails(m.rule), m.rule.name)
    return measured_docs.withColumn("failed_rule", cascade)
