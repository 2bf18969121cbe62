"""Every corpus operator on small rows built here, odd ones included, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from atelier.llm import decontamination, fingerprints, html, language, quality, text
from atelier.llm.line_dedup import drop_repeated_lines
from atelier.llm.mixing import balance, mix_sources
from atelier.llm.near_duplicates import near_duplicates
from atelier.llm.repeated_passages import drop_repeated_passages
from atelier.llm.sharding import balanced_shards

SCHEMA = "doc_id long, text string, lang string, source string, component long, row string, place int"


def prose(words: int, seed: int, letters: str = "abcdefghij") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


def edited(value: str, every: int) -> str:
    return " ".join("new" if i % every == every - 1 else w for i, w in enumerate(value.split(" ")))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts made up for the test: copies, edits, a very long one, ties, NULLs and empty ones."""
    base = prose(300, 1)
    texts = [base, base, base.upper(), edited(base, 60), edited(base, 50), edited(base, 6), prose(300, 2)]
    texts += [None, "", "   \n ", "one", "one", "été", "42 !?", "ab " * 400, prose(30_000, 3), prose(40, 4) + "\n" + base]
    texts += [prose(80, 5) + " " + base[:900] + " " + prose(80, 6), "x\n\nx", "x"]
    sources = ["a", None, "b", "", "c"]
    return [(i * 3, t, "en" if i % 2 else None, sources[i % 5], 7, "r", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(value: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(docs, rows, nothing, size):
    sets = {r[0]: shingles(r[1], size) for r in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[a] < group[b]:
                    group[b], changed = group[a], True
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, size).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_duplicates(nothing).count() == 0


def test_rows_without_an_id_and_repeated_rows_come_back(spark):
    same = prose(50, 9)
    frame = spark.createDataFrame([(None, same), (4, same), (4, same), (2, same)], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.component_id, r.kept) for r in near_duplicates(frame).collect())
    assert got == [(-1, None, True), (2, 2, True), (4, 2, False), (4, 2, False)]


def test_repeated_passages_match_a_count_of_all_strings(docs, rows, nothing):
    data = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(d[i : i + 400] for d in data.values() for i in range(len(d) - 399))
    got = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    for doc_id, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if seen[d[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        left = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert (got[doc_id].n_removed, got[doc_id].n_spans) == (sum(gone), spans), doc_id
        assert got[doc_id].kept_sha256 == hashlib.sha256(left).hexdigest()
    assert sum(r.n_removed for r in got.values()) > 5000
    assert drop_repeated_passages(nothing).count() == 0


def test_repeated_lines_keep_the_first_occurrence(spark, nothing):
    line = prose(500, 11)
    frame = spark.createDataFrame(
        [(1, f"{line}\n\nfirst"), (2, f"own\n  {line.upper()} \nfirst"), (3, edited(line, 400)), (4, None), (5, ""), (6, "first")],
        "doc_id long, text string",
    )
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in drop_repeated_lines(frame).collect()}
    assert got[1] == (3, 0, f"{line}\n\nfirst")
    assert got[2] == (3, 2, "own")
    assert got[3] == (1, 1, "")
    assert got[4] == (0, 0, None)
    assert got[5] == (1, 0, "")
    assert got[6] == (1, 1, "")
    assert drop_repeated_lines(nothing).count() == 0


def test_rows_that_share_an_id_lose_only_their_own_repeated_lines(spark):
    seen, alone = "a line that everybody has seen", "only here, quite unlike all others"
    rows = [(3, seen, 1), (4, alone, 1), (4, seen, 1), (5, alone + " twice over", 1), (5, alone + " twice over", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row int")
    got = sorted((r.doc_id, r.text) for r in drop_repeated_lines(frame).collect())
    assert got == [(3, seen), (4, ""), (4, alone), (5, alone + " twice over"), (5, alone + " twice over")]


@pytest.mark.parametrize("words", [10, 20, 30])
def test_lines_with_one_changed_word_are_near_copies(spark, words):
    lines = [prose(words, 1000 * words + i).split(" ") for i in range(60)]
    changed = [[*line[: i % words], line[i % words][:-1] + "z", *line[i % words + 1 :]] for i, line in enumerate(lines)]
    frame = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines + changed)], "doc_id long, text string")
    assert {r.doc_id for r in drop_repeated_lines(frame).collect() if r.n_removed} == set(range(60, 120))


def test_long_lines_may_differ_by_the_same_share_as_short_ones(spark):
    line = prose(6000, 12)
    frame = spark.createDataFrame([(1, line), (2, edited(line, 60)), (3, edited(line, 3))], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in drop_repeated_lines(frame).collect()} == {1: 0, 2: 1, 3: 0}


def test_fingerprints_of_neighbours(docs, rows, nothing):
    got = {r.doc_id: r for r in fingerprints.fingerprint_neighbours(docs).collect()}
    order = sorted(rows, reverse=True)
    for i, row in enumerate(order):
        own, after = row[1] or "", order[(i + 1) % len(order)][1] or ""
        n = len(own) // 3
        new = own[: len(own) - n] + after[:n]
        assert got[row[0]].edited_sha256 == hashlib.sha256(new.encode()).hexdigest()
        for value, other in ((got[row[0]].near_edited, new), (got[row[0]].near_next, after)):
            a, b = shingles(own, 5), shingles(other, 5)
            assert abs(value - (len(a & b) / len(a | b) if a | b else 1)) < 0.2
    assert got[0].fingerprint == got[3].fingerprint
    assert fingerprints.fingerprint_neighbours(nothing).count() == 0


def test_sketches_merge_and_estimate():
    left, right = (np.frombuffer(prose(4000, s).encode(), np.uint8) for s in (21, 22))
    both = np.concatenate([left, right])
    a, b, whole = (fingerprints.sketch(d, 1) for d in (left, right, both))
    glued = text.word_hashes(both[len(left) - 8 : len(left) + 8])
    assert len(np.setxor1d(fingerprints.merge(a, b), whole)) <= 2 * len(glued)
    assert (fingerprints.decode(fingerprints.encode(a)) == a).all()
    true = len(set(left.tobytes().split()))
    assert abs(fingerprints.distinct_shingles(a) / true - 1) < 0.3
    assert fingerprints.containment(a, whole) > 0.9


def test_test_items_inside_long_documents(spark, nothing):
    items = {1: prose(30, 31), 2: prose(55, 32), 3: "two words", 4: None, 5: prose(400, 33), 6: ""}
    held = {
        10: prose(9000, 40) + " " + items[1].upper() + ", " + prose(9000, 41),
        11: items[2],
        12: "Two words.",
        13: "these two words are not alone",
        14: None,
        15: prose(700, 42) + " " + edited(items[5], 80) + " " + prose(9, 43),
        16: " ".join(items[2].split()[:25]) + " " + prose(90, 44),
    }
    found = decontamination.find_test_items(
        spark.createDataFrame(list(held.items()), "doc_id long, text string"),
        spark.createDataFrame(list(items.items()), "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(10, 1), (11, 2), (12, 3), (15, 5)}
    assert decontamination.find_test_items(nothing, nothing.withColumn("item_id", F.col("doc_id"))).count() == 0


def test_mix_reaches_targets_in_whole_copies(docs, rows, nothing):
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    assert {r.doc_id: r["size"] for r in got} == size
    assert all(r.taken == r.copies * r["size"] and r.copies <= 3 for r in got)
    source = {r[0]: r[3] for r in rows}
    taken, target = Counter(), {}
    for r in got:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    # Made-up sources: the longest text bounds how near a source of few documents can come.
    for name, wanted in target.items():
        longest = max(size[i] for i, s in source.items() if s == name)
        assert abs(taken[name] - wanted) <= longest
    assert sorted(got) == sorted(mix_sources(docs.repartition(5)).collect())
    assert mix_sources(nothing).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark, docs, rows, nothing):
    frame = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('ab', cast(id % 997 as int))").alias("text"))
    got = balanced_shards(frame, 7).toPandas()
    loads = got.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() < 2100
    assert (got.groupby("text_crc32")["shard"].nunique() == 1).all()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    small = {r.doc_id: r for r in balanced_shards(docs, 4).collect()}
    assert all(small[r[0]]["size"] == len((r[1] or "").encode()) + 8 for r in rows)
    assert all(small[r[0]].text_crc32 == zlib.crc32((r[1] or "").encode()) for r in rows)
    assert balanced_shards(nothing, 4).count() == 0


def test_languages_are_told_apart(spark, docs, nothing):
    made = [(i, prose(40, i, "abcde " if i % 2 else "vwxyz"), "aa" if i % 2 else "zz") for i in range(200)]
    frame = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language.learn_languages(frame.where("doc_id < 120"))
    got = {r.doc_id: r for r in language.identify_languages(frame, model).collect()}
    assert all(got[i].lang_pred == name for i, _, name in made)
    odd = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert [odd[i].lang_pred for i in (21, 24, 27, 39)] == ["und"] * 4
    assert odd[36].lang_pred != "und"
    assert language.identify_languages(docs, language.learn_languages(nothing)).count() == len(odd)


def test_quality_on_held_out_texts(spark, docs, nothing):
    made = [(i, prose(60, i) if i % 3 else prose(60, i).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(400)]
    frame = spark.createDataFrame(made, "doc_id long, text string, quality int")
    model = quality.learn_quality(frame, frame.where("doc_id < 250"))
    got = {r.doc_id: r.score for r in quality.score_quality(frame, model).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(good) for i, _, good in made if i >= 250]) > 0.97
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    without = nothing.withColumn("quality", F.lit(1))
    assert {r.score >= 0.3 for r in quality.score_quality(docs, quality.learn_quality(docs, without)).collect()} == {True}


def test_pair_weights_equal_the_sum_over_all_pairs():
    draw = np.random.default_rng(3)
    machine = quality.FactorisationMachine(0.1, draw.normal(size=9), draw.normal(size=(9, 4)))
    places, values = np.array([1, 4, 6, 8]), np.array([0.5, 1.0, 0.2, 0.9])
    pairs = sum(
        machine.vectors[a] @ machine.vectors[b] * x * y
        for i, (a, x) in enumerate(zip(places, values, strict=True))
        for b, y in list(zip(places, values, strict=True))[i + 1 :]
    )
    raw = 0.1 + machine.weights[places] @ values + pairs
    assert machine.score(places, values) == pytest.approx(1 / (1 + np.exp(-raw)))


def tilted_rates(sizes: dict[int, int], target: float, most: float) -> dict[int, float]:
    """The rate of each length, min(most, exp(tilt * length)), by halving the range of the tilt."""

    def rates(tilt):
        return {size: min(most, float(np.exp(min(50.0, tilt * size)))) for size in sizes}

    low, high = -50.0, 50.0
    for _ in range(200):
        tilt = (low + high) / 2
        taken = sum(rate * size * sizes[size] for size, rate in rates(tilt).items())
        low, high = (tilt, high) if taken < target else (low, tilt)
    return rates(high)


def test_balance_tilts_rates_by_length_and_meets_targets(spark):
    # Made-up sources: documents by length, and the share of its words that each source should give.
    lengths = {1: {3: 50, 10: 40, 200: 5}, 2: {3: 50, 10: 40, 200: 5}, 3: {1: 9, 7: 30, 90: 2}, 4: {5: 10}, 5: {2: 3, 9: 4}}
    shares = {1: 0.3, 2: 1.7, 3: 3.0, 4: 2.2, 5: 1.0}
    rows = []
    for source, sizes in lengths.items():
        words = sum(size * n for size, n in sizes.items())
        rows += [(source, size, n, words, sum(sizes.values()), words * shares[source]) for size, n in sizes.items()]
    schema = "source_key long, size long, documents long, source_size long, source_documents long, target double"
    got = {(r.source_key, r["size"]): r.rate for r in balance(spark.createDataFrame(rows, schema), 3).collect()}
    for source, sizes in lengths.items():
        wanted = tilted_rates(sizes, sum(size * n for size, n in sizes.items()) * shares[source], 3)
        assert {size: got[source, size] for size in sizes} == pytest.approx(wanted, rel=1e-6)
    assert got[1, 3] > got[1, 10] > got[1, 200]
    assert got[2, 3] < got[2, 10] < got[2, 200] <= 3


def test_main_text_of_a_page(spark):
    # A page made up for the test.
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1><a href=/>x</a></header>
    <div class="cookie-notice">We use cookies on this site to make it better for all of you.</div>
    <main><article><header><h1>Title &amp; more</h1></header><p>First  para with <a href="/x">a link</a><br>in.
    <p>Short.</p><div class='ad'>Buy now</div><script>var t = "</p>";</script><!-- <p>no</p> -->
    <form><input name=a>Search here</form><blockquote>Quoted &lt;b&gt; text</blockquote></article>
    <section id="comments"><p>Great post! I really liked reading this and will return for more.</p></section></main>
    <footer>&copy; x</footer></body></html>"""
    frame = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "w", ""), (4, "v", "<p")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html.extract_main_text(frame).collect()}
    wanted = "Title & more\n\nFirst para with a link in.\n\nShort.\n\nQuoted <b> text"
    assert got == {1: (wanted, len(wanted)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


@pytest.mark.parametrize("element", ["article", "div"])
def test_short_article_text_before_links_is_main_text(element):
    # A page made up for the test.
    title, first, last = "A short title", "word " * 39 + "end.", "Thanks for reading."
    page = f"""<body><nav><a href=/>Home</a></nav><{element}><p>{first}</p><p>{last}</p></{element}>
    <footer><a href=/a>About us</a> <a href=/b>Contact</a></footer></body>"""
    assert html.main_text(page) == f"{first}\n\n{last}"
    titled = f"<article><h1>{title}</h1><p><a href=/me>By Some One</a></p><p>{first}</p></article>"
    assert html.main_text(titled) == f"{title}\n\n{first}"


PARAGRAPH = "Words of a paragraph that says something about the matter at hand, " * 3 + "and ends."


@pytest.mark.parametrize(
    "page",
    [
        '<div class="layout has-sidebar"><article><p>{}</article></div>',
        '<div class="sidebar"><main><p>{}</main><p>Beside it</div>',
        '<section class="related-work"><p>{}</p></section>',
        '<head><title>No end of the head</title><body><p>{}',
        '<main><p class="ad">Buy now<p>{}</main>',
        '<article><img width="5""><p>{}</p></article>',
        '<article><p>{}</p></article><article class="comment"><p>I have read this and like it very much.</p></article>',
        "<article><p>{}</p><button>Send <div>it</div></button></article>",
    ],
)
def test_wrappers_and_faulty_tags_leave_the_main_text(page):
    # Pages made up for the test.
    assert html.main_text(page.format(PARAGRAPH)) == PARAGRAPH


@pytest.mark.parametrize("part", ['<a "', '<a b="', "<a <", "<!-- ", "<script>", "<a href='x", "&amp", "<a class "])
def test_time_to_read_a_malformed_page_grows_with_its_length(part):
    # Malformed on purpose.  Time that grew with the square would take minutes.
    started = time.process_time()
    html.main_text("<p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - started < 5


def test_page_texts_of_empty_tables_repeated_rows_and_other_columns(spark):
    schema = "text string, page_id long, html string, url string, n_chars string"
    row = ("other", 1, f"<article><p>{PARAGRAPH}</article>", "u", "x")
    got = html.extract_main_text(spark.createDataFrame([row, row], schema)).collect()
    assert [tuple(r) for r in got] == [(1, "u", PARAGRAPH, len(PARAGRAPH))] * 2
    assert html.extract_main_text(spark.createDataFrame([], schema)).count() == 0
