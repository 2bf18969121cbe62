"""Conversation repair against a search over all lists of edits, in blocks of every size."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from atelier.llm import conversations as cv

SCHEMA = "conv_id long, turn int, role string, text string, block string, fault int"


def cheapest(turns: list[cv.Turn]) -> tuple[int, str]:
    """The cheapest edits by a search that tries them in order of cost, then ASCII order."""
    waiting = [(0, "", 0, "")]
    done = set()
    while waiting:
        cost, edits, i, roles = heapq.heappop(waiting)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        state = (i, roles[-1:], len(roles) == 1)
        if state in done:
            continue
        done.add(state)
        nexts = [(3, "I", 0, r) for r in "ua"]
        if i < len(turns):
            t = turns[i]
            nexts.append((4, "D", 1, ""))
            if not t.must_go:
                more = 3 * t.truncated
                nexts += [(more, "K", 1, t.role)] + [(3 + more, "R", 1, r) for r in "ua"]
        for more, edit, step, role in nexts:
            if (role or edit == "D") and re.fullmatch("(s?(ua)*u?)?", roles + role):
                heapq.heappush(waiting, (cost + more, edits + edit, i + step, roles + role))
    raise AssertionError("every conversation can be repaired by deleting all turns")


def made_up(seed: int, most: int) -> list[cv.Turn]:
    draw = random.Random(seed)
    return [cv.Turn(draw.choice("suuaax"), draw.random() < 0.15, draw.random() < 0.2) for _ in range(draw.randint(0, most))]


def test_parse_is_the_cheapest_of_all():
    for seed in range(400):
        turns = made_up(seed, 9)
        found = cv.parse_turns(turns)
        assert min(p for top, p in found.items() if top in cv.COMPLETE) == cheapest(turns), turns


@pytest.mark.parametrize("size", [1, 2, 5])
def test_blocks_chain_to_the_same_parse(size):
    for seed in range(150):
        turns = made_up(seed, 14)
        parts = [turns[i : i + size] for i in range(0, len(turns), size)]
        way = cv.chain_parses([{top: cv.parse_turns(p, top) for top in cv.TOPS} for p in parts])
        whole = min(p for top, p in cv.parse_turns(turns).items() if top in cv.COMPLETE)
        assert (sum(c for _, c, _ in way), "".join(e for *_, e in way)) == whole
        texts = [({"s": "system", "u": "user", "a": "assistant", "x": "tool"}[t.role], str(i)) for i, t in enumerate(turns)]
        places = [texts[i : i + size] for i in range(0, len(turns), size)]
        pieces = [r for p, (top, _, edits) in zip(places, way, strict=True) for r in cv.repaired_turns(p, edits, top)]
        assert pieces == list(cv.repaired_turns(texts, whole[1]))
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in pieces))


def rows() -> list[tuple]:
    """Conversations made up for the test: long ones, repeats, NULLs in every column, unknown roles."""
    draw = random.Random(11)
    out = []
    for conv_id in [*range(40), None]:
        for turn in range(draw.randint(1, 9) if conv_id != 7 else 60):
            text = draw.choice(["Yes.", "Why?", "cut off", " ", None, "é!  \n", f"Turn {turn}."])
            role = draw.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            out.append((conv_id, draw.choice([turn, turn, turn, None]), role, text, "theirs", 1))
    return out + out[:9]


def expected(turns: list[tuple]) -> tuple:
    def order(r):
        return [(v is not None, v if v is not None else 0) for v in r[1:4]]

    turns = sorted(turns, key=order)
    seen, judged, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text, *_ in turns:
        known = re.sub(r"[\x20\x09-\x0D]+$", "", text or "")
        fault = ("blank" if not known else "duplicate" if (role, text) in seen
                 else "truncated" if known[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        judged.append(cv.Turn((role or "")[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, edits = cheapest(judged)
    roles = [t.role for t in judged]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    numbers = {r[1] for r in turns if r[1] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    lines = [f"{r}:{t}" for r, t in cv.repaired_turns([(r[2] or "", r[3] or "") for r in turns], edits)]
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
    return gaps, *counts.values(), illegal, cost, edits, digest


@pytest.mark.parametrize("bits", [12, 2])
def test_whole_table_equals_plain_python(spark, monkeypatch, bits):
    monkeypatch.setattr(cv, "BLOCK_BITS", bits)
    table = spark.createDataFrame(rows(), SCHEMA).repartition(4)
    repair = cv.find_repairs(table)
    digests = {r[0]: r[1] for r in cv.conversation_digests(cv.repaired_conversations(repair)).collect()}
    got = {
        r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["edits"],
                       digests.get(r["conv_id"]))
        for r in cv.repair_summary(repair).collect()
    }
    groups: dict = {}
    for r in rows():
        groups.setdefault(r[0], []).append(r)
    assert got == {i: expected(turns) for i, turns in groups.items()}


def test_no_conversations(spark):
    repair = cv.find_repairs(spark.createDataFrame([], SCHEMA))
    assert cv.repair_summary(repair).count() == 0
    assert cv.conversation_digests(cv.repaired_conversations(repair)).count() == 0
