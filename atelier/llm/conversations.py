"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A conversation should read: perhaps a system turn, then pairs of a user and an assistant
turn; it may also be empty.  As a grammar::

    conversation -> nothing | pairs
    pairs        -> user assistant | system user assistant | pairs user assistant

A generalised LR parser reads the turns and, next to keeping a turn, tries to delete it,
to give it another role, and to insert an empty turn, each at a cost.  All parses share
one graph of stacks.  Parses with the same symbol on top go on alike, as every stack is
reduced to ``pairs`` once its pair is complete, so of these only the cheapest is kept
(among equal costs, the one whose list of edits is first in ASCII order).

Conversations of any length are handled.  All turns are put in order, in blocks of limited
size.  A block that begins inside a conversation is parsed from each symbol that may be
on top there, and the results of a conversation's blocks are then chained.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.session import stage

BLOCK_BITS = 12  # turns are parsed 4096 at a time
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}

# Symbols on top of a stack: an empty one, a system turn, a user turn, complete pairs.
EMPTY, SYSTEM, USER, PAIRS = "", "s", "u", "p"
TOPS = (EMPTY, SYSTEM, USER, PAIRS)
COMPLETE = (EMPTY, PAIRS)
# What a turn of each role puts on top; an assistant turn completes a pair, which is reduced at once.
SHIFT = {
    EMPTY: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": PAIRS},
    PAIRS: {"u": USER},
}

Parse = tuple[int, str]  # cost and list of edits


class Turn(NamedTuple):
    """What matters about a turn: the first letter of its role, and whether it must go or is cut off."""

    role: str
    must_go: bool
    truncated: bool


def _better(tops: dict[str, Parse], top: str, parse: Parse) -> bool:
    """Merge a parse into the one with the same top; tells whether it was better."""
    if top in tops and tops[top] <= parse:
        return False
    tops[top] = parse
    return True


def _with_inserts(tops: dict[str, Parse]) -> dict[str, Parse]:
    """Also the parses that go on with inserted turns."""
    waiting = list(tops)
    while waiting:
        top = waiting.pop()
        cost, edits = tops[top]
        for role in ROLES.keys() & SHIFT[top].keys():
            if _better(tops, SHIFT[top][role], (cost + COST[INSERT], edits + INSERT)):
                waiting.append(SHIFT[top][role])
    return tops


def parse_turns(turns: list[Turn], start: str = EMPTY) -> dict[str, Parse]:
    """The cheapest parse of some turns for each symbol that can be on top after them."""
    tops = _with_inserts({start: (0, "")})
    for turn in turns:
        after: dict[str, Parse] = {}
        for top, (cost, edits) in tops.items():
            _better(after, top, (cost + COST[DELETE], edits + DELETE))
            if turn.must_go:
                continue
            for role, shifted in SHIFT[top].items():
                edit = KEEP if role == turn.role else REROLE
                if edit == KEEP or role in ROLES:
                    _better(after, shifted, (cost + COST[edit] + TRUNCATED_COST * turn.truncated, edits + edit))
        tops = _with_inserts(after)
    return tops


def chain_parses(blocks: list[dict[str, dict[str, Parse]]]) -> list[tuple[str, int, str]]:
    """The cheapest way through the blocks of one conversation: each block's first top, cost and edits.

    Each block gives, for each top before it, the cheapest parse for each top after it.
    """
    tops: dict[str, tuple[int, list[str]]] = {EMPTY: (0, [])}
    steps: list[dict[str, str]] = []
    for block in blocks:
        after: dict[str, tuple[int, list[str]]] = {}
        came: dict[str, str] = {}
        for before, (cost, edits) in tops.items():
            for top, (more, new) in block[before].items():
                way = (cost + more, [*edits, new])
                if top not in after or (way[0], "".join(way[1])) < (after[top][0], "".join(after[top][1])):
                    after[top], came[top] = way, before
        tops = after
        steps.append(came)
    top = min((t for t in COMPLETE if t in tops), key=lambda t: (tops[t][0], "".join(tops[t][1])))
    edits = tops[top][1]
    starts = []
    for came in reversed(steps):
        top = came[top]
        starts.append(top)
    starts.reverse()
    return [(s, next(c for c, e in block[s].values() if e == new), new)
            for s, block, new in zip(starts, blocks, edits, strict=True)]


def repaired_turns(turns: list[tuple[str, str]], edits: str, top: str = EMPTY) -> Iterator[tuple[str, str]]:
    """Roles and texts after the edits; ``top`` is the symbol on top before them."""
    left = iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        letter = role[:1] if edit == KEEP else next(r for r in SHIFT[top] if r in ROLES)
        yield (role if edit == KEEP else ROLES[letter]), text
        top = SHIFT[top][letter]


# ---------------------------------------------------------------- Spark


class Repair(NamedTuple):
    """Stored turns in order with their faults, and the edits of each conversation's blocks."""

    turns: DataFrame
    edits: DataFrame


def find_repairs(conversations: DataFrame) -> Repair:
    """Find the faults of all conversations and their cheapest repair.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are taken in the order of ``turn`` (NULL first), then role and text.  A turn's
    ``fault`` is the first that holds: ``blank`` (nothing but ASCII white space, or NULL),
    ``duplicate`` (an earlier turn of the conversation has the same role and text) or
    ``truncated`` (it does not end in ``.``, ``!`` or ``?``).  Blank and repeated turns are always
    deleted.  Turns with a NULL or unknown role can be deleted or get another role.  Turns
    without a ``conv_id`` form one conversation.
    """
    order = ["conv_id", "turn", "role", "text"]
    tasks = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ranges of all four columns split a conversation that is longer than a task's share.
    ordered = stage(
        conversations.select(*order).repartitionByRange(tasks, *order).sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()),
        "ordered_turns",
    )
    known = F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\v\f\r"))
    first = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    fault = (
        F.when(known == "", "blank").when(F.col("first").isNull(), "duplicate")
        .when(~F.right(known, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    turns = stage(
        ordered.join(first.select("place", F.lit(True).alias("first")), "place", "left").select(
            *order, "place", F.shiftright("place", BLOCK_BITS).alias("block"), fault.alias("fault")),
        "turns_with_faults",
    )
    id_type = turns.schema["conv_id"].dataType.simpleString()
    edits = f"conv_id {id_type}, block long, top string, cost long, edits string, illegal long"
    path = "array<struct<start: string, top: string, cost: long, edits: string>>"
    blocks = f"{edits}, edge boolean, first string, last string, paths {path}"
    parsed = turns.select("conv_id", "place", "block", F.left("role", F.lit(1)).alias("role"), "fault")
    parsed = stage(parsed.groupBy("block").applyInPandas(_parse_block, blocks), "parsed_blocks")
    chained = parsed.where("edge").groupBy("conv_id").applyInPandas(_chain, edits)
    names = ["conv_id", "block", "top", "cost", "edits", "illegal"]
    return Repair(turns, stage(parsed.where(~F.col("edge")).select(*names).unionByName(chained), "edits"))


def _runs(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows of each conversation of a block, in order; rows without an id are one conversation."""
    frame = frame.sort_values("place")
    ids = frame["conv_id"]
    new = (ids != ids.shift()) & ~(ids.isna() & ids.shift().isna())
    new.iloc[0] = True
    for _, rows in frame.groupby(new.cumsum(), sort=False):
        yield rows


def _legal(before: str, role: str) -> bool:
    return before + role in ("su", "ua", "au")


def _parse_block(frame: pd.DataFrame) -> pd.DataFrame:
    """Parse each conversation of a block; the first and last one may go on in other blocks."""
    out = []
    runs = list(_runs(frame))
    for n, rows in enumerate(runs):
        roles = [r if isinstance(r, str) else "" for r in rows["role"]]
        turns = [Turn(r, f in ("blank", "duplicate"), f == "truncated") for r, f in zip(roles, rows["fault"], strict=True)]
        edge = n in (0, len(runs) - 1)
        parses = {start: parse_turns(turns, start) for start in (TOPS if edge else (EMPTY,))}
        cost, edits = min(p for top, p in parses[EMPTY].items() if top in COMPLETE)
        paths = [(start, top, c, e) for start, found in parses.items() for top, (c, e) in found.items()] if edge else []
        illegal = sum(not _legal(a, b) for a, b in zip(roles, roles[1:]))
        out.append((rows["conv_id"].iloc[0], rows["block"].iloc[0], EMPTY, cost, edits, illegal, edge, roles[0], roles[-1],
                    [dict(zip(("start", "top", "cost", "edits"), p, strict=True)) for p in paths]))
    names = ["conv_id", "block", "top", "cost", "edits", "illegal", "edge", "first", "last", "paths"]
    return pd.DataFrame(out, columns=names).astype({"conv_id": frame["conv_id"].dtype})


def _chain(frame: pd.DataFrame) -> pd.DataFrame:
    """Choose the edits of all blocks of one conversation together."""
    frame = frame.sort_values("block")
    blocks = []
    for paths in frame["paths"]:
        found: dict[str, dict[str, Parse]] = {}
        for p in paths:
            found.setdefault(p["start"], {})[p["top"]] = (int(p["cost"]), p["edits"])
        blocks.append(found)
    way = chain_parses(blocks)
    between = [int(not _legal(a, b)) for a, b in zip(frame["last"], frame["first"].iloc[1:])] + [0]
    return pd.DataFrame({
        "conv_id": frame["conv_id"], "block": frame["block"], "top": [w[0] for w in way], "cost": [w[1] for w in way],
        "edits": [w[2] for w in way], "illegal": frame["illegal"] + between,
    })


def repaired_conversations(repair: Repair) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, their order as ``block`` and ``number``, ``role``, ``text``."""
    id_type = repair.turns.schema["conv_id"].dataType.simpleString()

    def write(turns: pd.DataFrame, edits: pd.DataFrame) -> pd.DataFrame:
        chosen = {None if pd.isna(e.conv_id) else e.conv_id: e for e in edits.itertuples()}
        out = []
        for rows in _runs(turns):
            conv_id = rows["conv_id"].iloc[0]
            e = chosen[None if pd.isna(conv_id) else conv_id]
            pairs = [(r or "", t or "") for r, t in zip(rows["role"], rows["text"], strict=True)]
            out += [(conv_id, e.block, len(out) + n, *turn) for n, turn in enumerate(repaired_turns(pairs, e.edits, e.top))]
        frame = pd.DataFrame(out, columns=["conv_id", "block", "number", "role", "text"])
        return frame.astype({"conv_id": turns["conv_id"].dtype, "block": "int64", "number": "int64"})

    return repair.turns.groupBy("block").cogroup(repair.edits.groupBy("block")).applyInPandas(
        write, f"conv_id {id_type}, block long, number long, role string, text string"
    )


def repair_summary(repair: Repair) -> DataFrame:
    """One row per conversation: its faults, and the cost and list of its edits.

    ``gaps`` counts the numbers missing between the lowest and highest turn (0 if all are NULL),
    ``illegal`` the neighbours whose roles may not follow each other; ``edits`` has a letter per
    edit in order: D(elete), I(nsert), K(eep), R(erole).
    """
    turns = repair.turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
    )
    in_order = F.sort_array(F.collect_list(F.struct("block", "edits")))
    edits = repair.edits.groupBy(F.col("conv_id").alias("_id")).agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(in_order, lambda x: x["edits"]), "").alias("edits"),
    )
    return turns.join(edits, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as ``role:text`` lines; those without turns have no row.

    The turns of a conversation pass through one task, which keeps nothing but the digest so far.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "block", "number"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, schema = None, None, None
        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), pa.field("sha256", pa.string())])
            ids, digests = [], []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if state is None or conv_id != current:
                    if state is not None:
                        ids.append(current)
                        digests.append(state.hexdigest())
                    current, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, schema[0].type), pa.array(digests, pa.string())], schema=schema)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], schema[0].type), pa.array([state.hexdigest()])], schema=schema)

    return turns.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(digest, f"conv_id {id_type}, sha256 string")
