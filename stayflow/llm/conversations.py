"""Repair of conversations: the cheapest edits that make roles alternate and drop empty, repeated and cut-off turns.

A repaired conversation is empty or has an optional system turn followed by
pairs of a user and an assistant turn.  Turns are kept, given another role or
deleted, and empty ones are inserted.  The edits are a path through a graph
whose nodes are (turn, role of the last turn kept).  A path weighs one large
integer: its high digits are the cost, its low digits the letters of its
edits at fixed places from the left, with zeros after the end.  The smallest
integer is therefore the cheapest repair and, among equally cheap ones, the
first in the alphabet, and plain dynamic programming finds it.

Conversations may have any length.  Turns are spread over tasks in order, so
a very long conversation is cut into blocks.  A block's cheapest paths, one
for each role before and after it, are edges like those of a single turn, so
the same search combines blocks.  Texts don't take part in it: they are read
again, in order and one at a time, when the edits are applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.session import persist_shared

#: Edits in the order of their letters: delete a turn, insert an empty one, keep it, change its role.
DELETE, INSERT, KEEP, REROLE = LETTERS = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: Added for a turn that stays although its text is cut off.
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}
#: Initials of the roles that may follow the last one kept ("" at the start).
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Roles with which a repaired conversation may end.
ENDS = ("", "a")
LEGAL_PAIRS = ("su", "ua", "au")
BITS = 3
#: Turns or blocks that one search handles; longer conversations are searched in blocks of blocks.
SPAN = 64

_WHITE = r"\x20\x09-\x0D"


class Edge(NamedTuple):
    """Edits that lead from one last role to another; `code` has the letters' numbers in `BITS` bits each."""
    start: str
    end: str
    cost: int
    code: int
    size: int


def _after_insertion(edges: list[Edge]) -> list[Edge]:
    """`edges`, and each of them after an inserted turn."""
    number = LETTERS.index(INSERT) + 1
    return edges + [Edge(last, e.end, COSTS[INSERT] + e.cost, number << BITS * e.size | e.code, e.size + 1)
                    for last, roles in FOLLOWERS.items() for role in roles if role in ROLES for e in edges if e.start == role]


@lru_cache(maxsize=None)
def _turn_edges(role: str, fault: str) -> tuple[Edge, ...]:
    """What can happen to a turn with this initial (`?` for roles that can't stay) and fault."""
    def edge(start, end, letter, extra=0):
        return Edge(start, end, COSTS[letter] + extra, LETTERS.index(letter) + 1, 1)
    edges = [edge(last, last, DELETE) for last in FOLLOWERS]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        edges += [edge(last, role, KEEP, extra) for last, roles in FOLLOWERS.items() if role in roles]
        edges += [edge(last, new, REROLE, extra) for last, roles in FOLLOWERS.items() for new in roles if new in ROLES]
    return tuple(_after_insertion(edges))


#: What can happen after the last turn.
_CLOSING = tuple(_after_insertion([Edge(last, last, 0, 0, 0) for last in FOLLOWERS]))


def _cheapest(steps: list[tuple[Edge, ...]], ends: Iterable[str]) -> dict[str, Edge]:
    """For each role before the steps, the smallest path to one of `ends`."""
    width = BITS * sum(max(e.size for e in edges) for edges in steps)
    low = (1 << width) - 1
    best = {end: (0, end) for end in ends}
    for edges in reversed(steps):
        found: dict[str, tuple[int, str]] = {}
        for e in edges:
            if e.end in best:
                rest, end = best[e.end]
                weight = (e.cost + (rest >> width)) << width | e.code << width - BITS * e.size | (rest & low) >> BITS * e.size
                if e.start not in found or weight < found[e.start][0]:
                    found[e.start] = weight, end
        best = found
    paths = {}
    for start, (weight, end) in best.items():
        letters = weight & low
        size = (width - (letters & -letters).bit_length() + BITS) // BITS if letters else 0
        paths[start] = Edge(start, end, weight >> width, letters >> width - BITS * size, size)
    return paths


def _shortened(steps: list[tuple[Edge, ...]], most: int) -> list[tuple[Edge, ...]]:
    """At most `most` steps that stand for all given ones."""
    while len(steps) > most:
        steps = [tuple(path for end in FOLLOWERS for path in _cheapest(steps[i:i + SPAN], [end]).values()) for i in range(0, len(steps), SPAN)]
    return steps


@lru_cache(maxsize=20_000)
def _block_edges(turns: tuple[tuple[str, str], ...]) -> tuple[Edge, ...]:
    """A block's edges; many conversations have the same roles and faults."""
    return _shortened([_turn_edges(*turn) for turn in turns], 1)[0]


def _spell(path: Edge) -> str:
    return "".join(LETTERS[(path.code >> BITS * (path.size - 1 - i) & (1 << BITS) - 1) - 1] for i in range(path.size))


def _place(turn_col: str, role_col: str, text_col: str) -> list[Column]:
    """The order of a conversation's turns: by turn (NULL first), then by role and a fingerprint of the text."""
    return [F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")))).alias("print")]


_TURN_ORDER = ["turn", "role", "print"]


def _ordered_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns without their texts, in order over all tasks, with a number `at` and their first fault."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    light = turns.select(F.col(conv_col).alias("conv"), *_place(turn_col, role_col, text_col), (~text.rlike(f"[^{_WHITE}]")).alias("blank"),
                         (~text.rlike(rf"[.!?][{_WHITE}]*\z")).alias("open"))
    order = ["conv", *_TURN_ORDER]
    ordered = persist_shared(light.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    first = ordered.groupBy("conv", "role", "print").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("open"), "truncated").otherwise("")
    return ordered.join(first, "at", "left").select("at", "conv", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))


_BLOCK_SCHEMA = ("conv {conv}, at bigint, turns bigint, low bigint, high bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, first string, last string, "
                 "edges array<struct<start: string, end: string, cost: bigint, code: binary, size: bigint>>")
_REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _arrow_schema(spark_schema) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(spark_schema)


def _blocks(rows: Iterable[dict]) -> Iterator[dict]:
    """Counts and edges of each conversation's turns that lie in one task."""
    for conv, turns in groupby(rows, key=lambda r: r["conv"]):
        while block := [turn for _, turn in zip(range(SPAN * SPAN), turns)]:
            initials = [t["initial"] or "?" for t in block]
            numbers = {t["turn"] for t in block if t["turn"] is not None}
            faults = [t["fault"] for t in block]
            edges = _block_edges(tuple(zip(initials, faults)))
            yield {"conv": conv, "at": block[0]["at"], "turns": len(numbers), "low": min(numbers, default=None), "high": max(numbers, default=None),
                   **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
                   "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])), "first": initials[0], "last": initials[-1],
                   "edges": [e._replace(code=e.code.to_bytes(BITS * e.size // 8 + 1, "big"))._asdict() for e in edges]}


def _reports(rows: Iterable[dict]) -> Iterator[dict]:
    """One row for each conversation, from its blocks in order."""
    for conv, group in groupby(rows, key=lambda r: r["conv"]):
        blocks, steps = [], []
        for b in group:
            steps.append(tuple(Edge(e["start"], e["end"], e["cost"], int.from_bytes(e["code"], "big"), e["size"]) for e in b.pop("edges")))
            blocks.append(b)
        path = _cheapest([*_shortened(steps, SPAN), _CLOSING], ENDS)[""]
        seams = list(zip(blocks, blocks[1:]))
        numbered = [b for b in blocks if b["low"] is not None]
        shared = sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
        gaps = max(b["high"] for b in numbered) - min(b["low"] for b in numbered) + 1 - sum(b["turns"] for b in numbered) + shared if numbered else 0
        yield {"conv": conv, "gaps": gaps, **{name: sum(b[name] for b in blocks) for name in ("blank", "duplicate", "truncated")},
               "illegal": sum(b["illegal"] for b in blocks) + sum(a["last"] + b["first"] not in LEGAL_PAIRS for a, b in seams), "cost": path.cost, "audit": _spell(path)}


def _run(rows: DataFrame, work, schema: str) -> DataFrame:
    """Apply `work`, which turns dictionaries into others, to the rows of each task."""
    arrow = _arrow_schema(rows.sparkSession.createDataFrame([], schema).schema)
    return rows.mapInArrow(lambda batches: _batches(work(_rows(batches)), arrow), schema)


def find_repairs(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults and the cheapest repair of each conversation.

    Turns are taken by number, NULL first; those of one number by role and a
    fingerprint of their text.  A turn is `blank` without any character but
    white space, else a `duplicate` if an earlier one has the same role and
    text, else `truncated` unless it ends with a full stop, question or
    exclamation mark.  `gaps` counts numbers missing between the first and the
    last, `illegal` neighbours whose roles may not follow one another.
    `audit` has a letter for each edit in order: D (delete), I (insert), K
    (keep) and R (change the role).  NULL texts count as blank, NULL and empty
    roles as ones that can't stay; turns without a conversation's id form one
    conversation.
    """
    kind = turns.schema[conv_col].dataType.simpleString()
    ordered = _ordered_turns(turns, conv_col, turn_col, role_col, text_col)
    in_tasks = ordered.withColumn("task", F.shiftright("at", 33)).repartition("task").sortWithinPartitions("at").drop("task")
    blocks = _run(in_tasks, _blocks, _BLOCK_SCHEMA.format(conv=kind))
    report = _run(blocks.repartition("conv").sortWithinPartitions("conv", "at"), _reports,
                  f"conv {kind}, {', '.join(f'{name} bigint' for name in _REPORT)}, audit string")
    return report.withColumnRenamed("conv", conv_col)


def _repaired(rows: Iterable[dict]) -> Iterator[tuple[object, Iterator[tuple[str, str, str]]]]:
    """Each conversation's id with its repaired turns (edit, role, text); its audit is the first of its rows."""
    def turns(audit, group):
        last = ""
        for letter in audit:
            row = {} if letter == INSERT else next(group)
            if letter == DELETE:
                continue
            role = row["role"] if letter == KEEP else ROLES["a" if last == "u" else "u"]
            last = role[:1]
            yield letter, role, row.get("text") or ""
    for conv, group in groupby(rows, key=lambda r: r["conv"]):
        yield conv, turns(next(group)["text"], group)


def _with_audits(turns: DataFrame, repairs: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each conversation's audit followed by its turns, in order within one task, which reads them as a stream."""
    rows = turns.select(F.col(conv_col).alias("conv"), F.lit(1).alias("kind"), *_place(turn_col, role_col, text_col), F.col(text_col).alias("text"))
    audits = repairs.select(F.col(conv_col).alias("conv"), F.lit(0).alias("kind"), *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in _TURN_ORDER], F.col("audit").alias("text"))
    return rows.unionByName(audits).repartition("conv").sortWithinPartitions("conv", "kind", *_TURN_ORDER).select("conv", "role", "text")


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of all repaired conversations: id, `turn` from 0 without gaps, role, text and the `edit` that each comes from.

    See `find_repairs` for the rules.  Conversations of which nothing remains have no rows.
    """
    kind = turns.schema[conv_col].dataType.simpleString()
    names = conv_col, turn_col, role_col, text_col

    def work(rows):
        for conv, repaired in _repaired(rows):
            for number, (letter, role, text) in enumerate(repaired):
                yield {"conv": conv, "turn": number, "role": role, "text": text, "edit": letter}

    repaired = _run(_with_audits(turns, find_repairs(turns, *names), *names), work, f"conv {kind}, turn bigint, role string, text string, edit string")
    return repaired.toDF(*names, "edit")


def repair_digests(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """What `find_repairs` returns, and the SHA-256 digest of each repaired conversation, written as lines of `role:text`."""
    names = conv_col, turn_col, role_col, text_col
    kind = turns.schema[conv_col].dataType.simpleString()
    repairs = persist_shared(find_repairs(turns, *names))

    def work(rows):
        for conv, repaired in _repaired(rows):
            digest = hashlib.sha256()
            for number, (_, role, text) in enumerate(repaired):
                digest.update(f"{chr(10) if number else ''}{role}:{text}".encode())
            yield {"conv": conv, "repaired_sha256": digest.hexdigest()}

    digests = _run(_with_audits(turns, repairs, *names), work, f"conv {kind}, repaired_sha256 string")
    return repairs.join(digests, repairs[conv_col].eqNullSafe(digests["conv"])).drop("conv")
