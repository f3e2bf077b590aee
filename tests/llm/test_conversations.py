"""Repairs of conversations against all possible edits. All chat turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

from stayflow.llm.conversations import find_repairs, repair_conversations, repair_digests

SCHEMA = "conv_id bigint, turn bigint, role string, text string, lang string"
NAMES = {"u": "user", "a": "assistant"}


def every_repair(turns):
    """(cost, letters, turns) of all edits that leave a well-formed conversation."""
    choices = []
    for role, text, fault in turns:
        extra = 5 if fault == "truncated" else 0
        options = [(2, "D", [])]
        if fault not in ("blank", "duplicate"):
            options += [(extra, "K", [(role, text)])] + [(extra + 1, "R", [(name, text)]) for name in NAMES.values()]
        choices += [[(0, "", [])] + [(5, "I", [(name, "")]) for name in NAMES.values()], options]
    choices.append([(0, "", [])] + [(5, "I", [(name, "")]) for name in NAMES.values()])
    for path in itertools.product(*choices):
        kept = [turn for _, _, part in path for turn in part]
        if re.fullmatch("(s?(ua)+)?", "".join((role or "?")[0] for role, _ in kept)):
            yield sum(cost for cost, _, _ in path), "".join(letter for _, letter, _ in path), kept


def with_faults(turns):
    seen, found = set(), []
    for role, text in turns:
        stripped = (text or "").strip(" \t\n\v\f\r")
        found.append((role, text or "", "blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else ""))
        seen.add((role, text))
    return found


def test_repairs_are_the_cheapest_of_all(spark):
    rng = random.Random(2)
    roles, texts = ["user", "user", "assistant", "assistant", "system", "tool", None], ["Hi.", "Hi.", "Why? ", "cut o", "", None, "\t"]
    conversations = {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 5))] for i in range(150)}
    rows = [(i, n, role, text, "x") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    digests = {r.conv_id: r for r in repair_digests(frame).collect()}
    repaired = {}
    for r in repair_conversations(frame).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert digests.keys() == conversations.keys()
    for i, turns in conversations.items():
        cost, audit, kept = min(every_repair(with_faults(turns)), key=lambda repair: repair[:2])
        assert (digests[i].cost, digests[i].audit, repaired.get(i, [])) == (cost, audit, kept)
        assert digests[i].repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()


def test_faults_and_gaps_are_counted(spark):
    rows = [(1, 2, "user", "A.", "x"), (1, 2, "user", "A.", "x"), (1, 5, "assistant", "b", "x"), (1, 7, "assistant", " ", "x"), (1, None, "system", "S.", "x"),
            (2, None, "user", "A.", "x"), (None, 0, "user", "A.", "x"), (None, 1, "assistant", "B.", "x")]
    got = {r.conv_id: tuple(r)[1:] for r in find_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (3, 1, 1, 1, 2, 8, "RRDDD"), 2: (0, 0, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}


def test_a_very_long_conversation_is_repaired_in_blocks(spark):
    turns = [(7, n, "user" if n % 2 == 0 or n == 9_001 else "assistant", f"Turn {n}.", "x") for n in range(12_000)] + [(8, 0, "system", "Only me.", "x")]
    got = {r.conv_id: r for r in find_repairs(spark.createDataFrame(turns, SCHEMA).repartition(4)).collect()}
    assert (got[7].cost, got[7].audit, got[7].illegal, got[7].gaps) == (1, "K" * 9_001 + "R" + "K" * 2_998, 2, 0)
    assert (got[8].cost, got[8].audit) == (2, "D")


def test_an_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_digests(empty).count() == repair_conversations(empty).count() == 0
