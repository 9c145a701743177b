"""Repairs of conversations against every possible list of edits."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from tidemark.llm import turn_repair
from tidemark.llm.turn_repair import edited_turns, repair_report

TURNS = "conv_id long, turn long, role string, text string, edit string, occurrence int, fault string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def _faults(turns):
    seen, faults = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\f\r")
        blank, repeated = not bare, (role, text) in seen
        seen.add((role, text))
        faults.append("blank" if blank else "duplicate" if repeated else "truncated" if bare[-1] not in ".!?" else None)
    return faults


def _cheapest(turns):
    """(cost, audit, repaired lines) by trying all edits of every turn."""
    faults = _faults(turns)

    @cache
    def rest(i, last, inserted):
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []

        def take(cost, letter, line, nxt):
            if nxt:
                found.append((cost + nxt[0], letter + nxt[1], line + nxt[2]))

        speaker = NEXT[last]
        if inserted < 2:
            take(2, "I", (f"{NAMES[speaker]}:",), rest(i, speaker, inserted + 1))
        if i < len(turns):
            (role, text), fault = turns[i], faults[i]
            take(3, "D", (), rest(i + 1, last, 0))
            if fault in (None, "truncated"):
                extra = fault is not None
                if role[:1] == speaker or role[:1] == "s" and not last:
                    take(extra, "K", (f"{role}:{text}",), rest(i + 1, role[:1], 0))
                take(2 + extra, "R", (f"{NAMES[speaker]}:{text}",), rest(i + 1, speaker, 0))
        return min(found) if found else None

    return rest(0, "", 0)


def _made_up(rng, size):
    """Turns made up for the test, with blanks, repeats and texts without an end."""
    roles = ["user", "assistant", "user", "assistant", "system", ""]
    return [(rng.choice(roles), rng.choice(["Hi.", "Why?", "Well", " \t", "", f"{rng.random()}.", f"{rng.random()}!"])) for _ in range(size)]


def _expected(turns):
    cost, audit, lines = _cheapest(turns)
    faults = _faults(turns)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return (*counts, sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_are_the_cheapest_and_first_of_all(spark):
    rng = random.Random(3)
    conversations = {i: _made_up(rng, 1 + i % 12) for i in range(300)}
    rows = [(i, n, *turn, "x", 5, "y") for i, turns in conversations.items() for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert len(got) == len(conversations)
    for i, turns in conversations.items():
        assert tuple(got[i])[2:] == _expected(turns), turns
        assert got[i].gaps == 0


def _repaired(turns):
    repair, edits = turn_repair._Repair(), []
    for fault, turn in zip(_faults(turns), turns, strict=True):
        edits += repair.add((fault, *turn))
    return edits + repair.finish(), repair


def test_long_conversation_is_settled_on_the_way(monkeypatch):
    rng = random.Random(4)
    turns = _made_up(rng, 150)
    whole, _ = _repaired(turns)
    monkeypatch.setattr(turn_repair, "_BLOCK", 8)
    settled, repair = _repaired(turns)
    assert settled == whole
    assert "".join(edit for edit, *_ in settled) == _cheapest(tuple(turns))[1]
    assert repair.start.length == 0 and not repair.waiting


def test_equal_hashes_are_verified(monkeypatch):
    monkeypatch.setattr(turn_repair, "_MODULUS", 1)  # every hash is 0
    rng = random.Random(5)
    for _ in range(50):
        turns = _made_up(rng, 9)
        edits, _ = _repaired(turns)
        assert "".join(edit for edit, *_ in edits) == _cheapest(tuple(turns))[1]


def test_null_numbers_gaps_and_conversations_without_turns(spark):
    rows = [
        (1, 7, "assistant", "Yes."), (1, 3, "user", "Sure?"), (1, None, "system", "Be brief."), (1, 3, "user", "Sure?"),
        (2, None, None, None), (3, 9_007_199_254_740_993, "user", "One."), (3, 9_007_199_254_740_995, "assistant", "Two."),
    ]
    turns = spark.createDataFrame([(*r, None, None, None) for r in rows], TURNS)
    named = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,)], "conv_id long")
    got = {r.conv_id: r for r in repair_report(turns, named).collect()}
    assert (got[1].gaps, got[1].duplicate, got[1].audit) == (3, 1, "KKDK")
    assert (got[2].gaps, got[2].blank, got[2].audit) == (0, 1, "D")
    assert (got[3].gaps, got[3].cost) == (1, 0)
    assert tuple(got[4]) == (4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    edits = [tuple(r) for r in edited_turns(turns.where("conv_id = 1")).collect()]
    assert edits[0] == (1, None, "K", None, "system", "system", "Be brief.")
    assert edits[2] == (1, 3, "D", "duplicate", "user", "user", "Sure?")


@pytest.mark.parametrize("operator", [edited_turns, repair_report])
def test_no_turns(spark, operator):
    assert operator(spark.createDataFrame([], TURNS)).count() == 0
