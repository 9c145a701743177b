"""Shared openings of conversations against a plain count over every opening."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tidemark.llm import prefix_trie as module
from tidemark.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, code long, path string, depth int"


def _expected(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for i, turns in conversations.items():
        turns = tuple(turns)
        ends[turns].append(i)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other)
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        rows.append((min(ids), len(node), parent, len(ids), len(children[node]), sum(not children[o] for o in below), saved, digest))
    return sorted(rows, key=repr)


def _table(spark, conversations):
    rows = [(i, n, role, text, 1, "x", 2) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURNS)


@pytest.mark.parametrize("trees", [1, 7])
def test_every_opening_is_counted(spark, monkeypatch, trees):
    monkeypatch.setattr(module, "_IDS_TOGETHER", 50)
    rng = random.Random(trees)
    turns = [("user", "Hello there."), ("user", "Why  is\tthat?"), ("assistant", "Yes"), ("", "")]
    conversations = {i * 3 - 60: [rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 6]))] for i in range(400)}
    conversations |= {5000 + i: turns * 3 for i in range(200)}  # many copies of one conversation
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    size = sum(len(turns) + 1 for turns in conversations.values())
    got = prefix_trie(_table(spark, conversations), ids, tree_turns=max(1, size // trees // 8)).collect()
    assert sorted(map(tuple, got), key=repr) == _expected(conversations)


def test_an_opening_that_ends_one_tree_and_goes_on_in_the_next(spark):
    one = ("user", "a b c")
    conversations = {i: [one] * i for i in range(12)}
    got = prefix_trie(_table(spark, conversations), spark.range(12).toDF("conv_id"), tree_turns=4).collect()
    assert sorted(map(tuple, got), key=repr) == _expected(conversations)


def test_nulls_and_repeated_numbers(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (2, 5, "user", "first"), (2, 6, "", ""), (3, 1, "a", "x"), (3, 1, "a", "x")]
    got = prefix_trie(spark.createDataFrame([(*r, None, None, None) for r in rows], TURNS)).collect()
    plain = {1: [("user", "first"), ("", "")], 2: [("user", "first"), ("", "")], 3: [("a", "x"), ("a", "x")]}
    assert sorted(map(tuple, got), key=repr) == _expected(plain)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
