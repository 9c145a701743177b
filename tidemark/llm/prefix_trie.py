"""The openings that conversations share, as a tree of turns.

Conversations that begin with the same turns can be stored, scored or trained on
with that opening only once.  Each distinct opening is a node of a tree; the
table of nodes says which conversations go through it and what sharing saves.

Turns are coded as numbers through a table of distinct turns.  The distinct
sequences of codes are sorted into ranges, so that shared openings lie
together, and each range becomes one ternary search tree.  Neighbouring ranges
have in common only nodes on the path of a range's first or last sequence.
These few are merged afterwards in Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import text_of, written

# Turns in one tree at most, give or take the sampling of ranges, and the fewest worth a tree of their own.
TREE_TURNS = 1 << 18
_FEWEST_TURNS = 1 << 14
# Neighbouring ids that are joined to one text before they reach the tree.
_IDS_TOGETHER = 4096
_WORD = r"[^\x20\x09-\x0D]+"
_NONE = -1

_NODES = {
    "shard": pa.int32(),
    "path": pa.binary(),
    "parent_path": pa.binary(),
    "depth": pa.int64(),
    "words": pa.int64(),
    "conv_id": pa.int64(),
    "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved_tokens": pa.int64(),
    "ends_sha256": pa.string(),
}


def _medians(size: int) -> Iterator[int]:
    """0 to ``size`` - 1, the middle of each stretch before its halves."""
    stretches = [(0, size)]
    while stretches:
        start, end = stretches.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            stretches += [(middle + 1, end), (start, middle)]


class _Tree:
    """A ternary search tree over sequences of turn codes, in parallel lists with the root at 0."""

    def __init__(self) -> None:
        self.code, self.parent, self.depth, self.words = [0], [_NONE], [0], [0]
        # The next turn's search tree, and its branches for smaller and larger codes.
        self.next, self.smaller, self.larger = [_NONE], [_NONE], [_NONE]
        self.members, self.first, self.ends = [0], [None], [None]

    def _add(self, code: int, parent: int, words: int) -> int:
        for column, value in (
            (self.code, code), (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.words, words),
            (self.next, _NONE), (self.smaller, _NONE), (self.larger, _NONE), (self.members, 0), (self.first, None), (self.ends, None),
        ):
            column.append(value)
        return len(self.code) - 1

    def insert(self, codes: list[int], words: list[int], members: int, first: int, ends: str) -> int:
        """Adds a sequence with the conversations that end there; returns its last node."""
        node = 0
        for code, count in zip(codes, words, strict=True):
            branch, at = self.next, node
            while branch[at] != _NONE:
                at = branch[at]
                if code == self.code[at]:
                    break
                branch = self.smaller if code < self.code[at] else self.larger
            else:
                branch[at] = at = self._add(code, node, count)
            node = at
        self.members[node], self.first[node], self.ends[node] = members, first, ends
        return node

    def paths(self, ends: list[int]) -> dict[int, bytes]:
        """A digest of the turns from the root to each node on the way to ``ends``."""
        found = {}
        for end in ends:
            way = []
            while end != _NONE:
                way.append(end)
                end = self.parent[end]
            digest = hashlib.sha256()
            for node in reversed(way):
                if node:
                    digest.update(self.code[node].to_bytes(8, "little", signed=True))
                found[node] = digest.digest()
        return found

    def nodes(self, shard: int, ends: list[int]) -> pa.RecordBatch:
        """All nodes, with a path where they may also lie in another tree: on the way to ``ends``."""
        size = len(self.code)
        children, leaves, saved = [0] * size, [0] * size, [0] * size
        # A node is always younger than its parent, so going backwards meets whole subtrees.
        for node in range(size - 1, -1, -1):
            leaves[node] = leaves[node] or 1
            saved[node] += (self.members[node] - 1) * self.words[node]
            above = self.parent[node]
            if above != _NONE:
                self.members[above] += self.members[node]
                self.first[above] = self.first[node] if self.first[above] is None else min(self.first[above], self.first[node])
                children[above] += 1
                leaves[above] += leaves[node]
                saved[above] += saved[node]
        paths = self.paths(ends)
        columns = [
            [shard] * size,
            [paths.get(node) for node in range(size)],
            [paths.get(above) for above in self.parent],
            self.depth,
            self.words,
            self.first,
            [self.first[above] if above != _NONE else None for above in self.parent],
            self.members,
            children,
            leaves,
            saved,
            self.ends,
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _NODES.values(), strict=True)], names=list(_NODES))


def _grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of sequences, which come in order."""
    sequences, shard = [], 0
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
    for codes, same in groupby(rows, key=lambda row: row[0]):
        digest, members, first = hashlib.sha256(), 0, None
        for _, words, n, smallest, ids, shard in same:
            digest.update(("," * (members > 0) + ids).encode())
            members, first = members + n, smallest if first is None else min(first, smallest)
        sequences.append((np.array(codes, np.int64), np.array(words, np.int32), members, first, digest.hexdigest()))
    if not sequences:
        return
    tree, ends = _Tree(), {}
    for i in _medians(len(sequences)):
        codes, words, *rest = sequences[i]
        ends[i] = tree.insert(codes.tolist(), words.tolist(), *rest)
    yield tree.nodes(shard, [ends[0], ends[len(sequences) - 1]])


def coded_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, codes and words of each conversation: the number of each distinct turn, and how many words it has.

    Only digests of the turns are shuffled, not their texts.
    """
    role, text = text_of("role"), text_of("text")
    turn = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    rows = written(
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.unhex(turn).alias("digest"), F.regexp_count(text, F.lit(_WORD)).alias("words")),
        "conversation-turns",
    )
    codes = written(rows.select("digest").distinct().select("digest", F.monotonically_increasing_id().alias("code")), "distinct-turns")
    # The digest stands before the code to keep the order of turns with one number from run to run.
    steps = rows.join(codes, "digest").select("conv_id", F.struct("turn", "digest", "code", "words").alias("step"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        steps = steps.unionByName(named, allowMissingColumns=True)
    ordered = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return ordered.select("conv_id", F.col("steps.code").alias("codes"), F.col("steps.words").alias("words"))


def _merged(nodes: DataFrame) -> DataFrame:
    """Nodes with a path, those of several trees made one.

    Counts add up, apart from what neighbouring trees both count: a shared
    child, a leaf of one tree that goes on in the next, and the one copy of a
    turn that sharing does not save.  Each tree corrects for what it shares
    with the one before, from the end of the shared path up.
    """
    same_path = Window.partitionBy("path").orderBy("shard")
    up = Window.partitionBy("shard", "shared").orderBy(F.desc("depth"))
    seen = nodes.select(
        "*",
        F.lag("shard").over(same_path).isNotNull().alias("shared"),
        F.coalesce(F.lag("n_children").over(same_path) == 0, F.lit(False)).cast("long").alias("ended"),
    )
    corrected = seen.select(
        "*",
        F.when(F.col("shared"), F.lag("depth").over(up).isNotNull().cast("long")).otherwise(0).alias("twice"),
        F.when(F.col("shared"), F.sum("ended").over(up)).otherwise(0).alias("ended_below"),
        F.when(F.col("shared"), F.sum("words").over(up)).otherwise(0).alias("words_below"),
    )
    return corrected.groupBy("path").agg(
        F.first("parent_path").alias("parent_path"),
        F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - F.col("twice")).alias("n_children"),
        F.sum(F.col("n_leaves") - F.col("ended_below")).alias("n_leaves"),
        F.sum(F.col("saved_tokens") + F.col("words_below")).alias("saved_tokens"),
        F.max("ends_sha256").alias("ends_sha256"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, tree_turns: int = TREE_TURNS) -> DataFrame:
    """One row for every distinct opening of the conversations in ``turns``, the empty one included.

    ``turns`` has the columns conv_id (a whole number), turn, role and text;
    others are ignored.  Turns are taken by number, null first; turns of one
    number have a fixed but arbitrary order.  Null roles and texts count as
    empty, and turns are equal if both are.  ``conversations``, a table with a
    conv_id column, names conversations that may have no turns.

    Columns: conv_id, the smallest of the conversations that begin so; depth,
    the number of turns; parent_conv_id, conv_id of the opening one turn
    shorter (null for the empty one); n_convs, the conversations that begin so;
    n_children, the openings one turn longer; n_leaves, the openings from here
    on that none goes beyond; saved_tokens, the words saved if each turn from
    here on is kept once instead of once a conversation; ends_sha256, a digest
    of the ids that end here, ascending and separated by commas.  Without
    conversations there are no rows.

    A conversation's codes must fit in a row, and a tree in its task.
    """
    coded = coded_conversations(turns, conversations)
    together = F.floor(F.col("conv_id") / _IDS_TOGETHER)
    sequences = written(
        coded.groupBy("codes", "words", together.alias("ids_from")).agg(
            F.count(F.lit(1)).alias("members"),
            F.min("conv_id").alias("first"),
            F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"),
        ),
        "turn-sequences",
    )
    size = sequences.agg(F.sum(F.size("codes") + 1)).first()[0] or 1
    trees = max(-(-size // tree_turns), min(turns.sparkSession.sparkContext.defaultParallelism, -(-size // _FEWEST_TURNS)))
    ranges = sequences.repartitionByRange(trees, "codes").sortWithinPartitions("codes", "ids_from")
    types = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.string(): "string"}
    nodes = written(
        ranges.select("codes", "words", "members", "first", "ids", F.spark_partition_id().alias("shard")).mapInArrow(
            _grown, ", ".join(f"{name} {types[kind]}" for name, kind in _NODES.items())
        ),
        "trie-nodes",
    )
    merged = written(_merged(nodes.where("path is not null")), "shared-trie-nodes")
    inner = nodes.where("path is null")
    parents = merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    below_merged = inner.where("parent_path is not null").drop("parent_conv_id").select(*[c for c in merged.columns if c != "path"])
    attached = merged.drop("path").unionByName(below_merged).join(parents, "parent_path", "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    ends = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    return inner.where("parent_path is null").unionByName(attached, allowMissingColumns=True).select(*columns, ends)
