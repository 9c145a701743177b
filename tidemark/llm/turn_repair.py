"""Repairs conversations whose turns are missing, repeated, cut short or in the wrong roles.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn, or has no turns at all.  Each turn is kept, deleted or given
the other role, and empty turns are inserted where a speaker is missing.  Of
all ways to reach a sound conversation the cheapest is taken, and of equally
cheap ones that whose audit, one letter per edit, comes first in the alphabet.

The turns of a conversation are read once, in order, with the best audit for
each role that may have spoken last.  Audits share their beginnings as linked
nodes.  Each node knows ancestors at distances that are powers of two and a
rolling hash of its whole audit, so two audits are compared by searching for the
end of what they share, however long they are.  What all audits still in play
share is settled: it is written out and forgotten.  A very long conversation
therefore passes through its task without being held there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, RENAME, DELETE, INSERT = "KRDI"
_COSTS = {KEEP: 0, RENAME: 2, DELETE: 3, INSERT: 2}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
# What a truncated turn costs if it stays.
_TRUNCATED_COST = 1
_SPACES = " \t\n\x0b\f\r"

# Who spoke last, and who speaks next if that is the user or the assistant.
_NOBODY, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = ("", "system", "user", "assistant")
# An audit that costs this much more than another can't win: for less, the other can go on as
# the dearer one would, by inserting one turn and deleting one.
_MOST_BEHIND = 5
# Turns after which the settled edits are written out.
_BLOCK = 1024
_BASE, _MODULUS = 1_000_003, (1 << 61) - 1


class _Audit:
    """The last edit of an audit, linked to the edits before it."""

    __slots__ = ("edit", "last", "parent", "length", "hash", "leaps")

    def __init__(self, edit: str, last: int, parent: _Audit | None = None):
        self.edit, self.last, self.parent = edit, last, parent
        self.length, self.hash, self.leaps = 0, 0, []
        if parent:
            self.length, self.hash = parent.length + 1, (parent.hash * _BASE + ord(edit)) % _MODULUS
            leap = parent
            while leap:
                self.leaps.append(leap)
                step = len(self.leaps) - 1
                leap = leap.leaps[step] if step < len(leap.leaps) else None

    def beginning(self, length: int) -> _Audit:
        """The first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.leaps[(node.length - length).bit_length() - 1]
        return node


def _same(one: _Audit, other: _Audit) -> bool:
    """Whether two equally long audits have the same edits; equal hashes are not taken on trust."""
    if one.hash != other.hash:
        return False
    while one is not other:
        if one.edit != other.edit:
            return False
        one, other = one.parent, other.parent
    return True


def _precedes(one: _Audit, other: _Audit) -> bool:
    """Whether the letters of ``one`` come before those of ``other``."""
    length = min(one.length, other.length)
    a, b = one.beginning(length), other.beginning(length)
    if _same(a, b):
        return one.length < other.length
    for step in reversed(range(len(a.leaps))):
        if step < len(a.leaps) and not _same(a.leaps[step], b.leaps[step]):
            a, b = a.leaps[step], b.leaps[step]
    return a.edit < b.edit


def _shared(audits: list[_Audit]) -> _Audit:
    """The last node that all audits have in common."""
    common = audits[0]
    for other in audits[1:]:
        length = min(common.length, other.length)
        common, other = common.beginning(length), other.beginning(length)
        while common is not other:
            common, other = common.parent, other.parent
    return common


class _Repair:
    """The cheapest repair of one conversation, given turn by turn."""

    def __init__(self) -> None:
        self.start = _Audit("", _NOBODY)
        self.best: list[tuple[int, _Audit] | None] = [(0, self.start), None, None, None]
        self.waiting: list[tuple] = []
        self._insert()

    def _offer(self, last: int, cost: int, parent: _Audit, edit: str) -> None:
        """Takes an edit that leaves ``last`` as the last speaker, if nothing better does."""
        now = self.best[last]
        if now and now[0] < cost:
            return
        audit = _Audit(edit, last, parent)
        if not now or cost < now[0] or _precedes(audit, now[1]):
            self.best[last] = (cost, audit)

    def _insert(self) -> None:
        for last in (_NOBODY, _SYSTEM, _ASSISTANT, _USER):
            if self.best[last]:
                cost, audit = self.best[last]
                self._offer(_NEXT[last], cost + _COSTS[INSERT], audit, INSERT)

    def add(self, turn: tuple) -> list[tuple]:
        """Takes (fault, role, ...) and returns the edits settled by it, each as (letter, role, turn or None)."""
        fault, initial = turn[0], turn[1][:1]
        before, self.best = self.best, [None] * 4
        least = min(entry[0] for entry in before if entry)
        for last, entry in enumerate(before):
            if not entry or entry[0] > least + _MOST_BEHIND:
                continue
            cost, audit = entry
            self._offer(last, cost + _COSTS[DELETE], audit, DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            cost += _TRUNCATED_COST if fault == TRUNCATED else 0
            if initial == "s" and last == _NOBODY:
                self._offer(_SYSTEM, cost, audit, KEEP)
            speaker = _NEXT[last]
            edit = KEEP if initial == _ROLES[speaker][0] else RENAME
            self._offer(speaker, cost + _COSTS[edit], audit, edit)
        self._insert()
        self.waiting.append(turn)
        return self._settle() if len(self.waiting) % _BLOCK == 0 else []

    def _settle(self) -> list[tuple]:
        least = min(entry[0] for entry in self.best if entry)
        self.best = [entry if entry and entry[0] <= least + _MOST_BEHIND else None for entry in self.best]
        common = _shared([entry[1] for entry in self.best if entry])
        settled = self._written(common)
        # The rest of each audit is linked anew, so that the settled nodes can go.
        self.start = _Audit("", common.last)
        copies = {id(common): self.start}
        for last, entry in enumerate(self.best):
            if entry:
                rest, node = [], entry[1]
                while id(node) not in copies:
                    rest.append(node)
                    node = node.parent
                copy = copies[id(node)]
                for node in reversed(rest):
                    copy = copies[id(node)] = _Audit(node.edit, node.last, copy)
                self.best[last] = (entry[0], copy)
        return settled

    def _written(self, audit: _Audit) -> list[tuple]:
        """The edits up to ``audit``, with the waiting turns they apply to."""
        nodes = []
        while audit is not self.start:
            nodes.append(audit)
            audit = audit.parent
        written, used = [], 0
        for node in reversed(nodes):
            turn = None
            if node.edit != INSERT:
                turn, used = self.waiting[used], used + 1
            role = turn[1] if node.edit in (KEEP, DELETE) else _ROLES[node.last]
            written.append((node.edit, role, turn))
        del self.waiting[:used]
        return written

    def finish(self) -> list[tuple]:
        """The remaining edits of the best audit that ends in a sound conversation."""
        ends = [self.best[last] for last in (_NOBODY, _ASSISTANT) if self.best[last]]
        best = ends[0]
        for other in ends[1:]:
            if other[0] < best[0] or other[0] == best[0] and _precedes(other[1], best[1]):
                best = other
        return self._written(best[1])


_EDITS = "edit string, fault string, old_role string, role string, text string"


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of all conversations of a partition, whose turns come in order."""
    conversation, repair, schema = None, None, None

    def rows(edits: list[tuple]) -> Iterator[tuple]:
        for edit, role, turn in edits:
            fault, old_role, text, number = turn or (None, None, "", None)
            yield conversation, number, edit, fault, old_role, role, text

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found, strict=True) if found else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    for batch in batches:
        text = batch.schema.field("text").type
        named = [part.split()[0] for part in _EDITS.split(", ")]
        schema = pa.schema([batch.schema.field("conv_id"), batch.schema.field("turn"), *[pa.field(name, text) for name in named]])
        found = []
        for key, *turn in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            if repair is None or key != conversation:
                if repair:
                    found += rows(repair.finish())
                conversation, repair = key, _Repair()
            found += rows(repair.add(tuple(turn)))
        yield batch_of(found)
    if repair:
        yield batch_of(list(rows(repair.finish())))


def edited_turns(turns: DataFrame) -> DataFrame:
    """Every edit that the cheapest repair of each conversation makes, in order.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored.
    Turns are taken by number, null first, and turns of one number by role and
    text.  Null roles and texts count as empty.  A turn's first fault is noted:
    ``blank`` without any visible character, ``duplicate`` if role and text came
    before in the conversation, ``truncated`` if it does not end in one of
    ``.!?``.  Blank and duplicate turns are always deleted.  Roles are told
    apart by their first letter.

    Columns: conv_id, turn, edit (``K`` kept, ``R`` given another role, ``D``
    deleted, ``I`` inserted), fault, old_role, role, text.  An inserted turn
    has an empty text and neither number, fault nor old role.  The rows of a
    conversation lie in one partition, in order.
    """
    filled = [F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")]
    end = F.right(F.rtrim(F.col("text"), F.lit(_SPACES)), F.lit(1))
    # One shuffle serves both the search for repeats and the repair, which sort within it.
    rows = turns.select("conv_id", "turn", *filled).repartition("conv_id")
    occurrence = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    fault = (
        F.when(end == "", BLANK).when(F.col("occurrence") > 1, DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED)
    )
    ordered = rows.withColumn("occurrence", occurrence).sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text", "occurrence"
    )
    types = {field.name: field.dataType.simpleString() for field in turns.schema}
    return ordered.select("conv_id", fault.alias("fault"), "role", "text", "turn").mapInArrow(
        _edited, f"conv_id {types['conv_id']}, turn {types['turn']}, {_EDITS}"
    )


class _Report:
    """Counts over one conversation's edits."""

    def __init__(self, conversation: object):
        self.conversation, self.audit, self.digest = conversation, [], hashlib.sha256()
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.cost = self.illegal = self.numbers = 0
        self.first = self.last = self.before = None
        self.filled = False

    def add(self, turn: int | None, edit: str, fault: str | None, old_role: str | None, role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += _COSTS[edit] + (_TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
        if edit != DELETE:
            self.digest.update(f"{chr(10) * self.filled}{role}:{text}".encode())
            self.filled = True
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
        if self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = old_role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


_COUNTS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report, schema = None, None
    for batch in batches:
        texts = [pa.field(name, batch.schema.field("text").type) for name in ("audit", "repaired_sha256")]
        schema = pa.schema([batch.schema.field("conv_id"), *[pa.field(name, pa.int64()) for name in _COUNTS], *texts])
        found = []
        for conversation, *edit in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            if report is None or conversation != report.conversation:
                if report:
                    found.append(report.row())
                report = _Report(conversation)
            report.add(*edit)
        if found:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in found], schema=schema)
    if report:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, report.row(), strict=True))], schema=schema)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what was wrong with it and how it is repaired.

    Columns: conv_id; gaps, turn numbers missing between the first and the last;
    blank, duplicate, truncated, the turns with each fault; illegal, neighbouring
    turns whose roles cannot follow each other; cost; audit, the letters of all
    edits; repaired_sha256, a digest of the repaired turns, each as
    ``role:text`` on a line of its own.  ``conversations``, a table with a
    conv_id column, names conversations that may have no turns left: they get
    zeros, an empty audit and the digest of nothing.  See ``edited_turns``.
    """
    types = {field.name: field.dataType.simpleString() for field in turns.schema}
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    report = edited_turns(turns).mapInArrow(_reported, f"conv_id {types['conv_id']}, {counts}, audit string, repaired_sha256 string")
    if conversations is None:
        return report
    named = conversations.select(F.col("conv_id").alias("_named")).distinct()
    defaults = {name: F.lit(0).cast("long") for name in _COUNTS} | {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    found = named.join(report, F.col("_named").eqNullSafe(F.col("conv_id")), "left")
    return found.select(F.col("_named").alias("conv_id"), *[F.coalesce(name, default).alias(name) for name, default in defaults.items()])
