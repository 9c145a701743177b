"""Long passages that occur more than once, found on a compacted de Bruijn graph.

A window of words is repeated if the same words start anywhere else.  Listing
every window of a corpus would multiply its size, so the windows are looked at
through a sparse graph:

1. Of the k-mers (k about half a window) each window marks its smallest hash.
   Equal windows mark equal k-mers, so nothing is missed, and about one k-mer
   in ten remains.  Marked k-mers that follow each other form an edge.
2. Spark joins find the k-mers that occur more than once and those among them
   that always have the same neighbour on one side.  Runs of such steps do not
   branch: they compact to one path, which is repeated as a whole, and the
   windows inside it are settled without being listed.
3. Only windows that reach over a branching point are listed, by document and
   position, and compared by a 128-bit hash of all their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import text_of, written

# Odd multipliers of the two rolling hashes.
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_KEY = ["_key1", "_key2"]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _rolled(words: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A hash of the ``length`` words from each position on, by doubling."""
    rolled, done = words, 1
    for bit in f"{length:b}"[1:]:
        rolled = rolled[:-done] * np.uint64(pow(factor, done, 1 << 64)) + rolled[done:]
        done *= 2
        if bit == "1":
            rolled = rolled[:-1] * np.uint64(factor) + words[done:]
            done += 1
    return _mixed(rolled)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value in each stretch of ``width`` values."""
    at, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        later = values[step:] < values[: len(values) - step]
        at = np.where(later, at[step:], at[: len(at) - step])
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return at


class _Text:
    """Words of one text with the k-mers that its windows mark."""

    def __init__(self, text: str, window: int):
        self.words = text.encode().split()
        self.k = (window + 1) // 2
        self.marked = self.marks = self.marked_by = np.empty(0, np.int64)
        if len(self.words) >= window:
            self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))
            kmers = _rolled(self.hashes, self.k, _FACTORS[0])
            self.marked_by = _smallest(kmers, window - self.k + 1)
            self.marked = np.unique(self.marked_by)
            self.marks = kmers[self.marked].view(np.int64)


def _joined(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _mark(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch.pop("_text"):
            # The words of a text take many times its size, so only one text's are held.
            t = _Text(text, window)
            rows.append((len(t.words), _joined(t.words), t.marked.astype(np.int32), t.marks))
        n_words, whole, at, kmers = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield batch.assign(n_words=n_words, _whole=whole, _at=at, _kmer=kmers)


def _settle(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """For documents with repeated k-mers: windows that are settled, and those still to be compared."""
    for batch in batches:
        rows = []
        for text, *nodes in zip(*[batch.pop(c) for c in ("_text", "at", "one_before", "one_after")], strict=True):
            t = _Text(text, window)
            index = np.searchsorted(t.marked, nodes[0])
            repeated, one_before, one_after = np.zeros((3, len(t.marked)), bool)
            repeated[index] = True
            one_before[index], one_after[index] = nodes[1:]
            # How far the unbranched path through each marked k-mer reaches on both sides.
            ends, starts, every = np.flatnonzero(~one_after), np.flatnonzero(~one_before), np.arange(len(t.marked))
            reach_end = t.marked[ends[np.searchsorted(ends, every)]] + t.k
            reach_start = t.marked[starts[np.searchsorted(starts, every, side="right") - 1]]
            first, mark = np.arange(len(t.marked_by)), np.searchsorted(t.marked, t.marked_by)
            inside = (reach_start[mark] <= first) & (reach_end[mark] >= first + window)
            settled, asked = first[repeated[mark] & inside], first[repeated[mark] & ~inside]
            rows.append((settled.astype(np.int32), asked.astype(np.int32), *(
                _rolled(_mixed(t.hashes + np.uint64(i)), window, factor)[asked].view(np.int64) for i, factor in enumerate(_FACTORS)
            )))
        settled, asked, one, other = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield batch.assign(_settled=[_ranges(x) for x in settled], _asked=asked, _hash1=one, _hash2=other)


def _ranges(positions: np.ndarray) -> list[int]:
    """First and last position of each run, flattened."""
    if not len(positions):
        return []
    breaks = np.flatnonzero(np.diff(positions) > 1)
    return np.c_[positions[np.r_[0, breaks + 1]], positions[np.r_[breaks, len(positions) - 1]]].ravel().tolist()


def _cut(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        removed, kept, spans = [], [], []
        for text, settled, found in zip(batch.pop("_text"), batch.pop("_settled"), batch.pop("_found"), strict=True):
            words = text.encode().split()
            change = np.zeros(len(words) + 1, np.int64)
            for first, last in np.array([] if settled is None else settled, np.int64).reshape(-1, 2):
                change[first] += 1
                change[last + window] -= 1
            found = np.unique(np.array([] if found is None else found, np.int64))
            change[found] += 1
            change[found + window] -= 1
            covered = np.cumsum(change[:-1]) > 0
            removed.append(int(covered.sum()))
            kept.append(_joined([w for w, c in zip(words, covered.tolist(), strict=True) if not c]))
            spans.append(_ranges(np.flatnonzero(covered)))
        yield batch.assign(n_removed=removed, kept_sha256=kept, removed=spans)


def repeated_passages(docs: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Words of each document that lie in a window of ``window`` words that also starts elsewhere.

    Words are separated by spaces, tabs and line ends and compared unchanged.
    "Elsewhere" is another document or another position of the same one;
    windows are judged on the texts as they come in.  One row per input row:
    the id column, ``n_words``, ``n_removed``, ``kept_sha256`` (digest of the
    remaining words joined by one space) and ``removed`` (first and last word
    of each repeated stretch, from 0, flattened).  Null and short texts keep
    all their words.  Repeated rows repeat each other's passages.  Other
    columns are ignored.
    """
    text = text_of(text_column)
    texts = docs.select(
        F.xxhash64(id_column, text).alias("_key1"), F.xxhash64(text, id_column).alias("_key2"), F.col(id_column).alias("_id"), text.alias("_text")
    )
    id_type = docs.schema[id_column].dataType.simpleString()
    keys = "_key1 long, _key2 long"
    marked = written(
        texts.mapInPandas(
            lambda b: _mark(b, window), f"{keys}, _id {id_type}, n_words long, _whole string, _at array<int>, _kmer array<long>"
        ),
        "marked-kmers",
    )

    def neighbour(i, step: int):
        """The next marked k-mer on one side and how far it is; one fixed value where there is none."""
        return F.xxhash64(F.get("_kmer", i + step), F.get("_at", i + step) - F.get("_at", i))

    nowhere = F.xxhash64(F.lit(None).cast("long"), F.lit(None).cast("int"))
    steps = marked.select(
        *_KEY,
        F.inline(
            F.transform(
                "_kmer",
                lambda kmer, i: F.struct(
                    kmer.alias("kmer"), F.get("_at", i).alias("at"), neighbour(i, -1).alias("before"), neighbour(i, 1).alias("after")
                ),
            )
        ),
    )
    repeated = (
        steps.groupBy("kmer")
        .agg(F.count("*").alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for c in ("before", "after") for f in (F.min, F.max)])
        .where("n > 1")
        .select(
            "kmer",
            *[
                ((F.col(f"min_{c}") == F.col(f"max_{c}")) & (F.col(f"min_{c}") != nowhere)).alias(f"one_{c}")
                for c in ("before", "after")
            ],
        )
    )
    # Tables that are written before a join are shuffled afresh, so Spark can split the task of a very common passage.
    nodes = steps.select(*_KEY, "kmer", "at").join(written(repeated, "repeated-kmers"), "kmer")
    nodes = nodes.groupBy(*_KEY).agg(F.collect_list(F.struct("at", "one_before", "one_after")).alias("_nodes")).select(*_KEY, *[f"_nodes.{c}" for c in ("at", "one_before", "one_after")])
    windows = written(
        texts.drop("_id").join(nodes, _KEY).mapInPandas(
            lambda b: _settle(b, window), f"{keys}, _settled array<int>, _asked array<int>, _hash1 array<long>, _hash2 array<long>"
        ),
        "passage-windows",
    )
    asked = windows.select(*_KEY, F.inline(F.arrays_zip("_asked", "_hash1", "_hash2")))
    again = written(asked.groupBy("_hash1", "_hash2").count().where("count > 1").drop("count"), "repeated-windows")
    found = asked.join(again, ["_hash1", "_hash2"]).groupBy(*_KEY).agg(F.collect_list("_asked").alias("_found"))
    spans = windows.select(*_KEY, "_settled").distinct().join(found, _KEY, "left").where("size(_settled) > 0 or _found is not null")
    cut = texts.drop("_id").join(spans, _KEY).mapInPandas(
        lambda b: _cut(b, window), f"{keys}, n_removed long, kept_sha256 string, removed array<int>"
    )
    return marked.select(*_KEY, "_id", "n_words", "_whole").join(cut.dropDuplicates(_KEY), _KEY, "left").select(
        F.col("_id").alias(id_column),
        "n_words",
        F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("kept_sha256", "_whole").alias("kept_sha256"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
    )
