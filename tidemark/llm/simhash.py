"""Near-duplicate documents by SimHash fingerprints, compared around anchor points.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit on one of their halves.  For the halves there is a set of anchors, a
covering code: the 32-bit words whose first 31 bits form a Hamming code, so that
every half lies within one bit of an anchor.  A fingerprint is copied to every
anchor within two bits of either half (covering radius plus threshold, at most
34 anchors of 2^28), which brings any two fingerprints to be linked together at
the anchor next to one of them.  Only fingerprints at the same anchor are
compared, on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.components import connected_components
from tidemark.llm.storage import text_of, written

# Largest number of differing bits for which the anchors bring linked fingerprints together.
MOST_BITS_APART = 3
_HASH_SEED = 42
_SHINGLES_AT_ONCE = 100_000
# Runs at one anchor up to this long are compared pair by pair.
_SHORT_RUN = 8


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are separated by spaces, tabs and line ends, and A to Z are lowered.
    A text of fewer words is one shingle.  A bit is set if it is set in more
    than half of the shingles' hashes, repeats included.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else iter([b" ".join(words)])
    set_in, left = np.zeros(64, np.int64), n
    while left:
        size = min(left, _SHINGLES_AT_ONCE)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED, size)), "<u8", size)
        set_in += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(size, 64).sum(axis=0, dtype=np.int64)
        left -= size
    return int(np.packbits(2 * set_in > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``_bits``, the fingerprint as a long, of every document."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch["_text"]], np.uint64)
            yield pd.DataFrame({id_column: batch[id_column], "_bits": bits.view(np.int64)})

    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("_bits", T.LongType())])
    return docs.select(id_column, text_of(text_column).alias("_text")).mapInPandas(hashed, schema)


def _changes_to_anchors() -> list[list[int]]:
    """For each syndrome of the Hamming code, the bits to flip to reach every anchor within two bits.

    Position p (1 to 31) is bit p - 1; the syndrome of a word is the exclusive
    or of its set positions, and 0 for code words.  Bit 31 is free.
    """
    free = 1 << 31
    changes = [[0, free]]
    for syndrome in range(1, 32):
        nearest = 1 << (syndrome - 1)
        pairs = [(p, p ^ syndrome) for p in range(1, 32) if p < p ^ syndrome]
        changes.append([nearest, nearest | free, *(1 << (p - 1) | 1 << (q - 1) for p, q in pairs)])
    return changes


def _anchors(half: Column) -> Column:
    """All anchors within two bits of a 32-bit half."""
    syndrome = F.lit(0)
    for i in range(5):
        positions = sum(1 << (p - 1) for p in range(1, 32) if p >> i & 1)
        syndrome = syndrome + F.bit_count(half.bitwiseAND(F.lit(positions))) % 2 * (1 << i)
    changes = F.array(*[F.array(*[F.lit(c).cast("long") for c in row]) for row in _changes_to_anchors()])
    return F.transform(F.element_at(changes, syndrome.cast("int") + 1), lambda change: half.bitwiseXOR(change))


def _linked(run: np.ndarray, bits_apart: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected within one long run of distinct fingerprints.

    Each found fingerprint leaves the run, so a tight group costs few passes
    and gives one link a member instead of all pairs.
    """
    while len(run):
        seed, waiting, run = run[0], [run[:1]], run[1:]
        while waiting and len(run):
            group = waiting.pop()
            for value in group:
                near = np.bitwise_count(run ^ value) <= bits_apart
                if near.any():
                    found, run = run[near], run[~near]
                    waiting.append(found)
                    yield np.full(len(found), seed), found


def _links_at_anchors(batches: Iterator[pd.DataFrame], bits_apart: int) -> Iterator[pd.DataFrame]:
    """Links among fingerprints with the same anchor; rows come sorted by anchor."""
    anchors, values = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in _and_end(batches):
        if batch is not None:
            anchors = np.concatenate([anchors, batch["_anchor"].to_numpy(np.int64)])
            values = np.concatenate([values, batch["_bits"].to_numpy(np.int64)])
        whole = len(anchors) if batch is None else np.searchsorted(anchors, anchors[-1]) if len(anchors) else 0
        a, v = anchors[:whole], values[:whole].view(np.uint64)
        anchors, values = anchors[whole:], values[whole:]
        starts = np.flatnonzero(np.r_[True, a[1:] != a[:-1]]) if whole else np.empty(0, np.int64)
        sizes = np.diff(np.r_[starts, whole])
        short = np.repeat(sizes <= _SHORT_RUN, sizes)
        found = []
        for lag in range(1, _SHORT_RUN):
            near = short[lag:] & (a[lag:] == a[:-lag]) & (np.bitwise_count(v[lag:] ^ v[:-lag]) <= bits_apart)
            found.append((v[:-lag][near], v[lag:][near]))
        for start, size in zip(starts[sizes > _SHORT_RUN], sizes[sizes > _SHORT_RUN], strict=True):
            found.extend(_linked(v[start : start + size], bits_apart))
        one, other = (np.concatenate([np.empty(0, np.uint64), *side]).view(np.int64) for side in zip(*found, strict=True))
        yield pd.DataFrame({"a": one, "b": other})


def _and_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def similar_fingerprints(distinct: DataFrame, bits_apart: int) -> DataFrame:
    """Links ``a``, ``b`` that connect every two of the distinct ``_bits`` at most ``bits_apart`` bits apart.

    Groups at an anchor are connected as a whole, not listed pair by pair.
    """
    if not 0 <= bits_apart <= MOST_BITS_APART:
        raise ValueError(f"fingerprints can be compared up to {MOST_BITS_APART} bits apart, not {bits_apart}")
    low = F.col("_bits").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("_bits", 32)
    keys = F.concat(_anchors(low), F.transform(_anchors(high), lambda x: x + (1 << 32)))
    placed = distinct.select("_bits", F.explode(keys).alias("_anchor"))
    return (
        placed.repartition("_anchor")
        .sortWithinPartitions("_anchor")
        .mapInPandas(lambda batches: _links_at_anchors(batches, bits_apart), "a long, b long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    bits_apart: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Groups of documents whose fingerprints are linked.

    One row per document: the id column, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id that can be reached over
    links of at most ``bits_apart`` bits.  Null, empty and blank texts have the
    fingerprint zero and are linked like any other.  Repeated rows are kept;
    null ids count in no group's smallest id.  Other columns are ignored.
    """
    hashed = written(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = written(hashed.groupBy("_bits").agg(F.min(id_column).alias("_first")), "distinct-fingerprints")
    tied = connected_components(similar_fingerprints(distinct, bits_apart))
    rooted = distinct.join(tied, F.col("_bits") == F.col("node"), "left").select(
        "_bits", "_first", F.coalesce("root", "_bits").alias("_root")
    )
    smallest = rooted.groupBy("_root").agg(F.min("_first").alias("component_id"))
    groups = rooted.join(smallest, "_root").select("_bits", "component_id")
    return hashed.join(groups, "_bits").select(
        id_column, F.lpad(F.lower(F.hex("_bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    bits_apart: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group of near duplicates, and those without an id.

    Rows that repeat an id stay or go together.
    """
    groups = near_duplicates(docs, shingle_words, bits_apart, id_column, text_column)
    kept = groups.where((F.col(id_column) == F.col("component_id")) | F.col(id_column).isNull()).select(F.col(id_column).alias("_kept")).distinct()
    return docs.join(kept.hint("merge"), F.col(id_column).eqNullSafe(F.col("_kept")), "left_semi")
