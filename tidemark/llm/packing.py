"""Packing tokenized documents into fixed-size training sequences by minimum bin slack.

Only how many pieces there are of each length decides which lengths share a
sequence, and there are at most as many lengths as a sequence has tokens.  So
the plan is made from that small table of counts: for each sequence, a subset
sum over the lengths still available (one bit per reachable sum) finds the
fullest combination, which is then used for as many sequences as the counts
allow and taken out.  Spark numbers the pieces of each length and joins them
with their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import written
from tidemark.llm.subwords import encode_texts

# Groups that the pieces of one length are numbered in, so that no task holds a common length whole.
_NUMBERING_GROUPS = 256


def token_pieces(
    docs: DataFrame,
    vocabulary: str,
    capacity: int,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenized documents cut into pieces of at most ``capacity`` tokens.

    Columns: the id column, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length`` and ``ids`` (packed little-endian unsigned
    32-bit integers).  ``end_id`` follows each document, so a null or empty
    text is one piece of one token.  Only documents longer than ``capacity``
    are cut, and only their last piece is shorter.
    """
    ids = F.concat("ids", F.lit(end_id.to_bytes(4, "little")))
    tokens = encode_texts(docs, vocabulary, id_column, text_column).select(id_column, ids.alias("_ids"))
    n = F.length("_ids") / 4
    pieces = tokens.select(id_column, "_ids", F.explode(F.sequence(F.lit(0), F.ceil(n / capacity).cast("int") - 1)).alias("piece"))
    cut = F.substring("_ids", F.col("piece") * (4 * capacity) + 1, F.lit(4 * capacity))
    return pieces.select(
        id_column,
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length(cut) / 4).cast("long").alias("length"),
        cut.alias("ids"),
    )


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, with ``counts`` available.

    Bit s of ``reach`` says that some combination sums to s.  Longer pieces
    are tried first and ties keep them, which leaves the short ones, that fit
    anywhere, for later.
    """
    reach, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left:
            copies = min(copies, left)
            wider = (reach | reach << (length * copies)) & within
            steps.append((length, copies, reach))
            reach, left, copies = wider, left - copies, copies * 2
        if reach >> room:
            break
    filled, used = reach.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> filled & 1:
            used[length] = used.get(length, 0) + copies
            filled -= length * copies
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, dict[int, int]]]:
    """(how many sequences, pieces of each length in one of them) until every piece has a place.

    Each sequence starts with the longest piece left.  Every combination is
    repeated until a length runs short, so the plan has few entries however
    many pieces there are.
    """
    counts = {length: n for length, n in counts.items() if n}
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        combination = fullest_combination({k: n for k, n in rest.items() if n}, capacity - longest)
        combination[longest] = combination.get(longest, 0) + 1
        times = min(counts[length] // used for length, used in combination.items())
        yield times, combination
        for length, used in combination.items():
            counts[length] -= times * used
            if not counts[length]:
                del counts[length]


def _places(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Ranges of piece numbers of one length, each with the sequences and the offset it takes up."""
    rows, taken, first = [], dict.fromkeys(counts, 0), 0
    for times, combination in plan_sequences(counts, capacity):
        offset = 0
        for length in sorted(combination, reverse=True):
            used = combination[length]
            rows.append((length, taken[length], taken[length] + times * used, first, used, offset))
            taken[length] += times * used
            offset += length * used
        first += times
    return pd.DataFrame(rows, columns=["_length", "_from", "_to", "_first", "_used", "_offset"])


_PLACES = "_length long, _from long, _to long, _first long, _used long, _offset long"


def pack(pieces: DataFrame, capacity: int, length_column: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: as few sequences of ``capacity`` tokens as found.

    Places in a sequence follow each other from 0 without gaps.  Every row
    with a length from 1 to ``capacity`` is packed, repeated rows each; rows
    whose length is null or outside that range get null places.  ``pieces``
    should be a written table, because it is read twice.  Columns named
    ``sequence_id`` or ``offset`` in the input are replaced.
    """
    fits = F.col(length_column).between(1, capacity)
    kept = pieces.select(F.struct("*").alias("_piece"), F.when(fits, F.col(length_column)).cast("long").alias("_length"))
    kept = kept.withColumn("_group", F.pmod(F.xxhash64("_piece"), F.lit(_NUMBERING_GROUPS)))
    # At most capacity x _NUMBERING_GROUPS rows, whatever the size of the corpus.
    sizes = written(kept.groupBy("_length", "_group").agg(F.count("*").alias("_n")), "piece-lengths")
    before = Window.partitionBy("_length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col("_length").alias("_l"), F.col("_group").alias("_g"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    totals = sizes.where("_length is not null").groupBy("_length").agg(F.sum("_n")).collect()
    places = pieces.sparkSession.createDataFrame(_places({length: n for length, n in totals}, capacity), _PLACES)
    numbered = kept.withColumn("_row", F.row_number().over(Window.partitionBy("_length", "_group").orderBy(F.xxhash64("_piece"))) - 1)
    numbered = numbered.join(F.broadcast(starts), F.col("_length").eqNullSafe(F.col("_l")) & (F.col("_group") == F.col("_g")))
    number = F.col("_start") + F.col("_row")
    numbered = numbered.select("_piece", "_length", number.alias("_number"))
    place = F.col("_number") - F.col("_from")
    others = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return (
        numbered.withColumnRenamed("_length", "_own")
        .join(F.broadcast(places), (F.col("_own") == F.col("_length")) & (F.col("_number") >= F.col("_from")) & (F.col("_number") < F.col("_to")), "left")
        .select(
            *[F.col("_piece").getField(c).alias(c) for c in others],
            (F.col("_first") + F.floor(place / F.col("_used"))).cast("long").alias("sequence_id"),
            (F.col("_offset") + F.pmod(place, F.col("_used")) * F.col("_own")).cast("long").alias("offset"),
        )
    )


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = True
) -> DataFrame:
    """The token ids of each piece of each document, and where they go.

    Columns: the id column, piece, start, length, ids (packed little-endian
    unsigned 32-bit integers), ids_crc32, sequence_id, offset.  A sequence is
    the ids of its pieces in the order of their offsets.  Without ``keep_ids``
    there is no column ids, for those who only need the places.
    """
    pieces = token_pieces(docs, vocabulary, capacity, id_column=id_column, text_column=text_column).withColumn("ids_crc32", F.crc32("ids"))
    return pack(written(pieces if keep_ids else pieces.drop("ids"), "pieces"), capacity)
