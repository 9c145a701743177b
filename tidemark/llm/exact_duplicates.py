"""Exact duplicates by two passes over a Bloom filter.

Most texts of a corpus occur once and need no grouping.  The first pass counts
how often each filter position is hit by the texts' hashes and keeps, as a
bitmap, the positions hit more than once.  The second pass tests every row
against that bitmap where it stands: a row with a position that only it hits is
unique and passes straight through.  The remaining rows, true copies and a few
false alarms, are shuffled and grouped by the digest of their text.

The bitmap has a fixed largest size, so it can always be broadcast.  On a
corpus too large for it more rows are shuffled; the result stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import text_of, written

BITS_PER_ROW = 16
# 2^27 bits are 16 MB.
MOST_BITS = 2**27
_WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    """The text without spaces, tabs and line ends."""
    for character in _WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _digests(docs: DataFrame, id_column: str, text_column: str, *more: Column) -> DataFrame:
    text = text_of(text_column)
    return docs.select(
        F.col(id_column).alias("_id"),
        F.sha2(without_white_space(text), 256).alias("text_sha256"),
        F.length(text).cast("long").alias("_size"),
        *more,
    )


def _positions(bits: int) -> list[Column]:
    """Two filter positions of a digest."""
    return [F.pmod(F.xxhash64("text_sha256", F.lit(i)), F.lit(bits)) + 1 for i in range(2)]


def _shared_positions(digests: DataFrame, bits: int) -> DataFrame:
    """The filter positions hit more than once, as one bitmap per 32,768 positions."""
    hits = digests.select(F.explode(F.array(*_positions(bits))).alias("_at")).groupBy("_at").count()
    shared = hits.where("count > 1")
    return shared.groupBy(F.bitmap_bucket_number("_at").alias("_block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("_bits")
    )


def _flagged(rows: DataFrame, shared: DataFrame, bits: int) -> DataFrame:
    """``rows`` with ``_repeated``: false where the text is certainly unique."""
    flags = F.lit(True)
    columns = rows.columns
    for i, position in enumerate(_positions(bits)):
        blocks = shared.select(F.col("_block").alias(f"_block{i}"), F.col("_bits").alias(f"_bits{i}"))
        rows = rows.join(F.broadcast(blocks), F.bitmap_bucket_number(position) == F.col(f"_block{i}"), "left")
        at = F.bitmap_bit_position(position).cast("int")
        byte = F.conv(F.hex(F.substring(f"_bits{i}", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
        flags &= F.coalesce(F.getbit(byte, at.bitwiseAND(7)) == 1, F.lit(False))
    return rows.select(*columns, flags.alias("_repeated"))


def _filter_bits(rows: int) -> int:
    """A power of two with about ``BITS_PER_ROW`` bits a row, up to ``MOST_BITS``."""
    return min(MOST_BITS, 1 << max(15, (rows * BITS_PER_ROW).bit_length()))


def _groups(digests: DataFrame, shared: DataFrame, bits: int) -> DataFrame:
    """Digest, size and kept id of each group of possibly repeated texts.

    Written, so that a join with it shuffles afresh and Spark can split the task of a text with very many copies.
    """
    best = F.max_by("_id", F.struct("_size", F.negative("_id")))
    groups = _flagged(digests, shared, bits).where("_repeated").groupBy("text_sha256").agg(
        F.count("*").alias("_group_size"), best.alias("_keep_id")
    )
    return written(groups, "copied-texts")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Which document stands for each document's text.

    Texts are equal when they are identical without white space; null counts
    as empty.  Of equal texts the one with the most characters is kept, then
    the smallest id (ids are numbers).  One row per input row: the id column,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest of the
    text without white space.  Rows that repeat an id are counted each and
    share its verdict.  Other columns are ignored.
    """
    digests = written(_digests(docs, id_column, text_column), "text-digests")
    bits = _filter_bits(digests.count())
    shared = written(_shared_positions(digests, bits), "shared-positions")
    flagged = _flagged(digests, shared, bits)
    once = flagged.where("not _repeated").select(
        F.col("_id").alias(id_column), F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    repeated = flagged.where("_repeated").join(_groups(digests, shared, bits), "text_sha256")
    return once.unionByName(
        repeated.select(
            F.col("_id").alias(id_column),
            F.col("_keep_id").alias("keep_id"),
            F.col("_group_size").alias("group_size"),
            F.col("_id").eqNullSafe(F.col("_keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each distinct text, chosen as by :func:`exact_duplicates`, with all its columns.

    Rows with a unique text are written out by the task that reads them; only
    possibly repeated rows travel.  Of rows that repeat both id and text one
    stays, and a text found only in rows without an id keeps one of those.
    """
    digests = written(_digests(docs, id_column, text_column), "text-digests")
    bits = _filter_bits(digests.count())
    shared = written(_shared_positions(digests, bits), "shared-positions")
    rows = _flagged(_digests(docs, id_column, text_column, F.struct("*").alias("_row")), shared, bits)
    kept = _groups(digests, shared, bits).select(F.col("text_sha256").alias("_text"), "_keep_id")
    once = rows.where("not _repeated").select("_row")
    chosen = (F.col("text_sha256") == F.col("_text")) & F.col("_id").eqNullSafe(F.col("_keep_id"))
    first = rows.where("_repeated").join(kept, chosen, "left_semi").dropDuplicates(["text_sha256"]).select("_row")
    return once.union(first).select("_row.*")
