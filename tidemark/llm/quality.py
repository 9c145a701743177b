"""Text quality as perplexity under an interpolated, modified Kneser-Ney model of trusted text.

The n-grams are of ``ORDER`` characters, which suits any language, and every
character counts as itself.  Documents are dealt into two halves by their
text.  Spark counts the n-grams of each half's trusted documents, joins the
counts with the totals of their contexts, and so gets a table of probabilities
that grows with the text.  Each half is judged by the model of the other one,
so no document, and none of its copies, is judged by a model that has seen it.

A table of at most ``SMALL_MODEL`` n-grams goes to every task, which scores
texts where they stand.  A larger one stays in Spark: documents are dealt into
blocks, and each block is joined with the n-grams that occur in it.  Both ways
give the same scores.  Documents above a quantile of what trusted documents of
the same language score are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.storage import text_of, written

ORDER = 5
# N-grams of both halves, at 16 bytes each, that every task may hold.
SMALL_MODEL = 3_000_000
# Trusted ids that are sent to every task; more of them are joined by a shuffle of the texts.
FEW_TRUSTED = 8_000_000
# Trusted documents of a language that the threshold lets through.
KEPT_SHARE = 0.99
# Characters' worth of the language's usual perplexity added to each document, so that a few odd
# characters do not decide over a short text.
_PRIOR_CHARACTERS = 80
# Characters whose n-grams are scored or counted at once, and those of a block of documents.
_AT_ONCE = 1 << 18
_COUNTED_AT_ONCE = 1 << 20
_BLOCK_CHARACTERS = 1 << 24
# Documents whose texts are Python strings at once while a task scores them.
_TEXTS_AT_ONCE = 1000
_CODE_POINTS = 0x110000
_FACTOR = 0x9E3779B97F4A7C15
_MODEL = "_half int, key long, share float, rest float"


def _characters(texts: list[str]) -> np.ndarray:
    """Code points of all texts."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    # Numpy drops zeros at the end of a string.
    return np.maximum(codes, 1)


def _keys(characters: np.ndarray) -> list[np.ndarray]:
    """For each length up to ``ORDER``, the 64-bit fingerprint of the n-gram that ends at each place.

    Among a billion n-grams, one in about 10^10 shares its fingerprint with another.
    """
    codes = characters.astype(np.uint64)
    keys, factor = [np.zeros(len(codes), np.uint64)], 1
    for length in range(1, ORDER + 1):
        longer = keys[-1].copy()
        longer[length - 1 :] += codes[: max(len(codes) - length + 1, 0)] * np.uint64(factor)
        keys.append(longer)
        factor = factor * _FACTOR % (1 << 64)
    return keys


def _keys_at(characters: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """The same fingerprints for one length, and only for the n-grams that end at ``places``."""
    keys, factor = np.zeros(len(places), np.uint64), 1
    for back in range(length):
        keys += characters[places - back] * np.uint64(factor)
        factor = factor * _FACTOR % (1 << 64)
    return keys


def _parts(texts: pd.Series, size: int) -> Iterator[tuple[int, str]]:
    """Each text's number with the text, or with one part of a long text after another.

    Before each part stand the ``ORDER`` - 1 characters that it follows; line ends stand for the beginning of a text.
    """
    for i, text in enumerate(texts):
        begun = "\n" * (ORDER - 1) + text
        for start in range(0, max(len(text), 1), size):
            yield i, begun[start : start + size + ORDER - 1]


def _pieces(texts: pd.Series, at_once: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Code points of neighbouring texts, the places that are text, and the number of the text at each place."""

    def piece() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        numbers, parts = zip(*waiting, strict=True)
        lengths = np.array([len(part) - ORDER + 1 for part in parts])
        places = np.arange(lengths.sum()) + np.repeat(np.arange(1, len(parts) + 1) * (ORDER - 1), lengths)
        return _characters(parts), places, np.repeat(numbers, lengths)

    waiting, size = [], 0
    for part in _parts(texts, at_once):
        if waiting and size + len(part[1]) > at_once:
            yield piece()
            waiting, size = [], 0
        waiting.append(part)
        size += len(part[1])
    if waiting:
        yield piece()


def _count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each n-gram occurs in a batch of texts, by half."""
    for batch in batches:
        for half, rows in batch.groupby("_half"):
            for characters, places, _ in _pieces(rows["_text"], _COUNTED_AT_ONCE):
                _, first, n = np.unique(_keys_at(characters, places, ORDER), return_index=True, return_counts=True)
                grams = characters[places[first][:, None] + np.arange(1 - ORDER, 1)].view(f"<U{ORDER}")[:, 0]
                yield pd.DataFrame({"_half": half, "gram": grams.astype(object), "n": n})


def _discount(counts: DataFrame) -> Column:
    """How much of each count is set aside for unseen n-grams, by the modified Kneser-Ney rule for each half."""
    aside = F.lit(0.0)
    for row in counts.groupBy("_half").agg(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).collect():
        one, two, three, four = (max(n, 1) for n in row[1:])
        y = one / (one + 2 * two)
        rule = (1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three)
        first, second, more = (min(max(d, 0.1), i) for i, d in enumerate(rule, 1))
        own = F.when(F.col("n") == 1, first).when(F.col("n") == 2, second).otherwise(more)
        aside = F.when(F.col("_half") == row["_half"], own).otherwise(aside)
    return aside


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Puts the fingerprint in place of each n-gram."""
    for batch in batches:
        grams = batch.pop("gram")
        key = np.zeros(len(grams), np.uint64)
        for length, rows in grams.groupby(grams.str.len()):
            if length:
                characters = np.frombuffer("".join(rows).encode("utf-32-le"), np.uint32)
                key[rows.index] = _keys(characters)[length][length - 1 :: length]
        yield batch.assign(key=key.view(np.int64))


def train(texts: DataFrame) -> DataFrame:
    """The model of each half of ``texts``, which has the columns ``_half`` and ``_text``.

    One row per half and n-gram of up to ``ORDER`` characters: ``key``, its
    fingerprint; ``share``, its discounted share among the n-grams with the
    same beginning; ``rest``, what n-grams that continue it leave to the
    next lower order.
    """
    counted = texts.mapInPandas(_count_ngrams, "_half int, gram string, n long")
    counts = written(counted.groupBy("_half", "gram").agg(F.sum("n").alias("n")), "ngram-counts")
    levels = []
    for length in range(ORDER, 0, -1):
        rows = counts.select("*", F.substring("gram", 1, length - 1).alias("_context"), _discount(counts).alias("_aside"))
        totals = rows.groupBy("_half", "_context").agg(F.sum("n").alias("_total"), F.sum("_aside").alias("_left"))
        share = ((F.col("n") - F.col("_aside")) / F.col("_total")).alias("share")
        levels.append(rows.join(totals, ["_half", "_context"]).select("_half", "gram", share, F.lit(None).cast("double").alias("rest")))
        levels.append(totals.select("_half", F.col("_context").alias("gram"), F.lit(None).cast("double"), F.col("_left") / F.col("_total")))
        if length > 1:
            # Lower orders count after how many characters an n-gram occurs, not how often.
            shorter = counts.groupBy("_half", F.substring("gram", 2, length - 1).alias("gram")).agg(F.count("*").alias("n"))
            counts = written(shorter, "ngram-counts")
    model = reduce(DataFrame.union, levels).groupBy("_half", "gram").agg(
        F.coalesce(F.max("share"), F.lit(0.0)).cast("float").alias("share"), F.coalesce(F.max("rest"), F.lit(1.0)).cast("float").alias("rest")
    )
    return written(model.mapInPandas(_fingerprints, _MODEL), "ngram-model")


Model = tuple[np.ndarray, np.ndarray, np.ndarray]


def _sorted_model(rows: pd.DataFrame) -> Model:
    """Fingerprints in order with their shares and rests; the last row stands for unknown n-grams."""
    keys = rows["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.append(rows["share"].to_numpy(np.float32)[order], 0), np.append(rows["rest"].to_numpy(np.float32)[order], 1)


def _found(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The row of each wanted fingerprint, or the one after the last."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, place, len(keys))


def text_bits(texts: pd.Series, model: Model) -> np.ndarray:
    """Bits of information in each text."""
    known, share, rest = model
    bits = np.zeros(len(texts))
    for characters, places, numbers in _pieces(texts, _AT_ONCE):
        _, first, which = np.unique(_keys_at(characters, places, ORDER), return_index=True, return_inverse=True)
        at = places[first]
        likely = np.full(len(at), 1 / _CODE_POINTS)
        for length in range(1, ORDER + 1):
            seen, context = _keys_at(characters, at, length), _keys_at(characters, at - 1, length - 1)
            likely = share[_found(known, seen)] + rest[_found(known, context)] * likely
        bits += np.bincount(numbers, -np.log2(likely)[which], len(texts))
    return bits


def _scored(rows: pd.DataFrame, models: dict[int, Model]) -> pd.DataFrame:
    """Bits and size of each text, by the model for its half."""
    texts, bits = rows["_text"], np.zeros(len(rows))
    for half, model in models.items():
        own = rows["_half"].to_numpy() == half
        bits[own] = text_bits(texts[own], model)
    return rows.drop(columns=["_text", "_half"]).assign(_bits=bits, _size=texts.str.len().astype("int64"))


def _scored_batch(batch: pa.RecordBatch, models: dict[int, Model]) -> pa.RecordBatch:
    """The same for a batch of rows, of which only a few at a time become Python strings."""
    texts = batch.select(["_half", "_text"])
    parts = [_scored(texts.slice(i, _TEXTS_AT_ONCE).to_pandas(), models) for i in range(0, len(texts), _TEXTS_AT_ONCE)]
    scores = [pa.array(np.concatenate([part[c] for part in parts])) for c in ("_bits", "_size")]
    others = [c for c in batch.schema.names if c not in texts.schema.names]
    return pa.RecordBatch.from_arrays([*map(batch.column, others), *scores], [*others, "_bits", "_size"])


def _wanted(rows: pd.DataFrame) -> pd.DataFrame:
    """Fingerprints of all n-grams in a block of documents."""
    keys = [np.zeros(1, np.uint64)]
    for characters, _, _ in _pieces(rows["_text"], _COUNTED_AT_ONCE):
        keys = [np.unique(np.concatenate([*keys, *map(np.unique, _keys(characters))]))]
    return pd.DataFrame({"_half": rows["_half"].iloc[0], "_block": rows["_block"].iloc[0], "key": keys[0].view(np.int64)})


def _score_in_blocks(docs: DataFrame, model: DataFrame, schema: T.StructType) -> DataFrame:
    """Scores of ``docs`` by a model of any size: each block of documents meets only the n-grams in it."""
    size = docs.agg(F.sum(F.length("_text"))).first()[0] or 0
    block = F.pmod(F.monotonically_increasing_id(), F.lit(size // _BLOCK_CHARACTERS + 1)).alias("_block")
    # Written, since both uses must see the same blocks.
    dealt = written(docs.select("*", block), "text-blocks")
    keys = ["_half", "_block"]
    wanted = dealt.groupBy(*keys).applyInPandas(_wanted, "_half int, _block long, key long")
    # The model of the other half.
    met = wanted.join(model.withColumn("_half", 1 - F.col("_half")).hint("merge"), ["_half", "key"])

    def score(rows: pd.DataFrame, ngrams: pd.DataFrame) -> pd.DataFrame:
        return _scored(rows.drop(columns="_block"), dict.fromkeys(rows["_half"].unique(), _sorted_model(ngrams)))

    return dealt.groupBy(*keys).cogroup(met.groupBy(*keys)).applyInPandas(score, schema)


def _score_in_place(docs: DataFrame, model: DataFrame, schema: T.StructType) -> DataFrame:
    """Scores of ``docs`` by a small model that every task holds."""
    rows = model.toArrow().to_pandas()
    models = {half: _sorted_model(rows[rows["_half"] == 1 - half]) for half in (0, 1)}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Unlike a loop, this lets go of a batch before the next one is read.
        return map(lambda batch: _scored_batch(batch, models), filter(len, batches))

    return docs.mapInArrow(score, schema)


def _optional(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType) for f in schema])


def quality_scores(
    docs: DataFrame,
    trusted: DataFrame,
    kept_share: float = KEPT_SHARE,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Perplexity of every document and whether it is good enough for its language.

    ``trusted`` holds the ids of documents known to be good.  One row per input
    row: the id column, the language column, ``perplexity`` (per character, to three digits),
    ``threshold`` (of the language) and ``kept``.  The threshold lets
    ``kept_share`` of the language's trusted documents through.  Languages
    without trusted documents, a null language among them, use the threshold
    over all of them; without any trusted documents everything is kept.  Null
    and empty texts have the usual perplexity of their language.  Repeated
    rows are scored each, and other columns are ignored.
    """
    known = trusted.where(F.col(id_column).isNotNull()).select(id_column).distinct()
    text = text_of(text_column)
    half = F.pmod(F.xxhash64(text), F.lit(2)).cast("int").alias("_half")
    texts = docs.select(id_column, F.col(language_column).alias("_lang"), half, text.alias("_text"))
    ids = F.broadcast(known) if known.count() <= FEW_TRUSTED else known.hint("merge")
    model = train(texts.join(ids, id_column, "left_semi").select("_half", "_text"))
    schema = _optional(texts.select(id_column, "_lang", F.lit(0.0).alias("_bits"), F.lit(0).cast("long").alias("_size")).schema)
    score = _score_in_place if model.count() <= SMALL_MODEL else _score_in_blocks
    scored = written(score(texts, model, schema), "text-scores")
    good = scored.join(known, id_column, "left_semi")
    # Whole bits add up to the same sum in any order, so a repeated task changes no result.
    # One row per language and one, marked by grouping, over all of them.
    usual = good.rollup("_lang").agg(F.grouping("_lang").alias("_all"), (F.sum(F.round("_bits").cast("long")) / F.sum("_size")).alias("_usual"))
    usual = written(usual, "usual-scores")

    def with_language(rows: DataFrame, table: DataFrame, column: str) -> DataFrame:
        own = table.where("_all = 0 and _lang is not null").select(F.col("_lang").alias("_l"), F.col(column).alias("_own"))
        every = table.where("_all = 1").agg(F.max(column).alias("_every"))
        joined = rows.join(own, F.col("_lang") == F.col("_l"), "left").join(F.broadcast(every))
        return joined.select(*rows.columns, F.coalesce("_own", "_every").alias(column))

    def rated(rows: DataFrame) -> DataFrame:
        level = (F.col("_bits") + F.col("_usual") * _PRIOR_CHARACTERS) / (F.col("_size") + _PRIOR_CHARACTERS)
        return with_language(rows, usual, "_usual").withColumn("perplexity", F.round(F.pow(F.lit(2.0), level), 3))

    # Perplexities are rounded, so an exact quantile needs a bounded table of values.
    limits = rated(good).rollup("_lang").agg(F.grouping("_lang").alias("_all"), F.percentile("perplexity", kept_share).alias("threshold"))
    result = with_language(rated(scored), written(limits, "quality-thresholds"), "threshold")
    return result.select(
        id_column,
        F.col("_lang").alias(language_column),
        "perplexity",
        "threshold",
        F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept"),
    )


def drop_low_quality(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", **options: object) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_scores` keeps, with all their columns."""
    kept = quality_scores(docs, trusted, id_column=id_column, **options).where("kept").select(id_column).distinct()
    return docs.join(kept.hint("merge"), docs[id_column].eqNullSafe(kept[id_column]), "left_semi")
