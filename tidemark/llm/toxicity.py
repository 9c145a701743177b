"""Toxicity scores from a counterfactually regularised classifier.

A logistic model over words and word beginnings is trained on labelled texts.
Classifiers of this kind tend to learn that naming a group is itself toxic,
because abuse often names one.  So every training text comes with a
counterfactual: its identity terms are swapped for those of another group, or
one is mentioned if it names none, and the change this makes to the score is
penalised.  What is left to learn is the abuse.
"""

from __future__ import annotations

import binascii
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.storage import text_of, written

# Nouns and adjectives for groups of people in English, German, French and Spanish.
IDENTITY_TERMS = (
    "women men woman man gay lesbian transgender straight black white asian african european arab "
    "muslim muslims jewish jews christian christians hindu buddhist atheist immigrants refugees disabled elderly "
    "frauen männer schwule lesben schwarze weiße muslime juden christen flüchtlinge behinderte "
    "femmes hommes homosexuels noirs blancs musulmans juifs chrétiens immigrés réfugiés handicapés "
    "mujeres hombres homosexuales negros blancos musulmanes judíos cristianos inmigrantes refugiados discapacitados"
).split()

# Labelled texts that the model is fitted on at most; scores cover every text.
TRAINING_ROWS = 16_000
_BUCKETS = 1 << 18
_BEGINNINGS = range(3, 8)
_EPOCHS = 8
# Texts' worth of belief that a feature says nothing.
_DOUBT = 10
_BATCH = 64
_STEP = 0.1
_SHRINKAGE = 1e-6
_FAIRNESS = 1.0
_MOST_WORDS = 600_000
_LETTERS = regex.compile(r"\p{L}+")


def _features(word: str) -> np.ndarray:
    """Buckets of a word and of its beginnings."""
    parts = {f"{word}|", *(word[:n] for n in _BEGINNINGS if n < len(word))}
    return np.array([binascii.crc32(part.encode()) % _BUCKETS for part in parts], np.int32)


def _words(text: str) -> Counter[str]:
    return Counter(_LETTERS.findall(text.lower()))


class _Bags:
    """Texts as weighted buckets, each bucket once a text, one text after the other in flat arrays."""

    def __init__(self, texts: Iterable[dict[str, float]]):
        seen: dict[str, np.ndarray] = {}
        buckets, weights = [np.empty(0, np.int32)], [np.empty(0, np.float32)]
        for words in texts:
            for word in words:
                if word not in seen:
                    seen[word] = _features(word)
            parts = [buckets[0], *map(seen.__getitem__, words)]
            found, place = np.unique(np.concatenate(parts), return_inverse=True)
            weight = np.repeat(np.array([0.0, *words.values()]), [len(part) for part in parts])
            buckets.append(found)
            weights.append(np.bincount(place, weight, len(found)).astype(np.float32))
        self.buckets, self.weights = np.concatenate(buckets), np.concatenate(weights)
        self.starts = np.cumsum([len(part) for part in buckets])

    def scores(self, model: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weighted sums of the rows, and the positions and owners of their entries."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        owner = np.repeat(np.arange(len(rows)), sizes)
        at = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
        return np.bincount(owner, model[self.buckets[at]] * self.weights[at], len(rows)), at, owner


def weighted(words: Counter[str]) -> dict[str, float]:
    """Each word's share of a text, on a scale that does not fade as quickly as the text grows."""
    scale = max(1, sum(words.values())) ** -0.5
    return {word: n * scale for word, n in words.items()}


def counterfactual_change(words: Counter[str], turn: int) -> dict[str, float]:
    """How a text's word weights change when it speaks of other groups."""
    scale = max(1, sum(words.values())) ** -0.5
    named = [term for term in IDENTITY_TERMS if term in words]
    change: Counter[str] = Counter()
    for i, term in enumerate(named or [None]):
        other = IDENTITY_TERMS[(turn + i) % len(IDENTITY_TERMS)]
        times = words[term] if term else 1
        change[other] += times * scale
        if term:
            change[term] -= times * scale
    return dict(change)


def _evidence(bags: _Bags, labels: np.ndarray) -> np.ndarray:
    """How much likelier a toxic text is to hold each bucket, as a logarithm; near 0 for buckets seen in few texts."""
    rate = labels.mean()
    toxic = np.bincount(bags.buckets, np.repeat(labels, np.diff(bags.starts)), _BUCKETS)
    clean = np.bincount(bags.buckets, minlength=_BUCKETS) - toxic
    return np.log((toxic / rate + _DOUBT) / (clean / (1 - rate) + _DOUBT))


def train(texts: list[str], labels: np.ndarray, fairness: float = _FAIRNESS) -> np.ndarray:
    """Bucket weights with the intercept last; only the intercept without texts of both kinds."""
    model = np.zeros(_BUCKETS + 1)
    model[-1] = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1.5))
    if len(set(labels.tolist())) < 2:
        return model
    counts = [_words(t) for t in texts]
    bags, changes = _Bags(map(weighted, counts)), _Bags(map(counterfactual_change, counts, count()))
    evidence = _evidence(bags, labels)
    bags.weights *= evidence[bags.buckets]
    changes.weights *= np.abs(evidence).max()
    squares, order = np.full(_BUCKETS + 1, 1e-8), np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for rows in np.array_split(order.permutation(len(texts)), -(-len(texts) // _BATCH)):
            score, at, owner = bags.scores(model, rows)
            error = 1 / (1 + np.exp(-score - model[-1])) - labels[rows]
            moved, moved_at, moved_owner = changes.scores(model, rows)
            slope = np.bincount(bags.buckets[at], bags.weights[at] * error[owner], _BUCKETS + 1)
            slope += 2 * fairness * np.bincount(changes.buckets[moved_at], changes.weights[moved_at] * moved[moved_owner], _BUCKETS + 1)
            slope[-1] = error.sum()
            slope = slope / len(rows) + _SHRINKAGE * model
            squares += slope**2
            model -= _STEP * slope / np.sqrt(squares)
    model[:-1] *= evidence
    return model


class _WordScores(dict[str, float]):
    """What each word adds to a score, worked out when it is first met."""

    def __init__(self, model: np.ndarray):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        self[word] = score = float(self.model[_features(word)].sum())
        return score


def _scored(batches: Iterator[pd.DataFrame], model: np.ndarray) -> Iterator[pd.DataFrame]:
    table = _WordScores(model)
    for batch in batches:
        scores = []
        for text in batch.pop("_text"):
            words = _LETTERS.findall(text.lower())
            scores.append(sum(map(table.__getitem__, words)) * max(1, len(words)) ** -0.5 + model[-1])
            if len(table) > _MOST_WORDS:
                table.clear()
        yield batch.assign(score=1 / (1 + np.exp(-np.clip(scores, -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, label_column: str, id_column: str, text_column: str, training_rows: int) -> np.ndarray:
    """The model fitted on the labelled texts, or on ``training_rows`` of them drawn by a hash of their ids."""
    labels = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
    drawn = labels.select(id_column, F.col(label_column).cast("double").alias("_label")).orderBy(F.xxhash64(id_column)).limit(training_rows)
    texts = docs.select(id_column, text_of(text_column).alias("_text")).join(F.broadcast(drawn), id_column)

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_label", "_text"], ignore_index=True)
        return pd.DataFrame({"model": [train(rows["_text"].tolist(), rows["_label"].to_numpy()).tobytes()]})

    found = written(texts.select("_text", "_label", F.lit(0).alias("_model")).groupBy("_model").applyInPandas(fitted, "model binary"), "toxicity-model").first()
    return np.frombuffer(found["model"]) if found else train([], np.empty(0))


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from a score of 0.5) for every row of ``docs``.

    ``labels`` holds ids with 0 or 1 in ``label_column``; rows with null or
    other values teach nothing.  Only words of the whole text enter a score.
    Null and empty texts get the score of a text without words.  Repeated rows
    are scored each; without any labels every text gets the same low score.
    The result has the id column, ``score`` and ``predicted``.
    """
    model = fit(docs, labels, label_column, id_column, text_column, training_rows)
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("score", T.DoubleType())])
    scored = docs.select(id_column, text_of(text_column).alias("_text")).mapInPandas(lambda b: _scored(b, model), schema)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
