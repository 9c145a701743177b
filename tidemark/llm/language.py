"""The language of texts, told by a small convolutional network over their bytes.

Filters of several widths slide over the bytes of a window of text, and each
keeps its strongest match.  A softmax over these matches gives the probability
of each language.  The network needs no word lists and no knowledge of scripts.
It is trained on labelled texts and applied to windows that cover every text
from end to end, each overlapping the next by as much as the widest filter needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.storage import text_of, written

UNKNOWN = "und"
# Labelled texts that the network is fitted on at most, spread evenly over the languages.
TRAINING_ROWS = 4_000

_WINDOW = 256
_WIDTHS = (2, 3, 4)
_WIDEST = max(_WIDTHS)
_FILTERS = 16
_SIZE = 8
_SAMPLES = 4
_EPOCHS = 4
_BATCH = 64
_STEP = 0.01
# Parts of the hash by which frequent languages are thinned out.
_SHARES = 1 << 30
# Windows that are judged together.
_AT_ONCE = 64


def windows_of(text: str) -> np.ndarray:
    """The bytes of a lower-case text, cut into overlapping windows; the last is filled up with zeros."""
    data = np.frombuffer(text.lower().encode(errors="replace"), np.uint8)
    stride = _WINDOW - _WIDEST + 1
    count = max(1, -(-(len(data) - _WIDEST + 1) // stride))
    padded = np.zeros((count - 1) * stride + _WINDOW, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, _WINDOW)[::stride]


class Network:
    """Byte vectors, filters, and the weights of their matches for each language."""

    def __init__(self, languages: int):
        rng = np.random.default_rng(0)
        count = _FILTERS * len(_WIDTHS)
        self.vectors = rng.normal(0, 0.5, (256, _SIZE)).astype(np.float32)
        self.filters = rng.normal(0, 0.3, (_WIDEST * _SIZE, count)).astype(np.float32)
        # Narrow filters see only the first bytes of the widest.
        reach = np.repeat(_WIDTHS, _FILTERS)
        self.seen = (np.arange(_WIDEST * _SIZE)[:, None] < reach * _SIZE).astype(np.float32)
        self.filters *= self.seen
        self.offsets = np.zeros(count, np.float32)
        self.weights = rng.normal(0, 0.1, (count, languages)).astype(np.float32)
        self.biases = np.zeros(languages, np.float32)

    def parts(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.offsets, self.weights, self.biases]

    def _matches(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the filters see at each place, and how well each matches there."""
        places = _WINDOW - _WIDEST + 1
        vectors = self.vectors[windows]
        seen = np.concatenate([vectors[:, i : i + places] for i in range(_WIDEST)], axis=2)
        return seen, (seen.reshape(-1, _WIDEST * _SIZE) @ self.filters).reshape(len(windows), places, -1)

    def _softmax(self, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        active = np.maximum(best + self.offsets, 0)
        scores = active @ self.weights + self.biases
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return active, odds / odds.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """The probability of each language for each window."""
        parts = [windows[i : i + _AT_ONCE] for i in range(0, len(windows), _AT_ONCE)]
        return np.concatenate([self._softmax(self._matches(part)[1].max(axis=1))[1] for part in parts])

    def slopes(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """How the mean log loss changes with each part of the network."""
        seen, matches = self._matches(windows)
        place = matches.argmax(axis=1)
        active, found = self._softmax(np.take_along_axis(matches, place[:, None], 1)[:, 0])
        found[np.arange(len(labels)), labels] -= 1
        error = found / len(labels)
        back = (error @ self.weights.T) * (active > 0)
        rows = np.arange(len(windows))[:, None]
        filters = np.einsum("bf,bfs->sf", back, seen[rows, place]) * self.seen
        # Only the bytes that gave a filter its best match take part in it.
        moved = (back[:, :, None] * self.filters.T).reshape(-1, _SIZE)
        used = windows[rows[:, :, None], place[:, :, None] + np.arange(_WIDEST)].ravel()
        vectors = np.stack([np.bincount(used, moved[:, i], 256) for i in range(_SIZE)], axis=1)
        return [vectors, filters, back.sum(axis=0), active.T @ error, error.sum(axis=0)]


def train(windows: np.ndarray, labels: np.ndarray, languages: int) -> Network:
    """A network fitted by gradient steps of adaptive size."""
    network, order = Network(languages), np.random.default_rng(1)
    parts = network.parts()
    means, squares, steps = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for _ in range(_EPOCHS):
        for rows in np.array_split(order.permutation(len(windows)), -(-len(windows) // _BATCH)):
            steps += 1
            for part, slope, mean, square in zip(parts, network.slopes(windows[rows], labels[rows]), means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                part -= _STEP * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-8)
    return network


def fit(labelled: DataFrame, language_column: str, id_column: str, text_column: str, training_rows: int) -> tuple[list[str], Network] | None:
    """The known languages and a network trained on up to ``training_rows`` texts, drawn by a hash of their ids.

    Pieces from anywhere in a text stand for it, so the sample is small
    however long the texts are.
    """
    text = text_of(text_column)
    room = F.greatest(F.length(text) - _WINDOW, F.lit(1))
    pieces = [F.substring(text, F.pmod(F.xxhash64(id_column, F.lit(i)), room).cast("int") + 1, F.lit(_WINDOW)) for i in range(_SAMPLES)]
    known = labelled.where(F.col(language_column).isNotNull() & text.rlike(r"\p{L}"))
    rows = known.select(F.col(language_column).alias("_lang"), F.xxhash64(id_column, text_column).alias("_order"), F.array(*pieces).alias("_pieces"))
    # A hash thins out frequent languages before their texts are sorted, to twice what can be needed.
    sizes = written(known.groupBy(F.col(language_column).alias("_lang")).agg(F.count(F.lit(1)).alias("_size")), "language-sizes")
    rows = rows.join(sizes, "_lang").where(F.pmod("_order", F.lit(_SHARES)) * F.col("_size") <= 2.0 * training_rows * _SHARES)
    place = F.row_number().over(Window.partitionBy("_lang").orderBy("_order", "_pieces"))
    drawn = rows.withColumn("_place", place).where(F.col("_place") <= training_rows).orderBy("_place", "_order", "_lang").limit(training_rows)

    def fitted(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.explode("_pieces").sort_values(["_lang", "_order", "_pieces"])
        languages, labels = np.unique(sample["_lang"].to_numpy(str), return_inverse=True)
        network = train(np.stack([windows_of(piece)[0] for piece in sample["_pieces"]]), labels, len(languages))
        return pd.DataFrame([{"languages": languages.tolist(), "parts": [p.astype(np.float32).tobytes() for p in network.parts()]}])

    grouped = drawn.select("_lang", "_order", "_pieces", F.lit(0).alias("_model")).groupBy("_model")
    found = written(grouped.applyInPandas(fitted, "languages array<string>, parts array<binary>"), "language-model").first()
    if not found:
        return None
    network = Network(len(found["languages"]))
    for part, data in zip(network.parts(), found["parts"], strict=True):
        part[:] = np.frombuffer(data, np.float32).reshape(part.shape)
    return found["languages"], network


def _judged(batches: Iterator[pd.DataFrame], languages: list[str], network: Network) -> Iterator[pd.DataFrame]:
    names = np.array([*languages, UNKNOWN], object)
    for batch in batches:
        windows = [windows_of(text) for text in batch.pop("_text")]
        if not windows:
            continue
        starts = np.cumsum([0, *map(len, windows)])
        found = np.add.reduceat(network.probabilities(np.concatenate(windows)), starts[:-1]) / np.diff(starts)[:, None]
        lettered = batch.pop("_lettered").to_numpy(bool)
        best = np.where(lettered, found.argmax(axis=1), -1)
        yield batch.assign(lang_pred=names[best], score=np.where(lettered, found.max(axis=1), 0).clip(0, 1))


def languages_of(
    docs: DataFrame,
    labelled: DataFrame,
    language_column: str = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """``lang_pred`` and ``score``, its probability, for every row of ``docs``.

    ``labelled`` has the same columns and a language; rows without one teach
    nothing.  Only a text itself decides its prediction: the mean over all
    its windows.  Null texts and texts without any letter get ``und`` and the
    score 0, as all do if there is nothing to learn from.  Repeated rows are
    judged each.  The result has the id column, ``lang_pred`` and ``score``.
    """
    text = text_of(text_column)
    model = fit(labelled, language_column, id_column, text_column, training_rows)
    if model is None:
        return docs.select(id_column, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = T.StructType([docs.schema[id_column], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    rows = docs.select(id_column, text.alias("_text"), text.rlike(r"\p{L}").alias("_lettered"))
    return rows.mapInPandas(lambda batches: _judged(batches, *model), schema)
