"""Held-out accuracy of the language predictions, and texts that have no language."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import language
from tidemark.llm.language import languages_of, windows_of


def test_windows_cover_every_run_of_bytes():
    rng = random.Random(2)
    for size in [0, 1, 3, 4, 253, 254, 255, 256, 257, 509, 510, 5000]:
        text = "".join(rng.choices("abcdefgh", k=size))
        windows = windows_of(text)
        runs = {bytes(w[i : i + 4]) for w in windows for i in range(len(w) - 3)}
        assert all(text[i : i + 4].encode() in runs for i in range(size - 3))
        assert windows.shape[1] == 256 and len(windows) <= size // 253 + 1


def test_slopes_are_those_of_the_loss():
    rng = np.random.default_rng(4)
    network = language.Network(3)
    for name in ("vectors", "filters", "offsets", "weights", "biases"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    windows, labels = rng.integers(97, 120, (5, 256)).astype(np.uint8), np.array([0, 1, 2, 0, 1])

    def loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for part, slope in zip(network.parts(), network.slopes(windows, labels), strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, part[at] = part[at], part[at] + 1e-6
        above, part[at] = loss(), before - 1e-6
        below, part[at] = loss(), before
        assert abs((above - below) / 2e-6 - slope[at]) < 1e-4


def test_unseen_texts_and_texts_without_letters(documents):
    rng = random.Random(6)
    words = {"en": "the of and that with this from".split(), "de": "der die und nicht über mit".split(), "ru": "и не что это как".split()}
    texts = [(i, " ".join(rng.choices(words[lang], k=rng.choice([5, 300]))), lang) for i in range(300) for lang in [("en", "de", "ru")[i % 3]]]
    odd = [(900, None), (901, ""), (902, "12 + 3 = 15!"), (903, "\x00"), (904, "die " * 40_000)]
    docs = documents(texts + [(*row, None) for row in odd])
    got = {r.doc_id: r for r in languages_of(docs, docs.where("doc_id % 4 <> 2"), training_rows=90).collect()}
    assert len(got) == len(texts) + 5
    assert all(got[i].lang_pred == lang for i, _, lang in texts if i % 4 == 2)
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und"] * 4 and got[904].lang_pred == "de"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_to_learn_from(documents):
    docs = documents([(1, "a text", None), (2, None, "en")])
    assert {(r.lang_pred, r.score) for r in languages_of(docs, docs).collect()} == {("und", 0.0)}
    assert languages_of(documents([]), documents([])).count() == 0


def test_held_out_languages_of_written_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = languages_of(docs, docs.where(~held_out)).join(docs.where(held_out & F.col("lang").isNotNull()), "doc_id")
    right = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0]
    assert right >= 0.95
