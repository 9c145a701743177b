"""The language model's probabilities, and what it keeps and rejects."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tidemark.llm import quality
from tidemark.llm.quality import _sorted_model, drop_low_quality, quality_scores, text_bits, train

ENGLISH = "the river runs past a small town where people meet in the market and talk about the weather of the coming week".split()
GERMAN = "der fluss fließt an einer kleinen stadt vorbei in der sich die leute auf dem markt treffen und über das wetter reden".split()


def _good(words, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=60)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    english, german = _good(ENGLISH, 150, 1), _good(GERMAN, 150, 2)
    rng = random.Random(3)
    # Made-up junk: characters in random order.
    junk = ["".join(rng.choices("qxzj#%&0123456789 kvw", k=300)) for _ in range(20)]
    return [(i, t, "en") for i, t in enumerate(english)] + [(1000 + i, t, "de") for i, t in enumerate(german)] + [(2000 + i, t, "en") for i, t in enumerate(junk)]


def _plain_model(texts):
    """The probability of a character after the four before it, by modified Kneser-Ney counts in dictionaries."""
    counts = Counter()
    for text in texts:
        padded = "\n" * 4 + text.replace("\0", "\1")
        counts.update(padded[i : i + 5] for i in range(len(text)))
    orders = {}
    for length in range(5, 0, -1):
        n1, n2, n3, n4 = (max(1, sum(n == i for n in counts.values())) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        discounts = [min(max(i - (i + 1) * y * more / less, 0.1), i) for i, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        total, left = Counter(), Counter()
        for gram, n in counts.items():
            total[gram[:-1]] += n
            left[gram[:-1]] += discounts[min(n, 3) - 1]
        orders[length] = {g: (n - discounts[min(n, 3) - 1]) / total[g[:-1]] for g, n in counts.items()}, {c: left[c] / total[c] for c in total}
        counts = Counter(gram[1:] for gram in counts)

    def likely(gram):
        if not gram:
            return 1 / 0x110000
        share, rest = orders[len(gram)]
        return share.get(gram, 0) + rest.get(gram[:-1], 1) * likely(gram[1:])

    return likely


ODD = ["", "a", "\0\0", "水火木金土水火木金", "so 🙂🙂 it goes", "The The The The"]


def test_scores_equal_plain_kneser_ney_counts(spark, rows):
    halves = {0: [r[1] for r in rows[:40]] + ODD, 1: [r[1] for r in rows[150:170]]}
    model = train(spark.createDataFrame([(half, text) for half, texts in halves.items() for text in texts], "_half int, _text string")).toPandas()
    for half, texts in halves.items():
        likely = _plain_model(texts)
        judged = [*ODD, rows[0][1], rows[160][1], rows[-1][1]]
        expected = [-sum(math.log2(likely(("\n" * 4 + t.replace("\0", "\1"))[i : i + 5])) for i in range(len(t))) for t in judged]
        assert np.allclose(text_bits(pd.Series(judged), _sorted_model(model[model["_half"] == half])), expected, rtol=1e-5)
        seen = set("".join(texts).replace("\0", "\1"))
        for context in ("the ", "\n\n\n\n", "zzzz", "火木金土"):
            unseen = (0x110000 - len(seen)) * likely(context + "\U0010ffff")
            assert math.isclose(sum(likely(context + c) for c in seen) + unseen, 1, rel_tol=1e-9)


def test_models_and_ids_too_many_for_the_tasks_give_the_same_scores(spark, documents, rows, monkeypatch):
    docs = documents([*rows, (3000, None, "en"), (3001, "", None), (None, rows[3][1], "en"), rows[0], (3002, "long " * 100_000, "en")])
    trusted = spark.createDataFrame([(i,) for i in range(100)], "doc_id long")
    small = quality_scores(docs, trusted).collect()
    monkeypatch.setattr(quality, "SMALL_MODEL", 0)
    monkeypatch.setattr(quality, "FEW_TRUSTED", 0)
    monkeypatch.setattr(quality, "_BLOCK_CHARACTERS", 10_000)
    assert Counter(quality_scores(docs, trusted).collect()) == Counter(small)


def test_keeps_good_text_and_rejects_junk(spark, documents, rows):
    trusted = spark.createDataFrame([(i,) for i in [*range(0, 150, 2), *range(1000, 1150, 2), None]], "doc_id long")
    odd = [(3000, None, "en"), (3001, "", None), (3002, rows[1][1], "fr"), (None, rows[3][1], "en")]
    docs = documents([*rows, *odd, rows[0]])
    scores = quality_scores(docs, trusted).collect()
    assert len(scores) == len(rows) + 5
    kept = {r.doc_id for r in scores if r.kept}
    assert not kept & set(range(2000, 2020))
    assert {3000, 3001, 3002, None} <= kept
    assert sum(i in kept for i in [*range(1, 150, 2), *range(1001, 1150, 2)]) >= 145
    left = drop_low_quality(docs, trusted)
    assert left.columns == docs.columns
    assert left.count() == sum(r.kept for r in scores)


def test_nothing_trusted_or_nothing_to_judge(spark, documents, rows):
    none = spark.createDataFrame([], "doc_id long")
    assert drop_low_quality(documents(rows[:5]), none).count() == 5
    assert quality_scores(documents([]), none).count() == 0


def test_scoring_holds_few_numbers_for_each_character():
    text = "".join(random.Random(4).choices("abcdefgh ", k=1 << 20))
    known = np.unique(quality._keys(quality._characters([text[:1000]]))[quality.ORDER])
    model = known, np.full(len(known) + 1, 0.5, np.float32), np.full(len(known) + 1, 0.5, np.float32)
    tracemalloc.start()
    text_bits(pd.Series([text]), model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 * len(text)


def test_scoring_holds_little_more_than_a_long_text():
    model = np.zeros(1, np.uint64), np.full(2, 0.5, np.float32), np.full(2, 0.5, np.float32)
    peaks = []
    for size in (1 << 20, 1 << 22):
        text = pd.Series(["".join(random.Random(5).choices("abcdefgh ", k=size))])
        tracemalloc.start()
        text_bits(text, model)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] - peaks[0] < 2 * (3 << 20)


def test_parts_of_long_texts_count_and_score_as_one(monkeypatch):
    texts = pd.Series([*ODD, "".join(random.Random(6).choices("abc 水🙂", k=500))])

    def counts_and_bits():
        counts = pd.concat(quality._count_ngrams(iter([pd.DataFrame({"_half": 0, "_text": texts})]))).groupby("gram")["n"].sum()
        known = np.unique(np.concatenate(quality._keys(quality._characters(texts))))
        shares = np.append(np.random.default_rng(7).random(len(known), np.float32), 0)
        return counts.to_dict(), text_bits(texts, (known, shares, 1 - shares))

    counts, bits = counts_and_bits()
    for size in (1, 3, 100):
        monkeypatch.setattr(quality, "_AT_ONCE", size)
        monkeypatch.setattr(quality, "_COUNTED_AT_ONCE", size)
        in_parts = counts_and_bits()
        assert in_parts[0] == counts
        assert np.allclose(in_parts[1], bits)
