"""Repeated passages against all windows listed one by one."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import pandas as pd
import pytest

from tidemark.llm.repeated_passages import _mark, repeated_passages


def _expected(rows, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    result = []
    for (doc_id, _), w in zip(rows, words, strict=True):
        covered = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        kept = " ".join(x for i, x in enumerate(w) if i not in covered)
        result.append((doc_id, len(w), len(covered), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(result, key=str)


def _got(docs, window):
    columns = ["doc_id", "n_words", "n_removed", "kept_sha256"]
    return sorted((tuple(r) for r in repeated_passages(docs, window).select(columns).collect()), key=str)


@pytest.mark.parametrize("window", [1, 2, 5, 35])
def test_matches_all_windows(documents, window):
    rng = random.Random(window)
    words = [f"w{i}" for i in range(400)]
    passages = [rng.choices(words, k=rng.choice([window, window + 1, 3 * window])) for _ in range(8)]
    rows = []
    for i in range(60):
        text = []
        for _ in range(rng.randrange(4)):
            text += rng.choices(words, k=rng.randrange(60)) + rng.choice(passages)[rng.randrange(3) :]
        rows.append((i, " ".join(text)))
    rows += [(90, None), (91, ""), (92, "a b " * 80), (93, "z " * 200), (5, rows[5][1]), (None, rows[6][1]), (94, " ".join(passages[0][:-1]))]
    assert _got(documents(rows), window) == _expected(rows, window)


def test_matches_all_windows_of_written_documents(written_documents):
    rows = [(r.doc_id, r.text) for r in written_documents.select("doc_id", "text").collect()]
    assert _got(written_documents, 35) == _expected(rows, 35)


def test_empty_table(documents):
    assert repeated_passages(documents([])).count() == 0


def test_marking_holds_the_words_of_one_text_at_a_time():
    rng = random.Random(8)
    texts = [" ".join(f"{rng.randrange(10**6)}" for _ in range(300)) for _ in range(500)]
    batch = pd.DataFrame({"_key1": range(500), "_text": texts})
    tracemalloc.start()
    marked = next(_mark(iter([batch]), 35))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert marked["n_words"].tolist() == [300] * 500
    assert peak < 2 * sum(map(len, texts))
