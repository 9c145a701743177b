"""Exact duplicates against a plain grouping."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from tidemark.llm import exact_duplicates as exact


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, group in groups.items()
        for _, doc_id in group
    )


def _got(docs):
    return sorted(tuple(r) for r in exact.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect())


ROWS = [
    (1, "same text"), (2, "same  text"), (3, "same\ttext "), (4, "sametext"), (5, None), (6, ""), (7, " \n "), (8, "Same text"),
    (9, "other"), (9, "other"), (10, "é" * 50_000), (11, "é" * 50_000 + "\r"), (12, "same text"), *[(i, "copied in bulk") for i in range(100, 400)],
]


def test_matches_a_plain_grouping(documents):
    assert _got(documents(ROWS)) == _expected(ROWS)


def test_matches_a_plain_grouping_of_written_documents(written_documents):
    rows = [(r.doc_id, r.text) for r in written_documents.where("doc_id is not null").select("doc_id", "text").collect()]
    assert _got(written_documents.where("doc_id is not null")) == _expected(rows)


def test_a_crowded_filter_changes_no_result(documents, monkeypatch):
    monkeypatch.setattr(exact, "MOST_BITS", 64)
    assert _got(documents(ROWS)) == _expected(ROWS)


def test_one_row_of_each_text_stays(documents):
    docs = documents([*ROWS, (None, "only without id"), (None, "twice without id"), (None, "twice without id")])
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted((r.doc_id for r in kept.collect()), key=str)
    assert ids == sorted([*{row[1] for row in _expected(ROWS)}, None, None], key=str)


def test_empty_table(documents):
    assert exact.exact_duplicates(documents([])).count() == 0
    assert exact.drop_exact_duplicates(documents([])).count() == 0
