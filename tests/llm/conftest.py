"""Documents and vocabularies for the tests of the corpus operators."""

from __future__ import annotations

import os

import pytest

# The operators use some of these names themselves; none of them may disturb a result.
_OTHERS = "_id string, _text string, _row int, _size int, row string, kept string, ids string, count int"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang) rows."""

    def build(rows):
        filled = [(r[0], r[1], r[2] if len(r) > 2 else "en", None, "x", "y", 1, 2, "z", "no", "7", 3) for r in rows]
        return spark.createDataFrame(filled, f"doc_id long, text string, lang string, source string, {_OTHERS}")

    return build


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def written_documents(request, spark, data_root):
    """The documents of a test folder."""
    return spark.read.parquet(os.path.join(data_root, request.param, "documents.parquet"))
