"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import os
import struct

import pytest
from tokenizers import Tokenizer

from tidemark.llm.subwords import WordTable, decode_ids, encode_texts

TEXTS = [
    None, "", " ", "\n\n  \t x", "It's we'll THEY'RE 'tis don''t", "3.14 1,000 v2.0-beta", "Straße ÉCOLE İstanbul ΣΑΣ ὈΔΥΣΣΕΎΣ", "a b c​d",
    "é café", "日本語 한국어 ไทย", "😀👩‍👩‍👧 ok", "x\x1cy\x1dz", "\U0001fae9Ᲊ", "word. word, .dot ,comma ..", "<|endoftext|> [UNK] <s>", "   lead and trail   ", "\r\nline\r\n",
    "aaaa" * 3000, "mixed\u0000null",
]


def _library(path):
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    return library


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_librarys(documents, tokenizer_dir, name):
    path = os.path.join(tokenizer_dir, name)
    library = _library(path)
    got = {r.doc_id: r.ids for r in encode_texts(documents(list(enumerate(TEXTS))), path).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert bytes(got[i]) == struct.pack(f"<{len(ids)}I", *ids), text


def test_round_trip_of_written_documents(written_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = _library(path)
    texts = {}
    for r in written_documents.select("doc_id", "text").collect():
        texts.setdefault(r.doc_id, set()).add(r.text or "")
    for r in decode_ids(encode_texts(written_documents, path), path).collect():
        ids = list(struct.unpack(f"<{len(r.ids) // 4}I", r.ids))
        assert r.text in texts[r.doc_id]
        assert ids == library.encode(r.text, add_special_tokens=False).ids
        assert r.text == library.decode(ids, skip_special_tokens=False)


def test_a_full_table_starts_again(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    small, large = WordTable(path, most_words=2), WordTable(path)
    for text in ("one two three", "three four", "one two three"):
        assert small.encode(text) == large.encode(text)
        small.trim()
        assert len(small.ids) <= 2


def test_empty_table(documents, tokenizer_dir):
    assert encode_texts(documents([]), os.path.join(tokenizer_dir, "byte_bpe_50k.json")).count() == 0
