"""Byte-pair encoding and decoding of whole texts through a table of distinct words.

A word is the stretch of text that the vocabulary's own splitting rule never
joins with its neighbours, so its ids do not depend on where it stands.  Text
is heavily repetitive at that level: a Spark task therefore keeps a table from
each distinct word to its ids, asks the tokenizers library only for words it
has not met, and puts the ids of a text together by position.  Decoding looks
each id up in the vocabulary's table of pieces.

The tables live in the tasks.  Sending every word occurrence through a shuffle
to one global table would move several times the size of the corpus; the table
in a task is bounded by ``MOST_WORDS`` and starts again when it is full, which
changes no result.
"""

from __future__ import annotations

import json
import struct
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.storage import text_of

MOST_WORDS = 1_000_000
# Texts encoded between two checks of the table's size.
_BLOCK = 256
# Split by Python but not by the tokenizers library.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def _spaced_words(text: str) -> list[str]:
    """Words with the space before them, and runs of white space, for vocabularies that keep white space."""
    return _SPACED.findall(text)


_SPACED = regex.compile(r" ?\S+|\s+(?!\S)|\s")


def _bare_words(text: str) -> list[str]:
    """Lower-case words without white space, for vocabularies that drop it."""
    # The library lowers each character by itself, so a sigma that ends a word is no special case.
    return text.replace("Σ", "σ").lower().split()


@lru_cache(maxsize=1)
def _unassigned() -> regex.Pattern:
    """Characters that Unicode tables of different ages classify differently."""
    ranges, start = [], None
    for code in range(sys.maxunicode + 2):
        new = code <= sys.maxunicode and unicodedata.category(chr(code)) == "Cn"
        if new and start is None:
            start = code
        elif not new and start is not None:
            ranges.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return regex.compile(f"[{_SEPARATORS}{''.join(ranges)}]")


def _byte_characters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_CHARACTER_OF_BYTE = _byte_characters()


class WordTable:
    """Ids of distinct words under one vocabulary file, filled as texts are encoded.

    Ids are packed as little-endian unsigned 32-bit integers.  Texts that hold
    a special token's string, decomposed letters, or characters on which Unicode
    versions differ go to the tokenizers library whole.
    """

    def __init__(self, vocabulary: str, most_words: int = MOST_WORDS):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(vocabulary)
        self.whole.no_truncation()
        self.whole.no_padding()
        rules = json.loads(self.whole.to_str())
        self.special = [token["content"] for token in rules["added_tokens"]]
        self.drops_space = rules["normalizer"] is not None
        self.split: Callable[[str], list[str]] = _bare_words if self.drops_space else _spaced_words
        # Words are normalised when they are split, so the library must not do it a second time.
        self.single = Tokenizer.from_str(json.dumps(rules | {"normalizer": None}))
        self.stops = {stop: self._pack(self.single.encode(stop, add_special_tokens=False).ids) for stop in ".,"}
        self.ids: dict[str, bytes] = {}
        self.most_words = most_words

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special) or self.drops_space and not unicodedata.is_normalized("NFC", text):
            return self._pack(self.whole.encode(text, add_special_tokens=False).ids)
        words = self.split(text)
        new = set(words).difference(self.ids)
        if new and not self._learn(list(new)) or _has_separator(text):
            return self._pack(self.whole.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.ids.__getitem__, words))

    def trim(self) -> None:
        """Start again when the table is full."""
        if len(self.ids) > self.most_words:
            self.ids.clear()

    def _learn(self, words: list[str]) -> bool:
        """Add the ids of new words; False if a word holds characters on which Unicode versions differ."""
        rest = []
        for word in words:
            # Letters are one unit for every splitting rule and end before a comma or full stop.
            stem, stop = (word[:-1], word[-1]) if word[-1] in self.stops else (word, "")
            if (stem[1:] if stem[:1] == " " else stem).isalpha():
                known = self.ids.get(stem) if stop else None
                self.ids[word] = (known or self._letters(stem)) + (self.stops[stop] if stop else b"")
            elif word.isascii() or not _unassigned().search(word):
                rest.append(word)
            else:
                return False
        found = self.single.encode(rest, is_pretokenized=True, add_special_tokens=False)
        spans = [bytearray() for _ in rest]
        for i, word in zip(found.ids, found.word_ids, strict=True):
            spans[word] += i.to_bytes(4, "little")
        self.ids.update(zip(rest, map(bytes, spans), strict=True))
        return True

    def _letters(self, word: str) -> bytes:
        """The ids of letters, with or without a space before them."""
        shown = word if word.isascii() and word[0] != " " else word.encode().decode("latin-1").translate(_CHARACTER_OF_BYTE)
        return self._pack([token.id for token in self.single.model.tokenize(shown)])

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)


def _has_separator(text: str) -> bool:
    return any(c in text for c in _SEPARATORS)


@lru_cache(maxsize=2)
def word_table(vocabulary: str) -> WordTable:
    """The table of this Python process."""
    return WordTable(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the id column and ``ids``, the token ids of its whole text.

    ``vocabulary`` is a tokenizers JSON file present on every executor.  The
    ids equal those of the library's ``encode(text, add_special_tokens=False)``
    and are packed as little-endian unsigned 32-bit integers.  Null and empty
    texts give no ids.  Columns other than the two named are ignored, repeated
    rows are encoded each, and an empty table gives an empty result.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = word_table(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), _BLOCK):
                part = batch.iloc[start : start + _BLOCK]
                yield pd.DataFrame({id_column: part[id_column], "ids": [table.encode(t) for t in part["_text"]]})
                table.trim()

    key = docs.schema[id_column]
    schema = T.StructType([T.StructField(id_column, key.dataType), T.StructField("ids", T.BinaryType())])
    return docs.select(id_column, text_of(text_column).alias("_text")).mapInPandas(encode, schema)


@lru_cache(maxsize=2)
def _pieces(vocabulary: str) -> list[bytes]:
    """The bytes that each id stands for."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    names = tokenizer.get_vocab(with_added_tokens=True)
    shown = {character: byte for byte, character in _CHARACTER_OF_BYTE.items()}
    pieces = [b""] * (max(names.values()) + 1)
    for name, i in names.items():
        pieces[i] = bytes(shown[c] for c in name) if all(c in shown for c in name) else name.encode()
    return pieces


def decode_ids(tokens: DataFrame, vocabulary: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """One row per row of ``tokens``: the id column, the ids, and ``text``, what they stand for.

    For byte-level vocabularies; special tokens are kept, as in the library's
    ``decode(ids, skip_special_tokens=False)``.  Bytes that are no UTF-8 become
    replacement characters.  Null ids give an empty text.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _pieces(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), _BLOCK):
                part = batch.iloc[start : start + _BLOCK]
                texts = [
                    b"".join(map(pieces.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")
                    for ids in part["_ids"]
                ]
                yield pd.DataFrame({id_column: part[id_column], "ids": part["_ids"], "text": texts})

    key = tokens.schema[id_column]
    schema = T.StructType(
        [T.StructField(id_column, key.dataType), T.StructField("ids", T.BinaryType()), T.StructField("text", T.StringType())]
    )
    packed = F.coalesce(F.col(ids_column), F.lit(b""))
    return tokens.select(id_column, packed.alias("_ids")).mapInPandas(decode, schema)
