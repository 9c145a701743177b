"""Packing: the fullest combinations by brute force, and sequences without gaps or losses."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import defaultdict
from itertools import combinations

from tokenizers import Tokenizer

from tidemark.llm.packing import fullest_combination, pack, pack_documents


def test_fullest_combination_matches_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        pieces = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))]
        counts = {length: pieces.count(length) for length in pieces}
        room = rng.randrange(0, 60)
        best = max(sum(c) for n in range(len(pieces) + 1) for c in combinations(pieces, n) if sum(c) <= room)
        used = fullest_combination(counts, room)
        assert sum(length * n for length, n in used.items()) == best
        assert all(n <= counts[length] for length, n in used.items())


def _sequences(rows, capacity):
    """Checks that the pieces of each sequence follow each other from 0; returns how many there are."""
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for pieces in held.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(held)


def _fewest(lengths, capacity):
    """A lower bound on the sequences needed: long pieces exclude each other, the others fill what is left."""
    bounds = []
    for short in range(capacity // 2 + 1):
        alone = [n for n in lengths if n > capacity - short]
        large = [n for n in lengths if capacity / 2 < n <= capacity - short]
        rest = sum(n for n in lengths if short <= n <= capacity / 2)
        bounds.append(len(alone) + len(large) + max(0, rest - len(large) * capacity + sum(large)) / capacity)
    return max(bounds)


def test_many_pieces_fill_their_sequences(spark):
    rng = random.Random(4)
    lengths = [rng.randrange(1, 101) for _ in range(3000)] + [20] * 2000
    pieces = spark.createDataFrame([(i % 2500, n, "old") for i, n in enumerate(lengths)], "doc_id long, length long, offset string")
    odd = spark.createDataFrame([(1, None, "x"), (2, 0, "x"), (3, 101, "x")], pieces.schema)
    packed = pack(pieces.union(odd), 100).collect()
    placed = [r for r in packed if r.sequence_id is not None]
    assert sorted(r.length for r in placed) == sorted(lengths)
    assert len(packed) == len(lengths) + 3
    assert _sequences(placed, 100) <= 1.02 * _fewest(lengths, 100) + 1


def test_documents_keep_every_token(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    texts = [None, "", "a short text", "word " * 700, "x y " * 64, "one two three four"]
    rows = [*enumerate(texts), (2, texts[2])]
    packed = pack_documents(documents(rows), path, 128).collect()
    _sequences(packed, 128)
    expected = []
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 128)):
            part = ids[start : start + 128]
            expected.append((doc_id, piece, start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == sorted(expected)
    assert pack_documents(documents([]), path, 128).count() == 0


def test_sequences_hold_the_token_ids(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    texts = ["one two three four", "word " * 300, None, "x y " * 64]
    sequences, found = defaultdict(bytes), defaultdict(bytes)
    packed = pack_documents(documents(list(enumerate(texts))), path, 128).collect()
    for r in sorted(packed, key=lambda r: r.offset):
        assert len(sequences[r.sequence_id]) == 4 * r.offset
        sequences[r.sequence_id] += r.ids
    for r in sorted(packed, key=lambda r: r.start):
        found[r.doc_id] += sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]
    for doc_id, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[doc_id] == struct.pack(f"<{len(ids)}I", *ids)
