"""Near duplicates against fingerprints and links worked out one by one."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from tidemark.llm.components import connected_components
from tidemark.llm.simhash import drop_near_duplicates, near_duplicates, similar_fingerprints


def _fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _smallest_reachable(bits: dict[int, int]) -> dict[int, int]:
    """The smallest key each key reaches over steps of at most three bits."""
    group = {k: k for k in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_matches_brute_force(documents):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = {}
    for group in range(12):
        base = rng.choices(words, k=rng.choice([2, 40, 400]))
        for copy in range(5):
            changed = list(base)
            changed[rng.randrange(len(changed))] = "Changed" if copy else changed[0]
            texts[group * 10 + copy] = " ".join(changed)
    texts |= {900: None, 901: "", 902: " \t\n", 903: "É É É", 904: "a\x0bB\x0cc D", 905: "long " * 30_000}
    bits = {i: _fingerprint(t) for i, t in texts.items()}
    expected = _smallest_reachable(bits)
    got = near_duplicates(documents([*texts.items(), (905, texts[905])])).collect()
    assert len(got) == len(texts) + 1
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{bits[i]:016x}", expected[i]) for i in texts}
    assert {expected[i] for i in (900, 901, 902)} == {900}


@pytest.mark.parametrize("apart", [0, 1, 3])
def test_no_link_is_missed(spark, apart):
    rng = random.Random(apart)
    values = set()
    for _ in range(60):
        seed = rng.getrandbits(64)
        for _ in range(12):
            values.add(seed)
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                seed ^= 1 << bit
    signed = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    links = similar_fingerprints(spark.createDataFrame([(v,) for v in signed], "_bits long"), apart)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    for a in signed:
        for b in signed:
            if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= apart:
                assert roots.get(a, a) == roots.get(b, b)
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 3 or roots.get(r.a, r.a) == roots.get(r.b, r.b) for r in links.collect())


def test_more_bits_than_the_anchors_cover_are_refused(spark):
    with pytest.raises(ValueError, match="3 bits"):
        similar_fingerprints(spark.createDataFrame([(1,)], "_bits long"), 4)


def test_one_document_of_a_group_stays_and_rows_without_id_are_kept(documents):
    docs = documents([(3, "one and the same text"), (2, "One and the same text"), (7, "quite another one here"), (None, "a row without an id")])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "7", "None"]


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0
    assert drop_near_duplicates(documents([])).count() == 0
