"""Personal data against the patterns stated plainly, and redaction."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm.personal_data import GENERATORS, personal_data_digest, redact
from tidemark.llm.spans import SPANS, matches, replaced

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def _expected(text: str | None):
    found = [
        (m.start(), order, m.end(), kind)
        for order, (kind, pattern) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text or "")
        if _valid(kind, m.group())
    ]
    listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
    return [sum(f[3] == kind for f in found) for kind in PLAIN], listed


# Made-up personal data for the test.
TEXTS = [
    None, "", "no data here", "write to ann.b+c@mail.example.org, or bob@host.", "a@b@c.de f@g.h.i.", "x@y.z@k.l.m@n.o",
    "host 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8", "01.002.0003.4 999999999999999999999.1.1.1", "card 4111 1111 1111 1111, 4111-1111-1111-1112",
    "4111111111111111 0000000000000", "+49 (30) 1234-5678 or +1 22 or +33 1 23 45 67 89 01 23 45 67", "Ünï 😀 ann@ex.de 😀 +49 30 1234567",
    "\x01mail\x02 a@b.cd\x01", "1.1.1.1" * 3, "a.b" * 5000 + "@", "@a.b a@.b a@b..c a@b.c.", "$1 \\1 a@b.c $0",
]


def _check(docs, rows):
    got = personal_data_digest(docs).collect()
    assert len(got) == len(rows)
    by_id = {}
    for r in got:
        by_id.setdefault(r.doc_id, set()).add((r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256))
        by_id.setdefault((r.doc_id, "spans"), []).append(r.spans)
    for doc_id, text in rows:
        counts, listed = _expected(text)
        assert (*counts, hashlib.sha256(listed.encode()).hexdigest()) in by_id[doc_id], (doc_id, listed)
        assert any(set(filter(None, listed.split(","))) <= set(s.split(",")) for s in by_id[doc_id, "spans"])


def test_base_spans_follow_the_patterns(documents):
    rows = [*enumerate(TEXTS), (3, TEXTS[3])]
    _check(documents(rows), rows)


def test_base_spans_of_written_documents(written_documents):
    _check(written_documents, [(r.doc_id, r.text) for r in written_documents.select("doc_id", "text").collect()])


def test_other_forms_are_accepted_and_look_alikes_are_not(documents):
    # Made-up numbers and addresses for the test: a third lacks the sign that the strict patterns need.
    rng, rows, other = random.Random(21), [], {}
    for i in range(900):
        number = f"{rng.randint(20, 99)} {rng.randint(100, 999)} {rng.randint(10000, 999999)}"
        name = "".join(rng.choices("abcdefgh", k=rng.randint(3, 8)))
        if i % 3:
            text = f"phone: +{number} or mail: {name}@example.com"
        else:
            text = f"phone: {number} or mail: {name} [at] example.com"
            other[i] = (f"phone:7:{7 + len(number)}", f"email:{len(text) - len(name) - 17}:{len(text)}")
        rows += [(i, text), (10_000 + i, f"order {rng.randint(10**9, 10**11)} of item {rng.randint(10**7, 10**9)} (at) shelf 7")]
    spans = {r.doc_id: r.spans.split(",") for r in personal_data_digest(documents(rows)).collect()}
    assert sum(phone in spans[i] for i, (phone, _) in other.items()) >= 0.9 * len(other)
    assert sum(email in spans[i] for i, (_, email) in other.items()) >= 0.9 * len(other)
    assert sum(spans[10_000 + i] != [""] for i in range(900)) <= 9


def test_twenty_thousand_finds_in_one_text(documents):
    docs = documents([(1, "mail a@b.cd now " * 20_000)])
    found = personal_data_digest(docs).first()
    assert found.n_email == 20_000 and found.spans.endswith(f"email:{16 * 19_999 + 5}:{16 * 19_999 + 11}")
    assert redact(docs).first().text == "mail [EMAIL] now " * 20_000


def test_overlapping_spans_are_replaced_once(spark):
    rng, kinds = random.Random(5), ["ip", "card"]
    for size in (1, 64, 65, 300):
        text = "".join(rng.choices("abcdé😀", k=4 * size))
        found = [(start, rng.randrange(2), start + rng.randint(1, 6)) for start in rng.sample(range(4 * size - 6 if size > 1 else 1), size)]
        expected, at = "", 0
        for start, order, end in sorted(found):
            if start >= at:
                expected += text[at:start] + f"[{kinds[order].upper()}]"
            at = max(at, end)
        rows = spark.createDataFrame([(text, [(*f, kinds[f[1]]) for f in found])], f"text string, found {SPANS}")
        assert rows.select(replaced(F.col("text"), F.col("found"))).first()[0] == expected + text[at:]


def test_redaction_replaces_data_and_nothing_else(documents):
    docs = documents([(1, "mail ann@ex.de now"), (2, "plain text"), (3, None), (4, "from 10.1.1.1 to +49 30 1234567")])
    hidden = redact(docs)
    assert hidden.columns == docs.columns
    assert {r.doc_id: r.text for r in hidden.collect()} == {1: "mail [EMAIL] now", 2: "plain text", 3: None, 4: "from [IP] to [PHONE]"}
    assert redact(documents([])).count() == 0


@pytest.mark.parametrize("address", ["ann(at)example.com", "ann[at]example.com", "ann (at) example.com", "ann [at] example.com", "ann@example.com"])
def test_spelled_out_addresses_are_candidates(documents, address):
    docs = documents([(1, f"write to {address} now"), (2, f"({address} or call")])
    found = docs.select("doc_id", matches(F.col("text"), GENERATORS["email"]).alias("m")).collect()
    assert [address in [m.value for m in r.m] for r in found] == [True, True]
