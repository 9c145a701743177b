"""Brute-force, pure-Python statement of the upload rules, used as a test oracle."""

from __future__ import annotations

import re
from collections import defaultdict

# Catalog file names and their columns with types, as declared.
CATALOG_FILES = {
    "movie.csv": [("movieId", "int"), ("title", "string"), ("genres", "string")],
    "rating.csv": [("userId", "int"), ("movieId", "int"), ("rating", "double"), ("timestamp", "bigint")],
    "tag.csv": [("userId", "int"), ("movieId", "int"), ("tag", "string"), ("timestamp", "string")],
    "link.csv": [("movieId", "int"), ("imdbId", "string"), ("tmdbId", "string")],
    "genome_scores.csv": [("movieId", "int"), ("tagId", "int"), ("relevance", "double")],
    "genome_tags.csv": [("tagId", "int"), ("tag", "string")],
}


def split_fields(line: str) -> list[str]:
    """Split on commas outside double quotes, walking the characters."""
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            current.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return fields


def default_fields(line: str) -> list[str]:
    """Values as Spark's default dialect gives them: a quoted field with doubled quotes stays as written up to the next comma."""
    values, at = [], 0
    while True:
        end = line.find('"', at + 1) if line[at : at + 1] == '"' else -1
        if end >= 0 and line[end + 1 : end + 2] in ("", ","):
            value, at = line[at + 1 : end], end + 1
        elif line[at : at + 1] == '"' and end < 0:  # never closed
            value, at = line[at + 1 :], len(line)
        else:
            comma = line.find(",", max(at, end))
            stop = len(line) if comma < 0 else comma
            value, at = line[at:stop], stop
        values.append(value)
        if at >= len(line):
            return values
        at += 1


def value_of(field: str, unescape: bool = False):
    if field in ("", '""'):
        return None
    if len(field) >= 2 and field[0] == '"' and field[-1] == '"':
        inner = field[1:-1]
        return inner.replace('""', '"') if unescape else inner
    return field


def valid(value, kind: str) -> bool:
    if value is None or kind == "string":
        return True
    if kind in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?[0-9]+", value):
            return False
        bits = 31 if kind == "int" else 63
        return -(2**bits) <= int(value) < 2**bits
    text = value.strip()
    if text in ("NaN", "Inf", "+Inf", "-Inf", "Infinity", "+Infinity", "-Infinity"):
        return True
    return re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text) is not None


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def header_of(line: str) -> list[str]:
    text = strip_cr(line)
    if text.startswith("\ufeff"):
        text = text[1:]
    names = text.split(",")
    return [n[1:-1] if len(n) >= 2 and n[0] == '"' and n[-1] == '"' else n for n in names]


def is_malformed(line: str, columns) -> bool:
    fields = split_fields(strip_cr(line))
    if len(fields) != len(columns):
        return True
    return not all(valid(value_of(f), kind) for f, (_, kind) in zip(fields, columns))


def judge(rows):
    """rows: (line_id, file_name, line_no, line). Returns per-file facts and malformed lines."""
    files = defaultdict(list)
    for r in rows:
        catalog_file = r[1].rsplit("/", 1)[-1]
        if catalog_file in CATALOG_FILES:
            files[r[1]].append(r)
    result, bad_lines = {}, []
    for name, lines in files.items():
        columns = CATALOG_FILES[name.rsplit("/", 1)[-1]]
        expected = [c for c, _ in columns]
        header = [r for r in lines if r[2] == 1]
        found = header_of(header[0][3]) if header else None
        ok = found == expected
        records = [r for r in lines if r[2] != 1 and strip_cr(r[3]) != ""]
        malformed = [r for r in records if is_malformed(r[3], columns)]
        if ok:
            bad_lines.extend((r[0], r[1], r[2]) for r in malformed)
        verdict = "bad_header" if not ok else ("malformed" if malformed else "loaded")
        result[name] = {
            "expected": ",".join(expected),
            "found": ",".join(found) if found is not None else None,
            "ok": ok,
            "records": records,
            "malformed": len(malformed),
            "verdict": verdict,
            "columns": columns,
        }
    return result, bad_lines


def typed(value, kind):
    if value is None:
        return None
    if kind in ("int", "bigint"):
        return int(value)
    if kind == "double":
        text = value.strip()
        if text.lstrip("+-") in ("Inf", "Infinity"):
            return float("-inf") if text.startswith("-") else float("inf")
        return float(text)
    return value
