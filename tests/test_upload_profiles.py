"""Profiles after each upload against profiles of all files so far."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tests.upload_rules import judge, split_fields, strip_cr, typed, value_of
from tidemark.contracts import CATALOG
from tidemark.plans.upload_profiles import current_profiles, profile_uploads, upload_profiles
from tidemark.plans.upload_queries import read_lines
from tidemark.sources.locations import Location


def _expected(rows):
    files, _ = judge(rows)
    tables, found = {}, {}
    for name in sorted(files, key=str.encode):
        facts = files[name]
        if facts["verdict"] != "loaded":
            continue
        contract = CATALOG.by_file_name(name.rsplit("/", 1)[-1])
        table = tables.setdefault(contract.name, [])
        for _, _, _, line in facts["records"]:
            values = [typed(value_of(f), kind) for f, (_, kind) in zip(split_fields(strip_cr(line)), facts["columns"], strict=True)]
            table.append({c: "NaN" if v != v else v for (c, _), v in zip(facts["columns"], values, strict=True)})
        keys = Counter(tuple(row[c] for c in contract.key) for row in table)
        nulls = {c: sum(row[c] in (None, "") for row in table) for c in contract.required}
        found[name] = (contract.name, len(table), sum(n > 1 for n in keys.values()), nulls)
    return found


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def _found(df):
    return {r.file_name: (r.dataset, r.rows, r.duplicate_keys, r.nulls) for r in df.collect()}


def test_profiles_after_each_file(spark, folder):
    assert _found(upload_profiles(spark, folder)) == _expected(list(map(tuple, read_lines(spark, folder).collect())))


def test_new_runs_go_on_from_stored_counts(spark, tmp_path):
    # Made-up uploads for the test.
    files = {
        "a/link.csv": ["1,x,1", "2,,"], "a/movie.csv": ["1,A,", "1,B,"], "b/link.csv": ["2,y,", ",,", "3,,"], "b/movie.csv": [],
        "c/link.csv": ["1,,", "1,,", ",,", "2,,", "4,,"], "c/movie.csv": ["x,A,"], "d/movie.csv": ["1,,", "5,,"],
    }
    rows = [(i * 10 + n, f, n + 1, line) for i, (f, records) in enumerate(files.items()) for n, line in enumerate([",".join(CATALOG.by_file_name(f[2:]).columns), *records])]
    state = Location.folder(tmp_path / "state")
    for last in "a", "c", "c", "d":
        lines = spark.createDataFrame([r for r in rows if r[1][0] <= last], "line_id long, file_name string, line_no long, line string")
        profile_uploads(spark, lines, state)
        assert _found(current_profiles(spark, state)) == _expected([r for r in rows if r[1][0] <= last])
    assert {r.run for r in current_profiles(spark, state).collect()} == {1, 2, 3}
