"""Changes and drift between exports against plain Python over the landed tables."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from tidemark.contracts import CATALOG
from tidemark.plans.catalog_queries import read_table
from tidemark.plans.changes import COUNTS, export_changes, record_changes
from tidemark.plans.drift import compared_summaries, export_drift, summarized
from tidemark.plans.history import landed_exports
from tidemark.sources.files import data_files
from tidemark.sources.locations import Location


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request, spark, data_root, tmp_path_factory):
    """The folder, and the rows of each landed table after each of its exports."""
    folder = os.path.join(data_root, request.param)
    landing, states = Location.folder(tmp_path_factory.mktemp("landing")), {}
    for time in landed_exports(spark, read_table(spark, folder, "export_lines"), landing, log=lambda _: None):
        tables = [name for name in CATALOG if data_files(spark, landing.table(name))]
        states[time] = {name: [tuple("NaN" if v != v else v for v in r) for r in spark.read.parquet(landing.table(name)).collect()] for name in tables}
    return folder, states


def test_changes_between_exports(spark, landed, tmp_path):
    folder, states = landed
    expected, before = {}, {}
    for time, tables in states.items():
        for name, contract in CATALOG.items():
            old, new = set(before.get(name, [])), set(tables.get(name, []))
            at = [contract.columns.index(c) for c in contract.key]
            keys = [defaultdict(set), defaultdict(set)]
            for found, rows in zip(keys, (old, new)):
                for row in rows:
                    found[tuple(row[i] for i in at)].add(row)
            was, now = keys
            changed = sum(was[k] != now[k] for k in set(was) & set(now))
            expected[time, name] = (len(new - old), len(old - new), len(set(now) - set(was)), len(set(was) - set(now)), changed)
        before = tables
    changes = Location.folder(tmp_path / "changes")
    lines = read_table(spark, folder, "export_lines")
    got = record_changes(spark, lines, Location.folder(tmp_path / "landing"), changes, log=lambda _: None).collect()
    assert {(r.run_time, r.dataset): tuple(r[c] for c in COUNTS) for r in got} == expected
    ratings = spark.read.parquet(changes.path("ratings")).groupBy("run_time", "change").count().collect()
    assert {(r.run_time, r.change): r["count"] for r in ratings} == {
        (time, kind): n for (time, name), counts in expected.items() if name == "ratings" for kind, n in zip(("added", "removed"), counts) if n
    }
    assert export_changes(spark, folder).columns == ["run_time", "dataset", *COUNTS]


def _share(values, x):
    return np.searchsorted(values, x, side="right") / len(values)


def test_drift_between_exports(spark, landed):
    folder, states = landed
    got = {(r.run_time, r.dataset, r.column_name): r for r in export_drift(spark, folder).collect()}
    before, seen = {}, 0
    for time, tables in states.items():
        for name, column in (("ratings", "rating"), ("ratings", "timestamp"), ("genome_scores", "relevance")):
            if name not in tables:
                continue
            at, seen = CATALOG[name].columns.index(column), seen + 1
            values = np.sort([float(row[at]) for row in tables[name] if row[at] not in (None, "NaN")])
            found, old = got[time, name, column], before.get((name, column), [])
            assert found.n == len(values)
            for q, x in zip((0.25, 0.5, 0.75), found.quartiles, strict=True):
                assert _share(values, x) >= q - 0.01 and np.searchsorted(values, x) / len(values) <= q + 0.01
            if len(old):
                points = np.concatenate([values, old])
                assert abs(found.drift - np.abs(_share(values, points) - _share(old, points)).max()) <= 0.01
            else:
                assert found.drift is None
            before[name, column] = values
    assert len(got) == seen


def test_large_columns_and_columns_without_values(spark):
    def summary(time, values):
        return summarized(values, ["x", "y"]).selectExpr(f"{time}L run_time", "'t' dataset", "*")

    one = spark.range(300_000).selectExpr("cast(pow(id / 300000, 2) as double) x", "cast('NaN' as double) y")
    two = spark.range(200_000).selectExpr("id / 200000 x", "cast(null as double) y")
    got = {(r.run_time, r.column_name): r for r in compared_summaries(summary(1, one).unionByName(summary(2, two))).collect()}
    assert abs(got[2, "x"].drift - 0.25) < 0.01  # the largest gap between x and its square root
    assert all(abs(a - b) < 0.01 for a, b in zip(got[2, "x"].quartiles, (0.25, 0.5, 0.75)))
    assert [(got[t, "y"].n, got[t, "y"].quartiles, got[t, "y"].drift) for t in (1, 2)] == [(0, None, None)] * 2
