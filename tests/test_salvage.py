"""Unreadable files of a landing area are moved out, and only those."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JError

from tidemark.contracts import WIDE_CATALOG
from tidemark.plans.salvage import salvage
from tidemark.sources import files
from tidemark.sources.locations import Location


def _land(spark, folder, table, values, parts):
    contract = WIDE_CATALOG[table]
    rows = [tuple(v if f.dataType.simpleString() == "bigint" else None for f in contract.schema) for v in values]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in contract.schema)
    spark.createDataFrame(rows, columns).repartition(parts).write.parquet(str(folder / table))
    return sorted(p for p in (folder / table).iterdir() if p.suffix == ".parquet")


def test_damaged_files_are_set_aside_once(spark, tmp_path):
    landing = tmp_path / "landing"
    movies = _land(spark, landing, "movies", [*range(40), 7], 5)
    (links,) = _land(spark, landing, "links", [1], 1)
    _land(spark, landing, "tags", [1, 1], 1)
    rows = {p: spark.read.parquet(str(p)).count() for p in movies}
    # Files damaged for the test: cut short, without content, and with bytes lost in the middle.
    movies[0].write_bytes(movies[0].read_bytes()[: movies[0].stat().st_size // 2])
    movies[3].write_bytes(b"")
    links.write_bytes(links.read_bytes()[:6] + bytes(60) + links.read_bytes()[66:])
    damaged = {"movies": [movies[0].name, movies[3].name], "links": [links.name]}
    contents = {name: [(landing / table / name).read_bytes() for name in names] for table, names in damaged.items() for name in [table]}

    def run():
        places = Location.folder(landing), Location.folder(tmp_path / "aside")
        return {r.dataset: r for r in salvage(spark, WIDE_CATALOG, *places, report_path=str(tmp_path / "report"), log=lambda _: None).collect()}

    first, again = run(), run()
    assert {name: r.damaged_files for name, r in first.items()} == {name: damaged.get(name, []) for name in WIDE_CATALOG}
    assert all(r.damaged_files == [] for r in again.values())
    for name, r in first.items():
        assert tuple(r)[:4] == tuple(again[name])[:4]
    assert first["movies"].rows == 41 - rows[movies[0]] - rows[movies[3]] and first["movies"].nulls["title"] == first["movies"].rows
    assert (first["links"].rows, first["links"].nulls, first["ratings"].nulls) == (0, {}, {})
    assert (first["tags"].rows, first["tags"].duplicate_keys) == (2, 1)
    kept = {p.parent.name: [] for p in (tmp_path / "aside").rglob("*.parquet")}
    for path in sorted((tmp_path / "aside").rglob("*.parquet")):
        kept[path.parent.name].append(path.read_bytes())
    assert kept == contents
    assert len(os.listdir(tmp_path / "report")) > 0


def test_other_errors_condemn_no_file(spark, tmp_path, monkeypatch):
    (tags,) = _land(spark, tmp_path, "tags", [1], 1)
    monkeypatch.setattr(files, "explain", lambda error: "the cluster is gone")
    tags.write_bytes(b"x" * 100)
    with pytest.raises(Py4JError):
        files.damaged_files(spark, {str(tags): 100})
