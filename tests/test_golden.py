"""End to end on a small hand-written CSV set: ingest the catalog, then report it."""

from __future__ import annotations

import json
import os

from tidemark.contracts import CATALOG
from tidemark.plans.ingest import ingest_catalog
from tidemark.plans.report import quality_report
from tidemark.sources.locations import Location

# Made-up rows for the test, each file with its odd cases.
FILES = {
    # A quoted comma, a key three times, an empty title and a one-space title (not missing).
    "movie.csv": 'movieId,title,genres\n1,"Harbour, The (1999)",Drama|Mystery\n2,Paper Moons (2004),\n2,,Comedy\n2," ",Comedy\n',
    # One key with two ratings, a later re-rating (a new key), a missing rating, zeros.
    "rating.csv": "userId,movieId,rating,timestamp\n1,1,4.0,1000\n1,1,3.5,1000\n1,1,5.0,2000\n2,1,,3000\n2,2,0.0,0\n",
    # Tags differing only in case; a duplicated key holding a null.
    "tag.csv": 'userId,movieId,tag,timestamp\n1,1,noir,2020-01-02 03:04:05\n1,1,Noir,2020-01-02 03:04:05\n2,1,,1000\n2,1,"",1000\n',
    # Leading zeros, an empty optional column and two null keys.
    "link.csv": "movieId,imdbId,tmdbId\n1,0000123,\n,0000456,7\n,0000789,8\n",
    # NaN, an implausible score and an unknown movie: none is a finding.
    "genome_scores.csv": "movieId,tagId,relevance\n1,1,0.25\n1,2,NaN\n99,1,7.5\n",
    # Header only.
    "genome_tags.csv": "tagId,tag\n",
}

EXPECTED = {
    "movies": (4, 1, {"movieId": 0, "title": 1}),
    "ratings": (5, 1, {"userId": 0, "movieId": 0, "rating": 1, "timestamp": 0}),
    "tags": (4, 1, {"userId": 0, "movieId": 0, "tag": 2, "timestamp": 0}),
    "links": (3, 1, {"movieId": 2}),
    "genome_scores": (3, 0, {"movieId": 0, "tagId": 0, "relevance": 0}),
    "genome_tags": (0, 0, {"tagId": 0, "tag": 0}),
}


def test_small_catalog_end_to_end(spark, tmp_path):
    raw = tmp_path / "raw"
    os.makedirs(raw)
    for name, text in FILES.items():
        (raw / name).write_text(text, encoding="utf-8")
    landing = Location.folder(tmp_path / "landing")
    ingest_catalog(spark, CATALOG, Location.folder(raw), landing, log=lambda _: None)
    report_dir = landing.child("_validation").path("report")
    report = quality_report(spark, CATALOG, landing, report_path=report_dir, log=None).collect()
    assert [r.dataset for r in report] == list(EXPECTED)
    for r in report:
        assert r.error is None
        assert (r.rows, r.duplicate_keys, r.nulls) == EXPECTED[r.dataset]
    folder = report_dir.removeprefix("file://")
    (data_file,) = [f for f in os.listdir(folder) if f.endswith(".json")]
    with open(os.path.join(folder, data_file), encoding="utf-8") as f:
        lines = [json.loads(line) for line in f]
    assert [line["dataset"] for line in lines] == list(EXPECTED)
    assert all("error" not in line for line in lines)
