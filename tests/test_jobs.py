"""Command-line jobs: ingest then report, exit codes, and bucket locations."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest

from tidemark import jobs

HEADERS = {
    "movie.csv": "movieId,title,genres",
    "rating.csv": "userId,movieId,rating,timestamp",
    "tag.csv": "userId,movieId,tag,timestamp",
    "link.csv": "movieId,imdbId,tmdbId",
    "genome_scores.csv": "movieId,tagId,relevance",
    "genome_tags.csv": "tagId,tag",
}
# Made-up rows for the test, one per table.
ROWS = {
    "movie.csv": "1,A (2000),Drama",
    "rating.csv": "1,1,4.5,100",
    "tag.csv": "1,1,fun,2020-01-01 00:00:00",
    "link.csv": "1,0000001,2",
    "genome_scores.csv": "1,1,0.5",
    "genome_tags.csv": "1,fun",
}


def _raw(folder, broken: str | None = None) -> str:
    os.makedirs(folder)
    for name, header in HEADERS.items():
        row = "x" + ROWS[name] if name == broken else ROWS[name]
        (folder / name).write_text(f"{header}\n{row}\n{row}\n")
    return str(folder)


def test_ingest_then_report(spark, tmp_path):
    raw = _raw(tmp_path / "raw")
    landing = str(tmp_path / "landing")
    assert jobs.main(["ingest", "--raw", raw, "--landing", landing], spark=spark) == 0
    assert jobs.main(["report", "--landing", landing], spark=spark) == 0
    folder = os.path.join(landing, "_validation", "report")
    (data,) = [f for f in os.listdir(folder) if f.endswith(".json")]
    with open(os.path.join(folder, data), encoding="utf-8") as f:
        records = [json.loads(line) for line in f]
    assert [r["dataset"] for r in records] == ["movies", "ratings", "tags", "links", "genome_scores", "genome_tags"]
    assert all(r["rows"] == 2 and r["duplicate_keys"] == 1 for r in records)


def test_ingest_fails_with_status_one_at_a_malformed_table(spark, tmp_path, capsys):
    raw = _raw(tmp_path / "raw", broken="tag.csv")
    landing = str(tmp_path / "landing")
    assert jobs.main(["ingest", "--raw", raw, "--landing", landing], spark=spark) == 1
    stopped = capsys.readouterr().err
    assert "ingest stopped: tags was not loaded from" in stopped and "tag.csv" in stopped and "x1" in stopped
    assert sorted(os.listdir(landing)) == ["movies", "ratings"]


def test_report_goes_to_its_own_location(spark, tmp_path, monkeypatch):
    landing = str(tmp_path / "landing")
    assert jobs.main(["report", "--landing", landing, "--report", str(tmp_path / "elsewhere")], spark=spark) == 0
    assert (tmp_path / "elsewhere" / "_SUCCESS").exists()
    # A bucket without its store settings is refused before anything is measured.
    monkeypatch.delenv("OBJECT_STORE_ENDPOINT", raising=False)
    with pytest.raises(ValueError, match="endpoint"):
        jobs.main(["report", "--landing", landing, "--report", "s3a://reports/quality"], spark=spark)


def test_the_documented_command_starts_from_another_folder(tmp_path):
    script = os.path.join(os.path.dirname(os.path.dirname(jobs.__file__)), "run_job.py")
    done = subprocess.run([sys.executable, script, "ingest", "--help"], cwd=tmp_path, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0 and "--landing" in done.stdout


def test_bucket_locations_need_a_complete_store():
    # Made-up endpoint and keys for the test.
    settings = {"OBJECT_STORE_ENDPOINT": "store.example:9000", "OBJECT_STORE_ACCESS_KEY": "made-up", "OBJECT_STORE_SECRET_KEY": "made-up"}
    loc = jobs.location_of("s3a://lake/landing/catalog", settings)
    assert loc.table("movies") == "s3a://lake/landing/catalog/movies"
    with pytest.raises(ValueError, match="secret key"):
        jobs.location_of("s3a://lake/landing", {"OBJECT_STORE_ENDPOINT": "e", "OBJECT_STORE_ACCESS_KEY": "a"})


def test_folder_locations_become_file_uris(tmp_path):
    assert jobs.location_of(str(tmp_path)).root == tmp_path.as_uri()
