"""Streaming: landing across a stop and restart, and the running quality profile."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tests.conftest import rows_of
from tidemark.contracts import WIDE_CATALOG
from tidemark.operators.quality import profile_by_column
from tidemark.sources.locations import Location
from tidemark.streaming.ratings import current_profile, land_stream, profile_stream, state_store_settings, stream_settings

RATINGS = WIDE_CATALOG["ratings"]
# The declared schema marks every column non-nullable; data as it arrives is nullable.
SCHEMA = StructType([StructField(f.name, f.dataType, True) for f in RATINGS.schema.fields])

FIRST = [(1, 1, 4.0, 10), (1, 1, 4.0, 10), (2, 1, None, 20), (None, 2, 3.0, 30), (3, 3, float("nan"), 40)]
# The second arrival repeats a key of the first (1, 1, 10) and brings a late row with an old timestamp.
SECOND = [(1, 1, 2.0, 10), (4, 4, 1.0, 5), (None, 2, 3.0, 30), (5, None, 1.0, 50), (6, 6, 1.0, None)]


def _arrive(spark, rows, folder: str, files: int) -> None:
    spark.createDataFrame(rows, SCHEMA).repartition(files).write.parquet(folder)


@pytest.fixture
def area(tmp_path) -> Location:
    return Location.folder(tmp_path)


def test_landing_survives_stop_and_restart(spark, area):
    source = area.path("source")
    landing, checkpoint = area.path("landing"), area.path("checkpoint")
    _arrive(spark, FIRST, source + "/a1", 2)
    land_stream(spark, source + "/*", SCHEMA, landing, checkpoint, files_per_batch=1)
    after_first = spark.read.parquet(landing).count()
    _arrive(spark, SECOND, source + "/a2", 3)
    land_stream(spark, source + "/*", SCHEMA, landing, checkpoint, files_per_batch=1)
    # A third run with nothing new adds nothing.
    land_stream(spark, source + "/*", SCHEMA, landing, checkpoint)
    expected = spark.createDataFrame(FIRST + SECOND, SCHEMA)
    assert after_first == len(FIRST)
    assert rows_of(spark.read.parquet(landing)) == rows_of(expected)


def test_running_profile_equals_batch_profile(spark, area):
    source, state = area.path("source"), area.child("state")
    _arrive(spark, FIRST, source + "/a1", 2)
    profile_stream(spark, source + "/*", SCHEMA, RATINGS.key, RATINGS.required, state, files_per_batch=1)
    _arrive(spark, SECOND, source + "/a2", 2)
    profile_stream(spark, source + "/*", SCHEMA, RATINGS.key, RATINGS.required, state, files_per_batch=1)
    profile_stream(spark, source + "/*", SCHEMA, RATINGS.key, RATINGS.required, state)
    running = rows_of(current_profile(spark, "ratings", RATINGS.key, RATINGS.required, state))
    whole = spark.createDataFrame(FIRST + SECOND, SCHEMA)
    batch = rows_of(profile_by_column(whole, "ratings", RATINGS.key, RATINGS.required))
    assert running == batch
    assert {r[3]: r[4] for r in running} == {"userId": 2, "movieId": 1, "rating": 1, "timestamp": 1}
    # (1, 1, 10) and (null, 2, 30) repeat, the first within and across arrivals: two keys.
    assert running[0][2] == 2


def test_running_profile_of_catalog_ratings(spark, small_dir, area):
    ratings = spark.read.parquet(f"{small_dir}/ratings.parquet")
    first = F.pmod(F.xxhash64(*ratings.columns), F.lit(3)) == 0
    source, state = area.path("source"), area.child("state")
    ratings.where(first).repartition(3).write.parquet(source + "/a1")
    profile_stream(spark, source + "/*", ratings.schema, RATINGS.key, RATINGS.required, state, files_per_batch=2)
    ratings.where(~first).repartition(3).write.parquet(source + "/a2")
    profile_stream(spark, source + "/*", ratings.schema, RATINGS.key, RATINGS.required, state, files_per_batch=2)
    running = rows_of(current_profile(spark, "ratings", RATINGS.key, RATINGS.required, state))
    assert running == rows_of(profile_by_column(ratings, "ratings", RATINGS.key, RATINGS.required))


def test_state_partitions_are_kept_across_restarts_and_session_is_restored(spark, area):
    source, state = area.path("source"), area.child("state")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    _arrive(spark, FIRST, source + "/a1", 2)
    profile_stream(spark, source + "/*", SCHEMA, RATINGS.key, RATINGS.required, state, state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    _arrive(spark, SECOND, source + "/a2", 2)
    # The restart asks for no particular count; the state keeps the three partitions it was created with.
    profile_stream(spark, source + "/*", SCHEMA, RATINGS.key, RATINGS.required, state)
    running = rows_of(current_profile(spark, "ratings", RATINGS.key, RATINGS.required, state))
    whole = spark.createDataFrame(FIRST + SECOND, SCHEMA)
    assert running == rows_of(profile_by_column(whole, "ratings", RATINGS.key, RATINGS.required))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def _commits(checkpoint: str) -> Path:
    return Path(urlparse(checkpoint).path) / "commits"


def _committed(checkpoint: str) -> set[int]:
    return {int(p.name) for p in _commits(checkpoint).iterdir() if p.name.isdigit()}


def _forget_last_commit(checkpoint: str) -> int:
    """Remove the newest commit record of a checkpoint, as a crash before the commit would leave it.

    Returns the id of the batch that the next run replays.
    """
    commits = _commits(checkpoint)
    last = max(_committed(checkpoint))
    (commits / str(last)).unlink()
    crc = commits / f".{last}.crc"
    if crc.exists():
        crc.unlink()
    return last


def test_replayed_landing_batch_adds_no_rows(spark, area):
    source = area.path("source")
    landing, checkpoint = area.path("landing"), area.path("checkpoint")
    _arrive(spark, FIRST, source + "/a1", 2)
    land_stream(spark, source + "/*", SCHEMA, landing, checkpoint, files_per_batch=1)
    assert _forget_last_commit(checkpoint) == 1
    land_stream(spark, source + "/*", SCHEMA, landing, checkpoint, files_per_batch=1)
    assert _committed(checkpoint) == {0, 1}
    assert rows_of(spark.read.parquet(landing)) == rows_of(spark.createDataFrame(FIRST, SCHEMA))


def test_replayed_profile_batch_counts_once(spark, area):
    source, state = area.path("source"), area.child("state")
    _arrive(spark, FIRST, source + "/a1", 2)
    _arrive(spark, SECOND, source + "/a2", 2)
    profile_stream(spark, source + "/*", SCHEMA, RATINGS.key, RATINGS.required, state, files_per_batch=1)
    replayed = {
        name: _forget_last_commit(state.path("checkpoints", name)) for name in ("totals", "key_counts")
    }
    assert replayed == {"totals": 3, "key_counts": 3}
    profile_stream(spark, source + "/*", SCHEMA, RATINGS.key, RATINGS.required, state, files_per_batch=1)
    for name in replayed:
        assert _committed(state.path("checkpoints", name)) == {0, 1, 2, 3}
    running = rows_of(current_profile(spark, "ratings", RATINGS.key, RATINGS.required, state))
    whole = spark.createDataFrame(FIRST + SECOND, SCHEMA)
    assert running == rows_of(profile_by_column(whole, "ratings", RATINGS.key, RATINGS.required))


def _recorded_partitions(checkpoint: str) -> str:
    """The shuffle partition count a query recorded in its first offset log entry."""
    entry = (Path(urlparse(checkpoint).path) / "offsets" / "0").read_text().splitlines()
    meta = next(json.loads(line) for line in entry if line.startswith("{") and '"conf"' in line)
    return meta["conf"]["spark.sql.shuffle.partitions"]


def test_profiles_started_at_once_keep_their_own_state_partitions(spark, area):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    runs = {"p2": 2, "p3": 3, "p5": 5}
    for name in runs:
        _arrive(spark, FIRST + SECOND, area.path(name, "source", "a1"), 2)

    def run(name: str) -> None:
        profile_stream(
            spark,
            area.path(name, "source") + "/*",
            SCHEMA,
            RATINGS.key,
            RATINGS.required,
            area.child(name).child("state"),
            state_partitions=runs[name],
        )

    with ThreadPoolExecutor(max_workers=len(runs)) as pool:
        list(pool.map(run, runs))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    whole = rows_of(profile_by_column(spark.createDataFrame(FIRST + SECOND, SCHEMA), "ratings", RATINGS.key, RATINGS.required))
    for name, partitions in runs.items():
        state = area.child(name).child("state")
        for query in ("totals", "key_counts"):
            assert _recorded_partitions(state.path("checkpoints", query)) == str(partitions)
        assert rows_of(current_profile(spark, "ratings", RATINGS.key, RATINGS.required, state)) == whole


def test_state_is_written_without_looking_up_each_key_once_more(spark):
    with stream_settings(spark, state_store_settings(None)):
        assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"
