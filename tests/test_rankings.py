"""Monthly rankings of a stream: order of arrival, restarts and replayed batches."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.sources.locations import Location
from tidemark.streaming.rankings import current_rankings, month_of, rank_stream

ROWS = "userId long, movieId long, rating double, timestamp long"


def _expected(rows, places):
    counts = {}
    for _, movie, _, time in rows:
        if movie is not None and time is not None:
            day = datetime.datetime.fromtimestamp(time, datetime.UTC).date()
            counts.setdefault(day.replace(day=1), Counter())[movie] += 1
    best = {month: sorted(found.items(), key=lambda kv: (-kv[1], kv[0]))[:places] for month, found in counts.items()}
    return sorted((month, i + 1, movie, n) for month, found in best.items() for i, (movie, n) in enumerate(found))


@pytest.mark.parametrize("seed", [1, 2])
def test_rankings_do_not_depend_on_arrival(spark, tmp_path, seed):
    rng = random.Random(7)
    times = [0, 2_678_399, 2_678_400, -1, 1_700_000_000, None]
    rows = [(rng.choice([1, None]), rng.choice([*range(9), None]), None, rng.choice(times)) for _ in range(400)]
    shuffled = random.Random(seed).sample(rows, len(rows))
    source, state = str(tmp_path / "source"), Location.folder(str(tmp_path / "state"))
    for i in range(4):
        spark.createDataFrame(shuffled[i * 100 : i * 100 + 100], ROWS).coalesce(2).write.parquet(f"{source}/{i}")
        if i != 1:  # two arrivals may wait for one run
            rank_stream(spark, f"{source}/*", spark.createDataFrame([], ROWS).schema, state, places=3, files_per_batch=1, state_partitions=2)
            assert sorted(map(tuple, current_rankings(spark, state).collect())) == _expected(shuffled[: i * 100 + 100], 3)
    # Nothing new: nothing changes.
    rank_stream(spark, f"{source}/*", spark.createDataFrame([], ROWS).schema, state, places=3, state_partitions=2)
    assert sorted(map(tuple, current_rankings(spark, state).collect())) == _expected(rows, 3)


def test_months_do_not_follow_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        month = spark.range(1).select(month_of(F.lit(2_678_400))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert month == datetime.date(1970, 2, 1)
