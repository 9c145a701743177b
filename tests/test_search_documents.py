"""Search documents of movies against the same result stated in SQL."""

from __future__ import annotations

from tests.conftest import duckdb_over
from tidemark.plans.search_documents import MOVIE_SEARCH_DOCUMENTS_SQL, movie_documents, movie_search_documents


def _by_movie(rows):
    return {r[0]: (*r[1:6], None if r[6] is None else round(r[6], 9)) for r in rows}


def test_documents_equal_the_statement(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        found = movie_search_documents(spark, tables).collect()
        assert _by_movie(found) == _by_movie(duckdb_over(tables).execute(MOVIE_SEARCH_DOCUMENTS_SQL).fetchall())
        assert len(found) == len(_by_movie(found))


def test_values_are_cleaned_and_listed_once(spark):
    # Made-up rows with repeats, empty values and ratings outside the scale.
    movies = spark.createDataFrame(
        [(1, "B", "Drama|Crime|"), (1, "A", "Drama"), (1, "", None), (2, None, "(no genres listed)"), (None, "C", "War")],
        "movieId long, title string, genres string",
    )
    links = spark.createDataFrame([(1, "0000007", None), (1, "0000007", "9"), (None, "1", "1")], "movieId long, imdbId string, tmdbId string")
    tags = spark.createDataFrame([(5, 1, " Noir ", "1"), (6, 1, "noir", "2"), (6, 1, "  ", "2")], "userId long, movieId long, tag string, timestamp string")
    rated = [(1, 1, 4.0, 1), (1, 1, 4.0, 1), (2, 1, 5.0, 1), (3, 1, 0.0, 1), (4, 1, float("nan"), 1), (5, 1, None, 1)]
    ratings = spark.createDataFrame(rated, "userId long, movieId long, rating double, timestamp long")
    found = sorted(tuple(r) for r in movie_documents(movies, links, tags, ratings).collect())
    assert found == [(1, ["A", "B"], ["Crime", "Drama"], ["0000007"], ["noir"], 2, 4.5), (2, [], [], [], [], 0, None)]
