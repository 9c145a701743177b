"""One document per movie for a search index, gathered from four catalog tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.catalog_queries import read_table

NO_GENRES = "(no genres listed)"
LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0


def _values(column: Column) -> Column:
    """The distinct non-empty values of a group, in code point order."""
    return F.sort_array(F.collect_set(F.when(column != "", column)))


def movie_documents(movies: DataFrame, links: DataFrame, tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per distinct movieId of ``movies``, whatever is repeated in any table.

    Columns: movieId, titles, genres, imdb_ids, tags (lower-case, without
    spaces around them), ratings (distinct rows with a rating from 0.5 to 5) and
    mean_rating.  Lists hold each value once in code point order and are empty,
    never null, when there is none.  Each table is reduced to one row per movie
    with partial results before the shuffle, so a very popular movie is one
    small row by the time the tables are joined.
    """
    genres = F.array_distinct(F.flatten(F.collect_set(F.split("genres", "[|]"))))
    documents = movies.where("movieId is not null").groupBy("movieId").agg(
        _values(F.col("title")).alias("titles"),
        F.sort_array(F.filter(genres, lambda g: ~g.isin("", NO_GENRES))).alias("genres"),
    )
    ids = links.groupBy("movieId").agg(_values(F.col("imdbId")).alias("imdb_ids"))
    words = tags.groupBy("movieId").agg(_values(F.trim(F.lower("tag"))).alias("tags"))
    rated = ratings.where(F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)).distinct()
    scores = rated.groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    none = F.array().cast("array<string>")
    return documents.join(ids, "movieId", "left").join(words, "movieId", "left").join(scores, "movieId", "left").select(
        "movieId",
        "titles",
        "genres",
        F.coalesce("imdb_ids", none).alias("imdb_ids"),
        F.coalesce("tags", none).alias("tags"),
        F.coalesce("ratings", F.lit(0).cast("bigint")).alias("ratings"),
        "mean_rating",
    )


def movie_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search documents of the catalog tables in a folder."""
    return movie_documents(*[read_table(spark, tables_dir, name) for name in ("movies", "links", "tags", "ratings")])


MOVIE_SEARCH_DOCUMENTS_SQL = """
WITH ids AS (SELECT DISTINCT movieId FROM movies WHERE movieId IS NOT NULL),
names AS (SELECT movieId, list_sort(list(DISTINCT title)) AS titles FROM movies WHERE title <> '' GROUP BY movieId),
kinds AS (
  SELECT movieId, list_sort(list(DISTINCT genre)) AS genres
  FROM (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
  WHERE genre NOT IN ('', '(no genres listed)') GROUP BY movieId),
imdb AS (SELECT movieId, list_sort(list(DISTINCT imdbId)) AS imdb_ids FROM links WHERE imdbId <> '' GROUP BY movieId),
words AS (
  SELECT movieId, list_sort(list(DISTINCT trim(lower(tag), ' '))) AS tags
  FROM tags WHERE trim(tag, ' ') <> '' GROUP BY movieId),
scores AS (
  SELECT movieId, count(*) AS ratings, avg(rating) AS mean_rating
  FROM (SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 0.5 AND 5) GROUP BY movieId)
SELECT movieId, coalesce(titles, []) AS titles, coalesce(genres, []) AS genres, coalesce(imdb_ids, []) AS imdb_ids,
       coalesce(tags, []) AS tags, CAST(coalesce(ratings, 0) AS BIGINT) AS ratings, mean_rating
FROM ids LEFT JOIN names USING (movieId) LEFT JOIN kinds USING (movieId) LEFT JOIN imdb USING (movieId)
         LEFT JOIN words USING (movieId) LEFT JOIN scores USING (movieId)
"""
