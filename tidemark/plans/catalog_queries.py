"""Quality questions asked of the catalog tables stored in one folder.

Each function takes a session and a folder holding ``<table>.parquet`` for the
six catalog tables (ids stored as bigint) and returns a lazy DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.contracts import CATALOG_REFERENCES, WIDE_CATALOG, TableContract
from tidemark.operators import quality
from tidemark.sources.locations import Location
from tidemark.sources.parquet import read_snapshot


def tables_at(tables_dir: str) -> Location:
    """The folder of catalog tables stored as ``<table>.parquet``."""
    return Location.folder(tables_dir, template="{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_snapshot(spark, tables_at(tables_dir).table(name))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _each_table(spark: SparkSession, tables_dir: str, measure) -> DataFrame:
    parts = []
    for contract in WIDE_CATALOG.values():
        df = read_table(spark, tables_dir, contract.name)
        parts.append(measure(df, contract).select(F.lit(contract.name).alias("dataset"), "*"))
    return _union(parts)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset, rows: every row of each catalog table, repeats and incomplete rows included."""
    return _each_table(spark, tables_dir, lambda df, c: quality.row_count(df))


ROW_COUNTS_SQL = """
SELECT 'movies' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM movies
UNION ALL SELECT 'ratings', CAST(count(*) AS BIGINT) FROM ratings
UNION ALL SELECT 'tags', CAST(count(*) AS BIGINT) FROM tags
UNION ALL SELECT 'links', CAST(count(*) AS BIGINT) FROM links
UNION ALL SELECT 'genome_scores', CAST(count(*) AS BIGINT) FROM genome_scores
UNION ALL SELECT 'genome_tags', CAST(count(*) AS BIGINT) FROM genome_tags
"""


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset, column_name, missing: one row per table and required column (16 rows)."""
    return _each_table(spark, tables_dir, lambda df, c: quality.missing_counts(df, c.required))


MISSING_COUNTS_SQL = """
SELECT 'movies' AS dataset, 'movieId' AS column_name, CAST(count(*) FILTER (WHERE movieId IS NULL) AS BIGINT) AS missing FROM movies
UNION ALL SELECT 'movies', 'title', CAST(count(*) FILTER (WHERE title IS NULL OR title = '') AS BIGINT) FROM movies
UNION ALL SELECT 'ratings', 'userId', CAST(count(*) FILTER (WHERE userId IS NULL) AS BIGINT) FROM ratings
UNION ALL SELECT 'ratings', 'movieId', CAST(count(*) FILTER (WHERE movieId IS NULL) AS BIGINT) FROM ratings
UNION ALL SELECT 'ratings', 'rating', CAST(count(*) FILTER (WHERE rating IS NULL) AS BIGINT) FROM ratings
UNION ALL SELECT 'ratings', 'timestamp', CAST(count(*) FILTER (WHERE timestamp IS NULL) AS BIGINT) FROM ratings
UNION ALL SELECT 'tags', 'userId', CAST(count(*) FILTER (WHERE userId IS NULL) AS BIGINT) FROM tags
UNION ALL SELECT 'tags', 'movieId', CAST(count(*) FILTER (WHERE movieId IS NULL) AS BIGINT) FROM tags
UNION ALL SELECT 'tags', 'tag', CAST(count(*) FILTER (WHERE tag IS NULL OR tag = '') AS BIGINT) FROM tags
UNION ALL SELECT 'tags', 'timestamp', CAST(count(*) FILTER (WHERE timestamp IS NULL OR timestamp = '') AS BIGINT) FROM tags
UNION ALL SELECT 'links', 'movieId', CAST(count(*) FILTER (WHERE movieId IS NULL) AS BIGINT) FROM links
UNION ALL SELECT 'genome_scores', 'movieId', CAST(count(*) FILTER (WHERE movieId IS NULL) AS BIGINT) FROM genome_scores
UNION ALL SELECT 'genome_scores', 'tagId', CAST(count(*) FILTER (WHERE tagId IS NULL) AS BIGINT) FROM genome_scores
UNION ALL SELECT 'genome_scores', 'relevance', CAST(count(*) FILTER (WHERE relevance IS NULL) AS BIGINT) FROM genome_scores
UNION ALL SELECT 'genome_tags', 'tagId', CAST(count(*) FILTER (WHERE tagId IS NULL) AS BIGINT) FROM genome_tags
UNION ALL SELECT 'genome_tags', 'tag', CAST(count(*) FILTER (WHERE tag IS NULL OR tag = '') AS BIGINT) FROM genome_tags
"""


def duplicate_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset, duplicate_keys: distinct key values held by more than one row, per table."""
    return _each_table(spark, tables_dir, lambda df, c: quality.duplicate_key_count(df, c.key))


DUPLICATE_KEY_COUNTS_SQL = """
SELECT 'movies' AS dataset, CAST(count(*) AS BIGINT) AS duplicate_keys
  FROM (SELECT 1 FROM movies GROUP BY movieId HAVING count(*) > 1)
UNION ALL SELECT 'ratings', CAST(count(*) AS BIGINT)
  FROM (SELECT 1 FROM ratings GROUP BY userId, movieId, timestamp HAVING count(*) > 1)
UNION ALL SELECT 'tags', CAST(count(*) AS BIGINT)
  FROM (SELECT 1 FROM tags GROUP BY userId, movieId, tag, timestamp HAVING count(*) > 1)
UNION ALL SELECT 'links', CAST(count(*) AS BIGINT)
  FROM (SELECT 1 FROM links GROUP BY movieId HAVING count(*) > 1)
UNION ALL SELECT 'genome_scores', CAST(count(*) AS BIGINT)
  FROM (SELECT 1 FROM genome_scores GROUP BY movieId, tagId HAVING count(*) > 1)
UNION ALL SELECT 'genome_tags', CAST(count(*) AS BIGINT)
  FROM (SELECT 1 FROM genome_tags GROUP BY tagId HAVING count(*) > 1)
"""


def ratings_key_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """userId, movieId, timestamp, n: rows per ratings key; a re-rating at another time is a new key."""
    ratings = WIDE_CATALOG["ratings"]
    return quality.key_frequencies(read_table(spark, tables_dir, "ratings"), ratings.key)


RATINGS_KEY_FREQUENCIES_SQL = """
SELECT userId, movieId, timestamp, CAST(count(*) AS BIGINT) AS n
FROM ratings GROUP BY userId, movieId, timestamp
"""


def repeated_tag_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """userId, movieId, tag, timestamp, n: tag keys held by two or more rows."""
    tags = WIDE_CATALOG["tags"]
    return quality.duplicate_key_groups(read_table(spark, tables_dir, "tags"), tags.key)


REPEATED_TAG_KEYS_SQL = """
SELECT userId, movieId, tag, timestamp, CAST(count(*) AS BIGINT) AS n
FROM tags GROUP BY userId, movieId, tag, timestamp HAVING count(*) > 1
"""


def untitled_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """movieId, title, genres of every movies row whose title is null or empty."""
    return quality.missing_rows(read_table(spark, tables_dir, "movies"), "title").select("movieId", "title", "genres")


UNTITLED_MOVIES_SQL = """
SELECT movieId, title, genres FROM movies WHERE title IS NULL OR title = ''
"""


def links_without_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """imdbId, tmdbId of every links row whose movieId is null."""
    return quality.missing_rows(read_table(spark, tables_dir, "links"), "movieId").select("imdbId", "tmdbId")


LINKS_WITHOUT_MOVIE_SQL = """
SELECT imdbId, tmdbId FROM links WHERE movieId IS NULL
"""


def unrated_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """userId, movieId, timestamp of every ratings row whose rating is null (NaN is a value)."""
    return quality.missing_rows(read_table(spark, tables_dir, "ratings"), "rating").select(
        "userId", "movieId", "timestamp"
    )


UNRATED_RATINGS_SQL = """
SELECT userId, movieId, timestamp FROM ratings WHERE rating IS NULL
"""


def _profile(spark: SparkSession, tables_dir: str, contract: TableContract) -> DataFrame:
    df = read_table(spark, tables_dir, contract.name)
    return quality.profile_by_column(df, contract.name, contract.key, contract.required)


def movies_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of movies, one row per required column, from a single scan."""
    return _profile(spark, tables_dir, WIDE_CATALOG["movies"])


def ratings_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of ratings, one row per required column, from a single scan."""
    return _profile(spark, tables_dir, WIDE_CATALOG["ratings"])


def tags_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of tags, one row per required column, from a single scan."""
    return _profile(spark, tables_dir, WIDE_CATALOG["tags"])


def links_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of links, one row per required column, from a single scan."""
    return _profile(spark, tables_dir, WIDE_CATALOG["links"])


def genome_scores_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of genome_scores, one row per required column, from a single scan."""
    return _profile(spark, tables_dir, WIDE_CATALOG["genome_scores"])


def genome_tags_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of genome_tags, one row per required column, from a single scan."""
    return _profile(spark, tables_dir, WIDE_CATALOG["genome_tags"])


MOVIES_PROFILE_SQL = """
WITH t AS (SELECT CAST(count(*) AS BIGINT) AS rows,
                  CAST(count(*) FILTER (WHERE movieId IS NULL) AS BIGINT) AS m1,
                  CAST(count(*) FILTER (WHERE title IS NULL OR title = '') AS BIGINT) AS m2
           FROM movies),
     d AS (SELECT CAST(count(*) AS BIGINT) AS duplicate_keys
           FROM (SELECT 1 FROM movies GROUP BY movieId HAVING count(*) > 1))
SELECT 'movies' AS dataset, rows, duplicate_keys, 'movieId' AS column_name, m1 AS missing FROM t, d
UNION ALL SELECT 'movies', rows, duplicate_keys, 'title', m2 FROM t, d
"""

RATINGS_PROFILE_SQL = """
WITH t AS (SELECT CAST(count(*) AS BIGINT) AS rows,
                  CAST(count(*) FILTER (WHERE userId IS NULL) AS BIGINT) AS m1,
                  CAST(count(*) FILTER (WHERE movieId IS NULL) AS BIGINT) AS m2,
                  CAST(count(*) FILTER (WHERE rating IS NULL) AS BIGINT) AS m3,
                  CAST(count(*) FILTER (WHERE timestamp IS NULL) AS BIGINT) AS m4
           FROM ratings),
     d AS (SELECT CAST(count(*) AS BIGINT) AS duplicate_keys
           FROM (SELECT 1 FROM ratings GROUP BY userId, movieId, timestamp HAVING count(*) > 1))
SELECT 'ratings' AS dataset, rows, duplicate_keys, 'userId' AS column_name, m1 AS missing FROM t, d
UNION ALL SELECT 'ratings', rows, duplicate_keys, 'movieId', m2 FROM t, d
UNION ALL SELECT 'ratings', rows, duplicate_keys, 'rating', m3 FROM t, d
UNION ALL SELECT 'ratings', rows, duplicate_keys, 'timestamp', m4 FROM t, d
"""

TAGS_PROFILE_SQL = """
WITH t AS (SELECT CAST(count(*) AS BIGINT) AS rows,
                  CAST(count(*) FILTER (WHERE userId IS NULL) AS BIGINT) AS m1,
                  CAST(count(*) FILTER (WHERE movieId IS NULL) AS BIGINT) AS m2,
                  CAST(count(*) FILTER (WHERE tag IS NULL OR tag = '') AS BIGINT) AS m3,
                  CAST(count(*) FILTER (WHERE timestamp IS NULL OR timestamp = '') AS BIGINT) AS m4
           FROM tags),
     d AS (SELECT CAST(count(*) AS BIGINT) AS duplicate_keys
           FROM (SELECT 1 FROM tags GROUP BY userId, movieId, tag, timestamp HAVING count(*) > 1))
SELECT 'tags' AS dataset, rows, duplicate_keys, 'userId' AS column_name, m1 AS missing FROM t, d
UNION ALL SELECT 'tags', rows, duplicate_keys, 'movieId', m2 FROM t, d
UNION ALL SELECT 'tags', rows, duplicate_keys, 'tag', m3 FROM t, d
UNION ALL SELECT 'tags', rows, duplicate_keys, 'timestamp', m4 FROM t, d
"""

LINKS_PROFILE_SQL = """
WITH t AS (SELECT CAST(count(*) AS BIGINT) AS rows,
                  CAST(count(*) FILTER (WHERE movieId IS NULL) AS BIGINT) AS m1
           FROM links),
     d AS (SELECT CAST(count(*) AS BIGINT) AS duplicate_keys
           FROM (SELECT 1 FROM links GROUP BY movieId HAVING count(*) > 1))
SELECT 'links' AS dataset, rows, duplicate_keys, 'movieId' AS column_name, m1 AS missing FROM t, d
"""

GENOME_SCORES_PROFILE_SQL = """
WITH t AS (SELECT CAST(count(*) AS BIGINT) AS rows,
                  CAST(count(*) FILTER (WHERE movieId IS NULL) AS BIGINT) AS m1,
                  CAST(count(*) FILTER (WHERE tagId IS NULL) AS BIGINT) AS m2,
                  CAST(count(*) FILTER (WHERE relevance IS NULL) AS BIGINT) AS m3
           FROM genome_scores),
     d AS (SELECT CAST(count(*) AS BIGINT) AS duplicate_keys
           FROM (SELECT 1 FROM genome_scores GROUP BY movieId, tagId HAVING count(*) > 1))
SELECT 'genome_scores' AS dataset, rows, duplicate_keys, 'movieId' AS column_name, m1 AS missing FROM t, d
UNION ALL SELECT 'genome_scores', rows, duplicate_keys, 'tagId', m2 FROM t, d
UNION ALL SELECT 'genome_scores', rows, duplicate_keys, 'relevance', m3 FROM t, d
"""

GENOME_TAGS_PROFILE_SQL = """
WITH t AS (SELECT CAST(count(*) AS BIGINT) AS rows,
                  CAST(count(*) FILTER (WHERE tagId IS NULL) AS BIGINT) AS m1,
                  CAST(count(*) FILTER (WHERE tag IS NULL OR tag = '') AS BIGINT) AS m2
           FROM genome_tags),
     d AS (SELECT CAST(count(*) AS BIGINT) AS duplicate_keys
           FROM (SELECT 1 FROM genome_tags GROUP BY tagId HAVING count(*) > 1))
SELECT 'genome_tags' AS dataset, rows, duplicate_keys, 'tagId' AS column_name, m1 AS missing FROM t, d
UNION ALL SELECT 'genome_tags', rows, duplicate_keys, 'tag', m2 FROM t, d
"""


def hottest_movie_key_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicated ratings keys of the most-rated movie (ties to the smallest id), with sizes.

    The hottest movie is found with a per-movie count whose partial
    aggregation leaves one row per movie and task; the winner is a single row,
    so joining it back is a broadcast of a size-bounded table.  Its rows are
    then grouped by the whole key, which spreads the hot movie's rows over
    every task instead of sending them to one.
    """
    ratings = read_table(spark, tables_dir, "ratings")
    hottest = (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("movie_rows"))
        .orderBy(F.col("movie_rows").desc(), F.col("movieId").asc())
        .limit(1)
        .select("movieId")
    )
    hot_rows = ratings.join(F.broadcast(hottest), "movieId", "left_semi")
    return quality.duplicate_key_groups(hot_rows, WIDE_CATALOG["ratings"].key).select(
        "userId", "movieId", "timestamp", "n"
    )


HOTTEST_MOVIE_KEY_GROUPS_SQL = """
WITH hottest AS (
  SELECT movieId FROM ratings WHERE movieId IS NOT NULL
  GROUP BY movieId ORDER BY count(*) DESC, movieId ASC LIMIT 1)
SELECT userId, movieId, timestamp, CAST(count(*) AS BIGINT) AS n
FROM ratings WHERE movieId = (SELECT movieId FROM hottest)
GROUP BY userId, movieId, timestamp HAVING count(*) > 1
"""


def key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset, rows (exact), distinct_keys (HLL sketch estimate, about 0.8% relative error)."""
    return _each_table(spark, tables_dir, lambda df, c: quality.key_cardinality_estimate(df, c.key))


def orphan_reference_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset, column_name, parent, orphan_keys, orphan_rows for each catalog reference.

    Counts the distinct non-null ids of a table that its parent table does
    not hold, and the rows that carry them: ratings, tags, links and genome
    scores of movies that are not in movies, genome scores of tags that are
    not in genome_tags.
    """
    parts = []
    parents = {(ref.parent, ref.parent_column) for ref in CATALOG_REFERENCES}
    ids = {(table, column): quality.distinct_ids(read_table(spark, tables_dir, table), column) for table, column in parents}
    for ref in CATALOG_REFERENCES:
        child = read_table(spark, tables_dir, ref.table)
        parts.append(
            quality.orphan_references(child, ref.column, ids[ref.parent, ref.parent_column]).select(
                F.lit(ref.table).alias("dataset"),
                F.lit(ref.column).alias("column_name"),
                F.lit(ref.parent).alias("parent"),
                "orphan_keys",
                "orphan_rows",
            )
        )
    return _union(parts)


ORPHAN_REFERENCE_COUNTS_SQL = """
WITH refs AS (
  SELECT 'ratings' AS dataset, 'movieId' AS column_name, 'movies' AS parent, movieId AS id FROM ratings
  UNION ALL SELECT 'tags', 'movieId', 'movies', movieId FROM tags
  UNION ALL SELECT 'links', 'movieId', 'movies', movieId FROM links
  UNION ALL SELECT 'genome_scores', 'movieId', 'movies', movieId FROM genome_scores
  UNION ALL SELECT 'genome_scores', 'tagId', 'genome_tags', tagId FROM genome_scores),
parents AS (
  SELECT DISTINCT 'movies' AS parent, movieId AS id FROM movies WHERE movieId IS NOT NULL
  UNION ALL SELECT DISTINCT 'genome_tags', tagId FROM genome_tags WHERE tagId IS NOT NULL),
orphans AS (
  SELECT r.dataset, r.column_name, r.parent, r.id FROM refs r
  WHERE r.id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM parents p WHERE p.parent = r.parent AND p.id = r.id)),
pairs(dataset, column_name, parent) AS (
  VALUES ('ratings', 'movieId', 'movies'), ('tags', 'movieId', 'movies'), ('links', 'movieId', 'movies'),
         ('genome_scores', 'movieId', 'movies'), ('genome_scores', 'tagId', 'genome_tags'))
SELECT p.dataset, p.column_name, p.parent,
       CAST(count(DISTINCT o.id) AS BIGINT) AS orphan_keys,
       CAST(count(o.id) AS BIGINT) AS orphan_rows
FROM pairs p LEFT JOIN orphans o
  ON o.dataset = p.dataset AND o.column_name = p.column_name AND o.parent = p.parent
GROUP BY p.dataset, p.column_name, p.parent
"""
