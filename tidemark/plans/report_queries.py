"""Report and landing questions over the catalog tables stored in one folder.

The folder holding ``<table>.parquet`` is treated as a landing area.  Reports
and round-trip copies are written under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.contracts import WIDE_CATALOG
from tidemark.plans.catalog_queries import read_table, tables_at
from tidemark.plans.report import flatten_report, quality_report, report_findings
from tidemark.scratch import scratch
from tidemark.sources.locations import Location
from tidemark.sources.parquet import read_report, read_snapshot, write_snapshot


def catalog_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-table quality report, written as one JSON Lines file; returns its rows."""
    report_path = scratch(spark, "quality-report").path("report")
    return quality_report(spark, WIDE_CATALOG, tables_at(tables_dir), report_path=report_path)


def report_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the report, read it back with its declared schema and flatten it.

    dataset, rows, duplicate_keys, error_flag, column_name, missing.
    """
    report_path = scratch(spark, "report-roundtrip").path("report")
    quality_report(spark, WIDE_CATALOG, tables_at(tables_dir), report_path=report_path, log=None)
    return flatten_report(read_report(spark, report_path))


REPORT_ROUNDTRIP_SQL = """
WITH t AS (
  SELECT 'movies' AS dataset, (SELECT count(*) FROM movies) AS rows,
         (SELECT count(*) FROM (SELECT 1 FROM movies GROUP BY movieId HAVING count(*) > 1)) AS duplicate_keys,
         'movieId' AS column_name, (SELECT count(*) FROM movies WHERE movieId IS NULL) AS missing
  UNION ALL SELECT 'movies', (SELECT count(*) FROM movies),
         (SELECT count(*) FROM (SELECT 1 FROM movies GROUP BY movieId HAVING count(*) > 1)),
         'title', (SELECT count(*) FROM movies WHERE title IS NULL OR title = '')
  UNION ALL SELECT 'ratings', (SELECT count(*) FROM ratings),
         (SELECT count(*) FROM (SELECT 1 FROM ratings GROUP BY userId, movieId, timestamp HAVING count(*) > 1)),
         'userId', (SELECT count(*) FROM ratings WHERE userId IS NULL)
  UNION ALL SELECT 'ratings', (SELECT count(*) FROM ratings),
         (SELECT count(*) FROM (SELECT 1 FROM ratings GROUP BY userId, movieId, timestamp HAVING count(*) > 1)),
         'movieId', (SELECT count(*) FROM ratings WHERE movieId IS NULL)
  UNION ALL SELECT 'ratings', (SELECT count(*) FROM ratings),
         (SELECT count(*) FROM (SELECT 1 FROM ratings GROUP BY userId, movieId, timestamp HAVING count(*) > 1)),
         'rating', (SELECT count(*) FROM ratings WHERE rating IS NULL)
  UNION ALL SELECT 'ratings', (SELECT count(*) FROM ratings),
         (SELECT count(*) FROM (SELECT 1 FROM ratings GROUP BY userId, movieId, timestamp HAVING count(*) > 1)),
         'timestamp', (SELECT count(*) FROM ratings WHERE timestamp IS NULL)
  UNION ALL SELECT 'tags', (SELECT count(*) FROM tags),
         (SELECT count(*) FROM (SELECT 1 FROM tags GROUP BY userId, movieId, tag, timestamp HAVING count(*) > 1)),
         'userId', (SELECT count(*) FROM tags WHERE userId IS NULL)
  UNION ALL SELECT 'tags', (SELECT count(*) FROM tags),
         (SELECT count(*) FROM (SELECT 1 FROM tags GROUP BY userId, movieId, tag, timestamp HAVING count(*) > 1)),
         'movieId', (SELECT count(*) FROM tags WHERE movieId IS NULL)
  UNION ALL SELECT 'tags', (SELECT count(*) FROM tags),
         (SELECT count(*) FROM (SELECT 1 FROM tags GROUP BY userId, movieId, tag, timestamp HAVING count(*) > 1)),
         'tag', (SELECT count(*) FROM tags WHERE tag IS NULL OR tag = '')
  UNION ALL SELECT 'tags', (SELECT count(*) FROM tags),
         (SELECT count(*) FROM (SELECT 1 FROM tags GROUP BY userId, movieId, tag, timestamp HAVING count(*) > 1)),
         'timestamp', (SELECT count(*) FROM tags WHERE timestamp IS NULL OR timestamp = '')
  UNION ALL SELECT 'links', (SELECT count(*) FROM links),
         (SELECT count(*) FROM (SELECT 1 FROM links GROUP BY movieId HAVING count(*) > 1)),
         'movieId', (SELECT count(*) FROM links WHERE movieId IS NULL)
  UNION ALL SELECT 'genome_scores', (SELECT count(*) FROM genome_scores),
         (SELECT count(*) FROM (SELECT 1 FROM genome_scores GROUP BY movieId, tagId HAVING count(*) > 1)),
         'movieId', (SELECT count(*) FROM genome_scores WHERE movieId IS NULL)
  UNION ALL SELECT 'genome_scores', (SELECT count(*) FROM genome_scores),
         (SELECT count(*) FROM (SELECT 1 FROM genome_scores GROUP BY movieId, tagId HAVING count(*) > 1)),
         'tagId', (SELECT count(*) FROM genome_scores WHERE tagId IS NULL)
  UNION ALL SELECT 'genome_scores', (SELECT count(*) FROM genome_scores),
         (SELECT count(*) FROM (SELECT 1 FROM genome_scores GROUP BY movieId, tagId HAVING count(*) > 1)),
         'relevance', (SELECT count(*) FROM genome_scores WHERE relevance IS NULL)
  UNION ALL SELECT 'genome_tags', (SELECT count(*) FROM genome_tags),
         (SELECT count(*) FROM (SELECT 1 FROM genome_tags GROUP BY tagId HAVING count(*) > 1)),
         'tagId', (SELECT count(*) FROM genome_tags WHERE tagId IS NULL)
  UNION ALL SELECT 'genome_tags', (SELECT count(*) FROM genome_tags),
         (SELECT count(*) FROM (SELECT 1 FROM genome_tags GROUP BY tagId HAVING count(*) > 1)),
         'tag', (SELECT count(*) FROM genome_tags WHERE tag IS NULL OR tag = '')
)
SELECT dataset, CAST(rows AS BIGINT) AS rows, CAST(duplicate_keys AS BIGINT) AS duplicate_keys,
       false AS error_flag, column_name, CAST(missing AS BIGINT) AS missing
FROM t
"""


def report_findings_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the report, read it back and keep the tables with any finding.

    dataset, error_flag, duplicate_keys, missing_total.
    """
    report_path = scratch(spark, "report-findings").path("report")
    quality_report(spark, WIDE_CATALOG, tables_at(tables_dir), report_path=report_path, log=None)
    return report_findings(read_report(spark, report_path))


REPORT_FINDINGS_SQL = """
WITH f AS (SELECT * FROM (REPORT_ROUNDTRIP) AS r)
SELECT dataset, false AS error_flag, max(duplicate_keys) AS duplicate_keys, CAST(sum(missing) AS BIGINT) AS missing_total
FROM f GROUP BY dataset
HAVING max(duplicate_keys) > 0 OR sum(missing) > 0
""".replace("REPORT_ROUNDTRIP", REPORT_ROUNDTRIP_SQL)


def landed_genome_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land genome_scores as Parquet and read it back with the schema stored in its files."""
    target = scratch(spark, "parquet-scan").table("genome_scores")
    write_snapshot(read_table(spark, tables_dir, "genome_scores"), target)
    return read_snapshot(spark, target)


LANDED_GENOME_SCORES_SQL = """
SELECT movieId, tagId, relevance FROM genome_scores
"""


def genome_tags_location_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land genome_tags under a folder URI base and prefix, then read it back."""
    base = Location.folder(scratch(spark, "location-roundtrip").root, prefix="landing")
    target = base.connect(spark).table("genome_tags")
    write_snapshot(read_table(spark, tables_dir, "genome_tags"), target)
    return read_snapshot(spark, target).select("tagId", "tag")


GENOME_TAGS_ROUNDTRIP_SQL = """
SELECT tagId, tag FROM genome_tags
"""
