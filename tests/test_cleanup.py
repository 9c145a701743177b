"""Cleaning of landed tables: where each row goes, and what the clean tables promise."""

from __future__ import annotations

from tests.conftest import duckdb_over, rows_of, sql_rows
from tidemark.contracts import WIDE_CATALOG
from tidemark.plans.catalog_queries import tables_at
from tidemark.plans.cleanup import CLEANED_TABLES_SQL, clean_catalog, clean_table, cleaned_tables
from tidemark.plans.report import quality_report, report_findings
from tidemark.sources.locations import Location


def test_counts_equal_the_statement(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        assert rows_of(cleaned_tables(spark, tables)) == sql_rows(duckdb_over(tables), CLEANED_TABLES_SQL)


def test_clean_tables_have_no_findings_and_stay_the_same(spark, odd_dir, tmp_path):
    once, twice = Location.folder(tmp_path / "once"), Location.folder(tmp_path / "twice")
    clean_catalog(spark, WIDE_CATALOG, tables_at(odd_dir), once)
    assert report_findings(quality_report(spark, WIDE_CATALOG, once.child("clean"), log=None)).count() == 0
    for row in clean_catalog(spark, WIDE_CATALOG, once.child("clean"), twice).collect():
        assert row.rows == row.clean_rows


def test_each_row_goes_one_way(spark, tmp_path):
    # Made-up ratings: a repeated row, two ratings under one key, NaN twice, and a missing id.
    rows = [(1, 1, 4.0, 10), (1, 1, 4.0, 10), (1, 2, 3.0, 10), (1, 2, 5.0, 10), (2, 1, float("nan"), 5), (2, 1, float("nan"), 5), (None, 1, 4.0, 10)]
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    clean, aside = str(tmp_path / "clean"), str(tmp_path / "aside")
    counts = clean_table(df, WIDE_CATALOG["ratings"], clean, aside).first()
    assert tuple(counts) == ("ratings", 7, 1, 2, 2, 2)
    assert rows_of(spark.read.parquet(clean)) == [(1, 1, 4.0, 10), (2, 1, "NaN", 5)]
    assert rows_of(spark.read.parquet(aside)) == [(1, 2, 3.0, 10, "conflict"), (1, 2, 5.0, 10, "conflict"), (None, 1, 4.0, 10, "missing")]


def test_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], WIDE_CATALOG["links"].schema)
    assert tuple(clean_table(df, WIDE_CATALOG["links"], str(tmp_path / "c"), str(tmp_path / "a")).first())[1:] == (0, 0, 0, 0, 0)
