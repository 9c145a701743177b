"""Quality operators: missing values, key frequencies, duplicated keys and the one-scan profile."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tests.conftest import duckdb_over, rows_of, sql_rows
from tidemark.contracts import WIDE_CATALOG
from tidemark.operators import quality
from tidemark.plans import catalog_queries

SCHEMA = StructType(
    [
        StructField("k1", LongType()),
        StructField("k2", StringType()),
        StructField("score", DoubleType()),
        StructField("note", StringType()),
    ]
)

# Small rows with the odd cases: repeated keys, null key parts, empty and one-space strings, NaN.
ODD_ROWS = [
    (1, "a", 1.0, "x"),
    (1, "a", 2.0, "y"),
    (1, "a", None, ""),
    (2, "a", float("nan"), " "),
    (None, "a", 0.0, None),
    (None, "a", 0.0, "NULL"),
    (3, None, None, ""),
    (3, None, 5.0, "z"),
    (3, "", 1.0, "z"),
    (4, "A", 1.0, "z"),
    (4, "a ", 1.0, "z"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA)


def test_missing_rows_counts_null_and_empty_strings_only(odd):
    got = rows_of(quality.missing_rows(odd, "note").select("k1", "note"))
    assert got == sorted([(1, ""), (3, ""), (None, None)], key=repr)
    # NaN and zero are present values in a numeric column.
    assert quality.missing_rows(odd, "score").count() == 2


def test_missing_counts_count_each_column_independently(odd):
    got = dict((r.column_name, r.missing) for r in quality.missing_counts(odd, ["k1", "k2", "score", "note"]).collect())
    assert got == {"k1": 2, "k2": 3, "score": 2, "note": 3}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_missing_counts_agree_with_and_without_ansi(spark, odd, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = dict((r.column_name, r.missing) for r in quality.missing_counts(odd, ["k1", "note"]).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == {"k1": 2, "note": 3}


def test_duplicate_keys_count_values_not_surplus_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,)], "k bigint")
    assert quality.duplicate_key_count(df, ["k"]).first().duplicate_keys == 1


def test_null_key_parts_group_together_and_differ_from_empty(odd):
    groups = rows_of(quality.duplicate_key_groups(odd, ["k1", "k2"]))
    assert groups == sorted([(1, "a", 3), (None, "a", 2), (3, None, 2)], key=repr)


def test_case_and_trailing_spaces_make_different_keys(odd):
    freq = rows_of(quality.key_frequencies(odd.where(F.col("k1") == 4), ["k1", "k2"]))
    assert freq == [(4, "A", 1), (4, "a ", 1)]


def test_table_without_key_has_no_duplicates(odd):
    row = quality.profile_totals(odd, [], ["k1"]).first()
    assert (row.rows, row.duplicate_keys, row._missing_0) == (11, 0, 2)
    assert quality.duplicate_key_count(odd, []).first().duplicate_keys == 0


def test_profile_of_empty_table_is_zeros(spark):
    empty = spark.createDataFrame([], SCHEMA)
    got = rows_of(quality.profile_by_column(empty, "t", ["k1"], ["k1", "note"]))
    assert got == [("t", 0, 0, "k1", 0), ("t", 0, 0, "note", 0)]


def test_profile_record_has_report_shape(odd):
    row = quality.profile_record(odd, "t", ["k1", "k2"], ["k1", "note"]).first()
    assert row.asDict() == {"dataset": "t", "duplicate_keys": 3, "error": None, "nulls": {"k1": 2, "note": 3}, "rows": 11}


ids = st.one_of(st.none(), st.integers(min_value=-2, max_value=3))
texts = st.one_of(st.none(), st.sampled_from(["", " ", "a", "A", "a "]))
scores = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-1, max_value=1, allow_nan=False))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(ids, texts, scores, texts), max_size=40), parts=st.integers(1, 5))
def test_profile_equals_separate_measures_under_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    key, required = ["k1", "k2"], ["k1", "k2", "score", "note"]
    row = quality.profile_totals(df, key, required).first()
    # Brute force in Python.
    counts: dict = {}
    for r in rows:
        counts[(r[0], r[1])] = counts.get((r[0], r[1]), 0) + 1

    def missing(v, is_text):
        return v is None or (is_text and v == "")

    expected_missing = [
        sum(missing(r[i], is_text) for r in rows) for i, is_text in ((0, False), (1, True), (2, False), (3, True))
    ]
    assert row.rows == len(rows)
    assert row.duplicate_keys == sum(1 for n in counts.values() if n > 1)
    assert [row[f"_missing_{i}"] for i in range(4)] == expected_missing
    assert quality.row_count(df).first().rows == len(rows)
    assert quality.duplicate_key_count(df, key).first().duplicate_keys == row.duplicate_keys


def test_key_cardinality_estimate_is_close(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5000).alias("a"), (F.col("id") % 3).alias("b"))
    row = quality.key_cardinality_estimate(df, ["a", "b"]).first()
    assert row.rows == 20000
    assert math.isclose(row.distinct_keys, 15000, rel_tol=0.05)


def test_key_cardinality_counts_null_parts_as_values(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), (None, 2), (1, None)], "a bigint, b bigint")
    assert round(quality.key_cardinality_estimate(df, ["a", "b"]).first().distinct_keys) == 3


QUERIES_WITH_SQL = [
    (catalog_queries.row_counts, catalog_queries.ROW_COUNTS_SQL),
    (catalog_queries.missing_counts, catalog_queries.MISSING_COUNTS_SQL),
    (catalog_queries.duplicate_key_counts, catalog_queries.DUPLICATE_KEY_COUNTS_SQL),
    (catalog_queries.ratings_key_frequencies, catalog_queries.RATINGS_KEY_FREQUENCIES_SQL),
    (catalog_queries.repeated_tag_keys, catalog_queries.REPEATED_TAG_KEYS_SQL),
    (catalog_queries.untitled_movies, catalog_queries.UNTITLED_MOVIES_SQL),
    (catalog_queries.links_without_movie, catalog_queries.LINKS_WITHOUT_MOVIE_SQL),
    (catalog_queries.unrated_ratings, catalog_queries.UNRATED_RATINGS_SQL),
    (catalog_queries.movies_profile, catalog_queries.MOVIES_PROFILE_SQL),
    (catalog_queries.ratings_profile, catalog_queries.RATINGS_PROFILE_SQL),
    (catalog_queries.tags_profile, catalog_queries.TAGS_PROFILE_SQL),
    (catalog_queries.links_profile, catalog_queries.LINKS_PROFILE_SQL),
    (catalog_queries.genome_scores_profile, catalog_queries.GENOME_SCORES_PROFILE_SQL),
    (catalog_queries.genome_tags_profile, catalog_queries.GENOME_TAGS_PROFILE_SQL),
    (catalog_queries.hottest_movie_key_groups, catalog_queries.HOTTEST_MOVIE_KEY_GROUPS_SQL),
    (catalog_queries.orphan_reference_counts, catalog_queries.ORPHAN_REFERENCE_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES_WITH_SQL, ids=[q.__name__ for q, _ in QUERIES_WITH_SQL])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_catalog_queries_match_sql(spark, small_dir, odd_dir, query, sql, which):
    tables = small_dir if which == "small" else odd_dir
    assert rows_of(query(spark, tables)) == sql_rows(duckdb_over(tables), sql)


def test_hot_key_groups_do_not_depend_on_partitioning(spark, small_dir):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        three = rows_of(catalog_queries.hottest_movie_key_groups(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert three == rows_of(catalog_queries.hottest_movie_key_groups(spark, small_dir))


def test_key_cardinality_of_catalog_within_five_percent(spark, small_dir):
    con = duckdb_over(small_dir)
    estimates = {r.dataset: r for r in catalog_queries.key_cardinality(spark, small_dir).collect()}
    for contract in WIDE_CATALOG.values():
        cols = ", ".join(contract.key)
        exact = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {contract.name})").fetchone()[0]
        rows = con.execute(f"SELECT count(*) FROM {contract.name}").fetchone()[0]
        assert estimates[contract.name].rows == rows
        assert math.isclose(estimates[contract.name].distinct_keys, exact, rel_tol=0.05)


def test_orphan_references_with_a_hot_value(spark):
    # A third of the child rows point at one value that the parent lacks; nulls are not orphans.
    child = spark.createDataFrame([(7,)] * 30 + [(1,)] * 50 + [(2,)] * 10 + [(None,)] * 10 + [(8,)], "movieId bigint")
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "movieId bigint")
    row = quality.orphan_references(child.repartition(4), "movieId", quality.distinct_ids(parent, "movieId")).first()
    assert (row.orphan_keys, row.orphan_rows) == (2, 31)


def test_orphan_references_of_empty_child(spark):
    child = spark.createDataFrame([], "movieId bigint")
    parent = spark.createDataFrame([(1,)], "movieId bigint")
    row = quality.orphan_references(child, "movieId", quality.distinct_ids(parent, "movieId")).first()
    assert (row.orphan_keys, row.orphan_rows) == (0, 0)
