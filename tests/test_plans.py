"""Physical plans: one scan per profile, no shuffle in ingest, pushdown, pruning, no Python UDF."""

from __future__ import annotations

import os
import re

import pytest

from tidemark.contracts import CATALOG
from tidemark.operators import quality
from tidemark.operators.joins import keep_rows_of
from tidemark.plans import catalog_queries, upload_queries
from tidemark.sources.csv_files import read_csv_strict

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet", plan))


def _keyed_exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


@pytest.mark.parametrize("name", list(CATALOG))
def test_profile_reads_each_table_once_with_one_keyed_exchange(spark, small_dir, name):
    df = catalog_queries.read_table(spark, small_dir, name)
    contract = CATALOG[name]
    plan = plan_of(quality.profile_by_column(df, name, contract.key, contract.required))
    assert _scans(plan) == 1
    assert _keyed_exchanges(plan) == 1
    # Partial aggregation before the exchange collapses hot keys map-side.
    assert plan.count("HashAggregate") >= 3


def test_ingest_scan_has_no_exchange(spark, tmp_path):
    path = tmp_path / "rating.csv"
    path.write_text("userId,movieId,rating,timestamp\n1,2,3.0,4\n")
    plan = plan_of(read_csv_strict(spark, str(path), CATALOG["ratings"].schema))
    assert "Exchange" not in plan


def test_missing_filter_is_pushed_to_the_scan(spark, small_dir):
    df = catalog_queries.untitled_movies(spark, small_dir)
    plan = plan_of(df)
    assert re.search(r"PushedFilters: \[Or\(IsNull\(title\),EqualTo\(title,\)\)\]", plan), plan


def test_row_count_and_missing_count_prune_columns(spark, small_dir):
    ratings = catalog_queries.read_table(spark, small_dir, "ratings")
    assert "ReadSchema: struct<>" in plan_of(quality.row_count(ratings))
    assert "ReadSchema: struct<rating:double>" in plan_of(quality.missing_counts(ratings, ["rating"]))


def test_hot_key_groups_broadcast_only_the_winner(spark, small_dir):
    plan = plan_of(catalog_queries.hottest_movie_key_groups(spark, small_dir))
    assert "BroadcastExchange" in plan
    assert "TakeOrderedAndProject" in plan and "limit=1" in plan


@pytest.mark.parametrize(
    "query",
    [
        catalog_queries.row_counts,
        catalog_queries.missing_counts,
        catalog_queries.duplicate_key_counts,
        catalog_queries.ratings_profile,
        catalog_queries.key_cardinality,
        catalog_queries.hottest_movie_key_groups,
        upload_queries.upload_header_checks,
        upload_queries.malformed_upload_lines,
        upload_queries.loaded_rating_records,
        upload_queries.upload_folder_checks,
        upload_queries.quoted_title_dialects,
    ],
    ids=lambda q: q.__name__,
)
def test_no_python_in_plans(spark, small_dir, query):
    plan = plan_of(query(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_tables_dir_exists(small_dir):
    assert os.path.exists(os.path.join(small_dir, "ratings.parquet"))


@pytest.mark.parametrize(
    "query",
    [upload_queries.malformed_upload_lines, upload_queries.loaded_rating_records, upload_queries.quoted_title_dialects],
    ids=lambda q: q.__name__,
)
def test_upload_lines_are_never_shuffled_by_file(spark, small_dir, query):
    plan = plan_of(query(spark, small_dir))
    assert "Exchange hashpartitioning" not in plan
    assert re.search(r"BroadcastHashJoin \[[^\]]*\], \[[^\]]*\], LeftSemi", plan), plan


def test_keep_rows_of_keeps_rows_and_columns(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, None)], "id bigint, file_name string")
    kept = keep_rows_of(rows, spark.createDataFrame([("a",), ("c",)], "file_name string"), "file_name")
    assert sorted(kept.collect()) == [(1, "a"), (3, "a")]
    assert kept.columns == ["id", "file_name"]


def test_only_rating_lines_are_checked_for_ratings(spark, small_dir):
    plan = plan_of(upload_queries.loaded_rating_records(spark, small_dir))
    assert re.search(r"Filter .*rating\.csv", plan)


def test_orphan_check_joins_written_tables_of_distinct_ids(spark, small_dir):
    ratings = catalog_queries.read_table(spark, small_dir, "ratings")
    ids = quality.distinct_ids(catalog_queries.read_table(spark, small_dir, "movies"), "movieId")
    plan = plan_of(quality.orphan_references(ratings, "movieId", ids))
    assert "LeftAnti" in plan and "FileScan parquet" not in plan
