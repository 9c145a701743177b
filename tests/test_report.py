"""The quality report: all, some and no tables readable; the JSON sink and reading it back."""

from __future__ import annotations

import os

import pytest

from tests.conftest import duckdb_over, rows_of, sql_rows
from tidemark.plans import report_queries


@pytest.mark.parametrize(
    "query,sql",
    [
        (report_queries.report_roundtrip, report_queries.REPORT_ROUNDTRIP_SQL),
        (report_queries.report_findings_readback, report_queries.REPORT_FINDINGS_SQL),
        (report_queries.landed_genome_scores, report_queries.LANDED_GENOME_SCORES_SQL),
        (report_queries.genome_tags_location_roundtrip, report_queries.GENOME_TAGS_ROUNDTRIP_SQL),
    ],
    ids=["roundtrip", "findings", "parquet_scan", "location"],
)
def test_report_queries_match_sql(spark, odd_dir, query, sql):
    assert rows_of(query(spark, odd_dir)) == sql_rows(duckdb_over(odd_dir), sql)
