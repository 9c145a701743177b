"""Table contracts and the bundled catalog: order, lookups, validation."""

from __future__ import annotations

import pytest
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.contracts import CATALOG, WIDE_CATALOG, TableContract


def test_catalog_order_and_lookups():
    assert list(CATALOG) == ["movies", "ratings", "tags", "links", "genome_scores", "genome_tags"]
    assert CATALOG.file_names == ["movie.csv", "rating.csv", "tag.csv", "link.csv", "genome_scores.csv", "genome_tags.csv"]
    assert CATALOG.by_file_name("rating.csv").name == "ratings"
    with pytest.raises(KeyError):
        CATALOG["users"]


def test_declared_types_and_wide_ids():
    ratings = CATALOG["ratings"]
    assert [f.dataType.simpleString() for f in ratings.schema.fields] == ["int", "int", "double", "bigint"]
    assert WIDE_CATALOG["ratings"].type_of("userId") == LongType()
    assert CATALOG["tags"].type_of("timestamp") == StringType()
    assert CATALOG["links"].type_of("imdbId") == StringType()


def test_required_is_not_derived_from_nullability():
    tags = CATALOG["tags"]
    assert tags.schema["tag"].nullable and "tag" in tags.required


def test_contract_refuses_unknown_columns():
    schema = StructType([StructField("id", IntegerType())])
    with pytest.raises(ValueError, match="not in the schema"):
        TableContract("t", "t.csv", schema, key=("missing",))


def test_with_options_keeps_the_rest():
    movies = CATALOG["movies"].with_options(escape='"')
    assert movies.csv_options == {"escape": '"'} and movies.schema == CATALOG["movies"].schema
    assert CATALOG["movies"].csv_options == {}
