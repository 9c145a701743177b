"""Locations: folders, prefixes, object-store settings and their refusals."""

from __future__ import annotations

import pytest

from tidemark.sources.locations import Location, ObjectStore, flag_is_set


@pytest.mark.parametrize("text,expected", [("1", True), (" TRUE ", True), ("yes", True), ("Yes\n", True), ("0", False), ("", False), (None, False), ("on", False)])
def test_flag_words(text, expected):
    assert flag_is_set(text) is expected


def test_folder_becomes_file_uri_with_prefix_and_template(tmp_path):
    loc = Location.folder(tmp_path, prefix="/landing/", template="{name}.parquet")
    assert loc.root == tmp_path.as_uri() + "/landing"
    assert loc.table("movies") == tmp_path.as_uri() + "/landing/movies.parquet"
    assert loc.child("_validation").path("report") == tmp_path.as_uri() + "/landing/_validation/report"


def test_bucket_needs_endpoint_and_both_keys():
    with pytest.raises(ValueError):
        Location.bucket("raw", None)
    # Made-up credentials for the test.
    with pytest.raises(ValueError, match="secret key"):
        Location.bucket("raw", ObjectStore("minio:9000", "made-up-access", ""))
    with pytest.raises(ValueError, match="bucket"):
        Location.bucket("", ObjectStore("minio:9000", "a", "b"))


def test_store_settings_are_scoped_to_the_bucket():
    # Made-up endpoint and credentials for the test.
    store = ObjectStore.from_mapping(
        {"OBJECT_STORE_ENDPOINT": "store.example:9000", "OBJECT_STORE_ACCESS_KEY": "made-up-access", "OBJECT_STORE_SECRET_KEY": "made-up-secret", "OBJECT_STORE_SECURE": "Yes"}
    )
    loc = Location.bucket("landing", store, prefix="catalog")
    assert loc.table("movies") == "s3a://landing/catalog/movies"
    settings = store.hadoop_settings("landing")
    assert settings["fs.s3a.bucket.landing.endpoint"] == "https://store.example:9000"
    assert settings["fs.s3a.bucket.landing.path.style.access"] == "true"
    assert settings["fs.s3a.bucket.landing.connection.ssl.enabled"] == "true"
    assert settings["fs.s3a.bucket.landing.access.key"] == "made-up-access"
    assert all(k.startswith("spark.hadoop.fs.s3a.bucket.landing.") for k in store.session_settings("landing"))


def test_plain_endpoint_without_tls_uses_http():
    store = ObjectStore("store.example:9000", "a", "b")
    assert store.hadoop_settings("b1")["fs.s3a.bucket.b1.endpoint"] == "http://store.example:9000"


def test_connect_puts_settings_into_session(spark):
    store = ObjectStore("store.example:9000", "a", "b")
    Location.bucket("b2", store).connect(spark)
    assert spark.conf.get("fs.s3a.bucket.b2.endpoint") == "http://store.example:9000"


def test_folder_roundtrip(spark, tmp_path):
    loc = Location.folder(tmp_path, prefix="landing").connect(spark)
    df = spark.createDataFrame([(1, None), (2, ""), (3, " ")], "tagId bigint, tag string")
    df.write.parquet(loc.table("genome_tags"))
    back = sorted(tuple(r) for r in spark.read.parquet(loc.table("genome_tags")).collect())
    assert back == [(1, None), (2, ""), (3, " ")]
