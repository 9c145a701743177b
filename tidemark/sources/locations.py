"""Where tables live: a local folder, a file URI, or an S3-compatible bucket.

A ``Location`` is a base URI plus an optional prefix.  Tables sit under it at
``<base>/<prefix>/<table>``; the file-name template can add a suffix for
folders that store ``<table>.parquet``.  The same location object serves the
ingest job and the quality report, so the two can never disagree on where the
landing area is.

Object stores go through Hadoop's S3A connector.  Its settings are scoped to
the bucket (``fs.s3a.bucket.<bucket>.*``), so several stores with their own
endpoints and keys can be used in one session.  A bucket without an endpoint,
an access key and a secret key is refused before any data moves.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

_TRUE_WORDS = ("1", "true", "yes")


def flag_is_set(value: str | None) -> bool:
    """``1``, ``true`` or ``yes``, ignoring case and surrounding spaces."""
    return (value or "").strip().lower() in _TRUE_WORDS


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings of an S3-compatible store."""

    endpoint: str
    access_key: str
    secret_key: str
    secure: bool = False
    path_style: bool = True

    @classmethod
    def from_mapping(cls, settings: Mapping[str, str | None], prefix: str = "OBJECT_STORE_") -> ObjectStore:
        """Read ``<prefix>ENDPOINT``, ``ACCESS_KEY``, ``SECRET_KEY`` and ``SECURE`` (for example from os.environ)."""
        endpoint = settings.get(prefix + "ENDPOINT") or ""
        access = settings.get(prefix + "ACCESS_KEY") or ""
        secret = settings.get(prefix + "SECRET_KEY") or ""
        return cls(endpoint, access, secret, secure=flag_is_set(settings.get(prefix + "SECURE")))

    def validate(self) -> None:
        missing = [
            name
            for name, value in (("endpoint", self.endpoint), ("access key", self.access_key), ("secret key", self.secret_key))
            if not value
        ]
        if missing:
            raise ValueError(f"an object-store location needs an endpoint, an access key and a secret key; missing: {', '.join(missing)}")

    def hadoop_settings(self, bucket: str) -> dict[str, str]:
        """S3A settings for one bucket, as keys of the Hadoop configuration."""
        self.validate()
        endpoint = self.endpoint
        if "://" not in endpoint:
            endpoint = ("https://" if self.secure else "http://") + endpoint
        scope = f"fs.s3a.bucket.{bucket}."
        return {
            scope + "endpoint": endpoint,
            scope + "access.key": self.access_key,
            scope + "secret.key": self.secret_key,
            scope + "path.style.access": str(self.path_style).lower(),
            scope + "connection.ssl.enabled": str(self.secure).lower(),
            scope + "aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
        }

    def session_settings(self, bucket: str) -> dict[str, str]:
        """The same settings as ``spark.hadoop.*`` keys for a session builder."""
        return {"spark.hadoop." + k: v for k, v in self.hadoop_settings(bucket).items()}


@dataclass(frozen=True)
class Location:
    """A base URI and prefix under which tables are stored."""

    base: str
    prefix: str = ""
    template: str = "{name}"
    store: ObjectStore | None = None

    @classmethod
    def folder(cls, path: str | os.PathLike[str], prefix: str = "", template: str = "{name}") -> Location:
        """A local or cluster-visible folder; plain paths become ``file://`` URIs."""
        text = os.fspath(path)
        if "://" not in text and not text.startswith("file:"):
            text = Path(text).absolute().as_uri()
        return cls(text, prefix, template)

    @classmethod
    def bucket(
        cls, bucket: str, store: ObjectStore | None, prefix: str = "", template: str = "{name}"
    ) -> Location:
        """A bucket of an S3-compatible store; refused unless the store is fully configured."""
        if not bucket:
            raise ValueError("a bucket name is required")
        if store is None:
            raise ValueError("an object-store location needs an endpoint, an access key and a secret key")
        store.validate()
        return cls(f"s3a://{bucket}", prefix, template, store)

    @property
    def root(self) -> str:
        parts = [self.base.rstrip("/")]
        if self.prefix.strip("/"):
            parts.append(self.prefix.strip("/"))
        return "/".join(parts)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *[p.strip("/") for p in parts if p]])

    def table(self, name: str) -> str:
        return self.path(self.template.format(name=name))

    def child(self, name: str) -> Location:
        return Location(self.base, "/".join(p for p in (self.prefix.strip("/"), name) if p), self.template, self.store)

    def connect(self, spark: SparkSession) -> Location:
        """Put this location's store settings into the session; a no-op for folders."""
        if self.store is not None:
            bucket = self.base.split("://", 1)[1].split("/", 1)[0]
            for key, value in self.store.hadoop_settings(bucket).items():
                spark.conf.set(key, value)
        return self
