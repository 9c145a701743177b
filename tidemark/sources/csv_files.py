"""Strict CSV reading: header check, typed scan, malformed-record rejection.

Records are parsed by position against the contract's schema, never inferred.
``mode=FAILFAST`` makes any record with the wrong field count or an
unconvertible value fail the load.  Every file's header is checked inside the
scan itself (``enforceSchema=False``) with case-sensitive name comparison, so
a folder of many files is verified without a second read and without a
driver-side loop; the first file is also checked up front so that a bad
upload fails with a message naming the path and both name lists before any
task runs.

Spark's CSV reader does not convert pruned columns, so a ``count()`` does not
prove a file parses.  Loads are checked through a full write (see
``tidemark.sources.parquet``).
"""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CASE_SENSITIVE = "spark.sql.caseSensitive"


_holders_lock = threading.Lock()
# Per session: (threads inside exact_header_names, the setting to restore when the last leaves).
_holders: dict[int, tuple[int, str]] = {}


@contextmanager
def exact_header_names(spark: SparkSession) -> Iterator[None]:
    """Compare CSV header names case-sensitively for the actions run inside.

    Loads may run at once from several threads of one session; the first to
    enter sets the session setting and the last to leave restores it, so no
    load sees it restored while it still runs.
    """
    session = id(spark)
    with _holders_lock:
        count, before = _holders.get(session, (0, ""))
        if count == 0:
            before = spark.conf.get(_CASE_SENSITIVE, "false")
            spark.conf.set(_CASE_SENSITIVE, "true")
        _holders[session] = (count + 1, before)
    try:
        yield
    finally:
        with _holders_lock:
            count, before = _holders.pop(session)
            if count == 1:
                spark.conf.set(_CASE_SENSITIVE, before)
            else:
                _holders[session] = (count - 1, before)


def read_header(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> list[str]:
    """Column names of the first CSV header Spark finds under ``path``.

    Quotes and a UTF-8 byte-order mark are removed by the parser; padding and
    case are kept; a zero-byte file has no names.
    """
    return list(spark.read.options(**dict(options or {})).csv(path, header=True).columns)


def _first_empty_file(spark: SparkSession, path: str) -> str | None:
    """A data file without content at ``path``, a file or a folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).listStatusIterator(folder)
    while files.hasNext():
        file = files.next()
        if file.isFile() and file.getLen() == 0 and file.getPath().getName()[0] not in "._":
            return file.getPath().toString()
    return None


def check_header(spark: SparkSession, path: str, schema: StructType, options: Mapping[str, str] | None = None) -> None:
    """Raise ``ValueError`` unless the header equals the schema's names in number, order and case.

    Spark checks the other headers of a folder while it reads them, but skips
    empty files, which have none; so those are looked for here.
    """
    found = read_header(spark, path, options)
    expected = list(schema.names)
    if found != expected:
        raise ValueError(f"CSV header of {path} does not match its contract: expected {expected}, found {found}")
    empty = _first_empty_file(spark, path)
    if empty:
        raise ValueError(f"CSV header of {empty} does not match its contract: expected {expected}, found []")


def read_csv_strict(
    spark: SparkSession, path: str, schema: StructType, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Lazy typed scan of every CSV file under ``path``.

    Run its actions inside ``exact_header_names`` so that a recased header in
    any file fails as well.  Blank lines are skipped; an empty field, quoted or
    not, becomes null; a header-only file gives no rows.
    """
    reader = spark.read.schema(schema).options(
        header="true",
        mode="FAILFAST",
        enforceSchema="false",
        **dict(options or {}),
    )
    return reader.csv(path)
