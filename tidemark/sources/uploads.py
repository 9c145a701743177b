"""Uploaded CSV files held as a table of lines.

Uploads often arrive as text lines tagged with their file name and line
number rather than as files Spark can read one by one.  This module checks
and parses them with column expressions in a single distributed pass, so the
work spreads over every line of every file instead of looping over files on
the driver:

* A file's catalog table is named by the part of its name after the last
  ``/`` (``upload_7/rating.csv`` is a ``rating.csv`` upload).
* Its header is line 1: one trailing carriage return is dropped, a leading
  byte-order mark and surrounding double quotes are ignored, and the names must
  equal the schema's in number, order and case; spaces count.
* Every later non-empty line is a record.  Fields split on commas outside
  double quotes.  A quoted field loses its outer quotes and keeps inner
  doubled quotes as they are (Spark's default dialect); with the quote as its
  own escape each doubled quote becomes one.  An empty field, quoted or not,
  is null.
* A record is malformed when its field count differs from the schema's or a
  non-empty field fails its type: an int or bigint is an optional sign and
  digits within 32 or 64 bits, with no spaces; a double is decimal text,
  ``NaN`` or ``Inf``, surrounding spaces allowed.
* A file lands only when its header passes and none of its records is
  malformed.

Per-file verdicts come from one aggregation whose map-side combine reduces
every task's lines to one row per file before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidemark.contracts import TableContract
from tidemark.operators.joins import keep_rows_of

# One field, read left to right: runs of text without commas or quotes, quoted
# stretches that may hold commas, and a quote left open up to the end of the line.
# Each field follows a comma; one is put before the line, so that an empty first field counts.
FIELD = r',((?:[^,"]++|"[^"]*+"|"[^"]*+\z)*+)'
INT_TEXT = r"^[+-]?[0-9]+\z"
DOUBLE_TEXT = r"^\s*(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Inf|[+-]?Infinity)\s*$"

_TYPE_CODES: dict[type, str] = {IntegerType: "int", LongType: "bigint", DoubleType: "double", StringType: "string"}

_CATALOG_SCHEMA = StructType(
    [
        StructField("catalog_file", StringType(), False),
        StructField("dataset", StringType(), False),
        StructField("expected_names", ArrayType(StringType()), False),
        StructField("field_types", ArrayType(StringType()), False),
    ]
)


def type_code(data_type: DataType) -> str:
    for cls, code in _TYPE_CODES.items():
        if isinstance(data_type, cls):
            return code
    raise ValueError(f"uploads support int, bigint, double and string columns, not {data_type.simpleString()}")


def catalog_frame(spark: SparkSession, catalog: Mapping[str, TableContract]) -> DataFrame:
    """The catalog as a small table: file name, dataset, expected names and field types."""
    rows = [
        (c.file_name, c.name, c.columns, [type_code(f.dataType) for f in c.schema.fields])
        for c in catalog.values()
    ]
    return spark.createDataFrame(rows, _CATALOG_SCHEMA)


def catalog_file_of(file_name: Column) -> Column:
    """The part of a file name after its last ``/``."""
    return F.substring_index(file_name, "/", -1)


def _without_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def header_names(line: Column) -> Column:
    """Names of a header line: CR and byte-order mark dropped, split on commas, outer quotes removed."""
    text = F.regexp_replace(_without_cr(line), r"^\x{FEFF}", "")
    return F.transform(F.split(text, ",", -1), lambda n: F.regexp_replace(n, r'\A"((?s:.*))"\z', "$1"))


def raw_fields(line: Column) -> Column:
    """Fields of a record line as written, split on commas outside double quotes.

    A double quote opens or closes a quoted stretch wherever it stands, as a
    reader walking the line from the left sees it.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), _without_cr(line)), F.lit(FIELD), 1)


def field_value(field: Column, unescape: bool = False) -> Column:
    """A field's value: outer quotes removed, empty as null; ``unescape`` turns ``""`` into ``"``."""
    quoted = field.rlike(r'\A"(?s:.*)"\z') & (F.length(field) >= 2)
    inner = F.regexp_replace(field, r'\A"((?s:.*))"\z', "$1")
    if unescape:
        inner = F.replace(inner, F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when((field == "") | (field == '""'), F.lit(None).cast("string")).otherwise(value)


def field_is_valid(value: Column, code: Column) -> Column:
    """True when a field value (null allowed) converts to the type named by ``code``."""
    return (
        F.when(value.isNull(), True)
        .when(code == "int", value.rlike(INT_TEXT) & value.try_cast("int").isNotNull())
        .when(code == "bigint", value.rlike(INT_TEXT) & value.try_cast("bigint").isNotNull())
        .when(code == "double", value.rlike(DOUBLE_TEXT))
        .otherwise(True)
    )


def annotate_lines(lines: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Lines of catalog uploads with their dataset, header check and record check.

    Adds: catalog_file, dataset, is_header, expected, found and header_ok (both
    on the header line only), is_record (a non-empty data line), fields (default-dialect
    values) and malformed (records only).  Lines of files the catalog does not
    name are dropped.  The catalog is a handful of rows, so it is broadcast.
    """
    joined = lines.withColumn("catalog_file", catalog_file_of(F.col("file_name"))).join(
        F.broadcast(catalog_df), "catalog_file"
    )
    is_header = F.col("line_no") == 1
    names = header_names(F.col("line"))
    body = _without_cr(F.col("line"))
    is_record = (~is_header) & (body != "")
    fields = F.transform(raw_fields(F.col("line")), lambda f: field_value(f))
    checks = F.zip_with(fields, F.col("field_types"), lambda v, t: field_is_valid(v, t))
    bad_record = (F.size(fields) != F.size("field_types")) | F.exists(checks, lambda ok: ~ok)
    return joined.select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        "catalog_file",
        "dataset",
        is_header.alias("is_header"),
        F.array_join("expected_names", ",").alias("expected"),
        F.when(is_header, F.array_join(names, ",")).alias("found"),
        F.when(is_header, names == F.col("expected_names")).alias("header_ok"),
        is_record.alias("is_record"),
        F.when(is_record, fields).alias("fields"),
        F.when(is_record, bad_record).alias("malformed"),
    )


def header_checks(annotated: DataFrame) -> DataFrame:
    """One row per file: file_name, expected, found, ok; a file without a line 1 has no names and is not ok."""
    return file_verdicts(annotated).select("file_name", "expected", "found", F.col("header_ok").alias("ok"))


def file_verdicts(annotated: DataFrame) -> DataFrame:
    """One row per file: file_name, catalog_file, dataset, expected, found, header_ok, records, malformed_records, verdict.

    verdict is ``bad_header`` when the header fails (or is absent), else
    ``malformed`` when any record is malformed, else ``loaded``.
    """
    per_file = annotated.groupBy("file_name", "catalog_file", "dataset").agg(
        F.max("expected").alias("expected"),
        F.max("found").alias("found"),
        F.coalesce(F.bool_or(F.when(F.col("is_header"), F.col("header_ok"))), F.lit(False)).alias("header_ok"),
        F.count_if(F.col("is_record")).alias("records"),
        F.count_if(F.col("is_record") & F.col("malformed")).alias("malformed_records"),
    )
    verdict = (
        F.when(~F.col("header_ok"), "bad_header").when(F.col("malformed_records") > 0, "malformed").otherwise("loaded")
    )
    return per_file.withColumn("verdict", verdict)


def load_errors(verdicts: DataFrame) -> DataFrame:
    """file_name, verdict and error for every file that does not load."""
    names = F.concat(F.lit("expected ["), "expected", F.lit("], found ["), F.coalesce("found", F.lit("")), F.lit("]"))
    header = F.concat(F.lit("header of "), "file_name", F.lit(": "), names)
    records = F.concat(F.col("malformed_records").cast("string"), F.lit(" malformed record(s) in "), "file_name")
    return verdicts.where(F.col("verdict") != "loaded").select(
        "file_name", "verdict", F.when(F.col("verdict") == "bad_header", header).otherwise(records).alias("error")
    )


def require_good_headers(checks: DataFrame) -> None:
    """Raise ``ValueError`` when any file's header fails, with both name lists of the first such file.

    ``checks`` has a row for each of the others.
    """
    failing = checks.where(~F.col("ok"))
    first = failing.orderBy("file_name").first()
    if first:
        raise ValueError(
            f"{failing.count()} uploaded file(s) have a header that differs from the schema; the first is "
            f"{first.file_name}: expected [{first.expected}], found [{first.found or ''}]"
        )


def typed_records(records: DataFrame, contract: TableContract) -> DataFrame:
    """Convert the ``fields`` of checked records to the contract's schema (by position)."""
    columns = []
    for i, f in enumerate(contract.schema.fields):
        value = F.try_element_at("fields", F.lit(i + 1))
        code = type_code(f.dataType)
        if code == "double":
            value = F.regexp_replace(value, r"^\s+|\s+$", "").try_cast("double")
        elif code != "string":
            value = value.try_cast(code)
        columns.append(value.cast(f.dataType).alias(f.name))
    return records.select("file_name", *columns)


def loaded_records(annotated: DataFrame, verdicts: DataFrame, contract: TableContract) -> DataFrame:
    """Typed records of the files of ``contract``'s table whose verdict is ``loaded``.

    ``verdicts`` should be a written table (see ``keep_rows_of``).
    """
    loaded = verdicts.where((F.col("verdict") == "loaded") & (F.col("dataset") == contract.name)).select("file_name")
    records = annotated.where(F.col("is_record") & (F.col("dataset") == contract.name))
    return typed_records(keep_rows_of(records, loaded, "file_name"), contract)
