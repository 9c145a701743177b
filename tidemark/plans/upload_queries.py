"""Checks and loads of uploaded CSV files held as a table of lines.

Each function takes a session and a folder holding ``raw_lines.parquet``
(line_id, file_name, line_no, line) and returns a lazy DataFrame.  Header and
record checks follow ``tidemark.sources.uploads``; ids are 32-bit as declared
by the catalog.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidemark.contracts import CATALOG, TableContract
from tidemark.operators.joins import keep_rows_of
from tidemark.plans.report import quality_report
from tidemark.scratch import scratch
from tidemark.sources import uploads
from tidemark.sources.locations import Location
from tidemark.sources.parquet import read_snapshot, write_snapshot


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_snapshot(spark, Location.folder(tables_dir, template="{name}.parquet").table("raw_lines"))


def check_lines(
    spark: SparkSession, lines: DataFrame, catalog: Mapping[str, TableContract] = CATALOG
) -> DataFrame:
    """Annotated lines of every catalog upload (see ``uploads.annotate_lines``)."""
    return uploads.annotate_lines(lines, uploads.catalog_frame(spark, catalog))


def stage_checked_lines(spark: SparkSession, annotated: DataFrame, workdir: Location) -> DataFrame:
    """Write the checked lines once, partitioned by dataset, and read them back.

    Later steps (verdicts, one load per table) then read only the columns and
    the dataset partition they need instead of re-parsing every upload.
    """
    path = workdir.path("checked_lines")
    checked = annotated.drop("line")
    checked.write.mode("overwrite").partitionBy("dataset").parquet(path)
    return spark.read.schema(checked.schema).parquet(path)


def _staged(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a small intermediate table under the checkpoint directory and read it back."""
    path = scratch(spark, purpose).path("table")
    df.write.parquet(path)
    return read_snapshot(spark, path)


def _good_header_files(spark: SparkSession, checked: DataFrame) -> DataFrame:
    """file_name of every upload whose header passes, written once (one row per file).

    Only line 1 of each file is examined, a filter Parquet scans receive.
    """
    return _staged(spark, checked.where(F.col("is_header") & F.col("header_ok")).select("file_name"), "good-headers")


def upload_header_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_name, expected, found, ok for every uploaded catalog file."""
    return uploads.header_checks(check_lines(spark, read_lines(spark, tables_dir)))


UPLOAD_HEADER_CHECKS_SQL = r"""
WITH catalog(catalog_file, expected) AS (
  VALUES ('movie.csv', 'movieId,title,genres'),
         ('rating.csv', 'userId,movieId,rating,timestamp'),
         ('tag.csv', 'userId,movieId,tag,timestamp'),
         ('link.csv', 'movieId,imdbId,tmdbId'),
         ('genome_scores.csv', 'movieId,tagId,relevance'),
         ('genome_tags.csv', 'tagId,tag')),
headers AS (
  SELECT file_name,
         regexp_replace(line, '\r$', '') AS text
  FROM raw_lines WHERE line_no = 1),
files AS (SELECT DISTINCT file_name, regexp_extract(file_name, '[^/]*$') AS catalog_file FROM raw_lines),
names AS (
  SELECT file_name,
         list_transform(
           string_split(CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END, ','),
           lambda n: CASE WHEN length(n) >= 2 AND starts_with(n, '"') AND ends_with(n, '"')
                     THEN substr(n, 2, length(n) - 2) ELSE n END) AS found_names
  FROM headers)
SELECT file_name, expected, array_to_string(found_names, ',') AS found,
       coalesce(found_names = string_split(expected, ','), false) AS ok
FROM files JOIN catalog USING (catalog_file) LEFT JOIN names USING (file_name)
"""


def upload_load_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_name, verdict (loaded, bad_header or malformed), rows landed.

    Every catalog table is landed as Parquet from its files that load (see
    ``land_uploads``); a loaded file lands each of its records, so its row
    count is its record count, and any other file lands nothing.
    """
    landing = scratch(spark, "upload-loads")
    verdicts = land_uploads(spark, read_lines(spark, tables_dir), landing, log=None)
    return verdicts.select(
        "file_name",
        "verdict",
        F.when(F.col("verdict") == "loaded", F.col("records")).otherwise(0).cast("bigint").alias("rows"),
    )


def malformed_upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, file_name, line_no of every malformed record in a file whose header passes.

    Records are judged where they are read; only the malformed ones meet the
    per-file header table.
    """
    checked = check_lines(spark, read_lines(spark, tables_dir))
    good_headers = _good_header_files(spark, checked)
    malformed = checked.where(F.col("is_record") & F.col("malformed")).select("line_id", "file_name", "line_no")
    return keep_rows_of(malformed, good_headers, "file_name")


def loaded_rating_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_name and typed rating columns of every record of a rating upload that loads.

    Only lines of rating uploads are checked.  Per-file verdicts are written
    first; the records of the files that loaded are then kept.
    """
    ratings = uploads.catalog_file_of(F.col("file_name")) == CATALOG["ratings"].file_name
    checked = check_lines(spark, read_lines(spark, tables_dir).where(ratings))
    verdicts = _staged(spark, uploads.file_verdicts(checked), "rating-verdicts")
    return uploads.loaded_records(checked, verdicts, CATALOG["ratings"])


def upload_folder_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog file name (a folder of uploads): files, bad_files and whether the folder loads.

    Every file's header is judged, not only the first one read.
    """
    verdicts = uploads.file_verdicts(check_lines(spark, read_lines(spark, tables_dir)))
    return verdicts.groupBy(F.col("catalog_file").alias("folder")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~F.col("header_ok")).alias("bad_files"),
        (F.count_if(~F.col("header_ok")) + F.sum("malformed_records") == 0).alias("loaded"),
    )


def quoted_title_dialects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, default_title, escaped_title for movie records that hold a double quote.

    Both come from Spark's CSV parser.  By default it leaves a title with doubled
    quotes as it is written, outer quotes included, and ends it at the next comma
    after the first of them; a record that this breaks gets a null
    default_title.  With the quote as its own escape, the outer quotes are removed
    and each doubled quote becomes one.
    """
    movies = CATALOG["movies"]
    lines = read_lines(spark, tables_dir).where(uploads.catalog_file_of(F.col("file_name")) == movies.file_name)
    checked = check_lines(spark, lines)
    records = lines.where((F.col("line_no") > 1) & F.col("line").contains('"'))
    text, columns = F.regexp_replace("line", r"\r\z", ""), [f"{f.name} {f.dataType.simpleString()}" for f in movies.schema]
    default = F.from_csv(text, ", ".join([*columns, "malformed string"]), {"columnNameOfCorruptRecord": "malformed"})
    escaped = F.from_csv(text, ", ".join(f"{name} string" for name in movies.columns), {"escape": '"'})
    return keep_rows_of(records, _good_header_files(spark, checked), "file_name").select(
        "line_id", F.when(default["malformed"].isNull(), default["title"]).alias("default_title"), escaped["title"].alias("escaped_title")
    )


def reload_in_order(
    spark: SparkSession,
    annotated: DataFrame,
    contract: TableContract,
    target: str,
    log: Callable[[str], None] = print,
) -> str | None:
    """Load the uploads of one table in file-name order, each replacing the landing table.

    A file that fails its header or holds a malformed record leaves the table
    as it was.  Each such file has a row with its error in a written table,
    whose folder is logged with their number.  Every file is parsed in full by
    one verdict job before anything is replaced.  Since each load replaces the
    whole table, the outcome is the last file in name order that loads, found
    by a distributed ``max``; only that file is written.  Returns its name, or
    None when no file loaded (the table is then untouched).
    """
    verdicts = _staged(spark, uploads.file_verdicts(annotated.where(F.col("dataset") == contract.name)), "reload-verdicts")
    errors = scratch(spark, "load-errors").path("errors")
    uploads.load_errors(verdicts).write.parquet(errors)
    failed = read_snapshot(spark, errors).count()
    if failed:
        log(f"not loaded: {failed} {contract.name} file(s); the error of each is in {errors}")
    last_loaded = verdicts.where(F.col("verdict") == "loaded").agg(F.max("file_name")).first()[0]
    if last_loaded is not None:
        records = annotated.where(
            F.col("is_record") & (F.col("dataset") == contract.name) & (F.col("file_name") == last_loaded)
        )
        write_snapshot(uploads.typed_records(records, contract).drop("file_name"), target)
        log(f"landed {contract.name} from {last_loaded} -> {target}")
    return last_loaded


def guarded_rating_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings landing table after loading every rating upload in turn."""
    ratings = CATALOG["ratings"]
    target = scratch(spark, "guarded-reload").table(ratings.name)
    checked = check_lines(spark, read_lines(spark, tables_dir))
    if reload_in_order(spark, checked, ratings, target) is None:
        return spark.createDataFrame([], ratings.schema)
    return read_snapshot(spark, target)


def _file_counts(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy("dataset").agg(
        F.count_if(F.col("verdict") == "loaded").alias("files_loaded"),
        F.count_if(F.col("verdict") != "loaded").alias("files_rejected"),
    )


def land_uploads(
    spark: SparkSession,
    lines: DataFrame,
    landing: Location,
    catalog: Mapping[str, TableContract] = CATALOG,
    log: Callable[[str], None] | None = print,
    workdir: Location | None = None,
    parallelism: int = 6,
) -> DataFrame:
    """Land every catalog table from the uploads that load; returns per-file verdicts.

    Verdicts: see ``uploads.file_verdicts``.  Each landing table is replaced by the union
    of its loaded files; a table with no loaded file is landed empty rather
    than left absent.  Checked lines and verdicts are written once to
    ``workdir`` (by default a fresh folder under the checkpoint directory), so
    the tables, written concurrently, read them instead of re-parsing the
    uploads.
    """
    workdir = workdir or scratch(spark, "land-uploads")
    landing.connect(spark)
    checked = stage_checked_lines(spark, check_lines(spark, lines, catalog), workdir)
    uploads.file_verdicts(checked).write.mode("overwrite").parquet(workdir.path("verdicts"))
    verdicts = read_snapshot(spark, workdir.path("verdicts"))

    def land(contract: TableContract) -> None:
        target = landing.table(contract.name)
        write_snapshot(uploads.loaded_records(checked, verdicts, contract).drop("file_name"), target)
        if log is not None:
            log(f"landed {contract.name} -> {target}")

    contracts = list(catalog.values())
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(contracts)))) as pool:
        list(pool.map(land, contracts))
    return verdicts


def uploads_to_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check, parse and land every catalog table from its uploads, then report its quality.

    dataset, files_loaded, files_rejected, rows, duplicate_keys, nulls.
    """
    landing = scratch(spark, "uploads-to-report")
    verdicts = land_uploads(spark, read_lines(spark, tables_dir), landing)
    report = quality_report(spark, CATALOG, landing, report_path=landing.path("_validation", "report"))
    counts = _file_counts(verdicts)
    zero = F.lit(0).cast(LongType())
    return report.join(counts, "dataset", "left").select(
        "dataset",
        F.coalesce("files_loaded", zero).alias("files_loaded"),
        F.coalesce("files_rejected", zero).alias("files_rejected"),
        "rows",
        "duplicate_keys",
        "nulls",
    )

