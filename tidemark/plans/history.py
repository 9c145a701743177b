"""Quality reports of repeated loads, kept so that each can be compared with the one before.

Full exports of the catalog arrive as text lines that carry the time of their
export.  Exports are loaded one after the other, oldest first.  Each load is
followed by a report on the landing area, also when the load failed, and every
report is appended to a history table under the time of its export.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.contracts import CATALOG, TableContract
from tidemark.plans.catalog_queries import read_table
from tidemark.plans.report import quality_report
from tidemark.plans.upload_queries import check_lines, stage_checked_lines
from tidemark.scratch import scratch
from tidemark.sources import uploads
from tidemark.sources.locations import Location
from tidemark.sources.parquet import read_snapshot, staged_snapshot, write_snapshot


def land_export(
    spark: SparkSession, lines: DataFrame, landing: Location, catalog: Mapping[str, TableContract] = CATALOG
) -> str | None:
    """Replace the landed tables by those of one export; returns what stopped it, if anything did.

    A table loads if it has a file, and every one of its files has a good
    header and no malformed record.  The first table in catalog order that
    does not load ends the job: the tables before it are replaced, the others
    stay as they were.
    """
    landing.connect(spark)
    checked = stage_checked_lines(spark, check_lines(spark, lines, catalog), scratch(spark, "export"))
    verdicts = staged_snapshot(uploads.file_verdicts(checked))
    failing = F.min(F.when(F.col("verdict") != "loaded", F.col("file_name")))
    first_failing = dict(verdicts.groupBy("dataset").agg(failing).collect())  # one row per table of the catalog

    sound, cause = [], None
    for contract in catalog.values():
        if contract.name not in first_failing:
            cause = f"{contract.name}: the export has no {contract.file_name}"
            break
        failed = first_failing[contract.name]
        if failed is not None:
            cause = f"{contract.name}: {uploads.load_errors(verdicts.where(F.col('file_name') == failed)).first()['error']}"
            break
        sound.append(contract)

    def land(contract: TableContract) -> None:
        write_snapshot(uploads.loaded_records(checked, verdicts, contract).drop("file_name"), landing.table(contract.name))

    with ThreadPoolExecutor(max_workers=6) as pool:
        list(pool.map(land, sound))
    return cause


def landed_exports(
    spark: SparkSession,
    lines: DataFrame,
    landing: Location,
    catalog: Mapping[str, TableContract] = CATALOG,
    log: Callable[[str], None] = print,
) -> Iterator[int]:
    """Load every export in ``lines`` (with a column ``exported_at``), oldest first.

    Yields the time of each export when its load has ended, so that the landing
    area can be examined before the next one starts.  The lines are written
    once in a folder per export, so a load reads only its own.
    """
    path = scratch(spark, "export-lines").path("lines")
    lines.write.partitionBy("exported_at").parquet(path)
    written = spark.read.schema(lines.schema).parquet(path)
    times = written.select("exported_at").distinct().orderBy("exported_at").collect()  # one row per export
    for (time,) in times:
        cause = land_export(spark, written.where(F.col("exported_at") == time), landing, catalog)
        if cause:
            log(f"export {time} stopped at {cause}")
        yield time


def record_exports(
    spark: SparkSession,
    lines: DataFrame,
    landing: Location,
    history: str,
    catalog: Mapping[str, TableContract] = CATALOG,
    log: Callable[[str], None] = print,
) -> None:
    """Load every export in ``lines`` and append its report to ``history``.

    Reports already in the history are never replaced.
    """
    for time in landed_exports(spark, lines, landing, catalog, log):
        report = quality_report(spark, catalog, landing, log=None)
        report.select(F.lit(time).cast("bigint").alias("run_time"), "*").coalesce(1).write.mode("append").parquet(history)


def compared_reports(history: DataFrame) -> DataFrame:
    """Each report's findings per table, with their change since the report before it (null in the first)."""
    missing = F.aggregate(F.map_values("nulls"), F.lit(0).cast("bigint"), lambda total, n: total + n)
    before = Window.partitionBy("dataset").orderBy("run_time")

    def change(value: str):
        return (F.col(value) - F.lag(value).over(before)).alias(f"{value}_change")

    return history.withColumn("missing", missing).select(
        "run_time",
        "dataset",
        "rows",
        "duplicate_keys",
        "nulls",
        F.col("error").isNotNull().alias("error_flag"),
        change("rows"),
        change("duplicate_keys"),
        change("missing"),
    )


def export_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings of every catalog export in ``export_lines``, each compared with the export before it."""
    work = scratch(spark, "export-history")
    record_exports(spark, read_table(spark, tables_dir, "export_lines"), work.child("landing"), work.path("history"))
    return compared_reports(read_snapshot(spark, work.path("history")))
