"""The data-quality report of a landing area.

One record per catalog table: rows, duplicated keys, a map of missing counts
per required column, and an error text when the table cannot be read or
measured.  Each table is measured by one guarded action over a single scan
(see ``tidemark.operators.quality``), so one broken table becomes an error row
instead of losing the report; tables are measured concurrently.  Findings
never fail the job.  The report's schema is declared, not inferred, so a
report in which every row (or no row) is an error is still well typed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.contracts import TableContract
from tidemark.errors import explain
from tidemark.operators.quality import profile_record
from tidemark.sources.locations import Location
from tidemark.sources.parquet import REPORT_SCHEMA, read_snapshot, write_report


def _error_record(dataset: str, error: BaseException) -> dict:
    return {
        "dataset": dataset,
        "duplicate_keys": 0,
        "error": explain(error),
        "nulls": {},
        "rows": 0,
    }


def measure_table(spark: SparkSession, contract: TableContract, path: str) -> dict:
    """The report record of one landing table, or its error record."""
    try:
        df = read_snapshot(spark, path)
        row = profile_record(df, contract.name, contract.key, contract.required).first()
    except (PySparkException, Py4JError) as error:
        return _error_record(contract.name, error)
    return {
        "dataset": row["dataset"],
        "duplicate_keys": row["duplicate_keys"],
        "error": None,
        "nulls": dict(row["nulls"]),
        "rows": row["rows"],
    }


def quality_records(
    spark: SparkSession, catalog: Mapping[str, TableContract], landing: Location, parallelism: int = 6
) -> list[dict]:
    """Report records in catalog order; each table is one guarded Spark job."""
    landing.connect(spark)
    contracts = list(catalog.values())
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(contracts)))) as pool:
        return list(pool.map(lambda c: measure_table(spark, c, landing.table(c.name)), contracts))


def quality_report(
    spark: SparkSession,
    catalog: Mapping[str, TableContract],
    landing: Location,
    report_path: str | None = None,
    log: Callable[[str], None] | None = print,
) -> DataFrame:
    """Measure every table, write the report as one JSON Lines file and print each record.

    Returns the report as a DataFrame with the declared schema.
    """
    records = quality_records(spark, catalog, landing)
    report = spark.createDataFrame(
        [(r["dataset"], r["duplicate_keys"], r["error"], r["nulls"], r["rows"]) for r in records],
        REPORT_SCHEMA,
    )
    if report_path is not None:
        write_report(report, report_path)
    if log is not None:
        for r in records:
            log(str(r))
    return report


def flatten_report(report: DataFrame) -> DataFrame:
    """One row per table and required column; a table with an empty map gives one row of nulls."""
    return report.select(
        "dataset",
        "rows",
        "duplicate_keys",
        F.col("error").isNotNull().alias("error_flag"),
        F.explode_outer("nulls").alias("column_name", "missing"),
    )


def report_findings(report: DataFrame) -> DataFrame:
    """Tables that are unreadable, have duplicated keys or have any missing value."""
    missing_total = F.aggregate(F.map_values("nulls"), F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    return report.select(
        "dataset",
        F.col("error").isNotNull().alias("error_flag"),
        "duplicate_keys",
        F.coalesce(missing_total, F.lit(0).cast("bigint")).alias("missing_total"),
    ).where(F.col("error_flag") | (F.col("duplicate_keys") > 0) | (F.col("missing_total") > 0))
