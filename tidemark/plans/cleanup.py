"""Clean copies of landed tables, and the rows set aside with their reason.

Every row of a table goes one way.  A row without a required value is set aside
as ``missing``.  Of equal rows one is kept.  Rows that then still share a key
are all set aside as ``conflict``, since nothing says which of them is right.
The rest is the clean table.  The landed tables stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.contracts import WIDE_CATALOG, TableContract
from tidemark.functions.missing import missing_flag
from tidemark.operators.quality import duplicate_key_groups
from tidemark.plans.catalog_queries import tables_at
from tidemark.scratch import scratch
from tidemark.sources.locations import Location
from tidemark.sources.parquet import read_snapshot, staged_snapshot, write_snapshot

_COPIES = "_copies"


def clean_table(df: DataFrame, contract: TableContract, clean_path: str, aside_path: str) -> DataFrame:
    """Write the clean rows of ``df`` and those set aside (all columns and ``reason``); returns their counts.

    One row: dataset, rows, missing_rows, repeated_rows, conflict_rows and
    clean_rows, of which the first number is the sum of the others.  Null
    equals null and NaN equals NaN.  Equal rows collapse before the shuffle,
    and the keys held by several rows are written before rows are joined with
    them, so Spark can split the task of a key that very many rows share.
    """
    missing = reduce(or_, [missing_flag(df, c) for c in contract.required], F.lit(False))
    distinct = staged_snapshot(df.where(~missing).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_COPIES)))
    clean, conflicts = distinct, distinct.where(F.lit(False))
    if contract.key:
        shared = duplicate_key_groups(distinct, contract.key).select(*[F.col(c).alias(f"_{c}") for c in contract.key])
        shared = staged_snapshot(shared)
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in contract.key])
        clean, conflicts = distinct.join(shared, same, "left_anti"), distinct.join(shared, same, "left_semi")
    write_snapshot(clean.drop(_COPIES), clean_path)
    aside = df.where(missing).withColumn("reason", F.lit("missing"))
    write_snapshot(aside.unionByName(conflicts.drop(_COPIES).withColumn("reason", F.lit("conflict"))), aside_path)

    repeated = distinct.agg(F.coalesce(F.sum(F.col(_COPIES) - 1), F.lit(0)).cast("bigint"))
    kept = read_snapshot(df.sparkSession, clean_path).agg(F.count(F.lit(1)))
    counts = read_snapshot(df.sparkSession, aside_path).agg(
        F.count_if(F.col("reason") == "missing").alias("missing_rows"),
        repeated.scalar().alias("repeated_rows"),
        F.count_if(F.col("reason") == "conflict").alias("conflict_rows"),
        kept.scalar().alias("clean_rows"),
    )
    total = F.col("missing_rows") + F.col("repeated_rows") + F.col("conflict_rows") + F.col("clean_rows")
    return counts.select(F.lit(contract.name).alias("dataset"), total.alias("rows"), "*")


def clean_catalog(
    spark: SparkSession, catalog: Mapping[str, TableContract], landing: Location, target: Location, parallelism: int = 6
) -> DataFrame:
    """Clean every table of ``landing`` into ``target``; one row of counts per table.

    Clean tables are stored under ``clean`` and rows set aside under ``set_aside``.
    """
    landing.connect(spark)
    target.connect(spark)

    def cleaned(contract: TableContract) -> DataFrame:
        df = read_snapshot(spark, landing.table(contract.name))
        return clean_table(df, contract, target.child("clean").table(contract.name), target.child("set_aside").table(contract.name))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return reduce(DataFrame.unionByName, pool.map(cleaned, catalog.values()))


def cleaned_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the rows of each catalog table in a folder go when it is cleaned."""
    return clean_catalog(spark, WIDE_CATALOG, tables_at(tables_dir), scratch(spark, "clean-catalog"))


_CLEANED_TABLE_SQL = """
SELECT '{name}' AS dataset,
       CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(copies) FILTER (WHERE missing), 0) AS BIGINT) AS missing_rows,
       CAST(coalesce(sum(copies - 1) FILTER (WHERE NOT missing), 0) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE NOT missing AND rivals > 1) AS BIGINT) AS conflict_rows,
       CAST(count(*) FILTER (WHERE NOT missing AND rivals = 1) AS BIGINT) AS clean_rows
FROM (SELECT *, count(*) OVER (PARTITION BY missing, {key}) AS rivals
      FROM (SELECT {columns}, ({missing}) AS missing, count(*) AS copies FROM {name} GROUP BY ALL))
"""


def _missing_sql(required: tuple[str, ...]) -> str:
    return " OR ".join(f"{c} IS NULL OR CAST({c} AS VARCHAR) = ''" for c in required)


CLEANED_TABLES_SQL = " UNION ALL ".join(
    _CLEANED_TABLE_SQL.format(name=c.name, key=", ".join(c.key), columns=", ".join(c.columns), missing=_missing_sql(c.required))
    for c in WIDE_CATALOG.values()
)
