"""Landing CSV uploads as Parquet tables.

Each table is one read-to-write job with no shuffle: the header is checked,
every record is parsed strictly against the contract's schema, and the landing
table is replaced as a whole.  The catalog job replaces tables in catalog
order and stops at the first failure; tables landed before it stay replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.contracts import TableContract
from tidemark.errors import LoadError, explain
from tidemark.sources.csv_files import check_header, exact_header_names, read_csv_strict
from tidemark.sources.locations import Location
from tidemark.sources.parquet import compute_all, read_snapshot, write_snapshot


_FAILURES = (ValueError, PySparkException, Py4JError)


def ingest_table(
    spark: SparkSession, contract: TableContract, source: str, target: str, guard: bool = True
) -> str:
    """Land the CSV file or folder ``source`` as the Parquet table ``target``.

    Raises ``ValueError`` for a header that differs from the schema and a
    Spark error for a malformed record.  With ``guard`` the whole input is
    parsed before the old table is replaced, so a bad upload leaves it intact.
    """
    check_header(spark, source, contract.schema, contract.csv_options)
    with exact_header_names(spark):
        write_snapshot(read_csv_strict(spark, source, contract.schema, contract.csv_options), target, guard=guard)
    return target


def _failure(contract: TableContract, source: str, error: BaseException) -> LoadError:
    return LoadError(f"{contract.name} was not loaded from {source}: {explain(error)}")


def ingest_catalog(
    spark: SparkSession,
    catalog: Mapping[str, TableContract],
    raw: Location,
    landing: Location,
    guard: bool = True,
    log: Callable[[str], None] = print,
    parallelism: int = 6,
) -> list[tuple[str, str]]:
    """Land every table of ``catalog`` from ``<raw>/<file name>`` to ``<landing>/<table>``.

    Returns (table, landing path) for each landed table.  Tables are replaced
    in catalog order and the first failing table stops the job with a
    ``LoadError`` that names it, its source and the cause; tables before it
    stay replaced and tables after it are not touched.

    All headers are checked first, and nothing is parsed from the first bad
    one on.  With ``guard``, the tables before it are then parsed concurrently,
    so small tables do not wait for large ones, and landed in order up to the
    first that failed.  Each table is written once.
    """
    raw.connect(spark)
    landing.connect(spark)
    good: list[TableContract] = []
    stop: LoadError | None = None
    for contract in catalog.values():
        source = raw.path(contract.file_name)
        try:
            check_header(spark, source, contract.schema, contract.csv_options)
        except _FAILURES as error:
            stop = _failure(contract, source, error)
            break
        good.append(contract)

    def parsed(contract: TableContract) -> DataFrame | LoadError:
        source = raw.path(contract.file_name)
        rows = read_csv_strict(spark, source, contract.schema, contract.csv_options)
        try:
            if guard:
                compute_all(rows)
            return rows
        except _FAILURES as error:
            return _failure(contract, source, error)

    landed = []
    with exact_header_names(spark):
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(good)))) as pool:
            tables = list(pool.map(parsed, good))
        for contract, table in zip(good, tables, strict=True):
            if isinstance(table, LoadError):
                raise table
            source, target = raw.path(contract.file_name), landing.table(contract.name)
            try:
                write_snapshot(table, target)
            except _FAILURES as error:
                raise _failure(contract, source, error) from error
            log(f"landed {contract.name}: {source} -> {target}")
            landed.append((contract.name, target))
    if stop:
        raise stop
    return landed


def landing_summary(spark: SparkSession, catalog: Mapping[str, TableContract], landing: Location) -> DataFrame:
    """Per landed table: dataset, rows and id_sum (sum of its first column; null when empty).

    One union of small aggregates, each reading a single column.
    """
    parts = []
    for contract in catalog.values():
        df = read_snapshot(spark, landing.table(contract.name))
        first = df.columns[0]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum(F.col(first).cast("bigint")).alias("id_sum"),
            ).select(F.lit(contract.name).alias("dataset"), "rows", "id_sum")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
