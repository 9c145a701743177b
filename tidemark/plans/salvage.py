"""Makes a damaged landing area usable again.

A single unreadable file makes a whole table unreadable.  Such files are moved
out of their tables, where someone can look at them, and the rest is measured.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tidemark.contracts import TableContract
from tidemark.operators.quality import profile_record
from tidemark.sources.files import damaged_files, data_files, move_file
from tidemark.sources.locations import Location
from tidemark.sources.parquet import read_snapshot

SALVAGE_REPORT = "dataset string, rows bigint, duplicate_keys bigint, nulls map<string,bigint>, damaged_files array<string>"


def salvage(
    spark: SparkSession,
    catalog: Mapping[str, TableContract],
    landing: Location,
    set_aside: Location,
    report_path: str | None = None,
    log: Callable[[str], None] = print,
) -> DataFrame:
    """Move every unreadable file of the landed tables to ``set_aside`` and report on what is left.

    Columns: dataset, rows, duplicate_keys, nulls (missing values per required
    column) and damaged_files, the names of the files that were moved.  Files
    are never deleted or changed; those of one run and table lie in a folder of
    their own.  A table without any readable file has zero counts and an empty
    ``nulls``.  A second run finds nothing to move and gives the same counts.
    ``report_path`` also gets the report as one JSON Lines file.
    """
    landing.connect(spark)
    run = uuid.uuid4().hex[:12]

    def examine(contract: TableContract) -> tuple:
        table = landing.table(contract.name)
        files = data_files(spark, table)
        damaged = damaged_files(spark, files)
        for file in damaged:
            log(f"{contract.name}: {file} is unreadable, moved to {move_file(spark, file, set_aside.path(run, contract.name))}")
        names = [file.rsplit("/", 1)[-1] for file in damaged]
        if len(damaged) == len(files):
            return contract.name, 0, 0, {}, names
        found = profile_record(read_snapshot(spark, table), contract.name, contract.key, contract.required).first()
        return contract.name, found["rows"], found["duplicate_keys"], dict(found["nulls"]), names

    with ThreadPoolExecutor(max_workers=6) as pool:
        report = spark.createDataFrame(list(pool.map(examine, catalog.values())), SALVAGE_REPORT)
    if report_path:
        report.coalesce(1).write.mode("overwrite").json(report_path)
    return report
