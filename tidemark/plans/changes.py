"""What changed in the catalog from one full export to the next.

A database or a search index that follows the catalog needs only the rows that
were added or removed, not another full load.  After each load, every table is
compared with its rows after the load before.  Equal rows of both meet in one
aggregate, which works for any column types, nulls and NaN included.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.contracts import CATALOG, TableContract
from tidemark.plans.catalog_queries import read_table
from tidemark.plans.history import landed_exports
from tidemark.scratch import scratch
from tidemark.sources.files import data_files
from tidemark.sources.locations import Location
from tidemark.sources.parquet import read_snapshot, staged_snapshot

COUNTS = ("added_rows", "removed_rows", "new_keys", "gone_keys", "changed_keys")
_CHANGES = f"run_time bigint, dataset string, {', '.join(f'{name} bigint' for name in COUNTS)}"


def matched_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """The distinct rows of both tables, with ``in_old`` and ``in_new``; null equals null and NaN equals NaN."""
    columns = new.columns
    both = old.select(*columns, F.lit(True).alias("in_old")).unionByName(new.select("*", F.lit(False).alias("in_old")))
    return both.groupBy(*columns).agg(F.bool_or("in_old").alias("in_old"), F.bool_or(~F.col("in_old")).alias("in_new"))


def change_counts(matched: DataFrame, key: list[str]) -> DataFrame:
    """One row: rows added and removed, and keys that are new, gone, or still there with other rows."""
    added, removed = F.col("in_new") & ~F.col("in_old"), F.col("in_old") & ~F.col("in_new")
    keys = matched.groupBy(*key).agg(
        F.count_if(added).alias("added"), F.count_if(removed).alias("removed"), F.bool_or("in_old").alias("was"), F.bool_or("in_new").alias("is")
    )
    changed = F.col("was") & F.col("is") & (F.col("added") + F.col("removed") > 0)
    return keys.agg(
        F.coalesce(F.sum("added"), F.lit(0)).alias("added_rows"),
        F.coalesce(F.sum("removed"), F.lit(0)).alias("removed_rows"),
        F.count_if(~F.col("was")).alias("new_keys"),
        F.count_if(~F.col("is")).alias("gone_keys"),
        F.count_if(changed).alias("changed_keys"),
    )


def record_changes(
    spark: SparkSession,
    lines: DataFrame,
    landing: Location,
    changes: Location,
    catalog: Mapping[str, TableContract] = CATALOG,
    log: Callable[[str], None] = print,
) -> DataFrame:
    """Load every export in ``lines`` and write the rows it changed; returns their counts.

    The rows go to ``<changes>/<table>/run_time=<time>`` with all columns and
    ``change``, which is ``added`` or ``removed``.  Repeated rows count once.  A
    table that has not landed counts as empty, and one that the export did not
    replace has no changes and is not read.
    """
    changes.connect(spark)
    states: dict[str, DataFrame] = {}
    files: dict[str, dict[str, int]] = {}
    found = []

    def compare(contract: TableContract, time: int) -> tuple:
        name, now = contract.name, data_files(spark, landing.table(contract.name))
        if now == files.get(name, {}):
            return time, name, *[0] * len(COUNTS)
        files[name] = now
        new = read_snapshot(spark, landing.table(name))
        old = states[name].where("in_new") if name in states else new.limit(0)
        matched = states[name] = staged_snapshot(matched_rows(old, new))
        changed = matched.where(F.col("in_old") != F.col("in_new"))
        change = F.when(F.col("in_new"), "added").otherwise("removed").alias("change")
        changed.select(*new.columns, change).write.mode("overwrite").parquet(changes.path(name, f"run_time={time}"))
        return time, name, *change_counts(matched, list(contract.key)).first()

    for time in landed_exports(spark, lines, landing, catalog, log):
        with ThreadPoolExecutor(max_workers=6) as pool:
            found += pool.map(lambda contract: compare(contract, time), catalog.values())
    return spark.createDataFrame(found, _CHANGES)


def export_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows and keys each catalog export in ``export_lines`` changed."""
    work = scratch(spark, "export-changes")
    return record_changes(spark, read_table(spark, tables_dir, "export_lines"), work.child("landing"), work.child("changes"))
