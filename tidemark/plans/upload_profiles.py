"""The quality profile of each catalog table after every upload that adds to it.

What a profile needs is stored with it: the counts so far, and how often each
key has been seen.  A new run checks and parses only uploads that it does not
know yet; it reads the stored keys, never the earlier uploads.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.contracts import CATALOG, TableContract
from tidemark.functions.missing import missing_flag
from tidemark.plans.upload_queries import check_lines, read_lines, stage_checked_lines
from tidemark.scratch import scratch
from tidemark.sources import uploads
from tidemark.sources.locations import Location
from tidemark.sources.parquet import staged_snapshot

_PROFILES = "file_name string, dataset string, rows bigint, duplicate_keys bigint, nulls map<string,bigint>"


def current_profiles(spark: SparkSession, state: Location) -> DataFrame:
    """The stored profiles: file_name, dataset, rows, duplicate_keys, nulls, and the run that added them."""
    profiles = state.child("profiles")
    spark.createDataFrame([], _PROFILES).write.mode("append").parquet(profiles.path("run=0"))
    return spark.read.schema(f"{_PROFILES}, run int").parquet(profiles.root)


def _added(spark: SparkSession, records: DataFrame, files: DataFrame, contract: TableContract, state: Location, run: int) -> DataFrame:
    """One row per new file of one table: its rows, missing values and the keys whose second row it brings.

    Stores the new keys with their number of rows.
    """
    key, seen = list(contract.key), state.path("keys", contract.name)
    # One row per key and file, however often a file repeats the key.
    per_file = records.groupBy("file_name", *key).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(missing_flag(records, c)).alias(f"missing_{i}") for i, c in enumerate(contract.required)]
    )
    per_file = staged_snapshot(per_file)
    found = per_file.select("file_name", "n", *key)
    if run > 1:
        stored = spark.read.schema(f"n bigint, {', '.join(f'{c} {contract.schema[c].dataType.simpleString()}' for c in key)}, run int").parquet(seen)
        found = found.unionByName(stored.where(F.col("run") < run).drop("run"), allowMissingColumns=True)
    per_file.groupBy(*key).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{seen}/run={run}")
    # Stored keys have no file and come first.
    so_far = F.sum("n").over(Window.partitionBy(*key).orderBy(F.asc_nulls_first("file_name")).rowsBetween(Window.unboundedPreceding, 0))
    second = found.withColumn("so_far", so_far).where((F.col("so_far") > 1) & (F.col("so_far") - F.col("n") <= 1))
    repeated = second.where("file_name is not null").groupBy("file_name").agg(F.count(F.lit(1)).alias("duplicate_keys"))
    counts = per_file.groupBy("file_name").agg(
        F.sum("n").alias("rows"), F.array(*[F.sum(f"missing_{i}") for i in range(len(contract.required))]).alias("missing")
    )
    own = files.where(F.col("dataset") == contract.name)
    zeros = F.array(*[F.lit(0).cast("bigint")] * len(contract.required))
    return own.join(counts, "file_name", "left").join(repeated, "file_name", "left").select(
        "file_name", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("duplicate_keys", F.lit(0)).alias("duplicate_keys"), F.coalesce("missing", zeros).alias("missing")
    )


def _running(added: DataFrame, profiles: DataFrame, contract: TableContract) -> DataFrame:
    """The table's profile after each new file, going on from the last stored one."""
    names = F.array(*[F.lit(c) for c in contract.required])
    before = profiles.where(F.col("dataset") == contract.name).agg(
        F.max("rows").alias("rows_before"), F.max("duplicate_keys").alias("keys_before"), F.max_by("nulls", F.struct("run", "file_name")).alias("nulls_before")
    )
    # One row per uploaded file, so a table's files fit in one task.
    order = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, 0)
    totals = [
        F.sum(F.col("missing")[i]).over(order) + F.coalesce(F.try_element_at("nulls_before", F.lit(c)), F.lit(0)) for i, c in enumerate(contract.required)
    ]
    return added.join(F.broadcast(before)).select(
        "file_name",
        F.lit(contract.name).alias("dataset"),
        (F.sum("rows").over(order) + F.coalesce("rows_before", F.lit(0))).alias("rows"),
        (F.sum("duplicate_keys").over(order) + F.coalesce("keys_before", F.lit(0))).alias("duplicate_keys"),
        F.map_from_arrays(names, F.array(*totals)).alias("nulls"),
    )


def profile_uploads(spark: SparkSession, lines: DataFrame, state: Location, catalog: Mapping[str, TableContract] = CATALOG) -> None:
    """Add the uploads in ``lines`` that load and are not yet known to the profiles kept under ``state``.

    Files are added in the order of their names, after those of earlier runs.
    A file that does not load adds nothing, and is checked again next time.
    The profiles are written last: a run that fails before is done again.
    """
    state.connect(spark)
    profiles = staged_snapshot(current_profiles(spark, state))
    run = profiles.agg(F.max("run")).first()[0] or 0
    new_lines = lines.join(profiles.select("file_name"), "file_name", "left_anti")
    checked = stage_checked_lines(spark, check_lines(spark, new_lines, catalog), scratch(spark, "new-uploads"))
    verdicts = staged_snapshot(uploads.file_verdicts(checked).where("verdict = 'loaded'"))
    if verdicts.isEmpty():
        return

    def add(contract: TableContract) -> DataFrame:
        records = uploads.loaded_records(checked, verdicts, contract)
        return staged_snapshot(_running(_added(spark, records, verdicts, contract, state, run + 1), profiles, contract))

    with ThreadPoolExecutor(max_workers=6) as pool:
        tables = list(pool.map(add, catalog.values()))
    found = tables[0]
    for table in tables[1:]:
        found = found.unionByName(table)
    found.coalesce(1).write.mode("overwrite").parquet(state.path("profiles", f"run={run + 1}"))


def upload_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of each catalog table after every upload in ``raw_lines`` that loads."""
    state = scratch(spark, "upload-profiles")
    profile_uploads(spark, read_lines(spark, tables_dir), state)
    return current_profiles(spark, state).drop("run")
