"""Continuous landing and a running quality profile of a table read as a stream.

Both jobs read a folder of Parquet files as a file stream and keep their
progress in a checkpoint folder, so a stopped job restarts where it stopped:

* ``land_stream`` appends every arriving row to a Parquet landing table.  The
  file sink commits each micro-batch through its metadata log, so a restart
  neither loses nor doubles rows.  Nothing is dropped for lateness; there is
  no watermark because rows are only appended.
* ``profile_stream`` keeps rows, missing values and duplicated keys.  Rows and
  missing counts are one global streaming aggregate.  Duplicated keys need the
  running row count of every key: a keyed streaming aggregate holds those
  counts in Spark's state store (partitioned by key across executors and
  checkpointed), and each micro-batch records the keys whose count has reached
  two and that no earlier one recorded.  A key repeated across micro-batches is
  therefore stored and counted once.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.functions.missing import is_missing
from tidemark.sources.locations import Location
from tidemark.sources.parquet import read_snapshot

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder as a stream; ``files_per_batch`` bounds each micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


def land_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    landing: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Append every row that has arrived in ``source`` to the Parquet table ``landing``.

    Processes what is available now in one or more micro-batches and returns;
    run it again (same checkpoint) to pick up rows that arrived since.
    """
    query = (
        read_stream(spark, source, schema, files_per_batch)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(landing)
    )
    query.awaitTermination()


def _totals_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _repeated_keys_sink(path: str, key: Sequence[str]):
    """Writes each repeated key once, in the first batch that finds it repeated."""

    def write(batch: DataFrame, batch_id: int) -> None:
        repeated = batch.where(F.col("n") >= 2).select(*key)
        if batch_id:
            stored = batch.sparkSession.read.schema(StructType([*repeated.schema, StructField("batch", LongType())])).parquet(path)
            earlier = stored.where(F.col("batch") < batch_id).select(*[F.col(c).alias(f"_{c}") for c in key])
            same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
            repeated = repeated.join(earlier, same, "left_anti")
        repeated.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def state_store_settings(partitions: int | None) -> dict[str, str]:
    """Session settings for state that is kept on executor disks, in ``partitions`` parts if given."""
    settings = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
        # Commit only each batch's changes to the checkpoint, not a full snapshot per batch.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Counting the keys in the store costs one more lookup for each key that is written.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    return settings


# Held while settings are changed for streaming queries to start, so that
# profiles started at once from several threads never start with each other's.
_START_LOCK = threading.Lock()


@contextmanager
def stream_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings in force while streaming queries start, restored afterwards.

    A query copies the session's settings when it starts and records the ones
    that shape its state in its checkpoint, so they need not stay set.
    """
    with _START_LOCK:
        before = {k: spark.conf.get(k, None) for k in settings}
        for k, v in settings.items():
            spark.conf.set(k, v)
        try:
            yield
        finally:
            for k, v in before.items():
                if v is None:
                    spark.conf.unset(k)
                else:
                    spark.conf.set(k, v)


def profile_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    key: Sequence[str],
    required: Sequence[str],
    state: Location,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Bring the running profile kept under ``state`` up to date with ``source``.

    Two streaming queries share the source, each with its own checkpoint.  The
    per-key counts live in the RocksDB state store, which keeps them on local
    disk per state partition rather than in executor memory, and commits
    only each batch's changes to the checkpoint.  ``state_partitions`` (by
    default the session's ``spark.sql.shuffle.partitions``) is the number of
    state partitions; it is fixed when the state is first created and kept
    by later runs, so size it for the key space the stream will reach.
    Micro-batch outputs are written under their batch id, so a batch replayed
    after a failure overwrites its own output instead of adding to it.
    """
    stream = read_stream(spark, source, schema, files_per_batch)
    totals = stream.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_missing(c, schema[c].dataType)).alias(f"_missing_{i}") for i, c in enumerate(required)],
    )
    counts = stream.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    with stream_settings(spark, state_store_settings(state_partitions)):
        totals_query = (
            totals.writeStream.outputMode("complete")
            .option("checkpointLocation", state.path("checkpoints", "totals"))
            .foreachBatch(_totals_sink(state.path("totals")))
            .trigger(availableNow=True)
            .start()
        )
        keys_query = (
            counts.writeStream.outputMode("update")
            .option("checkpointLocation", state.path("checkpoints", "key_counts"))
            .foreachBatch(_repeated_keys_sink(state.path("repeated_keys"), key))
            .trigger(availableNow=True)
            .start()
        )
    totals_query.awaitTermination()
    keys_query.awaitTermination()


def current_profile(
    spark: SparkSession, dataset: str, key: Sequence[str], required: Sequence[str], state: Location
) -> DataFrame:
    """The running profile: dataset, rows, duplicate_keys, column_name, missing."""
    totals = read_snapshot(spark, state.path("totals"))
    repeated = read_snapshot(spark, state.path("repeated_keys")).select(*key).distinct()
    duplicates = repeated.agg(F.count(F.lit(1)).alias("duplicate_keys"))
    columns = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_missing_{i}").alias("missing")) for i, c in enumerate(required)]
    )
    return totals.select(
        F.lit(dataset).alias("dataset"),
        F.col("rows").cast("bigint").alias("rows"),
        duplicates.scalar().cast("bigint").alias("duplicate_keys"),
        F.inline(columns),
    )
