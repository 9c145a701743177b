"""The most rated movies of each month, kept up to date from a stream of ratings.

The ratings of each month and movie are counted in Spark's state store.  Counts
only rise, so after a micro-batch the best of a month are among its best so
far and the movies whose counts have just changed.  Each micro-batch therefore
reads one small table, the ranking before it, and writes the next one under
its own number.  A batch that is replayed after a failure starts from the same
ranking again and overwrites its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources.locations import Location
from tidemark.sources.parquet import read_snapshot
from tidemark.streaming.ratings import read_stream, state_store_settings, stream_settings

_SECONDS_A_DAY = 86_400
_RANKED = "month date, movieId bigint, n bigint, rank int"


def month_of(seconds: Column) -> Column:
    """The first day of the calendar month (UTC) of a time in seconds since 1970."""
    days = F.floor(seconds / _SECONDS_A_DAY).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def _ranked(counts: DataFrame, places: int) -> DataFrame:
    """The first ``places`` movies of each month; of several counts of a movie the largest holds."""
    latest = counts.groupBy("month", "movieId").agg(F.max("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("n"), "movieId"))
    return latest.withColumn("rank", rank).where(F.col("rank") <= places)


def rank_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    state: Location,
    places: int = 10,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Bring the monthly rankings kept under ``state`` up to date with the ratings in ``source``.

    Processes what is available now and returns; run it again with the same
    ``state`` to go on.  Every row with a movieId and a timestamp counts in the
    month of its timestamp, however late it arrives.  ``state_partitions`` is
    fixed when the state is first created.
    """
    rankings = state.path("rankings")

    def rank(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("month", "movieId", "n")
        if batch_id:
            before = batch.sparkSession.read.schema(_RANKED).parquet(f"{rankings}/batch={batch_id - 1}")
            changed = changed.unionByName(before.drop("rank"))
        # A few rows a month, so one file is the right size.
        _ranked(changed, places).coalesce(1).write.mode("overwrite").parquet(f"{rankings}/batch={batch_id}")

    ratings = read_stream(spark, source, schema, files_per_batch).where("movieId is not null and timestamp is not null")
    counts = ratings.groupBy(month_of(F.col("timestamp")).alias("month"), "movieId").agg(F.count(F.lit(1)).alias("n"))
    with stream_settings(spark, state_store_settings(state_partitions)):
        query = (
            counts.writeStream.outputMode("update")
            .option("checkpointLocation", state.path("checkpoint"))
            .foreachBatch(rank)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def current_rankings(spark: SparkSession, state: Location) -> DataFrame:
    """month, rank, movieId, n as of the last micro-batch."""
    rankings = read_snapshot(spark, state.path("rankings"))
    last = rankings.agg(F.max("batch").alias("batch"))
    return rankings.join(F.broadcast(last), "batch").select("month", "rank", "movieId", "n")
