"""Shifts in the values of the catalog from one export to the next.

Row counts and missing values can stay the same while the values themselves
change, for instance when a scale is misread.  After each load, a quantile sketch
of every measured column is stored.  Sketches have a fixed size and can be
merged, and two of them tell how far two distributions lie apart, so no earlier
export is read again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.catalog_queries import read_table
from tidemark.plans.history import landed_exports
from tidemark.scratch import scratch
from tidemark.sources.files import data_files
from tidemark.sources.locations import Location
from tidemark.sources.parquet import read_snapshot

# The numeric columns of the catalog that are not ids.
MEASURED = {"ratings": ("rating", "timestamp"), "genome_scores": ("relevance",)}
# With this size, a sketch misplaces a value by about 0.1% of all values.
SKETCH_SIZE = 4000
# Equal shares of a column by which two distributions are compared.
_SHARES = 500


def summarized(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, n and sketch of each numeric column, in one pass; nulls and NaN don't count."""
    measures = []
    for column in columns:
        value = F.col(column).cast("double")
        value = F.when(~F.isnan(value), value)
        measures += [F.count(value).alias(f"{column}_n"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias(f"{column}_sketch")]
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_n").alias("n"), F.col(f"{c}_sketch").alias("sketch")) for c in columns]
    return df.agg(*measures).select(F.inline(F.array(*rows)))


def share_values(sketch: Column) -> Column:
    """Values that each stand for an equal share of a column."""
    return F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit((i + 0.5) / _SHARES) for i in range(_SHARES)]))


def distance(values: Column, others: Column) -> Column:
    """The largest difference between the shares at or below any number, given each column's ``share_values``."""

    def difference(x: Column) -> Column:
        below, other_below = [F.size(F.filter(v, lambda value: value <= x)) for v in (values, others)]
        return F.abs(below - other_below) / _SHARES

    return F.array_max(F.transform(F.array_distinct(F.concat(values, others)), difference))


def record_summaries(
    spark: SparkSession, lines: DataFrame, landing: Location, summaries: str, measured: Mapping[str, Sequence[str]] = MEASURED
) -> None:
    """Load every export in ``lines`` and append the sketches of the landed tables to ``summaries``."""
    for time in landed_exports(spark, lines, landing):
        tables = [name for name in measured if data_files(spark, landing.table(name))]
        parts = [
            summarized(read_snapshot(spark, landing.table(name)), measured[name]).select(
                F.lit(time).cast("bigint").alias("run_time"), F.lit(name).alias("dataset"), "*"
            )
            for name in tables
        ]
        if parts:
            reduce(DataFrame.unionByName, parts).coalesce(1).write.mode("append").parquet(summaries)


def compared_summaries(summaries: DataFrame) -> DataFrame:
    """run_time, dataset, column_name, n, quartiles and drift: the distance to the summary before.

    Quartiles are null without values, and drift without values now or then.
    """
    order = Window.partitionBy("dataset", "column_name").orderBy("run_time")
    filled = summaries.select("*", F.when(F.col("n") > 0, share_values(F.col("sketch"))).alias("values"))
    quarters = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    return filled.select("*", F.lag("values").over(order).alias("values_before")).select(
        "run_time",
        "dataset",
        "column_name",
        "n",
        F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", quarters)).alias("quartiles"),
        distance(F.col("values"), F.col("values_before")).alias("drift"),
    )


def export_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the values of each catalog export in ``export_lines`` have shifted since the one before."""
    work = scratch(spark, "export-drift")
    summaries = work.path("summaries")
    # The table has its columns even if no measured table ever lands.
    spark.createDataFrame([], "run_time bigint, dataset string, column_name string, n bigint, sketch binary").write.parquet(summaries)
    record_summaries(spark, read_table(spark, tables_dir, "export_lines"), work.child("landing"), summaries)
    return compared_summaries(read_snapshot(spark, summaries))
