"""Intermediate tables kept on shared storage, and columns read under fixed names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.scratch import scratch


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the checkpoint directory and read back.

    Later steps read the files instead of computing the rows again, and a lost
    executor costs only the tasks it was running.
    """
    path = scratch(df.sparkSession, purpose).root
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str) -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))
