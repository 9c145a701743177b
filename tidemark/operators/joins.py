"""Keeping the rows of a large table that belong to the entries of a small one."""

from __future__ import annotations

from pyspark.sql import DataFrame


def keep_rows_of(rows: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``rows``, columns in their order, whose ``on`` value occurs in ``keys``.

    ``keys`` should be a written table: Spark then knows its size in bytes,
    broadcasts it when that is small, and otherwise shuffles both sides and
    splits skewed partitions.
    """
    return rows.join(keys, on, "left_semi").select(*rows.columns)
