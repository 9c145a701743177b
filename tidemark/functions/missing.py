"""What counts as a missing value.

A value is missing when it is null or, in a string column only, the empty
string.  A single space, zero and NaN are present values.  Comparing a numeric
column with ``''`` would raise under ANSI mode and silently count nulls only
without it, so the emptiness test is applied to string columns alone; the
result is the same in both modes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType


def is_missing(column: str, data_type: DataType) -> Column:
    """Boolean column: true where ``column`` is missing (never null itself).

    For a null value the OR is ``true OR null``, which is true, so the test
    needs no coalesce and stays a plain ``IsNull OR EqualTo`` that Parquet
    scans can push down.
    """
    c = F.col(column)
    if isinstance(data_type, StringType):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def missing_flag(df: DataFrame, column: str) -> Column:
    """``is_missing`` for a column of ``df``, typed from the DataFrame's own schema."""
    return is_missing(column, df.schema[column].dataType)
