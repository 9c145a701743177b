"""Quality measures over one table: rows, missing values and duplicated keys.

Every function returns a DataFrame, so measures can be unioned or written
without reaching the driver.  All are lazy except ``distinct_ids`` and
``orphan_references``, which write their ids at once.  The profile is a two-level aggregate:
the inner level groups by the key and carries the group size and the missing
counts of required columns outside the key, the outer level sums them, derives
the missing counts of key columns from the groups, and counts groups of more
than one row.  One scan and one keyed exchange give every measure at once, and
map-side partial aggregation collapses hot keys (nulls, a heavily repeated
value) before the shuffle, so a key holding a large share of the rows never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.missing import missing_flag
from tidemark.scratch import checkpoint_root

_ROWS = "rows"
_GROUP_SIZE = "n"


def _missing_alias(i: int) -> str:
    return f"_missing_{i}"


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``rows``: every row counts, repeated and incomplete ones included."""
    return df.agg(F.count(F.lit(1)).alias(_ROWS))


def missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is missing, unchanged and with repeats."""
    return df.where(missing_flag(df, column))


def missing_counts(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """One row per required column: ``column_name`` and ``missing``.

    A row missing two columns counts under each.  One global aggregate reads
    only the required columns.
    """
    totals = df.agg(
        *[F.count_if(missing_flag(df, c)).alias(_missing_alias(i)) for i, c in enumerate(required)]
    )
    return totals.select(F.inline(_column_array(required)))


def key_frequencies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per distinct key value with its row count ``n``; null parts group together."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias(_GROUP_SIZE))


def duplicate_key_groups(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row count ``n``."""
    return key_frequencies(df, key).where(F.col(_GROUP_SIZE) > 1)


def duplicate_key_count(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row, ``duplicate_keys``: distinct key values held by more than one row.

    Keys 1, 1, 1, 2 give 1: repeated values are counted, not surplus rows.  A
    table without a key has none.
    """
    if not key:
        return df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("duplicate_keys"))
    return key_frequencies(df, key).agg(
        F.coalesce(F.count_if(F.col(_GROUP_SIZE) > 1), F.lit(0)).cast("bigint").alias("duplicate_keys")
    )


def profile_totals(df: DataFrame, key: Sequence[str], required: Sequence[str]) -> DataFrame:
    """One row: ``rows``, ``duplicate_keys`` and ``_missing_<i>`` per required column.

    Reads the table once.  The inner aggregate groups by the key; only the
    group size and the missing counts of required columns outside the key
    travel through the shuffle.  A required key column needs no count of its
    own: null (or empty) key parts group together, so its missing count is
    the total size of the groups whose part is missing.  With no key a single
    global aggregate is used and ``duplicate_keys`` is 0; grouping by nothing
    would call the whole table one duplicated key.
    """
    if not key:
        return df.agg(
            F.count(F.lit(1)).alias(_ROWS),
            F.lit(0).cast("bigint").alias("duplicate_keys"),
            *[F.count_if(missing_flag(df, c)).alias(_missing_alias(i)) for i, c in enumerate(required)],
        )
    outside = [(i, c) for i, c in enumerate(required) if c not in key]
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias(_GROUP_SIZE),
        *[F.count_if(missing_flag(df, c)).alias(_missing_alias(i)) for i, c in outside],
    )
    zero = F.lit(0).cast("bigint")
    measures = []
    for i, c in enumerate(required):
        if c in key:
            total = F.sum(F.when(missing_flag(df, c), F.col(_GROUP_SIZE)).otherwise(zero))
        else:
            total = F.sum(_missing_alias(i))
        measures.append(F.coalesce(total, zero).cast("bigint").alias(_missing_alias(i)))
    return per_key.agg(
        F.coalesce(F.sum(_GROUP_SIZE), zero).cast("bigint").alias(_ROWS),
        F.coalesce(F.count_if(F.col(_GROUP_SIZE) > 1), zero).cast("bigint").alias("duplicate_keys"),
        *measures,
    )


def _column_array(required: Sequence[str]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(_missing_alias(i)).cast("bigint").alias("missing"),
            )
            for i, c in enumerate(required)
        ]
    )


def profile_by_column(
    df: DataFrame, dataset: str, key: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """The profile as one row per required column.

    Columns: dataset, rows, duplicate_keys, column_name, missing; rows and
    duplicate_keys repeat on each row.
    """
    return profile_totals(df, key, required).select(
        F.lit(dataset).alias("dataset"),
        _ROWS,
        "duplicate_keys",
        F.inline(_column_array(required)),
    )


def profile_record(df: DataFrame, dataset: str, key: Sequence[str], required: Sequence[str]) -> DataFrame:
    """The profile as one report record: dataset, duplicate_keys, error (null), nulls map, rows."""
    nulls = (
        F.create_map(*[x for i, c in enumerate(required) for x in (F.lit(c), F.col(_missing_alias(i)))])
        if required
        else F.create_map().cast("map<string,bigint>")
    )
    return profile_totals(df, key, required).select(
        F.lit(dataset).alias("dataset"),
        "duplicate_keys",
        F.lit(None).cast("string").alias("error"),
        nulls.alias("nulls"),
        _ROWS,
    )


def _null_safe_key(key: Sequence[str]) -> Column:
    """A 64-bit hash of the key that tells apart where its null parts are.

    Hashing the parts and their null flags once, as a long, is cheaper for
    the sketch than hashing a struct, and two distinct keys collide only with
    probability about n^2 / 2^64.
    """
    return F.xxhash64(*[F.col(c) for c in key], *[F.col(c).isNull() for c in key])


def key_cardinality_estimate(df: DataFrame, key: Sequence[str], lg_config_k: int = 14) -> DataFrame:
    """One row: exact ``rows`` and an estimated ``distinct_keys`` (a DataSketches HLL sketch).

    The key is hashed together with a null flag for each part: Spark's hash
    skips null values, so without the flags ``(null, 1)`` and ``(1, null)``
    would be one value.  A key with null parts is one value like any other.
    Each task folds its rows into a sketch of ``2^lg_config_k`` registers
    (relative error about 1.04 / sqrt(2^lg_config_k), 0.8% at 14); only the
    sketches are shuffled and merged, never the keys, which makes this the
    cheap way to size a table's key space at scale.  The sketch is one
    binary aggregation buffer, so its cost does not depend on its size the
    way a buffer of one field per register does.  It says nothing about which
    keys repeat.
    """
    if not key:
        raise ValueError("a table without a key has no key values to count")
    return df.agg(
        F.count(F.lit(1)).alias(_ROWS),
        F.hll_sketch_estimate(F.hll_sketch_agg(_null_safe_key(key), lg_config_k)).cast("double").alias("distinct_keys"),
    )


def distinct_ids(df: DataFrame, column: str) -> DataFrame:
    """The non-null values of ``column``, each once, written to the checkpoint directory."""
    checkpoint_root(df.sparkSession)
    return df.where(F.col(column).isNotNull()).select(column).distinct().checkpoint()


def orphan_references(child: DataFrame, column: str, parent_ids: DataFrame) -> DataFrame:
    """One row: ``orphan_keys`` and ``orphan_rows`` of ``child.column`` values absent from ``parent_ids``.

    ``parent_ids`` has one column of distinct ids (see ``distinct_ids``) and can
    serve several children.  A null reference is missing, not orphaned, and is
    left to the missing counts.  The child is first reduced to one row per
    referenced id, so a value referenced by a third of all rows is one row, and
    written, so that the optimizer cannot move the join back below the
    aggregation.  The join then runs between two tables of distinct ids.
    """
    checkpoint_root(child.sparkSession)
    per_id = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(_GROUP_SIZE)).checkpoint()
    orphans = per_id.join(parent_ids.toDF(column), column, "left_anti")
    zero = F.lit(0).cast("bigint")
    return orphans.agg(
        F.count(F.lit(1)).alias("orphan_keys"),
        F.coalesce(F.sum(_GROUP_SIZE), zero).cast("bigint").alias("orphan_rows"),
    )
