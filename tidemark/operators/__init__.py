"""Quality operators from DataFrame to DataFrame."""

from tidemark.operators.quality import (
    distinct_ids,
    duplicate_key_count,
    duplicate_key_groups,
    key_cardinality_estimate,
    key_frequencies,
    missing_counts,
    missing_rows,
    orphan_references,
    profile_by_column,
    profile_record,
    profile_totals,
    row_count,
)

__all__ = [
    "distinct_ids",
    "duplicate_key_count",
    "duplicate_key_groups",
    "key_cardinality_estimate",
    "key_frequencies",
    "missing_counts",
    "missing_rows",
    "orphan_references",
    "profile_by_column",
    "profile_record",
    "profile_totals",
    "row_count",
]
