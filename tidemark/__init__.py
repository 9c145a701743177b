"""Contract-driven ingestion and data-quality checks for Spark tables.

A table contract names a table, its CSV file, its schema, its candidate key and
its required columns.  The library lands CSV uploads as Parquet after strict
header and record checks, and measures each landed table (rows, missing values,
duplicated keys) with built-in DataFrame operations only.
"""

from tidemark.contracts import CATALOG, TableContract, catalog

__all__ = ["CATALOG", "TableContract", "catalog"]
