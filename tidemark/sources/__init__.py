"""Readers and writers: CSV uploads, Parquet landing tables, the JSON report, locations."""
