"""Preparing text corpora for language-model training: search, deduplication, filtering, redaction, packing.

Each module holds one operator that takes DataFrames and column names and
returns a DataFrame.  ``tidemark.llm.queries`` applies them to a folder of
tables.
"""
