"""Column expressions shared by the quality operators and the upload checks."""

from tidemark.functions.missing import is_missing, missing_flag

__all__ = ["is_missing", "missing_flag"]
