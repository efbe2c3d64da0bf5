"""Exported CSV files on disk, read as numbered lines.

The export folder holds one or more CSV files (in day sub-folders or not).
Each line becomes a row of (file_name, line_no, line), the same shape as a
stored table of export lines, so every job over export text accepts either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesframe.operators.file_order import read_lines_with_numbers


def export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file below ``path`` with their 1-based line numbers."""
    return read_lines_with_numbers(spark, path)
