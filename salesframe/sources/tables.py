"""Parquet table access.

Tables live as ``<name>.parquet`` under one folder.  Reads go through
``spark.read.parquet`` so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
REPORT_TEXT_LINES = "report_text_lines"
STATUS_UPDATES = "status_updates"
SIZE_CHART = "size_chart"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load one table of the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDER_LINES)


_ABSENT = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def read_parquet_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing has been written
    there yet (no folder, or a folder without data files)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in _ABSENT:
            return None
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is at ``path``, in any file system Spark reads."""
    try:
        spark.read.format("binaryFile").load(path).schema
        return True
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
