"""Queries over the exported CSV text: header removal, typed scans and the
quarantine of lines that cannot be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.session import run_dir
from salesframe.sources import csv_text
from salesframe.sources.tables import REPORT_TEXT_LINES, read_table


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, REPORT_TEXT_LINES)


def csv_data_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored lines without the header lines, wherever those occur."""
    return csv_text.data_lines(text_lines(spark, base_dir)).select(
        "line_id", "file_name", "line_no", "line"
    )


def csv_named_scan(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """All 23 export fields, typed, under the order-line column names.

    One pass over the text writes the typed rows to ``kind=good`` and the
    malformed lines, with their reasons, to the quarantine ``kind=bad`` under
    ``work_dir`` (a new folder below the shared folder when not given)."""
    target = work_dir or run_dir(spark, "quarantine/csv_named_scan")
    rows = csv_text.all_rows(text_lines(spark, base_dir))
    rows.write.partitionBy("kind").parquet(target)
    good = spark.read.schema(rows.schema).parquet(target).where(F.col("kind") == "good")
    return good.drop("line", "reason", "kind")


def csv_positional_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight fields the reports use, taken by position."""
    return csv_text.positional_scan(text_lines(spark, base_dir))


def csv_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that cannot be read as sale-report rows, with the reason."""
    return csv_text.rejected_lines(text_lines(spark, base_dir))
