"""Number the lines of written text files 1..n in file order.

A sorted write leaves part files whose names follow the partition order, and
each file holds its lines in sort order, so (file name, position in file) is
the global order.  The text reader does not expose a line's position, but it
reads each split of a file inside one task, front to back, so
``monotonically_increasing_id`` grows with the position inside a split.

The numbering is distributed: one small aggregate per split (line count and
first id), a running sum of the counts over the splits (one row per split, so
its size follows the number of files and splits, never the number of lines),
and a join of those offsets back to the lines, which AQE turns into a
broadcast when the offsets are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as (seq, line), seq from 1."""
    scan = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    splits = scan.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    numbered = scan.join(offsets, ["_file", "_block"])
    return numbered.select(
        (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("bigint").alias("seq"),
        "line",
    )


def read_lines_with_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as (file_name, line_no, line),
    line_no from 1 within each file.

    Same scheme as :func:`read_lines_in_file_order`, with the running sum of
    split sizes restarted for every file."""
    scan = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    splits = scan.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = (Window.partitionBy("file_name").orderBy("_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select(
        "file_name", "_block", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    return scan.join(offsets, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("bigint").alias("line_no"),
        "line",
    )
