"""Writers for report output: delimited text in a global order and single-file
Parquet.

Delimited lines are built with column expressions (quoting a field only when
it holds the separator or a double quote, doubling inner quotes) and written
with the text writer, so the exact bytes of each line are under the job's
control rather than the CSV writer's whitespace and empty-value options.

A globally ordered write sorts once (a range-partitioned shuffle) and writes
each sorted partition to its own part file; part file names follow the
partition order, so the files read back in name order give the global order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators.file_order import read_lines_in_file_order


def quoted_field(c: Column, sep: str = ",") -> Column:
    """``c`` as a delimited field: quoted, with quotes doubled, only if it
    holds ``sep`` or a double quote; NULL becomes the empty field."""
    text = F.coalesce(c.cast("string"), F.lit(""))
    needs = text.contains(sep) | text.contains('"')
    return F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def delimited_line(cols: list[Column], sep: str = ",") -> Column:
    return F.concat_ws(sep, *[quoted_field(c, sep) for c in cols])


def write_ordered_lines(df: DataFrame, line: Column, order: list[Column], path: str,
                        mode: str = "errorifexists") -> None:
    """Write ``line`` of every row of ``df`` as text under ``path``, in
    ``order`` across all part files.  The default mode refuses an existing
    path before anything is written."""
    df.orderBy(*order).select(line.alias("value")).write.mode(mode).text(path)


def write_lines(df: DataFrame, line: Column, path: str, mode: str = "errorifexists") -> None:
    """Write ``line`` of every row of ``df`` as text, in no particular order."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_back_lines(spark: SparkSession, path: str) -> DataFrame:
    """The written text as (seq, line), seq from 1 in file order."""
    return read_lines_in_file_order(spark, path)


def read_two_column_tsv(spark: SparkSession, path: str, key: str, count: str) -> DataFrame:
    """Read ``key<TAB>count`` lines with a fixed schema.  A line is kept only
    if it has exactly two tab-separated fields and the second is an integer
    that fits a bigint; every other line is dropped."""
    parts = F.split(F.col("value"), "\t", -1)
    n = parts.getItem(1).try_cast("bigint")
    return (
        spark.read.text(path)
        .where((F.size(parts) == 2) & parts.getItem(1).rlike(r"^[+-]?[0-9]+$") & n.isNotNull())
        .select(parts.getItem(0).alias(key), n.alias(count))
    )


def write_single_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as exactly one Parquet data file.  ``repartition(1)``
    (not ``coalesce(1)``) keeps the plan above the write parallel: only the
    final, already aggregated rows meet in one task."""
    df.repartition(1).write.mode(mode).parquet(path)
