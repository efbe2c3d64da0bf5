"""Report exports: each job computes a report, writes it in its published
file form and returns what a reader of that output sees.

* best-size CSV: ``STATE,MM-dd-yy,SIZE`` lines, no header, globally ordered by
  state and date; the job refuses to write over an existing output;
* style-variety CSV: ``MM,STATE,MEDIAN`` lines, no header, ordered by month
  and state, replacing earlier output;
* per-state counts as tab-separated text, read back with a fixed two-column
  schema that drops malformed lines;
* the amount-spread report as exactly one Parquet file.

Each ``*_to`` function takes the output folder from its caller; the query
functions of (spark, base_dir) write into a new folder of their own below
the shared folder and read it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.plans.best_size import bought_by_state_of, best_size_by_window_of
from salesframe.plans.promo_spread import kth_promo_amount_stddev_of
from salesframe.plans.variety import median_style_variety_of
from salesframe.session import run_dir
from salesframe.sources.tables import order_lines
from salesframe.sources.text_sinks import (
    delimited_line,
    read_back_lines,
    read_two_column_tsv,
    write_lines,
    write_ordered_lines,
    write_single_parquet,
)

SPREAD_K = 5


def one_decimal_at_least(v: Column) -> Column:
    """Decimal text of ``v`` with at least one digit after the point
    (``1.0``, ``1.5``, ``2.25``)."""
    plain = F.regexp_replace(F.format_string("%.6f", v), "0+$", "")
    return F.when(v.isNull(), F.lit(None)).otherwise(
        F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    )


def best_size_csv_to(report: DataFrame, path: str) -> None:
    """Headerless ``STATE,MM-dd-yy,SIZE`` lines ordered by state (binary
    order of the upper-cased state) then by date; fails if ``path`` exists."""
    line = delimited_line([
        F.col("state"), F.date_format("window_date", "MM-dd-yy"), F.col("best_size"),
    ])
    order = [F.upper(F.col("state")).asc_nulls_first(), F.col("window_date").asc_nulls_first()]
    write_ordered_lines(report, line, order, path, mode="errorifexists")


def variety_csv_to(report: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headerless ``MM,STATE,MEDIAN`` lines ordered by month then state."""
    line = delimited_line([
        F.format_string("%02d", F.col("month")), F.col("state"),
        one_decimal_at_least(F.col("median_variety")),
    ])
    write_ordered_lines(report, line, [F.col("month").asc_nulls_first(), F.col("state").asc_nulls_first()],
                        path, mode=mode)


def state_counts_tsv_to(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    write_lines(counts, F.concat_ws("\t", F.col("state"), F.col("bought_lines").cast("string")), path, mode)


def spread_parquet_to(report: DataFrame, path: str, mode: str = "overwrite") -> None:
    renamed = report.select(
        F.col("sku").alias("SKU"), F.col("month").cast("int").alias("month"), F.col("std").alias("std")
    )
    write_single_parquet(renamed, path, mode=mode)


def best_size_csv_sink(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the trailing-window best-size report as CSV and read it back."""
    path = out_path or run_dir(spark, "exports/best_size_csv")
    best_size_csv_to(best_size_by_window_of(order_lines(spark, base_dir)), path)
    return read_back_lines(spark, path)


def variety_csv_sink(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the median style-variety report as CSV and read it back.

    Without ``out_path`` the job writes into a folder it makes in this run,
    so replacing earlier output never touches a folder it did not make."""
    path = out_path or run_dir(spark, "exports/variety_csv")
    variety_csv_to(median_style_variety_of(order_lines(spark, base_dir)), path)
    return read_back_lines(spark, path)


def state_counts_tsv_roundtrip(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write bought-line counts per state as TSV and read them back."""
    path = out_path or run_dir(spark, "exports/state_counts_tsv")
    state_counts_tsv_to(bought_by_state_of(order_lines(spark, base_dir)), path)
    return read_two_column_tsv(spark, path, "state", "bought_lines")


def stddev_single_parquet_sink(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the k-th promotion amount-spread report as one Parquet file."""
    path = out_path or run_dir(spark, "exports/amount_spread_parquet")
    spread_parquet_to(kth_promo_amount_stddev_of(order_lines(spark, base_dir), k=SPREAD_K), path)
    return spark.read.parquet(path)
