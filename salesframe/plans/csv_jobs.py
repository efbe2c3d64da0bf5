"""Whole jobs over exported CSV text: read the lines, set malformed ones
aside, compute one report and publish it.

Each ``*_job`` function takes the export lines as a DataFrame of
(file_name, line_no, line) together with the output and quarantine paths,
so the same code runs over CSV files on disk (see
:func:`salesframe.sources.export_files.export_lines`) or over a stored table
of lines.  Each job parses the text once: the typed rows of the good lines
and the raw rows of the malformed ones are written together to a staging
table in the shared folder, and the report (reading only the columns it
needs) and the quarantine both come from that table.  A job returns its
report as computed, from a table in the shared folder, so publishing it
and handing it back cost one computation.

* best size over trailing windows: fields by position, malformed lines
  quarantined with file, line number and reason, headerless
  ``STATE,MM-dd-yy,SIZE`` text in state then date order, never written over
  an existing path;
* median style variety: fields by position, malformed lines skipped and
  logged with the start of the line, headerless ``MM,STATE,MEDIAN`` text
  replacing earlier output;
* city cancellation rates: fields by header name with a fixed schema,
  malformed lines quarantined, Parquet columns ``ship-city`` and
  ``CancelledPercentage`` sorted by percentage descending then city;
* k-th promotion amount spread: fields by header name, malformed lines
  quarantined, exactly one Parquet file with ``SKU``, ``month`` and ``std``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.plans.best_size import best_size_by_window_of
from salesframe.plans.cancellation import city_cancellation_rate_of
from salesframe.plans.ingest import TABLE_COLUMNS, parsed_rows
from salesframe.plans.promo_spread import kth_promo_amount_stddev_of
from salesframe.plans.sinks import SPREAD_K, best_size_csv_to, spread_parquet_to, variety_csv_to
from salesframe.plans.variety import median_style_variety_of
from salesframe.session import run_dir
from salesframe.sources.tables import REPORT_TEXT_LINES, path_exists, read_table

LOGGED_PREFIX = 50


def _kept(report: DataFrame) -> DataFrame:
    """The report, computed once and kept in the shared folder."""
    path = run_dir(report.sparkSession, "staging/reports")
    report.write.parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Stop before any work if one of the paths is taken."""
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"{path} exists already")


def staged(text_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once into a staging table; returns (typed rows of the
    good lines, malformed lines with file, line number and reason)."""
    spark = text_lines.sparkSession
    path = run_dir(spark, "staging/export_lines")
    rows = parsed_rows(text_lines)
    rows.write.partitionBy("kind").parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    good = table.where(F.col("kind") == "good").select(*TABLE_COLUMNS)
    bad = table.where(F.col("kind") == "bad").select("file_name", "line_no", "line", "reason")
    return good, bad


def quarantine_to(bad: DataFrame, path: str) -> None:
    """Write the malformed lines with file, line number and reason, in place of
    an earlier run's."""
    bad.write.mode("overwrite").parquet(path)


def log_skipped_to(bad: DataFrame, path: str) -> None:
    """Write one log line per malformed line: file, line number, reason and
    the start of the line."""
    bad.select(F.concat_ws(
        "\t", "file_name", F.col("line_no").cast("string"), "reason",
        F.substring("line", 1, LOGGED_PREFIX),
    ).alias("value")).write.mode("overwrite").text(path)


def best_size_by_window_job(text_lines: DataFrame, output: str, quarantine: str) -> DataFrame:
    refuse_existing(text_lines.sparkSession, output, quarantine)
    good, bad = staged(text_lines)
    report = _kept(best_size_by_window_of(good))
    quarantine_to(bad, quarantine)
    best_size_csv_to(report, output)
    return report


def median_style_variety_job(text_lines: DataFrame, output: str, log: str) -> DataFrame:
    good, bad = staged(text_lines)
    report = _kept(median_style_variety_of(good))
    log_skipped_to(bad, log)
    variety_csv_to(report, output, mode="overwrite")
    return report


def city_cancellation_rate_job(text_lines: DataFrame, output: str, quarantine: str) -> DataFrame:
    good, bad = staged(text_lines)
    report = _kept(city_cancellation_rate_of(good))
    quarantine_to(bad, quarantine)
    (report.orderBy(F.col("cancelled_pct").desc(), F.col("ship_city").asc_nulls_first())
     .select(F.col("ship_city").alias("ship-city"), F.col("cancelled_pct").alias("CancelledPercentage"))
     .write.mode("overwrite").parquet(output))
    return report


def kth_promo_amount_stddev_job(text_lines: DataFrame, output: str, quarantine: str,
                                k: int = SPREAD_K) -> DataFrame:
    good, bad = staged(text_lines)
    report = _kept(kth_promo_amount_stddev_of(good, k=k))
    quarantine_to(bad, quarantine)
    spread_parquet_to(report, output, mode="overwrite")
    return report


def _stored_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, REPORT_TEXT_LINES).select("file_name", "line_no", "line")


def best_size_by_window_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing-window best size from the stored export lines, published as CSV."""
    root = run_dir(spark, "jobs/best_size_by_window")
    return best_size_by_window_job(_stored_lines(spark, base_dir), f"{root}/out", f"{root}/quarantine")


def median_style_variety_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median style variety from the stored export lines, published as CSV."""
    root = run_dir(spark, "jobs/median_style_variety")
    return median_style_variety_job(_stored_lines(spark, base_dir), f"{root}/out", f"{root}/skipped")


def city_cancellation_rate_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """City cancellation rates from the stored export lines, published as Parquet."""
    root = run_dir(spark, "jobs/city_cancellation_rate")
    return city_cancellation_rate_job(_stored_lines(spark, base_dir), f"{root}/out", f"{root}/quarantine")


def kth_promo_amount_stddev_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """K-th promotion amount spread from the stored export lines, as one Parquet file."""
    root = run_dir(spark, "jobs/kth_promo_amount_stddev")
    return kth_promo_amount_stddev_job(_stored_lines(spark, base_dir), f"{root}/out", f"{root}/quarantine")
