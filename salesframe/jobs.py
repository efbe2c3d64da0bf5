"""Submitted batch entry: run one report from exported CSV to published output.

    spark-submit -m salesframe.jobs REPORT INPUT OUTPUT [--quarantine PATH]
                 [--stored-lines]

``REPORT`` is one of ``best_size_by_window``, ``median_style_variety``,
``city_cancellation_rate``, ``kth_promo_amount_stddev`` or ``ingest``.
``INPUT`` is a folder of exported CSV files, or with ``--stored-lines`` a
Parquet table of (file_name, line_no, line).  Malformed lines go to
``--quarantine`` (default: ``OUTPUT`` with ``_quarantine`` appended); for
``ingest`` ``OUTPUT`` is the root folder of the typed table.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.plans import csv_jobs, ingest
from salesframe.session import input_bytes, run_dir, size_shuffles
from salesframe.sources.export_files import export_lines
from salesframe.sources.tables import REPORT_TEXT_LINES, read_table

REPORTS: dict[str, Callable[[DataFrame, str, str], DataFrame]] = {
    "best_size_by_window": csv_jobs.best_size_by_window_job,
    "median_style_variety": csv_jobs.median_style_variety_job,
    "city_cancellation_rate": csv_jobs.city_cancellation_rate_job,
    "kth_promo_amount_stddev": csv_jobs.kth_promo_amount_stddev_job,
}

TEXT_OUTPUT = {"best_size_by_window", "median_style_variety"}


def input_lines(spark: SparkSession, path: str, stored: bool) -> DataFrame:
    if stored:
        return spark.read.parquet(path).select("file_name", "line_no", "line")
    return export_lines(spark, path)


def run(spark: SparkSession, report: str, lines: DataFrame, output: str, quarantine: str) -> None:
    """Run ``report`` over ``lines``, publishing to ``output``."""
    if report == "ingest":
        ingest.ingest(lines, output)
        return
    if report not in REPORTS:
        raise ValueError(f"unknown report {report!r}; choose from {sorted(REPORTS) + ['ingest']}")
    REPORTS[report](lines, output, quarantine)


def published_rows(spark: SparkSession, report: str, output: str) -> DataFrame:
    """(report, rows) for what a run published, counted by Spark."""
    if report == "ingest":
        df = ingest.ingested_table(spark, output)
    elif report in TEXT_OUTPUT:
        df = spark.read.text(output)
    else:
        df = spark.read.parquet(output)
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(report).alias("report"), "rows"
    )


def sales_reports_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report of the batch entry run over the stored export lines,
    each into its own new folder; one row per report with the number of
    rows it published."""
    lines = read_table(spark, base_dir, REPORT_TEXT_LINES).select("file_name", "line_no", "line")
    summary = None
    for report in [*REPORTS, "ingest"]:
        root = run_dir(spark, f"batch/{report}")
        out = os.path.join(root, "out")
        run(spark, report, lines, out, os.path.join(root, "quarantine"))
        rows = published_rows(spark, report, out)
        summary = rows if summary is None else summary.unionByName(rows)
    return summary


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesframe.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=[*REPORTS, "ingest"])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--quarantine")
    parser.add_argument("--stored-lines", action="store_true")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"salesframe-{args.report}").getOrCreate()
    size_shuffles(spark, input_bytes(spark, args.input))
    lines = input_lines(spark, args.input, args.stored_lines)
    run(spark, args.report, lines, args.output, args.quarantine or args.output.rstrip("/") + "_quarantine")
    return 0


if __name__ == "__main__":
    sys.exit(main())
