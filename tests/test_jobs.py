"""Whole jobs over export text: reading CSV files from disk, the batch entry,
and the load-once ingest into a typed table."""

import os

import pytest

from salesframe import jobs
from salesframe.plans import csv_jobs, exports


def _row(index, state="DORVANE", size="M", status="Shipped", qty="1", amount="500.00", date="02-26-25",
         city="TOWN", promos=""):
    # made-up sale-report line for the test
    return ",".join([
        str(index), f"200-000000{index}-1", date, status, "Merchant", "Marketplace", "Standard",
        "STY1", f"STY1-{size}", "Kurta", size, "LISTING", "Shipped", qty, "INR", amount, city, state,
        "100001", "IN", promos, "False", "",
    ])


def _write(path, lines, end="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write("".join(line + end for line in lines))


def test_csv_job_matches_report_over_scan(spark, sf_small, scratch_dir):
    lines = exports.text_lines(spark, sf_small).select("file_name", "line_no", "line")
    got = csv_jobs.kth_promo_amount_stddev_job(lines, os.path.join(scratch_dir, "o"), os.path.join(scratch_dir, "q"))
    written = spark.read.parquet(os.path.join(scratch_dir, "o"))
    assert len([f for f in os.listdir(os.path.join(scratch_dir, "o")) if f.endswith(".parquet")]) == 1
    assert written.count() == got.count()


def test_submitted_shuffle_width_is_kept(spark):
    # the test session is started with spark.sql.shuffle.partitions set
    assert jobs.size_shuffles(spark, 10 << 40) is None
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
