"""Stored daily summaries that answer questions about any run of months.

The table has one row per state and day: the number of bought lines, a sketch
of their SKUs and one of their amounts.  Summaries of several days can be
merged, so reports over long periods read a few kilobytes per state and day
instead of all order lines, and further lines are merged into the days they
belong to, however late they come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.functions.clean import is_bought, norm_state, parse_mdy, trim_ctl
from salesframe.session import run_dir, written
from salesframe.sources.part_table import PartTable
from salesframe.sources.tables import order_lines

KEY = ["state", "day"]
#: Size of the SKU sketch (2^14 registers, 0.8 % standard error once it is full).
SKU_REGISTERS = 14
#: Size of the amount sketch (ranks are off by about 0.4 % at most).
AMOUNT_SIZE = 800


def summaries(lines: DataFrame) -> DataFrame:
    """One row per state and day with bought lines."""
    bought = lines.where(is_bought(F.col("status"), F.col("qty"), F.col("amount"), F.col("ship_state")))
    bought = bought.select(
        norm_state(F.col("ship_state")).alias("state"), parse_mdy(F.col("order_date")).alias("day"),
        # the sketch passes over empty text, but a missing SKU counts as one
        F.concat(F.lit("="), F.coalesce(trim_ctl(F.col("sku")), F.lit(""))).alias("sku"), F.col("amount").cast("double").alias("amount"))
    return bought.where(F.col("day").isNotNull()).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_agg("sku", SKU_REGISTERS).alias("skus"),
        F.kll_sketch_agg_double("amount", AMOUNT_SIZE).alias("amounts"))


def _merged() -> dict[str, Column]:
    return {"lines": F.sum("lines"), "skus": F.hll_union_agg("skus"), "amounts": F.kll_merge_agg_double("amounts", AMOUNT_SIZE)}


def _merged_by(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    return summaries.groupBy(*keys).agg(*(m.alias(c) for c, m in _merged().items()))


def summary_table(spark: SparkSession, path: str, parts: int = 16) -> PartTable:
    """The table of summaries at ``path``, which may be new."""
    schema = "state string, day date, lines bigint, skus binary, amounts binary"
    return PartTable(spark, path, spark.createDataFrame([], schema).schema, ("day",), parts)


def add_lines(table: PartTable, lines: DataFrame, version: int | None = None) -> None:
    """Merge further order lines into the table.  Only the parts with their days
    are rewritten, and no earlier line is read.

    A caller that may repeat a call after a failure gives it a ``version`` (above
    0, rising); the repeated call then starts from the same summaries."""
    new = written(summaries(lines), "new-summaries")
    touched = table.touched(new)
    if not touched:
        return
    if version is None:
        version = max(table.versions().values(), default=0) + 1
    known = table.read(touched, before=version)
    table.write(_merged_by(known.unionByName(new), *KEY), version)


def sales_by_period(table: PartTable) -> DataFrame:
    """Per state and run of whole months in which it bought something: lines,
    estimated number of different SKUs, and median and 90th percentile of the
    amounts, each close in rank.

    Each month start begins a run that is extended month by month, so a run
    costs one merge and not one for each of its months."""
    monthly = written(_merged_by(table.read(), "state", F.trunc("day", "month").alias("to_month")), "monthly-summaries")
    first, last = (F.lit(d).cast("date") for d in monthly.agg(F.min("to_month"), F.max("to_month")).first())
    month = F.expr("interval 1 month")
    calendar = monthly.select("state").distinct().withColumn("to_month", F.explode(F.sequence(first, last, month)))
    starts = calendar.join(monthly, ["state", "to_month"], "left").withColumn("from_month", F.explode(F.sequence(first, F.col("to_month"), month)))
    so_far = Window.partitionBy("state", "from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    runs = starts.select("state", "from_month", "to_month", *(m.over(so_far).alias(c) for c, m in _merged().items()))
    amount = F.kll_sketch_get_quantile_double("amounts", F.array(F.lit(0.5), F.lit(0.9)))
    return runs.where("lines > 0").withColumn("amount", amount).select(
        "state", "from_month", "to_month", "lines", F.hll_sketch_estimate("skus").alias("skus_estimate"),
        F.col("amount")[0].alias("p50"), F.col("amount")[1].alias("p90"))


def sales_any_period(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """SKUs and amounts of each state in every run of months, from the summaries
    kept under ``work_dir`` (a new folder below the shared folder if not given)."""
    table = summary_table(spark, work_dir or run_dir(spark, "tables/daily_summaries"))
    add_lines(table, order_lines(spark, base_dir))
    return sales_by_period(table)
