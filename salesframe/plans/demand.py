"""Demand reports: who buys, how much per day and period, what comes back and
what is bought together.

All start from a hash aggregation of the order lines that combines before the
shuffle; calendars, subtotals and shares are derived from the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.functions.clean import SHIPPED, is_blank, is_bought, norm_state, parse_mdy, trim_ctl
from salesframe.session import run_dir, small_table
from salesframe.sources.tables import order_lines

RETURNED = "Return"
TREND_DAYS = 7


def _bought(lines: DataFrame) -> DataFrame:
    return lines.where(is_bought(F.col("status"), F.col("qty"), F.col("amount"), F.col("ship_state")))


def _bought_on_a_day(lines: DataFrame) -> DataFrame:
    """Bought lines with a readable day, as ``day``, and normalised ``state``."""
    dated = _bought(lines).withColumns(
        {"day": parse_mdy(F.col("order_date")), "state": norm_state(F.col("ship_state"))})
    return dated.where(F.col("day").isNotNull())


def b2b_mix_by_state_month_of(lines: DataFrame) -> DataFrame:
    """Per state and month of year, the share of bought lines and of their
    amount that business buyers hold, in percent."""
    by_business = F.col("b2b")
    return _bought_on_a_day(lines).groupBy("state", F.month("day").alias("month")).agg(
        F.count(F.lit(1)).alias("bought_lines"),
        (F.count_if(by_business) * 100.0 / F.count(F.lit(1))).alias("b2b_lines_pct"),
        (F.sum(F.when(by_business, F.col("amount")).otherwise(0.0)) * 100.0 / F.sum("amount"))
        .alias("b2b_amount_pct"),
    )


def return_rate_by_sku_month_of(lines: DataFrame) -> DataFrame:
    """Per SKU as stored and month of year, shipped lines, those whose status
    names a return, and their share in percent."""
    shipped = lines.where(F.col("status").contains(SHIPPED) & F.col("sku").isNotNull())
    returned = F.count_if(F.col("status").contains(RETURNED))
    return shipped.withColumn("month", F.month(parse_mdy(F.col("order_date")))).where(
        F.col("month").isNotNull()
    ).groupBy("sku", "month").agg(
        F.count(F.lit(1)).alias("shipped_lines"),
        returned.alias("returned_lines"),
        (returned * 100.0 / F.count(F.lit(1))).alias("returned_pct"),
    )


def daily_bought_trend_of(lines: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Per state and calendar day, bought quantity and amount and their means
    over the ``days`` days before it.

    Days without a bought line between a state's first and last one count as
    zero.  The windows run over one row per state and day, so a state with many
    lines is no larger there than any other."""
    daily = _bought_on_a_day(lines).groupBy("state", "day").agg(
        F.sum(F.col("qty").cast("bigint")).alias("qty_sum"), F.sum("amount").alias("amount_sum"))
    by_day = Window.partitionBy("state").orderBy("day")
    next_day = F.coalesce(F.lead("day").over(by_day), F.date_add("day", 1))
    filled = daily.withColumn("days", F.date_diff(next_day, F.col("day"))).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("gap")
    ).select(
        "state",
        F.date_add("day", F.col("gap")).alias("order_date"),
        F.when(F.col("gap") == 0, F.col("qty_sum")).otherwise(0).alias("qty_sum"),
        F.when(F.col("gap") == 0, F.col("amount_sum")).otherwise(0.0).alias("amount_sum"),
    )
    before = Window.partitionBy("state").orderBy("order_date").rowsBetween(-days, -1)
    return filled.withColumns({
        f"qty_mean_{days}d": F.avg("qty_sum").over(before),
        f"amount_mean_{days}d": F.avg("amount_sum").over(before),
    })


def sales_summary_with_subtotals_of(lines: DataFrame) -> DataFrame:
    """Bought lines, quantity and amount by calendar month, category and state,
    with subtotals per (month, category), per month and over everything.

    The lines are aggregated once; the subtotals are rolled up from that
    result, so no line is multiplied by the number of levels."""
    levels = ["month_start", "category", "state"]
    finest = _bought_on_a_day(lines).groupBy(
        F.trunc("day", "month").alias("month_start"), "category", "state"
    ).agg(
        F.count(F.lit(1)).alias("bought_lines"),
        F.sum(F.col("qty").cast("bigint")).alias("qty_sum"),
        F.sum("amount").alias("amount_sum"),
    )
    return finest.rollup(*levels).agg(
        *[F.sum(c).alias(c) for c in ("bought_lines", "qty_sum", "amount_sum")])


def styles_bought_together_of(lines: DataFrame) -> DataFrame:
    """Pairs of styles that share an order: orders with both, with each, and
    how many times more often they meet than chance would have it (lift).

    Lines are first reduced to one row per order and style, written once and
    read by the three counts.  Pairs arise only within an order and are counted
    before the shuffle; a style's count joins after that."""
    style = trim_ctl(F.col("style"))
    baskets = _bought(lines).where(style != "").select("order_id", style.alias("style")).distinct()
    path = run_dir(lines.sparkSession, "baskets")
    baskets.write.parquet(path)
    baskets = lines.sparkSession.read.schema(baskets.schema).parquet(path)

    orders = baskets.select("order_id").distinct().count()
    per_style = small_table(baskets.groupBy("style").agg(F.count(F.lit(1)).alias("orders")), "style-orders")
    other = baskets.withColumnRenamed("style", "style_b")
    pairs = baskets.withColumnRenamed("style", "style_a").join(other, "order_id").where(
        F.col("style_a") < F.col("style_b")
    ).groupBy("style_a", "style_b").agg(F.count(F.lit(1)).alias("orders_both"))
    return pairs.join(
        per_style.toDF("style_a", "orders_a"), "style_a"
    ).join(
        per_style.toDF("style_b", "orders_b"), "style_b"
    ).select(
        "style_a", "style_b", "orders_both", "orders_a", "orders_b",
        (F.col("orders_both").cast("double") * orders
         / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def ship_state_repair_of(lines: DataFrame) -> DataFrame:
    """Every line with the state most of its postal code's lines name (ties:
    first in code point order); lines without such a code keep their own.

    Votes are counted per code and spelling before a code's winner is picked,
    so no code's lines meet in one task.  The winners, one row per code, are
    written first: Spark broadcasts them if they are small enough."""
    own = F.when(~is_blank(F.col("ship_state")), norm_state(F.col("ship_state")))
    votes = lines.where(own.isNotNull() & ~is_blank(F.col("ship_postal_code"))).groupBy(
        "ship_postal_code", own.alias("state")).agg(F.count(F.lit(1)).alias("n"))
    winner = F.min(F.struct(-F.col("n"), F.col("state").alias("state")))["state"]
    winners = small_table(votes.groupBy("ship_postal_code").agg(winner.alias("code_state")), "code-states")
    return lines.join(winners, "ship_postal_code", "left").select(
        F.col("line_index").cast("bigint").alias("line_index"), "ship_state", "ship_postal_code",
        F.coalesce("code_state", own).alias("repaired_state"),
    )


def b2b_mix_by_state_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business buyers' share of bought lines and amount per state and month."""
    return b2b_mix_by_state_month_of(order_lines(spark, base_dir))


def return_rate_by_sku_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of shipped lines that came back, per SKU and month."""
    return return_rate_by_sku_month_of(order_lines(spark, base_dir))


def daily_bought_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bought quantity and amount per state and day with trailing means."""
    return daily_bought_trend_of(order_lines(spark, base_dir))


def sales_summary_with_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bought totals by month, category and state with all subtotals."""
    return sales_summary_with_subtotals_of(order_lines(spark, base_dir))


def styles_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of styles bought in the same order, with their lift."""
    return styles_bought_together_of(order_lines(spark, base_dir))


def ship_state_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """One delivery state per postal code, given to each of its lines."""
    return ship_state_repair_of(order_lines(spark, base_dir))
