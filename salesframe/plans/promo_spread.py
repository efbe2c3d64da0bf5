"""Spread of amounts at the k-th highest promotion count.

Lines are grouped by (sku, month of the order day).  Within a group the
lines are ordered by their number of promotion tokens, descending; the
target is the count on the k-th line (or the last line of a smaller group).
The report is the population standard deviation of the amounts of the lines
whose count equals the target.

No line-level sort is needed: the counts are small integers, so the plan
aggregates once per (sku, month, count) with exact amount moments (partial
aggregation before the shuffle absorbs a hot SKU), finds the target with a
running sum over the few count values of each group, and reads the spread
off the matching aggregate row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.functions.clean import amount_units, parse_mdy, promo_count
from salesframe.functions.stats import units_sq, variance_from_units
from salesframe.sources.tables import order_lines

K = 5
# Largest number of rank values generated by one task when rank rows are
# materialised for a tie group.
RANK_CHUNK = 1 << 20


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Lines with their (sku, month) group and promotion count; lines without
    a SKU or a real order day belong to no group."""
    return lines.select(
        F.col("line_index").cast("bigint").alias("line_index"),
        F.col("sku"),
        F.month(parse_mdy(F.col("order_date"))).alias("month"),
        promo_count(F.col("promotion_ids")).alias("promo_count"),
        F.col("amount").cast("double").alias("amount"),
    ).where(F.col("sku").isNotNull() & F.col("month").isNotNull())


def _std_from_units(n, c1, c2):
    return F.round(F.sqrt(variance_from_units(n, c1, c2)), 4)


def count_moments(keyed: DataFrame) -> DataFrame:
    """Per (sku, month, promo_count): lines and exact amount moments."""
    units = amount_units(F.col("amount"))
    return keyed.groupBy("sku", "month", "promo_count").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(units).alias("n"),
        F.sum(units).alias("c1"),
        F.sum(units_sq(units)).alias("c2"),
    )


def with_targets(moments: DataFrame, k: int = K) -> DataFrame:
    """Adds group_lines, the running line count from the highest count down
    (``through``) and target_count to each (sku, month, promo_count) row."""
    grp = Window.partitionBy("sku", "month")
    desc = grp.orderBy(F.col("promo_count").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    m = moments.withColumn("through", F.sum("lines").over(desc)).withColumn(
        "group_lines", F.sum("lines").over(grp)
    )
    reaches_k = (F.col("through") >= F.lit(k)) & (F.col("through") - F.col("lines") < F.lit(k))
    is_target = reaches_k | ((F.col("group_lines") < F.lit(k)) & (F.col("promo_count") == F.min("promo_count").over(grp)))
    target = F.max(F.when(is_target, F.col("promo_count"))).over(grp)
    return m.withColumn("target_count", target)


def kth_promotion_target_of(lines: DataFrame, k: int = K) -> DataFrame:
    t = with_targets(count_moments(keyed_lines(lines)), k)
    return t.where(F.col("promo_count") == F.col("target_count")).select(
        "sku", "month", F.col("target_count").cast("int").alias("target_count"), "group_lines"
    )


def kth_promo_amount_stddev_of(lines: DataFrame, k: int = K) -> DataFrame:
    t = with_targets(count_moments(keyed_lines(lines)), k)
    hit = t.where(F.col("promo_count") == F.col("target_count"))
    return hit.select(
        "sku", "month", _std_from_units(F.col("n"), F.col("c1"), F.col("c2")).alias("std")
    )


def kth_promotion_rows_of(lines: DataFrame, k: int = K) -> DataFrame:
    """Lines whose count equals their group's target.  The per-group target
    table is joined back on (sku, month, count); a hot SKU makes that join
    skewed, which adaptive execution splits (skew-join handling)."""
    keyed = keyed_lines(lines)
    targets = kth_promotion_target_of(lines, k).select(
        "sku", "month", F.col("target_count").alias("promo_count")
    )
    return keyed.join(targets, ["sku", "month", "promo_count"]).select(
        "line_index", "sku", "month", "promo_count", "amount"
    )


def promotion_rank_of(lines: DataFrame, rank_chunk: int = RANK_CHUNK) -> DataFrame:
    """Rank rows of each (sku, month) group by promotion count, descending.

    Tied lines take consecutive ranks in any order, so the ranks of a tie
    group are the range after the lines of higher counts.  The ranges are
    generated from the per-count aggregate, split into chunks of at most
    ``rank_chunk`` values that are spread over tasks before being expanded,
    so a hot group never lands in one task.
    """
    moments = count_moments(keyed_lines(lines)).select("sku", "month", "promo_count", "lines")
    grp = Window.partitionBy("sku", "month")
    desc = grp.orderBy(F.col("promo_count").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranged = moments.withColumn("through", F.sum("lines").over(desc)).withColumn(
        "group_lines", F.sum("lines").over(grp)
    ).withColumn("first_rank", F.col("through") - F.col("lines") + F.lit(1))
    chunks = ranged.withColumn(
        "chunk",
        F.explode(F.sequence(F.lit(0).cast("bigint"),
                             F.floor((F.col("lines") - F.lit(1)) / F.lit(rank_chunk)).cast("bigint"))),
    ).withColumn("lo", F.col("first_rank") + F.col("chunk") * F.lit(rank_chunk)).withColumn(
        "hi", F.least(F.col("lo") + F.lit(rank_chunk - 1), F.col("through"))
    )
    spread = chunks.repartition("sku", "month", "promo_count", "chunk")
    return spread.select(
        "sku",
        "month",
        F.explode(F.sequence(F.col("lo").cast("int"), F.col("hi").cast("int"))).alias("row_rank"),
        "promo_count",
        "group_lines",
    )


def amount_stddev_by_sku_month_of(lines: DataFrame) -> DataFrame:
    units = amount_units(F.col("amount"))
    grouped = keyed_lines(lines).groupBy("sku", "month").agg(
        F.count(units).alias("amounts"),
        F.sum(units).alias("c1"),
        F.sum(units_sq(units)).alias("c2"),
    )
    return grouped.select(
        "sku", "month", "amounts",
        _std_from_units(F.col("amounts"), F.col("c1"), F.col("c2")).alias("std"),
    )


def kth_promo_amount_stddev(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount spread at the k-th highest promotion count per SKU and month."""
    return kth_promo_amount_stddev_of(order_lines(spark, base_dir))


def kth_promotion_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotion count of the k-th line of each SKU-month group."""
    return kth_promotion_target_of(order_lines(spark, base_dir))


def kth_promotion_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines tied at their group's k-th highest promotion count."""
    return kth_promotion_rows_of(order_lines(spark, base_dir))


def promotion_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descending promotion-count ranks within SKU-month groups."""
    return promotion_rank_of(order_lines(spark, base_dir))


def amount_stddev_by_sku_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population standard deviation of amounts per SKU and month."""
    return amount_stddev_by_sku_month_of(order_lines(spark, base_dir))
