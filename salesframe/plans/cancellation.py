"""Cancellation rates of heavily promoted, low-priced Standard lines.

A state's price baseline is the mean amount of its merchant-fulfilled,
courier-shipped lines.  Candidates are Standard-service lines with at least
``min_promos`` promotions that the platform does not fund (a token naming
``needle`` in any letter case is platform-funded).  Candidates priced
strictly below their state's baseline are grouped by city.

The baseline table has one row per distinct state text.  It is written first,
so Spark knows its size and broadcasts it under its own limit before any line
is shuffled on its state; the comparison against the mean
is done exactly as ``amount * n < sum`` on decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.clean import promo_count_excluding, promo_tokens, real_amount
from salesframe.session import small_table
from salesframe.sources.tables import order_lines

MIN_PROMOS = 3
NEEDLE = "amazon"
_MONEY = "decimal(38,4)"


def merchant_shipped_lines(lines: DataFrame) -> DataFrame:
    amount = real_amount(F.col("amount"))
    kept = lines.where(
        (F.col("fulfilment") == "Merchant")
        & (F.col("courier_status") == "Shipped")
        & amount.isNotNull()
    )
    return kept.select(
        F.col("line_index").cast("bigint").alias("line_index"),
        "ship_state",
        amount.alias("amount"),
    )


def _baseline_sums(lines: DataFrame) -> DataFrame:
    return merchant_shipped_lines(lines).groupBy("ship_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("amount").cast(_MONEY)).alias("amount_dec_sum"),
        F.avg("amount").alias("baseline"),
    )


def state_baseline_of(lines: DataFrame) -> DataFrame:
    return _baseline_sums(lines).select("ship_state", "baseline", "lines")


def promoted_standard_lines(lines: DataFrame, min_promos: int = MIN_PROMOS,
                            needle: str = NEEDLE) -> DataFrame:
    valid = promo_count_excluding(F.col("promotion_ids"), needle)
    kept = lines.where(
        (F.col("ship_service_level") == "Standard") & F.col("promotion_ids").isNotNull()
    ).withColumn("valid_promos", valid.cast("int")).where(F.col("valid_promos") >= min_promos)
    return kept.select(
        F.col("line_index").cast("bigint").alias("line_index"),
        "ship_state",
        "ship_city",
        "status",
        real_amount(F.col("amount")).alias("amount"),
        "valid_promos",
    )


def below_baseline_lines(lines: DataFrame, min_promos: int = MIN_PROMOS,
                         needle: str = NEEDLE) -> DataFrame:
    cand = promoted_standard_lines(lines, min_promos, needle).where(
        F.col("ship_state").isNotNull() & F.col("amount").isNotNull()
    )
    base = small_table(_baseline_sums(lines).where(F.col("ship_state").isNotNull()), "state-baseline")
    joined = cand.join(base, "ship_state")
    below = (F.col("amount").cast(_MONEY) * F.col("lines").cast("decimal(20,0)")) < F.col(
        "amount_dec_sum"
    )
    return joined.where(below).select(
        "line_index", "ship_state", "ship_city", "status", "amount", "baseline"
    )


def city_rates(kept: DataFrame) -> DataFrame:
    """Per city, 100 * cancelled kept lines / kept lines."""
    cancelled = F.when(F.col("status") == "Cancelled", F.lit(1)).otherwise(F.lit(0))
    return kept.groupBy("ship_city").agg(
        (F.lit(100.0) * F.sum(cancelled) / F.count(F.lit(1))).alias("cancelled_pct")
    )


def city_cancellation_rate_of(lines: DataFrame, min_promos: int = MIN_PROMOS,
                              needle: str = NEEDLE) -> DataFrame:
    return city_rates(below_baseline_lines(lines, min_promos, needle))


def city_cancellation_counts_of(lines: DataFrame, min_promos: int = MIN_PROMOS,
                                needle: str = NEEDLE) -> DataFrame:
    """City cancellation rates with the kept and cancelled line counts
    behind each percentage."""
    cancelled = F.when(F.col("status") == "Cancelled", F.lit(1)).otherwise(F.lit(0))
    return below_baseline_lines(lines, min_promos, needle).groupBy("ship_city").agg(
        F.count(F.lit(1)).alias("kept_lines"),
        F.sum(cancelled).cast("bigint").alias("cancelled_lines"),
        (F.lit(100.0) * F.sum(cancelled) / F.count(F.lit(1))).alias("cancelled_pct"),
    )


def cancellation_rate_by_promotion_of(lines: DataFrame) -> DataFrame:
    """Per promotion token (lists split on commas, empty tokens skipped, a
    token repeated in one list counted once for that line): the lines
    carrying it, how many of them are Cancelled, and the percentage.

    Each line fans out to its own distinct tokens (a list holds a few), and
    the counts combine on the map side, so a token carried by most lines
    never gathers its lines in one task."""
    tokens = F.array_distinct(promo_tokens(F.col("promotion_ids")))
    exploded = lines.where(F.col("promotion_ids").isNotNull()).select(
        F.explode(tokens).alias("promotion"),
        F.when(F.col("status") == "Cancelled", F.lit(1)).otherwise(F.lit(0)).alias("cancelled"),
    ).where(F.col("promotion") != "")
    return exploded.groupBy("promotion").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("cancelled").cast("bigint").alias("cancelled_lines"),
        (F.lit(100.0) * F.sum("cancelled") / F.count(F.lit(1))).alias("cancelled_pct"),
    )


def cancelled_pct_by_state_of(lines: DataFrame) -> DataFrame:
    cancelled = F.when(F.col("status") == "Cancelled", F.lit(1)).otherwise(F.lit(0))
    return lines.groupBy("ship_state").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.lit(100.0) * F.sum(cancelled) / F.count(F.lit(1))).alias("cancelled_pct"),
    )


def merchant_shipped_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant-fulfilled, courier-shipped lines with an amount."""
    return merchant_shipped_lines(order_lines(spark, base_dir))


def state_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean merchant-shipped amount per raw state."""
    return state_baseline_of(order_lines(spark, base_dir))


def promoted_standard_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard lines with enough promotions not funded by the platform."""
    return promoted_standard_lines(order_lines(spark, base_dir))


def below_baseline_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promoted Standard lines priced below their state's baseline."""
    return below_baseline_lines(order_lines(spark, base_dir))


def city_cancellation_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancelled percentage per city among promoted low-priced Standard lines."""
    return city_cancellation_rate_of(order_lines(spark, base_dir))


def city_cancellation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept lines, cancelled lines and cancelled percentage per city."""
    return city_cancellation_counts_of(order_lines(spark, base_dir))


def cancellation_rate_by_promotion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and cancelled percentage per promotion token."""
    return cancellation_rate_by_promotion_of(order_lines(spark, base_dir))


def cancelled_pct_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancelled percentage of all lines per raw state."""
    return cancelled_pct_by_state_of(order_lines(spark, base_dir))


def city_role_counts(lines: DataFrame, min_promos: int = MIN_PROMOS, needle: str = NEEDLE) -> DataFrame:
    """Line counts and amount totals per (role, ship_state, ship_city, amount, cancelled).

    Role ``base`` sums up the merchant-shipped lines behind a state's
    baseline in one row (city, status and single amounts dropped), role
    ``cand`` the promoted Standard candidates.  The counts are additive, so they can be kept up to date as
    lines arrive, and :func:`city_rates_from_role_counts` re-judges every
    candidate against the baseline of the moment."""
    amount = real_amount(F.col("amount"))
    is_base = (F.col("fulfilment") == "Merchant") & (F.col("courier_status") == "Shipped") & amount.isNotNull()
    is_cand = (
        (F.col("ship_service_level") == "Standard") & F.col("promotion_ids").isNotNull()
        & (promo_count_excluding(F.col("promotion_ids"), needle) >= min_promos)
        & F.col("ship_state").isNotNull() & amount.isNotNull()
    )
    cancelled = F.coalesce(F.col("status") == "Cancelled", F.lit(False))
    base = F.struct(F.lit("base").alias("role"), F.lit(None).cast("string").alias("ship_city"),
                    F.lit(None).cast("double").alias("amount"), F.lit(False).alias("cancelled"))
    cand = F.struct(F.lit("cand").alias("role"), F.col("ship_city").alias("ship_city"),
                    amount.alias("amount"), cancelled.alias("cancelled"))
    roles = F.filter(F.array(F.when(is_base, base), F.when(is_cand, cand)), lambda r: r.isNotNull())
    exploded = lines.select("ship_state", amount.cast(_MONEY).alias("money"), F.explode(roles).alias("r"))
    return exploded.groupBy(
        F.col("r.role").alias("role"), "ship_state", F.col("r.ship_city").alias("ship_city"),
        F.col("r.amount").alias("amount"), F.col("r.cancelled").alias("cancelled"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("money").alias("amount_sum"))


def city_rates_from_role_counts(counts: DataFrame) -> DataFrame:
    """City cancellation rates from :func:`city_role_counts`."""
    base = counts.where((F.col("role") == "base") & F.col("ship_state").isNotNull()).select(
        "ship_state", F.col("n").alias("lines"), F.col("amount_sum").alias("amount_dec_sum")
    )
    cand = counts.where(F.col("role") == "cand")
    joined = cand.join(base, "ship_state")
    below = (F.col("amount").cast(_MONEY) * F.col("lines").cast("decimal(20,0)")) < F.col("amount_dec_sum")
    kept = joined.where(below)
    cancelled = F.when(F.col("cancelled"), F.col("n")).otherwise(F.lit(0))
    return kept.groupBy("ship_city").agg(
        (F.lit(100.0) * F.sum(cancelled) / F.sum("n")).alias("cancelled_pct")
    )
