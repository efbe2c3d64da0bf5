"""Reference views of the sale-report lines: canonical typed columns,
promotion-list and size lookups, state spellings, order-date parsing and
the quarantine of unreadable order dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.clean import (
    is_bought,
    norm_size,
    norm_state,
    parse_mdy,
    promo_count,
    promo_count_excluding,
    promo_tokens,
    real_amount,
    text_month,
    trim_ctl,
)
from salesframe.plans.best_size import LONG_WIDTH, SHORT_WIDTH, THRESHOLD, bought_lines
from salesframe.session import run_dir
from salesframe.session import small_table
from salesframe.sources.tables import SIZE_CHART, order_lines, read_table

NEEDLE = "amazon"


def canonical_lines(lines: DataFrame) -> DataFrame:
    day = parse_mdy(F.col("order_date"))
    return lines.select(
        F.col("line_index").cast("bigint").alias("line_index"),
        "order_id",
        day.alias("order_date"),
        F.month(day).alias("month"),
        "status",
        "fulfilment",
        F.col("ship_service_level").alias("service_level"),
        "style",
        "sku",
        "size",
        "courier_status",
        F.col("qty").cast("int").alias("qty"),
        real_amount(F.col("amount")).alias("amount"),
        F.col("ship_city").alias("city"),
        F.col("ship_state").alias("state"),
        promo_tokens(F.col("promotion_ids")).alias("promotion_ids"),
        "exported_at",
    )


def promotion_counts_of(lines: DataFrame, needle: str = NEEDLE) -> DataFrame:
    lists = lines.where(F.col("promotion_ids").isNotNull()).select("promotion_ids").distinct()
    return lists.select(
        "promotion_ids",
        promo_count(F.col("promotion_ids")).alias("all_tokens"),
        promo_count_excluding(F.col("promotion_ids"), needle).cast("int").alias("valid_tokens"),
    )


def promotion_funding_mix_of(lines: DataFrame, needle: str = NEEDLE) -> DataFrame:
    """Per month of year and per number of platform-funded and seller-funded
    promotion tokens: lines, lines with a real amount, and their amount
    total (summed as exact decimals).  A token naming ``needle`` in any
    letter case is platform-funded; a line without a list has 0 and 0; lines
    whose order day cannot be read form the NULL month, so the totals stay
    whole.  One hash aggregation over a handful of small integer keys."""
    seller = F.coalesce(promo_count_excluding(F.col("promotion_ids"), needle), F.lit(0))
    platform = promo_count(F.col("promotion_ids")) - seller
    amount = real_amount(F.col("amount"))
    keyed = lines.select(
        F.month(parse_mdy(F.col("order_date"))).alias("month"),
        platform.cast("int").alias("platform_tokens"),
        seller.cast("int").alias("seller_tokens"),
        amount.alias("amount"),
    )
    return keyed.groupBy("month", "platform_tokens", "seller_tokens").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("amount").alias("amounts"),
        F.sum(F.col("amount").cast("decimal(38,4)")).cast("double").alias("amount_sum"),
    )


def size_ordinals_of(lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Line count per trimmed size with its size-chart rank.  Lines are
    counted before the (tiny) chart is joined, so the join sees one row per
    distinct size."""
    counts = lines.groupBy(norm_size(F.col("size")).alias("size")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    unknown = chart.agg((F.max("size_rank") + 1).alias("r")).first()["r"]
    ranked = counts.join(chart.select("size", "size_rank"), "size", "left")
    return ranked.select(
        "size",
        F.coalesce(F.col("size_rank"), F.lit(unknown)).cast("int").alias("size_rank"),
        "lines",
    )


def state_spellings_of(lines: DataFrame) -> DataFrame:
    counts = lines.where(F.col("ship_state").isNotNull()).groupBy("ship_state").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return counts.select(
        "ship_state",
        trim_ctl(F.col("ship_state")).alias("trimmed"),
        norm_state(F.col("ship_state")).alias("normalized"),
        "lines",
    )


def width_lookup_of(lines: DataFrame, threshold: int = THRESHOLD,
                    short: int = SHORT_WIDTH, long: int = LONG_WIDTH) -> DataFrame:
    """Each bought line with its state's window width.  The lookup holds only
    high-volume states; it has at most one row per state and is joined to
    the lines as a written table, whose size Spark knows from the start."""
    bought = bought_lines(lines)
    lookup = bought.groupBy("state").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > F.lit(threshold)
    ).select("state", F.lit(short).alias("lookup_width"))
    joined = bought.join(small_table(lookup, "window-widths"), "state", "left")
    return joined.select(
        "line_index",
        "state",
        F.coalesce(F.col("lookup_width"), F.lit(long)).cast("int").alias("width"),
    )


def approx_amount_quantiles_of(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    bought = bought_lines(lines)
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    out = bought.groupBy("state").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return out.select("state", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def order_date_parse_of(lines: DataFrame) -> DataFrame:
    texts = lines.where(F.col("order_date").isNotNull()).select("order_date").distinct()
    day = parse_mdy(F.col("order_date"))
    return texts.select(
        "order_date",
        day.alias("order_date_value"),
        F.month(day).alias("month"),
        text_month(F.col("order_date")).alias("text_month"),
        F.date_format(day, "MM-dd-yy").alias("formatted"),
    )


def order_date_reject_lines(lines: DataFrame) -> DataFrame:
    bad = F.col("order_date").isNotNull() & parse_mdy(F.col("order_date")).isNull()
    return lines.where(bad).select(
        F.col("line_index").cast("bigint").alias("line_index"), "order_id", "order_date"
    )


def quarantine(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def order_lines_canonical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed canonical projection of every sale-report line."""
    return canonical_lines(order_lines(spark, base_dir))


def promotion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts per distinct promotion list."""
    return promotion_counts_of(order_lines(spark, base_dir))


def promotion_funding_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and amounts per month by platform- and seller-funded promotion counts."""
    return promotion_funding_mix_of(order_lines(spark, base_dir))


def size_ordinals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size-chart rank and line count per trimmed size."""
    return size_ordinals_of(order_lines(spark, base_dir), read_table(spark, base_dir, SIZE_CHART))


def state_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw state spellings with their trimmed and normalised forms."""
    return state_spellings_of(order_lines(spark, base_dir))


def width_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window width attached to each bought line."""
    return width_lookup_of(order_lines(spark, base_dir))


def approx_amount_quantiles_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of bought amounts per state."""
    return approx_amount_quantiles_of(order_lines(spark, base_dir))


def order_date_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each distinct order-date text is read."""
    return order_date_parse_of(order_lines(spark, base_dir))


def order_date_rejects(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Lines with an unreadable order date, written to a quarantine table
    (a new folder under the shared folder unless ``quarantine_dir`` is given)
    and returned as read back from it."""
    target = quarantine_dir or run_dir(spark, "quarantine/order_date_rejects")
    return quarantine(order_date_reject_lines(order_lines(spark, base_dir)), target)
