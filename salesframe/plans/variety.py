"""Style-variety reports: how many distinct large-size SKUs each style sells.

Lines of extra-large sizes (a size containing ``XL`` other than ``XL``
itself) or free size are kept regardless of status.  The month is the
leading field of the order-date text, year ignored.  Distinct SKUs are
counted per (month, state, style) by a two-level aggregation (dedupe on the
full key, then count), which partially aggregates before each shuffle and
so survives a style holding a large share of all lines.  The median over
styles is exact: ``percentile`` keeps a frequency map of distinct counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.clean import is_blank, text_month, trim_ctl
from salesframe.sources.tables import order_lines


def _is_extended_size(size) -> object:
    s = trim_ctl(size)
    return F.coalesce((s.contains("XL") & (s != F.lit("XL"))) | (s == F.lit("Free")), F.lit(False))


def extended_size_lines(lines: DataFrame) -> DataFrame:
    """Extra-large and free-size lines with a state, keyed by month text,
    trimmed state, style and SKU (NULL style or SKU read as empty)."""
    kept = lines.where(~is_blank(F.col("ship_state")) & _is_extended_size(F.col("size")))
    keyed = kept.select(
        F.col("line_index").cast("bigint").alias("line_index"),
        text_month(F.col("order_date")).alias("month"),
        trim_ctl(F.col("ship_state")).alias("state"),
        F.coalesce(trim_ctl(F.col("style")), F.lit("")).alias("style"),
        F.coalesce(trim_ctl(F.col("sku")), F.lit("")).alias("sku"),
    )
    return keyed.where(F.col("month").isNotNull())


def style_variety_of(lines: DataFrame) -> DataFrame:
    keyed = extended_size_lines(lines)
    distinct_keys = keyed.select("month", "state", "style", "sku").distinct()
    return distinct_keys.groupBy("month", "state", "style").agg(
        F.count(F.lit(1)).alias("skus")
    )


def median_style_variety_of(lines: DataFrame) -> DataFrame:
    counts = style_variety_of(lines)
    return counts.groupBy("month", "state").agg(
        F.percentile(F.col("skus"), F.lit(0.5)).cast("double").alias("median_variety")
    )


def approx_style_variety_of(lines: DataFrame) -> DataFrame:
    """Theta-sketch estimate of distinct SKUs per (month, state, style): one
    aggregation with sketches of bounded size, exact while a group has no more
    SKUs than its sketch has entries."""
    keyed = extended_size_lines(lines)
    # the sketch passes over empty text, but an empty SKU counts
    sketch = F.theta_sketch_agg(F.concat(F.lit("s"), F.col("sku")))
    return keyed.groupBy("month", "state", "style").agg(F.theta_sketch_estimate(sketch).alias("skus_estimate"))


def approx_median_style_variety_of(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median over styles by the Greenwald-Khanna sketch of
    ``percentile_approx``: the answer is one of the counts and its rank is
    within ``1 / accuracy`` of the middle."""
    counts = style_variety_of(lines)
    return counts.groupBy("month", "state").agg(
        F.percentile_approx("skus", 0.5, accuracy).cast("double")
        .alias("approx_median")
    )


def extended_size_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extra-large and free-size lines with the keys of the variety report."""
    return extended_size_lines(order_lines(spark, base_dir))


def style_variety(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct large-size SKUs per month, state and style."""
    return style_variety_of(order_lines(spark, base_dir))


def median_style_variety(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median over styles of the distinct large-size SKU count, per month and state."""
    return median_style_variety_of(order_lines(spark, base_dir))


def approx_style_variety(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based estimate of the distinct large-size SKUs per style."""
    return approx_style_variety_of(order_lines(spark, base_dir))


def approx_median_style_variety(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median of the sketch-based style variety per month and state."""
    return approx_median_style_variety_of(order_lines(spark, base_dir))
