"""Best-selling size reports.

The trailing-window report answers, per state and day, which size sold most
over the preceding days.  High-volume states (more bought lines than
``threshold``) use a short window, the rest a long one.  The plan is:

1. scan order lines, keep bought lines and aggregate them per
   (state, day, size) with exact amount moments (partial aggregation runs
   before the shuffle, so the shuffle carries one row per key and task);
2. derive each state's width from the same aggregate (lines with an
   unreadable date count toward the threshold but feed no window);
3. spread each daily row over the window dates it feeds and re-aggregate;
4. per (state, window date) keep the sizes with the most quantity; where
   several tie, the lowest exact amount variance decides, then size chart
   order, then size text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.functions.clean import (
    amount_units,
    is_bought,
    norm_size,
    norm_state,
    parse_mdy,
    size_rank,
    trim_ctl,
)
from salesframe.functions.stats import (
    units_sq,
    exact_variance_key,
    variance_from_units,
)
from salesframe.operators.best import pick_min_by
from salesframe.operators.trailing import spread_to_trailing_dates
from salesframe.plans import reference_sql
from salesframe.sources.tables import order_lines

THRESHOLD = 10000
SHORT_WIDTH = 5
LONG_WIDTH = 10


def bought_lines(lines: DataFrame) -> DataFrame:
    """Bought lines with normalised state and size and the parsed order day."""
    bought = is_bought(F.col("status"), F.col("qty"), F.col("amount"), F.col("ship_state"))
    return lines.where(bought).select(
        F.col("line_index").cast("bigint").alias("line_index"),
        norm_state(F.col("ship_state")).alias("state"),
        parse_mdy(F.col("order_date")).alias("order_date"),
        norm_size(F.col("size")).alias("size"),
        F.col("qty").cast("int").alias("qty"),
        F.col("amount").cast("double").alias("amount"),
    )


def daily_units(bought: DataFrame) -> DataFrame:
    """Per (state, day, size): quantity, line count and exact amount moments.
    The day may be NULL (unreadable date) so the state totals stay whole."""
    units = amount_units(F.col("amount"))
    return bought.groupBy("state", "order_date", "size").agg(
        F.sum(F.col("qty").cast("bigint")).alias("qty_sum"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("amount")).alias("amount_sum"),
        F.sum(F.col("amount") * F.col("amount")).alias("amount_sq_sum"),
        F.sum(units).alias("c1"),
        F.sum(units_sq(units)).alias("c2"),
    )


def _width(lines_col: str, threshold: int, short: int, long: int):
    return F.when(F.col(lines_col) > F.lit(threshold), F.lit(short)).otherwise(
        F.lit(long)
    ).cast("int")


def window_widths_of(lines: DataFrame, threshold: int = THRESHOLD,
                     short: int = SHORT_WIDTH, long: int = LONG_WIDTH) -> DataFrame:
    counts = bought_by_state_of(lines)
    return counts.select(
        "state", "bought_lines", _width("bought_lines", threshold, short, long).alias("width")
    )


def bought_by_state_of(lines: DataFrame) -> DataFrame:
    return bought_lines(lines).groupBy("state").agg(F.count(F.lit(1)).alias("bought_lines"))


def daily_size_moments_of(lines: DataFrame) -> DataFrame:
    daily = daily_units(bought_lines(lines))
    return daily.where(F.col("order_date").isNotNull()).select(
        "state", "order_date", "size", "qty_sum", "amount_sum", "amount_sq_sum", "lines"
    )


def _trailing_units(lines: DataFrame, threshold: int, short: int, long: int) -> DataFrame:
    return trailing_from_daily(daily_units(bought_lines(lines)), threshold, short, long)


def trailing_from_daily(daily: DataFrame, threshold: int, short: int, long: int) -> DataFrame:
    """Trailing-window sums per (state, window_date, size) from per-day sums
    (the rows with a NULL day count toward the state's width only)."""
    per_state = Window.partitionBy("state")
    widened = daily.withColumn("state_lines", F.sum("lines").over(per_state)).withColumn(
        "width", _width("state_lines", threshold, short, long)
    ).where(F.col("order_date").isNotNull())
    spread = spread_to_trailing_dates(widened, "order_date", "width")
    return spread.groupBy("state", "window_date", "size").agg(
        F.sum("qty_sum").alias("qty_sum"),
        F.sum("lines").alias("lines"),
        F.sum("c1").alias("c1"),
        F.sum("c2").alias("c2"),
    )


def trailing_window_size_moments_of(lines: DataFrame, threshold: int = THRESHOLD,
                                    short: int = SHORT_WIDTH,
                                    long: int = LONG_WIDTH) -> DataFrame:
    t = _trailing_units(lines, threshold, short, long)
    return t.select(
        "state",
        "window_date",
        "size",
        "qty_sum",
        variance_from_units(F.col("lines"), F.col("c1"), F.col("c2")).alias("amount_var_pop"),
        "lines",
    )


def _best_sizes(per_size: DataFrame, group: list[str]) -> DataFrame:
    """The best size of each group, from quantity and amount moments per size.
    The exact variance is computed only where sizes tie on quantity."""
    own = Window.partitionBy(*group)
    most = per_size.withColumn("place", F.rank().over(own.orderBy(F.desc("qty_sum")))).where("place = 1")
    tied = F.count(F.lit(1)).over(own) > 1
    most = most.withColumn("tied", tied)
    variance = F.when(F.col("tied"), exact_variance_key(F.col("lines"), F.col("c1"), F.col("c2")))
    return pick_min_by(most, group, [variance, size_rank(F.col("size")), F.col("size")], ["size", "qty_sum"])


def best_size_by_window_of(lines: DataFrame, threshold: int = THRESHOLD,
                           short: int = SHORT_WIDTH, long: int = LONG_WIDTH) -> DataFrame:
    return best_size_from_daily(daily_units(bought_lines(lines)), threshold, short, long)


def best_size_from_daily(daily: DataFrame, threshold: int = THRESHOLD,
                         short: int = SHORT_WIDTH, long: int = LONG_WIDTH) -> DataFrame:
    """The best-size report from per-day sums with exact amount moments."""
    t = trailing_from_daily(daily, threshold, short, long)
    return _best_sizes(t, ["state", "window_date"]).select("state", "window_date", F.col("size").alias("best_size"))


def best_size_changes_of(report: DataFrame) -> DataFrame:
    """Rows of a best-size report where a state's best size differs from its
    previous reported window date (the first date of each state included),
    with the size it replaced.  The window runs per state over at most one
    row per day, so no task holds more than a state's calendar."""
    previous = F.lag("best_size").over(Window.partitionBy("state").orderBy("window_date"))
    return report.withColumn("previous_size", previous).where(
        F.col("previous_size").isNull() | (F.col("previous_size") != F.col("best_size"))
    )


# DuckDB statement for best_size_changes: the best-size report, compared
# with each state's previous reported window date.
BEST_SIZE_CHANGES_SQL = f"""
WITH report AS (
{reference_sql("best_size_by_window")}
),
lagged AS (
  SELECT state, window_date, best_size,
         lag(best_size) OVER (PARTITION BY state ORDER BY window_date) AS previous_size
  FROM report
)
SELECT state, window_date, best_size, previous_size
FROM lagged
WHERE previous_size IS NULL OR previous_size <> best_size
"""


def size_share_by_state_month_of(lines: DataFrame) -> DataFrame:
    """Per normalised state, month of year and size, the bought quantity and
    its share of the state-month's bought quantity (lines with an unreadable
    day left out).  The share's denominator is a window over the per-size
    rows of one state-month, a handful of rows, after the aggregation."""
    per_size = bought_lines(lines).where(F.col("order_date").isNotNull()).groupBy(
        "state", F.month("order_date").alias("month"), "size"
    ).agg(F.sum(F.col("qty").cast("bigint")).alias("qty_sum"))
    total = F.sum("qty_sum").over(Window.partitionBy("state", "month"))
    return per_size.withColumn("qty_share", F.col("qty_sum") / total)


# DuckDB statement for size_share_by_state_month, over the bought lines.
SIZE_SHARE_SQL = f"""
WITH b AS (
{reference_sql("bought_rows")}
),
g AS (
  SELECT state, month(order_date) AS month, size, sum(qty) AS qty_sum
  FROM b WHERE order_date IS NOT NULL
  GROUP BY state, month(order_date), size
)
SELECT state, month, size, qty_sum, qty_sum / sum(qty_sum) OVER (PARTITION BY state, month) AS qty_share
FROM g
"""


def style_size_curve_of(lines: DataFrame) -> DataFrame:
    """Per style (trimmed, NULL as empty) and size, the bought quantity over
    the whole input and its share of the style's bought quantity: the size
    curve of each style.  The share's denominator is a window over one
    style's few size rows, after the aggregation."""
    bought = is_bought(F.col("status"), F.col("qty"), F.col("amount"), F.col("ship_state"))
    per_size = lines.where(bought).groupBy(
        F.coalesce(trim_ctl(F.col("style")), F.lit("")).alias("style"),
        norm_size(F.col("size")).alias("size"),
    ).agg(F.sum(F.col("qty").cast("bigint")).alias("qty_sum"))
    total = F.sum("qty_sum").over(Window.partitionBy("style"))
    return per_size.withColumn("qty_share", F.col("qty_sum") / total)


def best_size_by_state_of(lines: DataFrame) -> DataFrame:
    """Per state over the whole input (every bought line, whatever its day),
    the size with the most quantity, with the window report's tie-breaks:
    one aggregation per (state, size), then the pick per state."""
    units = amount_units(F.col("amount"))
    per_size = bought_lines(lines).groupBy("state", "size").agg(
        F.sum(F.col("qty").cast("bigint")).alias("qty_sum"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(units).alias("c1"),
        F.sum(units_sq(units)).alias("c2"),
    )
    return _best_sizes(per_size, ["state"]).select("state", F.col("size").alias("best_size"), "qty_sum")


def median_qty_by_state_of(lines: DataFrame) -> DataFrame:
    """Exact median quantity per state.  ``percentile`` keeps a frequency map
    of distinct values, so memory is bounded by the few distinct quantities,
    not by the size of the state."""
    return bought_lines(lines).groupBy("state").agg(
        F.percentile(F.col("qty"), F.lit(0.5)).cast("double").alias("median_qty")
    )


def bought_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bought sale-report lines, one row each (repeats kept)."""
    return bought_lines(order_lines(spark, base_dir))


def bought_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of bought lines per normalised state."""
    return bought_by_state_of(order_lines(spark, base_dir))


def window_widths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bought-line count per state and the trailing-window width it implies."""
    return window_widths_of(order_lines(spark, base_dir))


def daily_size_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity total and amount moments per state, day and size."""
    return daily_size_moments_of(order_lines(spark, base_dir))


def trailing_window_size_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity total and amount variance per state, window date and size."""
    return trailing_window_size_moments_of(order_lines(spark, base_dir))


def best_size_by_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-selling size per state and day over the trailing window."""
    return best_size_by_window_of(order_lines(spark, base_dir))


def best_size_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-selling size per state over the whole input."""
    return best_size_by_state_of(order_lines(spark, base_dir))


def median_qty_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median bought quantity per normalised state."""
    return median_qty_by_state_of(order_lines(spark, base_dir))


def best_size_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a state's trailing-window best size changes."""
    return best_size_changes_of(best_size_by_window_of(order_lines(spark, base_dir)))


def size_share_by_state_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bought quantity and its share per state, month and size."""
    return size_share_by_state_month_of(order_lines(spark, base_dir))


def style_size_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bought quantity and its share per style and size."""
    return style_size_curve_of(order_lines(spark, base_dir))
