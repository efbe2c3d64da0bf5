"""Expected demand per style and state for the weeks ahead.

Most pairs of a style and a state sell a few pieces a year, too few for a model
of their own.  So the total is forecast for each week, and shared out by what
each pair, its style and its state have sold.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.clean import is_bought, norm_state, parse_mdy, trim_ctl
from salesframe.session import written
from salesframe.sources.tables import order_lines

#: The first day to forecast, and how many weeks from there on.
CUTOFF, WEEKS = date(2026, 1, 1), 8
#: Weeks whose mean is the present level.
LEVEL_WEEKS = 8
#: Weeks after which a sale counts half as much for a pair's share.
HALF_LIFE = 26
#: Pieces that the style's and the state's share weigh against a pair's own sales.
PRIOR_QTY = 10
YEAR = 52


def weekly_totals(sold: dict[int, float], weeks: int = WEEKS) -> list[float]:
    """Forecast of each week's total from those before it, by week number (the
    last one is -1): the present level, times what the same week a year ago was
    of the level then.  Without sales a year ago the level stays as it is."""
    mean = lambda first, last: sum(sold.get(w, 0) for w in range(first, last + 1)) / (last - first + 1)
    level, year_ago = mean(-LEVEL_WEEKS, -1), mean(-LEVEL_WEEKS - YEAR, -1 - YEAR)
    known = year_ago > 0 and min(sold) <= -LEVEL_WEEKS - YEAR
    # a week's neighbours even out chance
    return [level * mean(w - YEAR - 1, min(w - YEAR + 1, -1)) / year_ago if known and w < YEAR else level for w in range(weeks)]


def demand_forecast_of(lines: DataFrame, cutoff: date = CUTOFF, weeks: int = WEEKS) -> DataFrame:
    """Expected quantity per week for every pair of style and state that bought
    something before ``cutoff``.  Later lines change nothing."""
    bought = lines.where(is_bought(F.col("status"), F.col("qty"), F.col("amount"), F.col("ship_state")))
    week = F.floor(F.date_diff(parse_mdy(F.col("order_date")), F.lit(cutoff)) / 7).cast("int")
    past = bought.select(trim_ctl(F.col("style")).alias("style"), norm_state(F.col("ship_state")).alias("state"), week.alias("week"), "qty")
    past = past.where((F.col("style") != "") & (F.col("week") < 0)).groupBy("style", "state", "week").agg(F.sum("qty").alias("qty"))
    past = written(past, "weekly-demand")
    # one row for each week
    sold = {r["week"]: float(r["qty"]) for r in past.groupBy("week").agg(F.sum("qty").alias("qty")).collect()}
    totals = weekly_totals(sold, weeks) if sold else []

    faded = F.sum(F.col("qty") * F.pow(F.lit(0.5), -F.col("week") / F.lit(float(HALF_LIFE))))
    pairs = past.groupBy("style", "state").agg(faded.alias("own"))
    total, n = pairs.agg(F.sum("own"), F.count(F.lit(1))).first()
    of = lambda key: past.groupBy(key).agg(faded.alias(f"of_{key}"))
    prior = F.lit(float(PRIOR_QTY * n))
    chance = F.col("of_style") * F.col("of_state") / F.lit((total or 1.0) ** 2)
    share = (F.col("own") + prior * chance) / (F.lit(total or 1.0) + prior)
    ahead = F.array(*(F.struct(F.date_add(F.lit(cutoff), 7 * w).alias("week_start"), F.lit(t).alias("total")) for w, t in enumerate(totals)))
    ahead = ahead.cast("array<struct<week_start: date, total: double>>")
    return pairs.join(of("style"), "style").join(of("state"), "state").select("style", "state", share.alias("share"), F.inline(ahead)).select(
        "style", "state", "week_start", (F.col("share") * F.col("total")).alias("expected_qty"))


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected quantity per style, state and week for the weeks ahead."""
    return demand_forecast_of(order_lines(spark, base_dir))
