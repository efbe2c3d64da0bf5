"""Promotions that are often stacked on one order line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.clean import promo_tokens, trim_ctl
from salesframe.session import written
from salesframe.sources.tables import order_lines

#: Percent of all promoted lines that carry a reported combination.
MIN_PCT = 1.0


def _longer(state: DataFrame, name: Callable[[Column], Column]) -> DataFrame:
    """Each row's set with one more of its remaining names, and what remains after that."""
    more = F.transform("rest", lambda n, i: F.struct(name(n).alias("promotions"), F.slice("rest", i + 2, F.size("rest")).alias("rest")))
    found = state.select(F.explode(more).alias("set"), "lines", "cancelled").select("set.*", "lines", "cancelled")
    return found.groupBy("promotions", "rest").agg(F.sum("lines").alias("lines"), F.sum("cancelled").alias("cancelled"))


def promotion_combinations_of(lines: DataFrame, min_pct: float = MIN_PCT) -> DataFrame:
    """Every set of two or more promotions that at least ``min_pct`` percent of
    all promoted lines carry together, with the cancelled share of those lines.

    Lines keep only their frequent promotions, and those that then look alike are
    counted as one.  Sets grow by one name at a time, in code point order, from
    the frequent ones of the size before; rows that share a set and the names
    left to add to it are counted as one again."""
    names = F.array_distinct(F.filter(F.transform(promo_tokens(F.col("promotion_ids")), trim_ctl), lambda t: t != ""))
    promoted = lines.select(names.alias("names"), F.coalesce(F.col("status") == "Cancelled", F.lit(False)).alias("cancelled")).where(F.size("names") > 0)
    total = promoted.count()
    enough = F.col("lines") * 100 >= total * min_pct
    counts = promoted.select(F.explode("names").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("lines"))
    # at most 100 / min_pct times the mean number of promotions of a line
    frequent = F.array(*(F.lit(r["name"]) for r in counts.where(enough).collect())).cast("array<string>")

    state = promoted.select(F.array_sort(F.array_intersect("names", frequent)).alias("rest"), "cancelled").where(F.size("rest") > 1)
    state = state.groupBy("rest").agg(F.count(F.lit(1)).alias("lines"), F.count_if("cancelled").alias("cancelled"))
    state = _longer(state, lambda n: n).where(F.size("rest") > 0)
    found = None
    while True:
        longer = written(_longer(state, lambda n: F.concat_ws(",", "promotions", n)), "promotion-sets")
        sets = longer.groupBy("promotions").agg(F.sum("lines").alias("lines"), F.sum("cancelled").alias("cancelled"))
        sets = written(sets.where(enough), "promotion-sets")
        found = sets if found is None else found.unionByName(sets)
        if sets.isEmpty():
            break
        state = longer.where(F.size("rest") > 0).join(sets.select("promotions"), "promotions")
    return found.select(
        "promotions", "lines", (F.lit(100.0) * F.col("lines") / total).alias("lines_pct"),
        (F.lit(100.0) * F.col("cancelled") / F.col("lines")).alias("cancelled_pct"))


def promotion_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotions often stacked on one line, and how often it is cancelled."""
    return promotion_combinations_of(order_lines(spark, base_dir))
