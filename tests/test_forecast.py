"""Forecasts against what was bought, and against the recent mean."""

from datetime import timedelta

from pyspark.sql import functions as F

from salesframe.plans import forecast
from salesframe.plans.best_size import bought_lines
from salesframe.sources.tables import order_lines


def test_better_than_the_recent_mean(spark, sf_mid):
    lines = order_lines(spark, sf_mid)
    got = {(r.style, r.state, r.week_start): r.expected_qty for r in forecast.demand_forecast_of(lines).collect()}
    style = lines.selectExpr("line_index", "trim(style) as style").where("style <> ''").dropDuplicates(["line_index"])
    sold, recent = {}, {}
    for r in bought_lines(lines).where("order_date is not null").join(style, "line_index").collect():
        week = (r.order_date - forecast.CUTOFF).days // 7
        pair = (r.style, r.state)
        if week < 0:
            recent[pair] = recent.get(pair, 0) + r.qty * (week >= -8) / 8
        elif week < forecast.WEEKS:
            key = (*pair, forecast.CUTOFF + timedelta(7 * week))
            sold[key] = sold.get(key, 0) + r.qty
    assert {k[:2] for k in got} == set(recent) and len(got) == forecast.WEEKS * len(recent) and min(got.values()) >= 0
    error = lambda expected: sum((sold.get(k, 0) - expected(k)) ** 2 for k in got)
    assert error(got.get) < 0.9 * error(lambda k: recent[k[:2]])


def test_later_lines_change_nothing(spark, sf_small):
    lines = order_lines(spark, sf_small)
    earlier = lines.where(~F.coalesce(F.col("order_date").endswith("-26"), F.lit(False)))
    rows = lambda df: sorted((r.style, r.state, r.week_start, round(r.expected_qty, 9)) for r in forecast.demand_forecast_of(df).collect())
    assert rows(lines) == rows(earlier) != []
    assert rows(lines.limit(0)) == []


def test_season_of_last_year():
    steady = {w: 10.0 for w in range(-70, 0)}
    assert forecast.weekly_totals(steady, 3) == [10, 10, 10]
    assert forecast.weekly_totals({w: 10.0 for w in range(-20, 0)}, 2) == [10, 10]
    peak = steady | {w: 40.0 for w in (-51, -50, -49)}
    assert forecast.weekly_totals(peak, 4) == [20, 30, 40, 30]
