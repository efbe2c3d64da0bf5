"""Any run of months from stored daily summaries, against all lines."""

import math

import pytest
from pyspark.sql import functions as F

from salesframe.functions.clean import trim_ctl
from salesframe.plans import daily_summaries
from salesframe.plans.best_size import bought_lines
from salesframe.sources.tables import order_lines


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_runs_of_months(spark, request, scratch_dir, where):
    lines = order_lines(spark, request.getfixturevalue(where))
    table = daily_summaries.summary_table(spark, scratch_dir)
    # the later loads hold late lines of all months, and the last one is repeated
    for load in range(3):
        daily_summaries.add_lines(table, lines.where(f"pmod(hash(line_index), 3) = {load}"), load + 1)
    daily_summaries.add_lines(table, lines.where("pmod(hash(line_index), 3) = 2"), 3)
    days = table.read().select("state", "day")
    assert days.count() == days.distinct().count()

    sku = lines.select("line_index", F.coalesce(trim_ctl(F.col("sku")), F.lit("")).alias("sku")).dropDuplicates(["line_index"])
    sold = bought_lines(lines).where("order_date is not null").join(sku, "line_index").toPandas()
    sold["month"] = [d.replace(day=1) for d in sold["order_date"]]
    got = daily_summaries.sales_by_period(table).collect()
    months = sorted(set(sold["month"]))
    want = {(s, a, b) for s, own in sold.groupby("state")["month"] for a in months for b in months if ((own >= a) & (own <= b)).any()}
    assert {(r.state, r.from_month, r.to_month) for r in got} == want and len(got) == len(want)
    for r in got[::7]:
        own = sold[(sold["state"] == r.state) & (sold["month"] >= r.from_month) & (sold["month"] <= r.to_month)]
        amounts, n = own["amount"].sort_values().to_numpy(), len(own)
        assert r.lines == n and abs(r.skus_estimate - own["sku"].nunique()) <= 0.05 * own["sku"].nunique()
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            place, allowed = math.ceil(share * n), math.ceil(0.02 * n)
            first, last = amounts.searchsorted(value, "left") + 1, amounts.searchsorted(value, "right")
            assert first <= last and first - allowed <= place <= last + allowed


def test_no_lines(spark, sf_small, scratch_dir):
    table = daily_summaries.summary_table(spark, scratch_dir)
    daily_summaries.add_lines(table, order_lines(spark, sf_small).limit(0))
    assert daily_summaries.sales_by_period(table).count() == 0
