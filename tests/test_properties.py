"""Properties of the reports: the answer does not depend on row order or
partitioning, the values stay in range, and the plans stay in the JVM with
no cartesian product and no single-partition step."""

import pytest
from pyspark.sql import functions as F

from salesframe.plans.best_size import best_size_by_window_of, best_size_by_state_of, daily_size_moments_of
from salesframe.plans.cancellation import city_cancellation_rate_of, state_baseline_of
from salesframe.plans.catalog import promotion_funding_mix_of
from salesframe.plans.promo_spread import kth_promo_amount_stddev_of, promotion_rank_of
from salesframe.plans.status_feed import current_lines
from salesframe.plans.variety import median_style_variety_of, style_variety_of
from salesframe.sources.tables import STATUS_UPDATES, order_lines, read_table
from tests.compare import assert_same_rows

REPORTS = {
    "best_size_by_window": best_size_by_window_of,
    "median_style_variety": median_style_variety_of,
    "city_cancellation_rate": city_cancellation_rate_of,
    "kth_promo_amount_stddev": kth_promo_amount_stddev_of,
}

PLANNED = {
    **REPORTS,
    "daily_size_moments": daily_size_moments_of,
    "best_size_by_state": best_size_by_state_of,
    "style_variety": style_variety_of,
    "state_baseline": state_baseline_of,
    "promotion_rank": promotion_rank_of,
    "promotion_funding_mix": promotion_funding_mix_of,
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"]


@pytest.fixture(params=["sf_small", "odd_dir"])
def lines(spark, request):
    return order_lines(spark, request.getfixturevalue(request.param))


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_order_and_partitioning_do_not_matter(lines, name):
    shuffled = lines.repartition(7).orderBy(F.rand(seed=11))
    assert_same_rows(REPORTS[name](shuffled), REPORTS[name](lines).toPandas())


def test_one_best_size_per_state_and_day(lines):
    report = best_size_by_window_of(lines)
    assert report.groupBy("state", "window_date").count().where("count > 1").count() == 0
    assert report.where(F.col("best_size").isNull()).count() == 0


def test_variety_medians_are_halves_of_at_least_one(lines):
    bad = median_style_variety_of(lines).where(
        (F.col("median_variety") < 1) | ((F.col("median_variety") * 2) != F.floor(F.col("median_variety") * 2))
    )
    assert bad.count() == 0


def test_cancellation_percentages_in_range(lines):
    bad = city_cancellation_rate_of(lines).where((F.col("cancelled_pct") < 0) | (F.col("cancelled_pct") > 100))
    assert bad.count() == 0


def test_one_spread_per_sku_and_month(lines):
    report = kth_promo_amount_stddev_of(lines)
    assert report.where(F.col("sku").isNull() | F.col("month").isNull()).count() == 0
    assert report.groupBy("sku", "month").count().where("count > 1").count() == 0
    assert report.where(F.col("std") < 0).count() == 0


def _physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_plans_stay_in_the_jvm_and_partitioned(spark, sf_small, name):
    df = PLANNED[name](order_lines(spark, sf_small))
    df.write.format("noop").mode("overwrite").save()
    plan = _physical_plan(df)
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"


def test_status_feed_plan(spark, sf_small):
    df = current_lines(order_lines(spark, sf_small), read_table(spark, sf_small, STATUS_UPDATES))
    df.write.format("noop").mode("overwrite").save()
    plan = _physical_plan(df)
    for node in FORBIDDEN:
        assert node not in plan
