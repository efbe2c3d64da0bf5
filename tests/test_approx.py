"""Sketch-based queries against their exact counterparts: distinct-count
estimates within the sketch's error, quantiles that are real values of the
group with a rank close to the asked one."""

import numpy as np
import pytest

from salesframe.plans.best_size import bought_lines
from salesframe.plans.catalog import approx_amount_quantiles_of
from salesframe.plans.variety import approx_median_style_variety_of, approx_style_variety_of, style_variety_of
from salesframe.sources.tables import order_lines


@pytest.fixture(params=["sf_mid", "odd_dir"])
def lines(spark, request):
    return order_lines(spark, request.getfixturevalue(request.param))


def _rank_ok(values, v, q, accuracy=10000):
    values = np.sort(np.asarray(values, dtype=float))
    if not np.any(np.isclose(values, v)):
        return False
    lo = np.searchsorted(values, v, side="left")
    hi = np.searchsorted(values, v, side="right")
    target = q * len(values)
    slack = len(values) / accuracy + 1
    return lo - slack <= target <= hi + slack


def test_distinct_estimates_close_to_exact(lines):
    key = ["month", "state", "style"]
    exact = {tuple(r[k] for k in key): r.skus for r in style_variety_of(lines).collect()}
    est = {tuple(r[k] for k in key): r.skus_estimate for r in approx_style_variety_of(lines).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert est[k] == n if n < 10 else abs(est[k] - n) <= 0.1 * n, (k, n, est[k])
    close = [abs(est[k] - n) <= 0.04 * n for k, n in exact.items()]
    assert sum(close) >= 0.95 * len(close)


def test_approximate_median_variety_is_a_middle_count(lines):
    groups = {}
    for r in style_variety_of(lines).collect():
        groups.setdefault((r.month, r.state), []).append(r.skus)
    got = {(r.month, r.state): r.approx_median for r in approx_median_style_variety_of(lines).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert _rank_ok(values, got[k], 0.5), (k, sorted(values), got[k])


def test_approximate_amount_quantiles(lines):
    groups = {}
    for r in bought_lines(lines).select("state", "amount").collect():
        groups.setdefault(r.state, []).append(r.amount)
    rows = approx_amount_quantiles_of(lines).collect()
    assert {r.state for r in rows} == set(groups)
    for r in rows:
        values = groups[r.state]
        assert r.lines == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p90, 0.9), r
