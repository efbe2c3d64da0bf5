"""Every report with an exact answer matches its DuckDB statement."""

import pytest

from salesframe.plans import (
    best_size,
    status_feed,
)
from tests.compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_best_size_changes_matches_sql(spark, request, where):
    base = request.getfixturevalue(where)
    expected = duckdb_result(base, best_size.BEST_SIZE_CHANGES_SQL)
    assert_same_rows(best_size.best_size_changes(spark, base), expected)


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_size_share_matches_sql(spark, request, where):
    base = request.getfixturevalue(where)
    expected = duckdb_result(base, best_size.SIZE_SHARE_SQL)
    assert_same_rows(best_size.size_share_by_state_month(spark, base), expected)


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_status_change_latency_against_brute_force(spark, request, where):
    import duckdb
    import numpy as np

    base = request.getfixturevalue(where)
    got = {r.status: r for r in status_feed.status_change_latency(spark, base).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""
        WITH e AS (SELECT DISTINCT ON (update_id) * FROM '{base}/status_updates.parquet' WHERE sku IS NOT NULL),
             l AS (SELECT order_id, sku, min(exported_at) AS x FROM '{base}/order_lines.parquet'
                   WHERE sku IS NOT NULL GROUP BY order_id, sku)
        SELECT e.status, epoch(e.updated_at)::BIGINT - epoch(l.x)::BIGINT AS s
        FROM e JOIN l USING (order_id, sku)
    """).fetchall()
    by_status = {}
    for status, secs in rows:
        by_status.setdefault(status, []).append(secs)
    assert set(got) == set(by_status)
    for status, values in by_status.items():
        values = np.sort(np.array(values))
        r = got[status]
        assert r.events == len(values)
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            rank = np.searchsorted(values, v, side="right")
            assert v in values and abs(rank - q * len(values)) <= max(1, 0.001 * len(values)) + 1
