"""Report exports: the written files hold the report, in order, in the
published text form, and the write modes behave as documented."""

import glob
import os

import pytest

from salesframe.plans import sinks
from salesframe.plans.best_size import best_size_by_window_of, bought_by_state_of
from salesframe.plans.promo_spread import kth_promo_amount_stddev_of
from salesframe.plans.variety import median_style_variety_of
from salesframe.sources.tables import order_lines


def _field(v) -> str:
    s = "" if v is None else str(v)
    return '"' + s.replace('"', '""') + '"' if ("," in s or '"' in s) else s


def _seq_lines(df):
    rows = sorted(df.collect(), key=lambda r: r.seq)
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
    return [r.line for r in rows]


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_best_size_csv_in_state_then_date_order(spark, request, scratch_dir, where):
    base = request.getfixturevalue(where)
    out = os.path.join(scratch_dir, "best")
    got = _seq_lines(sinks.best_size_csv_sink(spark, base, out))
    report = best_size_by_window_of(order_lines(spark, base)).collect()
    report.sort(key=lambda r: ((r.state or "").upper().encode(), r.window_date))
    want = [",".join([_field(r.state), r.window_date.strftime("%m-%d-%y"), _field(r.best_size)])
            for r in report]
    assert got == want


def test_best_size_csv_refuses_existing_path(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "best")
    sinks.best_size_csv_sink(spark, sf_small, out).count()
    before = sorted(os.listdir(out))
    with pytest.raises(Exception):
        sinks.best_size_csv_sink(spark, sf_small, out)
    assert sorted(os.listdir(out)) == before


def _one_decimal(v: float) -> str:
    s = f"{v:.6f}".rstrip("0")
    return s + "0" if s.endswith(".") else s


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_variety_csv_replaces_earlier_output(spark, request, scratch_dir, where):
    base = request.getfixturevalue(where)
    out = os.path.join(scratch_dir, "variety")
    first = _seq_lines(sinks.variety_csv_sink(spark, base, out))
    again = _seq_lines(sinks.variety_csv_sink(spark, base, out))
    assert first == again
    report = median_style_variety_of(order_lines(spark, base)).collect()
    report.sort(key=lambda r: (r.month, r.state.encode()))
    want = [",".join([f"{r.month:02d}", _field(r.state), _one_decimal(r.median_variety)]) for r in report]
    assert first == want


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_state_counts_round_trip(spark, request, scratch_dir, where):
    base = request.getfixturevalue(where)
    got = sinks.state_counts_tsv_roundtrip(spark, base, os.path.join(scratch_dir, "tsv"))
    want = bought_by_state_of(order_lines(spark, base))
    clean = [r for r in want.collect() if "\t" not in (r.state or "")]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, clean))


def test_tsv_reader_drops_malformed_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "hand.tsv")
    with open(path, "w") as f:
        # made-up lines for the test: two good ones and every kind of bad one
        f.write("AB\t3\nCD\t-4\nEF\t\nGH\t1.5\nIJ\t2\textra\nKL\nMN\t99999999999999999999\n")
    from salesframe.sources.text_sinks import read_two_column_tsv
    got = sorted(map(tuple, read_two_column_tsv(spark, path, "state", "n").collect()))
    assert got == [("AB", 3), ("CD", -4)]


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_spread_written_as_one_parquet_file(spark, request, scratch_dir, where):
    base = request.getfixturevalue(where)
    out = os.path.join(scratch_dir, "spread")
    sinks.stddev_single_parquet_sink(spark, base, out).count()
    got = sinks.stddev_single_parquet_sink(spark, base, out)
    assert len(glob.glob(os.path.join(out, "*.parquet"))) == 1
    assert got.columns == ["SKU", "month", "std"]
    want = kth_promo_amount_stddev_of(order_lines(spark, base), k=5).collect()
    norm = lambda rows: sorted((r[0], int(r[1]), None if r[2] is None else round(r[2], 9)) for r in rows)
    assert norm(got.collect()) == norm(want)
