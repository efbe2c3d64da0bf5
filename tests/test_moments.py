"""Amount moments are ordered exactly, also for very large groups."""

from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from salesframe.functions.clean import amount_units, parse_mdy, promo_count
from salesframe.functions.stats import exact_variance_key, units_sq, variance_from_units


@pytest.mark.parametrize("n", [1, 3, 10**9, 10**11, 10**12])
def test_variance_order(spark, n):
    mean = 7_123_457
    rows = [(n, Decimal(mean * n + r), Decimal(mean * mean * n + 2 * mean * r + r + v)) for r in (0, n // 2) for v in (n, n + 1, 5 * n)]
    df = spark.createDataFrame(rows, "n long, s1 decimal(38,0), s2 decimal(38,0)")
    keys = [tuple(r.k) for r in df.select(exact_variance_key(F.col("n"), F.col("s1"), F.col("s2")).alias("k")).collect()]
    exact = [Fraction(int(s2), n) - Fraction(int(s1), n) ** 2 for n, s1, s2 in rows]
    for a in range(len(rows)):
        for b in range(len(rows)):
            assert (keys[a] < keys[b]) == (exact[a] < exact[b])


def test_fine_amounts_keep_their_spread(spark):
    units = amount_units(F.col("a"))
    moments = spark.createDataFrame([(10.004,), (10.0,)], "a double").agg(F.count(units).alias("n"), F.sum(units).alias("s1"), F.sum(units_sq(units)).alias("s2"))
    std = moments.select(F.round(F.sqrt(variance_from_units(F.col("n"), F.col("s1"), F.col("s2"))), 4)).first()[0]
    assert std == 0.002


def test_whole_text_must_match(spark):
    df = spark.createDataFrame([("04-03-25", None), ("04-03-25\n", "a,b")], "d string, p string")
    rows = df.select(parse_mdy(F.col("d")).alias("d"), promo_count(F.col("p")).alias("n")).collect()
    assert rows[0].d and rows[1].d is None and [r.n for r in rows] == [0, 2]
