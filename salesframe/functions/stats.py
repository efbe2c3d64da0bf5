"""Exact moments of amounts, held as whole ten-thousandths.

With integer units the sums below are exact.  Floating point can both split
equal variances and merge different ones, so comparisons use an exact sort key:
the whole part of the population variance followed by its fractional digits in
chunks of CHUNK_DIGITS.  Two different variances of groups with up to 10^12
amounts each differ within these digits.  The arithmetic works on remainders
of the mean, so no intermediate outgrows 38 digits at that size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Units in one unit of currency.
UNITS = 10_000
CHUNK_DIGITS, CHUNKS = 12, 4
_DEC = "decimal(38,0)"


def units_sq(units: Column) -> Column:
    return units.cast(_DEC) * units.cast(_DEC)


def _div(a: Column, b: Column) -> Column:
    """Whole quotient, exact for decimals."""
    return F.call_function("div", a, b).cast(_DEC)


def _then(value: Column, step: Callable[[Column], Column]) -> Column:
    """``step`` applied to ``value``, which is computed once however often the
    step reads it; plain nesting would double the expression at every step."""
    return F.transform(F.array(value), step)[0]


def _variance(n: Column, s1: Column, s2: Column) -> Column:
    """Population variance in squared units: ``whole`` part, then ``rest`` over
    ``square``.  ``n`` amounts, ``s1`` their sum, ``s2`` the sum of their squares."""
    n = F.when(n > 0, n).cast(_DEC)
    found = F.struct(n.alias("n"), s1.cast(_DEC).alias("s1"), s2.cast(_DEC).alias("s2"), _div(s1.cast(_DEC), n).alias("mean"))
    found = _then(found, lambda t: F.struct(t["n"].alias("n"), t["s1"].alias("s1"), t["s2"].alias("s2"), t["mean"].alias("mean"), (t["s1"] - t["mean"] * t["n"]).cast(_DEC).alias("r")))
    # squares around the whole mean are small
    found = _then(found, lambda t: F.struct(t["n"].alias("n"), t["r"].alias("r"), (t["s2"] - t["mean"] * (t["s1"] + t["r"])).cast(_DEC).alias("around")))
    found = _then(found, lambda t: F.struct(t["n"].alias("n"), t["r"].alias("r"), t["around"].alias("around"), _div(t["around"], t["n"]).alias("whole")))
    found = _then(found, lambda t: F.struct(t["whole"].alias("whole"), ((t["around"] - t["whole"] * t["n"]) * t["n"] - t["r"] * t["r"]).cast(_DEC).alias("rest"), (t["n"] * t["n"]).cast(_DEC).alias("square")))
    borrow = lambda t: F.when(t["rest"] < 0, F.lit(1)).otherwise(F.lit(0)).cast(_DEC)
    return _then(found, lambda t: F.struct((t["whole"] - borrow(t)).cast(_DEC).alias("whole"), (t["rest"] + borrow(t) * t["square"]).cast(_DEC).alias("rest"), t["square"].alias("square")))


def exact_variance_key(n: Column, s1: Column, s2: Column) -> Column:
    """Array that orders exactly like the population variance of the group;
    NULL when the group has no amounts."""
    shift = F.lit(10**CHUNK_DIGITS).cast(_DEC)
    found = _then(_variance(n, s1, s2), lambda t: F.struct(F.array(t["whole"]).alias("digits"), t["rest"].alias("rest"), t["square"].alias("square")))
    for _ in range(CHUNKS):
        found = _then(found, lambda t: F.struct(t["digits"].alias("digits"), (t["rest"] * shift).cast(_DEC).alias("scaled"), t["square"].alias("square")))
        found = _then(found, lambda t: F.struct(t["digits"].alias("digits"), t["scaled"].alias("scaled"), t["square"].alias("square"), _div(t["scaled"], t["square"]).alias("digit")))
        found = _then(found, lambda t: F.struct(F.concat(t["digits"], F.array(t["digit"])).alias("digits"), (t["scaled"] - t["digit"] * t["square"]).cast(_DEC).alias("rest"), t["square"].alias("square")))
    return F.when(n > 0, found["digits"])


def variance_from_units(n: Column, s1: Column, s2: Column) -> Column:
    """Population variance in squared currency, NULL without amounts."""
    # n * s2 is at least s1 * s1, so both fit in 38 digits below this bound
    fits = n.cast("double") * s2.cast("double") < F.lit(1e37)
    count = n.cast("double")
    direct = (n.cast(_DEC) * s2.cast(_DEC) - s1.cast(_DEC) * s1.cast(_DEC)).cast("double") / (count * count)
    large = _then(_variance(n, s1, s2), lambda t: t["whole"].cast("double") + t["rest"].cast("double") / t["square"].cast("double"))
    return F.when(n > 0, F.when(fits, direct).otherwise(large) / F.lit(float(UNITS) ** 2))
