"""Column expressions that normalise the raw sale-report fields.

Everything here is a plain ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation and can be
pushed down or pruned by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesframe.functions.stats import UNITS

# Characters stripped by the "control-or-space" trim: every code point from
# U+0000 to U+0020 inclusive (the same set Java's String.trim removes).
_CTL = "".join(map(chr, range(0x21)))

# Garment sizes in size-chart order; sizes outside this list sort after it.
SIZE_ORDER = ["XS", "S", "M", "L", "XL", "XXL", "3XL", "4XL", "5XL", "6XL", "Free"]

# Status text that marks a line as shipped (case-sensitive substring).
SHIPPED = "Shipped"


def trim_ctl(c: Column) -> Column:
    """Remove characters <= U+0020 from both ends of a string column."""
    return F.btrim(c, F.lit(_CTL))


def is_blank(c: Column) -> Column:
    """True when the value is NULL or holds only characters <= U+0020."""
    return c.isNull() | (trim_ctl(c) == F.lit(""))


def norm_state(c: Column) -> Column:
    """State key used by the size and quantity reports: trimmed, upper-cased."""
    return F.upper(trim_ctl(c))


def norm_size(c: Column) -> Column:
    """Size trimmed of control characters and blanks, case kept, NULL as ''."""
    return F.coalesce(trim_ctl(c), F.lit(""))


def size_rank(size: Column) -> Column:
    """1-based position of a (trimmed) size in the size chart, 12 when unknown."""
    expr = F.lit(len(SIZE_ORDER) + 1)
    for i in range(len(SIZE_ORDER), 0, -1):
        expr = F.when(size == F.lit(SIZE_ORDER[i - 1]), F.lit(i)).otherwise(expr)
    return expr


def real_amount(c: Column) -> Column:
    """Amount with NaN mapped to NULL."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_bought(status: Column, qty: Column, amount: Column, ship_state: Column) -> Column:
    """A line counts as bought when it has a state, a shipped status and a
    positive quantity and amount (NaN is not positive).  For use as a filter:
    NULL means no, and the plain comparisons reach the Parquet scan."""
    return ~is_blank(ship_state) & status.contains(SHIPPED) & (qty > 0) & (amount > 0) & ~F.isnan(amount)


# Whole-text form of the export's order date: month and day of one or two
# digits, then a two-digit year that means 20yy.
_MDY = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{2})\z"


def parse_mdy(c: Column) -> Column:
    """Read M-d-yy text as a date; NULL for other forms or impossible days."""
    parts = F.split(F.when(c.rlike(_MDY), c), "-")
    ts = F.try_make_timestamp_ntz(
        years=parts[2].cast("int") + F.lit(2000),
        months=parts[0].cast("int"),
        days=parts[1].cast("int"),
        hours=F.lit(0),
        mins=F.lit(0),
        secs=F.lit(0),
    )
    return F.to_date(ts)


def text_month(c: Column) -> Column:
    """Text before the first '-' read as an integer, NULL if it is not one."""
    head = F.substring_index(c, "-", 1)
    return F.when(head.rlike(r"^[+-]?[0-9]+\z"), head.try_cast("int"))


def promo_tokens(c: Column) -> Column:
    """Comma-separated promotion names, empty names kept; NULL when no list."""
    return F.split(c, ",", -1)


def promo_count(c: Column) -> Column:
    """Number of comma-separated promotion tokens, 0 when the list is NULL."""
    return F.coalesce(F.array_size(promo_tokens(c)), F.lit(0)).cast("int")


def promo_count_excluding(c: Column, needle: str) -> Column:
    """Number of tokens that do not contain ``needle`` in any letter case."""
    low = needle.lower()
    return F.array_size(F.filter(promo_tokens(c), lambda t: ~F.lower(t).contains(low)))


def amount_units(c: Column) -> Column:
    """Amount as a whole number of ten-thousandths, in a type whose sums do not
    overflow; NULL for NULL or NaN amounts."""
    return F.when(~F.isnan(c), F.round(c * F.lit(float(UNITS))).cast("long").cast("decimal(38,0)"))
