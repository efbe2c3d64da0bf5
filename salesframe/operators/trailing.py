"""Trailing-window expansion.

A daily aggregate row dated ``t`` belongs to the windows that end on the
dates ``t+1 .. t+width``.  Expanding the (already pre-aggregated) daily rows
and re-aggregating by window date gives every trailing window in one
shuffle, with work proportional to ``rows * width`` instead of a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_to_trailing_dates(
    df: DataFrame, date_col: str, width_col: str, out_col: str = "window_date"
) -> DataFrame:
    """One output row per input row and each window date it feeds."""
    offsets = F.sequence(F.lit(1), F.col(width_col).cast("int"))
    return df.withColumn("_offset", F.explode(offsets)).withColumn(
        out_col, F.date_add(F.col(date_col), F.col("_offset"))
    ).drop("_offset")
