"""Pick one row per group by a lexicographic preference.

Implemented as ``min`` over a struct, a hash aggregate with partial
(map-side) aggregation, so no group is ever sorted or gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_min_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], carry: Sequence[str]
) -> DataFrame:
    """Per group of ``keys``, the row that is smallest on ``order`` (compared
    left to right); returns the keys and the ``carry`` columns of that row."""
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(c) for c in carry]
    best = F.min(F.struct(*fields)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carry])
