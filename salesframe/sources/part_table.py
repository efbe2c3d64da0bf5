"""A Parquet table that updates rewrite part by part.

A row belongs to the part given by the hash of its key.  An update writes the
parts that it changes, in full, as a new version and then records which parts
those were; a part's current rows are those of its newest recorded version.
Nothing is overwritten while it is current, so readers keep whole tables, and an
update that failed half-way is invisible and can be run again.

Superseded versions stay on disk until the table's owner clears them.  More
parts mean less rewriting per update; choose them so that one is a few
gigabytes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from salesframe.sources.tables import read_parquet_if_present

PART, VERSION = "part", "version"


@dataclass(frozen=True)
class PartTable:
    """The table at ``path`` with columns ``schema``, split by ``keys``."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...] = field(default=("order_id",))
    parts: int = 64

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PART, F.pmod(F.hash(*self.keys), F.lit(self.parts)))

    def touched(self, rows: DataFrame) -> list[int]:
        """The parts that hold the keys of ``rows``: at most ``parts`` numbers."""
        return [r[PART] for r in self._with_part(rows).select(PART).distinct().collect()]

    def versions(self, before: int | None = None) -> dict[int, int]:
        """Newest recorded version of each part, of those below ``before``."""
        records = read_parquet_if_present(self.spark, os.path.join(self.path, "records"))
        if records is None:
            return {}
        if before is not None:
            records = records.where(F.col(VERSION) < before)
        return {r[PART]: r["newest"] for r in records.groupBy(PART).agg(F.max(VERSION).alias("newest")).collect()}

    def read(self, parts: list[int] | None = None, before: int | None = None) -> DataFrame:
        """Current rows, of all parts or of ``parts``; with ``before``, as they
        were before that version."""
        by_version: dict[int, list[int]] = {}
        for part, version in self.versions(before).items():
            if parts is None or part in parts:
                by_version.setdefault(version, []).append(part)
        if not by_version:
            return self.spark.createDataFrame([], self.schema)
        stored = StructType(self.schema.fields).add(VERSION, IntegerType()).add(PART, IntegerType())
        rows = self.spark.read.schema(stored).parquet(os.path.join(self.path, "rows"))
        current = [(F.col(VERSION) == v) & F.col(PART).isin(p) for v, p in by_version.items()]
        return rows.where(reduce(or_, current)).select(*self.schema.names)

    def write(self, rows: DataFrame, version: int) -> None:
        """Store ``rows``, whole parts, as ``version``; a repeated write of the
        same version replaces what the earlier attempt left."""
        target = os.path.join(self.path, "rows", f"{VERSION}={version}")
        split = self._with_part(rows.select(*self.schema.names))
        split.hint("rebalance", F.col(PART)).write.mode("overwrite").partitionBy(PART).parquet(target)
        stored = self.spark.read.schema(f"{PART} int").parquet(target).select(PART).distinct()
        record = os.path.join(self.path, "records", f"{VERSION}={version}")
        stored.coalesce(1).write.mode("overwrite").parquet(record)
