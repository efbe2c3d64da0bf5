"""Every order line's statuses with the times they held, to restate cancellation
figures as of any past moment.

The table keeps one row per line and event, also for events that repeat the
status before them: a late event may come between two equal statuses, and the
second one then begins a period of its own.  ``starts_period`` marks the rows
that are periods.  New events are merged part by part, in any order, and leave
the table as one run over all events would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.plans.status_feed import KEY
from salesframe.session import run_dir
from salesframe.sources.part_table import PartTable
from salesframe.sources.tables import STATUS_UPDATES, order_lines, read_table

CHANGE = ["line_index", *KEY, "valid_from", "update_id", "status"]


def _with_periods(changes: DataFrame) -> DataFrame:
    """Marks the changes that begin a period, and says when it ends."""
    line = Window.partitionBy("line_index").orderBy(F.col("valid_from").asc_nulls_first())
    before = F.lag(F.struct("status")).over(line)
    marked = changes.withColumn("starts_period", before.isNull() | ~before["status"].eqNullSafe(F.col("status")))
    alike = Window.partitionBy("line_index", "starts_period").orderBy(F.col("valid_from").asc_nulls_first())
    return marked.withColumn("valid_to", F.when(F.col("starts_period"), F.lead("valid_from").over(alike)))


def history_table(lines: DataFrame, path: str, parts: int = 64) -> PartTable:
    """The history at ``path``; a new one begins with each line's exported
    status.  Copies of a line count once."""
    once = lines.groupBy(F.col("line_index").cast("bigint").alias("line_index")).agg(
        F.min(F.struct(*KEY, "status")).alias("line"))
    exported = once.select(
        "line_index", *[F.col(f"line.{c}").alias(c) for c in KEY],
        F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("bigint").alias("update_id"),
        F.col("line.status").alias("status"), F.lit(True).alias("starts_period"),
        F.lit(None).cast("timestamp").alias("valid_to"))
    table = PartTable(lines.sparkSession, path, exported.schema, ("order_id",), parts)
    if not table.versions():
        table.write(exported, 0)
    return table


def add_events(table: PartTable, updates: DataFrame, version: int | None = None) -> None:
    """Merge status events into the history, rewriting only the parts that hold
    their orders.  Of a line's events at one moment the largest update_id counts.
    Events without a time can't be placed and are left out.

    A caller that may repeat a merge after a failure gives it a ``version``
    (above 0, rising); the repeated merge then starts from the same rows."""
    events = updates.where(F.col("sku").isNotNull() & F.col("updated_at").isNotNull())
    touched = table.touched(events)
    if not touched:
        return
    if version is None:
        version = max(table.versions().values(), default=0) + 1
    known = table.read(touched, before=version)
    latest = F.max(F.struct("update_id", "status")).alias("event")
    new = events.groupBy(*KEY, F.col("updated_at").cast("timestamp").alias("valid_from")).agg(latest)
    new = known.where(F.col("valid_from").isNull()).select("line_index", *KEY).join(new, KEY)
    changes = known.select(*CHANGE).unionByName(new.select("line_index", *KEY, "valid_from", "event.*"))
    # dealt by line at once: hardly any of these rows are merged, and the periods below need whole lines
    changes = changes.repartition("line_index").groupBy("line_index", "valid_from", *KEY).agg(latest)
    table.write(_with_periods(changes.select("line_index", *KEY, "valid_from", "event.*")), version)


def status_periods(table: PartTable) -> DataFrame:
    """One row per line and unbroken period of one status."""
    return table.read().where("starts_period").select("line_index", "status", "valid_from", "valid_to")


def order_status_history(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Status history of every order line, kept in the table under ``work_dir``
    (a new folder below the shared folder when not given)."""
    table = history_table(order_lines(spark, base_dir), work_dir or run_dir(spark, "tables/order_status_history"))
    add_events(table, read_table(spark, base_dir, STATUS_UPDATES))
    return status_periods(table)
