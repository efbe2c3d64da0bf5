"""Applying the status change feed to the order lines.

Events name a line by (order_id, sku) and may arrive late, out of order and
more than once.  The current value of a line comes from its event with the
latest ``updated_at`` (ties: larger ``update_id``), which makes applying the
feed idempotent and independent of arrival order.

The latest event per key is a ``max`` over a struct, a hash aggregate with
partial aggregation, so redelivered copies and keys with many events are
collapsed before the shuffle.  The result is joined to the lines on the full
key, which spreads evenly (no single order holds a large share of lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.plans.cancellation import city_rates_from_role_counts, city_role_counts
from salesframe.session import run_dir
from salesframe.sources.part_table import PartTable
from salesframe.sources.tables import STATUS_UPDATES, order_lines, read_table

KEY = ["order_id", "sku"]
LINE_COLUMNS = ["line_index", *KEY, "status", "courier_status"]


EVENT = "struct<updated_at: timestamp, update_id: bigint, status: string, courier_status: string>"


def latest_events(updates: DataFrame) -> DataFrame:
    """One row per (order_id, sku) with its winning event as ``new_event``."""
    event = F.struct("updated_at", "update_id", "status", "courier_status").cast(EVENT)
    return updates.where(F.col("sku").isNotNull()).groupBy(*KEY).agg(F.max(event).alias("new_event"))


def apply_updates(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """``lines`` with status and courier_status of the latest matching event.

    The event applied is kept in the column ``event`` (NULL when none), so
    later calls replace a status only by a later event, whatever arrives."""
    known = lines if "event" in lines.columns else lines.withColumn("event", F.lit(None).cast(EVENT))
    merged = known.join(latest_events(updates), KEY, "left").withColumn("event", F.greatest("event", "new_event"))
    return merged.select(*[
        F.when(F.col("event").isNotNull(), F.col(f"event.{c}")).otherwise(F.col(c)).alias(c)
        if c in ("status", "courier_status") else F.col(c)
        for c in known.columns
    ])


def status_table(lines: DataFrame, path: str, parts: int = 64) -> PartTable:
    """The order-line table at ``path`` that status events are merged into,
    filled with ``lines`` if it is new."""
    unmerged = lines.withColumn("event", F.lit(None).cast(EVENT))
    table = PartTable(lines.sparkSession, path, unmerged.schema, ("order_id",), parts)
    if not table.versions():
        table.write(unmerged, 0)
    return table


def upsert_status(table: PartTable, updates: DataFrame, version: int | None = None) -> None:
    """Merge status events into the order-line table, rewriting only the parts
    that hold their orders.  Older, repeated or no events change no row.

    A caller that may repeat a merge after a failure gives it a ``version``
    (above 0, rising); the repeated merge then starts from the same rows."""
    touched = table.touched(updates)
    if not touched:
        return
    if version is None:
        version = max(table.versions().values(), default=0) + 1
    table.write(apply_updates(table.read(touched, before=version), updates), version)


def status_columns(lines: DataFrame) -> DataFrame:
    """Key, current status and applied event of lines after a merge."""
    return lines.select(
        F.col("line_index").cast("bigint").alias("line_index"),
        "order_id", "sku", "status", "courier_status",
        F.col("event.update_id").alias("applied_update_id"),
    )


def current_lines(lines: DataFrame, updates: DataFrame) -> DataFrame:
    return status_columns(apply_updates(lines, updates))


def orphan_events(lines: DataFrame, updates: DataFrame) -> DataFrame:
    keys = lines.select(*KEY).where(F.col("sku").isNotNull())
    orphans = updates.join(keys, KEY, "left_anti").dropDuplicates(["update_id"])
    return orphans.select("update_id", "order_id", "sku", "status", "updated_at")


def current_order_lines(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Current status of every order line after the change feed.

    The feed is merged into the order-line table under ``work_dir`` (a new
    folder below the shared folder when not given) and the current rows are
    read from it; a second run on the same folder changes nothing."""
    table = status_table(order_lines(spark, base_dir).select(*LINE_COLUMNS),
                         work_dir or run_dir(spark, "tables/current_order_lines"))
    upsert_status(table, read_table(spark, base_dir, STATUS_UPDATES))
    return status_columns(table.read())


def status_change_latency_of(lines: DataFrame, updates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per status set by the feed, how long after a line's first export its
    change events take effect: events (copies counted once) that name an
    existing line, and the approximate median and 90th percentile of
    ``updated_at - exported_at`` in seconds.

    Copies are dropped and each line key is reduced to its first export
    before the join, so both join sides have one row per key; the
    percentiles are fixed-size sketches, so a status holding most events
    never gathers its values in one task."""
    events = updates.where(F.col("sku").isNotNull()).dropDuplicates(["update_id"])
    first_export = lines.where(F.col("sku").isNotNull()).groupBy(*KEY).agg(
        F.min("exported_at").alias("exported_at"))
    joined = events.join(first_export, KEY)
    latency = F.col("updated_at").cast("long") - F.col("exported_at").cast("long")
    quantiles = F.percentile_approx(latency, [0.5, 0.9], accuracy)
    return joined.groupBy("status").agg(
        F.count(F.lit(1)).alias("events"),
        quantiles.alias("_q"),
    ).select(
        "status", "events",
        F.col("_q")[0].alias("p50_seconds"),
        F.col("_q")[1].alias("p90_seconds"),
    )


def status_change_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate delay between a line's export and its status changes, per status."""
    return status_change_latency_of(order_lines(spark, base_dir), read_table(spark, base_dir, STATUS_UPDATES))


def status_update_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed events that name no order line."""
    return orphan_events(order_lines(spark, base_dir), read_table(spark, base_dir, STATUS_UPDATES))


def city_cancellation_rate_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """City cancellation rates on the statuses current after the feed.

    Baselines and candidates come from one pass over the merged lines, counted
    before they meet, so the large join with the feed runs once."""
    lines = apply_updates(order_lines(spark, base_dir), read_table(spark, base_dir, STATUS_UPDATES))
    path = run_dir(spark, "tables/city-role-counts")
    counts = city_role_counts(lines)
    counts.write.parquet(path)
    return city_rates_from_role_counts(spark.read.schema(counts.schema).parquet(path))
