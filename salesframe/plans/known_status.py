"""What was known when: figures as of past moments, without hindsight.

Lines become known when they are exported and status events when they are
received.  Both are reduced to the first report moment (a day or month start)
after that, so a line has at most one known status for each moment, and figures
are running totals of the changes between moments.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.functions.clean import SHIPPED, amount_units, is_blank, parse_mdy, trim_ctl
from salesframe.functions.stats import UNITS
from salesframe.plans.status_feed import KEY
from salesframe.sources.tables import STATUS_UPDATES, order_lines, read_table

CANCELLED = "Cancelled"


def utc_day(moment: Column) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def next_day(moment: Column) -> Column:
    """The first day that starts after ``moment``."""
    return F.date_add(utc_day(moment), 1)


def next_month(moment: Column) -> Column:
    """The first month start after ``moment``."""
    return F.add_months(F.trunc(utc_day(moment), "month"), 1)


def _heard(updates: DataFrame, start: Callable[[Column], Column]) -> DataFrame:
    """Per (order_id, sku), the statuses that its events tell from each moment on,
    as ``heard``.  It has at most one entry for each moment."""
    event = F.struct("updated_at", "update_id", "status")
    latest = updates.groupBy(*KEY, start(F.col("received_at")).alias("as_of")).agg(F.max(event).alias("event"))
    so_far = F.max("event").over(Window.partitionBy(*KEY).orderBy("as_of"))
    return latest.select(*KEY, F.struct("as_of", so_far["status"].alias("status")).alias("heard")).groupBy(*KEY).agg(
        F.sort_array(F.collect_list("heard")).alias("heard"))


def known_statuses(lines: DataFrame, updates: DataFrame, start: Callable[[Column], Column]) -> DataFrame:
    """``lines`` with ``known``: their status from each moment on, in order.  The
    first entry is the moment from which the line itself is known.

    ``start`` gives the first moment after a timestamp.  A line's status is that
    of its event with the latest ``updated_at`` of those received before the
    moment (ties: larger ``update_id``), else its exported one."""
    known_from = F.col("known_from")
    # the moment is taken before the join: it repeats from line to line, export times hardly do
    joined = lines.withColumn("known_from", start(F.col("exported_at"))).join(_heard(updates, start), KEY, "left")
    before = F.filter("heard", lambda h: h["as_of"] <= known_from)
    at_first = F.when(F.size(before) > 0, F.element_at(before, -1)["status"]).otherwise(F.col("status"))
    first = lambda status: F.array(F.struct(known_from.alias("as_of"), status.alias("status")))
    later = F.filter("heard", lambda h: h["as_of"] > known_from)
    known = F.when(F.col("heard").isNull(), first(F.col("status"))).otherwise(F.concat(first(at_first), later))
    return joined.withColumn("known", known).drop("heard", "known_from")


def _steps(known: Column, **values: Callable[[Column], Column]) -> Column:
    """One entry for each known status: the moment, whether the line is new then
    (``lines``), and how each of ``values`` of the status changes."""

    def step(now: Column, i: Column) -> Column:
        changes = [
            (value(now["status"]) - F.when(i > 0, value(F.get(known, i - 1)["status"])).otherwise(0)).cast("bigint").alias(name)
            for name, value in values.items()
        ]
        return F.struct(now["as_of"].alias("as_of"), F.when(i == 0, 1).otherwise(0).cast("bigint").alias("lines"), *changes)

    return F.transform(known, step)


def _is_cancelled(status: Column) -> Column:
    return F.coalesce(status == CANCELLED, F.lit(False)).cast("int")


def style_cancellation_at_order_of(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Per line with a style and a readable order day, how many other lines of
    the style were known when that day began and what share of them was then
    cancelled, in percent (NULL without any).  Copies of a line count once.

    The changes are summed per style and day before anything is compared, so a
    style with a third of all lines is no larger than its calendar."""
    lines = lines.select(
        F.col("line_index").cast("bigint").alias("line_index"), *KEY, "status", "exported_at",
        trim_ctl(F.col("style")).alias("style"), parse_mdy(F.col("order_date")).alias("day"))
    known = known_statuses(lines, updates, next_day)
    steps = known.select("line_index", "style", "day", _steps(F.col("known"), cancelled=_is_cancelled).alias("steps"))
    # both uses below read all of its columns, so Spark joins and shuffles the lines once for the two
    once = steps.dropDuplicates(["line_index"]).where(F.col("style") != "")
    # the line itself may have been exported before its order day
    own = F.filter("steps", lambda s: s["as_of"] <= F.col("day"))
    none = F.lit(0).cast("bigint")
    total = lambda name: F.aggregate(own, none, lambda a, s: a + s[name])
    asked = once.where(F.col("day").isNotNull()).select(
        "line_index", "style", "day", total("lines").alias("own_lines"), total("cancelled").alias("own_cancelled"))
    order_day = F.struct(F.col("day").alias("as_of"), none.alias("lines"), none.alias("cancelled"))
    days = once.select("style", F.inline(F.concat("steps", F.array(order_day)))).withColumnRenamed("as_of", "day")
    days = days.groupBy("style", "day").agg(F.sum("lines").alias("lines"), F.sum("cancelled").alias("cancelled"))
    so_far = Window.partitionBy("style").orderBy("day")
    known = days.select("style", "day", *(F.sum(c).over(so_far).alias(c) for c in ("lines", "cancelled")))
    n = (F.col("lines") - F.col("own_lines")).cast("bigint")
    return asked.join(known, ["style", "day"]).select(
        "line_index", n.alias("known_lines"),
        F.when(n > 0, F.lit(100.0) * (F.col("cancelled") - F.col("own_cancelled")).cast("double") / n).alias("cancelled_pct"))


def sales_restatement_of(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Per order month and each later month start up to the latest time in the
    tables: lines known by then, the amount of those that count as bought, and
    the cancelled share in percent.  Repeated lines count each time."""
    month = F.trunc(parse_mdy(F.col("order_date")), "month")
    real = ~is_blank(F.col("ship_state")) & (F.col("qty") > 0) & (F.col("amount") > 0) & ~F.isnan("amount")
    units = F.when(month.isNotNull() & real, amount_units(F.col("amount"))).cast("bigint")
    kept = lines.select(*KEY, "status", "exported_at", month.alias("month_start"), units.alias("units"))
    known = known_statuses(kept, updates, next_month)
    bought = lambda status: F.when(status.contains(SHIPPED), F.coalesce("units", F.lit(0))).otherwise(F.lit(0))
    steps = known.select("month_start", F.inline(_steps(F.col("known"), cancelled=_is_cancelled, units=bought)))
    # NULL for lines without a real day: they stay out of the months below, and no filter reads each day text again
    after_month = F.add_months("month_start", 1)
    steps = steps.withColumn("as_of", F.when(F.col("as_of") > after_month, F.col("as_of")).otherwise(after_month))
    steps = steps.groupBy("month_start", "as_of").agg(
        F.sum("lines").alias("lines"), F.sum("cancelled").alias("cancelled"), F.sum(F.col("units").cast("decimal(38,0)")).alias("units"))
    latest = lines.agg(F.max("exported_at").alias("t")).unionByName(updates.agg(F.max("received_at").alias("t")))
    last = F.lit(latest.agg(F.trunc(utc_day(F.max("t")), "month")).first()[0]).cast("date")
    # from here on there is one row for each pair of months
    following = F.lead("as_of").over(Window.partitionBy("month_start").orderBy("as_of"))
    so_far = Window.partitionBy("month_start").orderBy("as_of")
    totals = steps.select("month_start", "as_of", following.alias("until"), *(F.sum(c).over(so_far).alias(c) for c in ("lines", "cancelled", "units")))
    until = F.coalesce(F.least(F.add_months("until", -1), last), last)
    return totals.where(F.col("as_of") <= last).withColumn("as_of", F.explode(F.sequence("as_of", until, F.expr("interval 1 month")))).select(
        "month_start", "as_of", F.col("lines").cast("bigint").alias("known_lines"),
        (F.col("units").cast("double") / UNITS).alias("bought_amount"),
        (F.lit(100.0) * F.col("cancelled").cast("double") / F.col("lines")).alias("cancelled_pct"))


def sent_after_cancellation_of(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Lines whose goods were sent after a cancellation and have not come back,
    with the time of that shipment and of the cancellation before it (NULL where
    the line was exported as cancelled).  Statuses follow each other by the time
    they took effect, whenever they arrived."""
    at = ["updated_at"]
    events = updates.where(F.col("sku").isNotNull()).groupBy(*KEY, *at).agg(F.max(F.struct("update_id", "status")).alias("event"))
    status = F.col("event.status")
    came_back = F.coalesce(status.contains("Return"), F.lit(False))
    line = Window.partitionBy(*KEY)
    marked = events.select(
        *KEY, *at, (F.coalesce(status.contains(SHIPPED), F.lit(False)) & ~came_back).alias("sent"),
        F.max(F.when(came_back, F.col("updated_at"))).over(line).alias("returned_at"),
        F.max(F.when(status == CANCELLED, F.col("updated_at"))).over(line.orderBy(*at)).alias("cancelled_at"))
    out = marked.where(F.col("sent") & (F.col("returned_at").isNull() | (F.col("updated_at") > F.col("returned_at"))))
    shipment = F.struct(F.col("updated_at").alias("shipped_at"), "cancelled_at")
    out = out.groupBy(*KEY).agg(F.min(shipment).alias("any"), F.min(F.when(F.col("cancelled_at").isNotNull(), shipment)).alias("after_event"))
    once = lines.dropDuplicates(["line_index"]).select(F.col("line_index").cast("bigint").alias("line_index"), *KEY, "status")
    found = F.when(F.col("status") == CANCELLED, F.col("any")).otherwise(F.col("after_event"))
    found = once.join(out, KEY).withColumn("found", found).where(F.col("found").isNotNull())
    return found.select("line_index", *KEY, "found.cancelled_at", "found.shipped_at")


def style_cancellation_at_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancellation rate of each line's style as known when it was ordered."""
    return style_cancellation_at_order_of(order_lines(spark, base_dir), read_table(spark, base_dir, STATUS_UPDATES))


def sales_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order month's sales and cancellations as known at later month starts."""
    return sales_restatement_of(order_lines(spark, base_dir), read_table(spark, base_dir, STATUS_UPDATES))


def sent_after_cancellation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines sent although they had been cancelled, and not returned since."""
    return sent_after_cancellation_of(order_lines(spark, base_dir), read_table(spark, base_dir, STATUS_UPDATES))
