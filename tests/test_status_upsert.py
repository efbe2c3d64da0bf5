"""Merging status events into the order-line table.  Orders and events are made
up for the test."""

import os
from datetime import datetime

from salesframe.plans.status_feed import status_columns, status_table, upsert_status

LINES = "line_index int, order_id string, sku string, status string, courier_status string"
EVENTS = ("update_id long, order_id string, sku string, status string, courier_status string, "
          "updated_at timestamp, received_at timestamp")


def _event(update_id, order, day, status):
    when = datetime(2026, 1, day)
    return (update_id, order, "s", status, None, when, when)


def _current(table):
    return {r.line_index: (r.status, r.applied_update_id) for r in status_columns(table.read()).collect()}


def test_only_later_events_replace_a_status(spark, scratch_dir):
    lines = spark.createDataFrame(
        [(1, "a", "s", "Pending", "x"), (2, "b", "s", "Pending", "x"), (3, "a", None, "Pending", "x")], LINES)
    table = status_table(lines, os.path.join(scratch_dir, "t"), parts=4)

    def merge(*events, version=None):
        upsert_status(table, spark.createDataFrame(list(events), EVENTS), version)
        return _current(table)

    untouched = {2: ("Pending", None), 3: ("Pending", None)}
    assert merge(_event(5, "a", 5, "Shipped")) == {1: ("Shipped", 5)} | untouched
    assert merge(_event(4, "a", 4, "Packed")) == {1: ("Shipped", 5)} | untouched
    assert merge() == {1: ("Shipped", 5)} | untouched
    assert merge(_event(5, "a", 5, "Shipped")) == {1: ("Shipped", 5)} | untouched
    assert merge(_event(6, "a", 5, "Cancelled"), _event(9, "none", 9, "Lost")) == {1: ("Cancelled", 6)} | untouched

    again = status_table(lines, table.path, parts=4)
    assert _current(again) == {1: ("Cancelled", 6)} | untouched


def test_a_repeated_merge_starts_from_the_rows_before_it(spark, scratch_dir):
    lines = spark.createDataFrame([(1, "a", "s", "Pending", "x"), (1, "a", "s", "Pending", "x")], LINES)
    table = status_table(lines, os.path.join(scratch_dir, "t"), parts=2)
    events = spark.createDataFrame([_event(1, "a", 1, "Shipped")], EVENTS)
    for _ in range(2):
        upsert_status(table, events, version=1)
        assert [r.status for r in table.read().collect()] == ["Shipped", "Shipped"]


def test_an_empty_table_stays_empty(spark, scratch_dir):
    table = status_table(spark.createDataFrame([], LINES), os.path.join(scratch_dir, "t"))
    upsert_status(table, spark.createDataFrame([_event(1, "a", 1, "Shipped")], EVENTS))
    assert table.read().count() == 0
