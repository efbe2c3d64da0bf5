"""Status periods of order lines.  Orders and events are made up for the test."""

import os
import re
from datetime import datetime

from salesframe.plans.status_history import add_events, history_table, status_periods
from salesframe.sources.part_table import PartTable

LINES = "line_index long, order_id string, sku string, status string"
EVENTS = "update_id long, order_id string, sku string, status string, updated_at timestamp"


def _day(n):
    return datetime(2026, 1, n)


def _periods(table):
    return sorted(map(tuple, status_periods(table).collect()), key=str)


def test_late_events_split_periods_as_one_run_would(spark, scratch_dir):
    lines = spark.createDataFrame([(1, "a", "s", "New"), (1, "a", "s", "New"), (2, "a", None, "New"), (3, "b", "s", None)], LINES)
    events = [(1, "a", "s", "Packed", _day(1)), (2, "a", "s", "Packed", _day(5)), (3, "a", "s", "Lost", _day(3)),
              (4, "a", "s", "Held", _day(3)), (4, "a", "s", "Held", _day(3)), (5, "b", "s", None, _day(2)), (6, "a", None, "Lost", _day(2))]
    expected = sorted([
        (1, "New", None, _day(1)), (1, "Packed", _day(1), _day(3)), (1, "Held", _day(3), _day(5)), (1, "Packed", _day(5), None),
        (2, "New", None, None), (3, None, None, None)], key=str)

    whole = history_table(lines, os.path.join(scratch_dir, "whole"), parts=4)
    add_events(whole, spark.createDataFrame(events, EVENTS))
    assert _periods(whole) == expected

    table = history_table(lines, os.path.join(scratch_dir, "steps"), parts=4)
    add_events(table, spark.createDataFrame(events[:2], EVENTS))
    assert (1, "Packed", _day(1), None) in _periods(table)
    for later in (events[3:], events[2:3], [], events):
        add_events(table, spark.createDataFrame(later, EVENTS))
    assert _periods(table) == expected


def test_a_merge_shuffles_lines_once_by_their_number(spark, scratch_dir, monkeypatch):
    table = history_table(spark.createDataFrame([(1, "a", "s", "New")], LINES), os.path.join(scratch_dir, "plan"), parts=4)
    merged = []
    monkeypatch.setattr(PartTable, "write", lambda self, rows, version: merged.append(rows))
    add_events(table, spark.createDataFrame([(1, "a", "s", "Packed", _day(1))], EVENTS))
    plan = merged[0]._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange \w+\([^)]*line_index", plan)) == 1
