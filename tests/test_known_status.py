"""Figures as known at past moments.  Orders and events are made up for the test."""

from datetime import date, datetime

from salesframe.plans.known_status import sales_restatement_of, style_cancellation_at_order_of

LINES = """line_index long, order_id string, sku string, order_date string, status string, style string,
           qty int, amount double, ship_state string, exported_at timestamp"""
EVENTS = "update_id long, order_id string, sku string, status string, updated_at timestamp, received_at timestamp"


def _line(index, order, sku, day, status, exported_at, amount=10.0, style="S"):
    return index, order, sku, day, status, style, 1, amount, "KALVORA", exported_at


def _event(update, order, sku, status, at):
    return update, order, sku, status, at, at


def _nodes(plan):
    yield plan
    below = plan.children()
    for i in range(below.size()):
        yield from _nodes(below.apply(i))


def _joined_columns(df):
    """Columns that the left side of each join on order_id and sku brings along."""
    joins = [n for n in _nodes(df._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Join"]
    sides = [n.children().apply(0).output() for n in joins]
    names = [{side.apply(i).name() for i in range(side.size())} for side in sides]
    return [n for n in names if {"order_id", "sku"} <= n]


def _restated(spark):
    repeated = _line(1, "a", "s", "01-05-26", "Shipped", datetime(2026, 1, 6))
    lines = [
        repeated, repeated,
        _line(2, "b", None, "01-10-26", "Cancelled", datetime(2026, 2, 3)),
        _line(3, "c", "s", "1-15-26", None, datetime(2026, 1, 20)),
        # no real day: counts nowhere, whatever its amount
        _line(4, "d", "s", "02-30-26", "Shipped", datetime(2026, 3, 2), amount=1e300),
        _line(5, "e", "s", None, "Shipped", datetime(2026, 1, 2)),
    ]
    events = [_event(1, "a", "s", "Cancelled", datetime(2026, 2, 10)), _event(1, "a", "s", "Cancelled", datetime(2026, 2, 10)),
              _event(2, "b", None, "Shipped", datetime(2026, 2, 4)), _event(3, "e", "s", "Cancelled", datetime(2026, 2, 4))]
    return sales_restatement_of(spark.createDataFrame(lines, LINES), spark.createDataFrame(events, EVENTS))


def test_months_are_restated_with_late_lines_and_events(spark):
    january = date(2026, 1, 1)
    assert sorted(map(tuple, _restated(spark).collect())) == [
        (january, date(2026, 2, 1), 3, 20.0, 0.0), (january, date(2026, 3, 1), 4, 0.0, 75.0)]


def test_restated_lines_meet_their_events_without_export_times(spark):
    sides = _joined_columns(_restated(spark))
    assert sides and all("exported_at" not in names for names in sides)


def test_nothing_to_restate(spark):
    lines, events = spark.createDataFrame([], LINES), spark.createDataFrame([], EVENTS)
    assert sales_restatement_of(lines, events).collect() == []


def _rates(spark):
    repeated = _line(1, "a", "s", "01-10-26", "Shipped", datetime(2026, 1, 5))
    lines = [
        repeated, repeated,
        _line(2, "b", "s", "01-12-26", "Cancelled", datetime(2026, 1, 11), style=" S\t"),
        _line(3, "c", None, "02-30-26", None, datetime(2026, 1, 2)),
        _line(4, "d", "s", "01-12-26", "Cancelled", datetime(2026, 1, 2), style=None),
        _line(5, "e", "s", "01-12-26", "Cancelled", datetime(2026, 1, 2), style="  "),
        _line(6, "f", "s", "1-1-26", "Shipped", datetime(2026, 1, 1), style="T"),
    ]
    events = [_event(1, "a", "s", "Cancelled", datetime(2026, 1, 11)), _event(1, "a", "s", "Cancelled", datetime(2026, 1, 11)),
              _event(2, "c", None, "Cancelled", datetime(2026, 1, 3))]
    return style_cancellation_at_order_of(spark.createDataFrame(lines, LINES), spark.createDataFrame(events, EVENTS))


def test_style_rates_know_only_what_was_known_at_the_order(spark):
    assert sorted(map(tuple, _rates(spark).collect())) == [(1, 1, 0.0), (2, 2, 50.0), (6, 0, None)]


def test_lines_of_style_rates_meet_their_events_once(spark):
    rates = _rates(spark)
    rates.collect()
    final = rates._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len([step for step in final.splitlines() if "Join" in step and "order_id" in step]) == 1


def test_no_style_rates_without_lines(spark):
    lines, events = spark.createDataFrame([], LINES), spark.createDataFrame([], EVENTS)
    assert style_cancellation_at_order_of(lines, events).collect() == []
