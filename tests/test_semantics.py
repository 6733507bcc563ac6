"""The rules the layers follow, each shown on a few made-up events."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import DAY, event, events, ts
from tidemark.functions.window import DateSet, DateWindow
from tidemark.operators import rollups, versions
from tidemark.plans.refresh import build_layers


def test_lookback_covers_inclusive_dates():
    assert len(DateWindow.lookback("2025-11-30", 7).dates()) == 8
    assert DateWindow.lookback("2025-11-30", 0).dates() == [dt.date(2025, 11, 30)]
    assert DateWindow.lookback("2025-11-30", -1).is_empty
    assert DateSet.of(["2025-11-02", "2025-11-01", "2025-11-02"]).dates() == [dt.date(2025, 11, 1), dt.date(2025, 11, 2)]


def test_window_keeps_both_bounds_only(spark):
    rows = [event(i, i, "paid", "1.00", day=d) for i, d in enumerate([-1, 0, 7, 8], start=1)]
    window = DateWindow(DAY, DAY + dt.timedelta(days=7))
    kept = events(spark, rows).where(window.contains()).select("event_id").collect()
    assert sorted(r[0] for r in kept) == [2, 3]
    assert events(spark, rows).where(DateWindow.lookback(DAY, -1).contains()).count() == 0


def test_latest_state_is_per_order_customer_and_date(spark):
    rows = [
        event(1, 10, "paid", "5.00", day=0),
        event(2, 10, "paid", "5.00", day=1),
        event(3, 10, "pending", "5.00", day=0, customer_id=8),
    ]
    states = versions.latest_order_state(events(spark, rows))
    assert states.count() == 3


def test_arrival_decides_then_event_id(spark):
    rows = [
        event(1, 10, "pending", "5.00", arrived=ts(0, 9)),
        event(2, 10, "paid", "5.00", arrived=ts(0, 9)),
        event(5, 11, "canceled", "5.00", arrived=ts(0, 8)),
        event(4, 11, "paid", "5.00", arrived=ts(0, 12)),
    ]
    states = {r["order_id"]: r["status"] for r in versions.latest_order_state(events(spark, rows)).collect()}
    assert states == {10: "paid", 11: "paid"}


def test_status_that_returns_keeps_last_copy(spark):
    rows = [
        event(1, 10, "pending", "5.00", arrived=ts(0, 9)),
        event(2, 10, "paid", "5.00", arrived=ts(0, 10)),
        event(3, 10, "pending", "5.00", arrived=ts(0, 11)),
    ]
    df = events(spark, rows)
    refined = versions.dedup_events(df).collect()
    assert sorted(r["event_id"] for r in refined) == [2, 3]
    assert versions.latest_order_state(df).first()["status"] == "pending"


def test_changed_amount_is_a_new_event_and_only_newest_counts(spark):
    rows = [
        event(1, 10, "paid", "5.00", arrived=ts(0, 9)),
        event(2, 10, "paid", "7.50", arrived=ts(0, 10)),
    ]
    df = events(spark, rows)
    assert versions.dedup_events(df).count() == 2
    day = rollups.customer_day_totals(versions.latest_order_state(df)).first()
    assert day["total_amount"] == Decimal("7.50") and day["paid_amount"] == Decimal("7.50")


def test_invalid_newer_event_does_not_supersede(spark):
    rows = [
        event(1, 10, "paid", "5.00", arrived=ts(0, 9)),
        event(2, 10, "PAID", "5.00", arrived=ts(0, 10)),
        event(3, 10, "canceled", None, arrived=ts(0, 11)),
        event(4, 10, "paid ", "5.00", arrived=ts(0, 12)),
    ]
    state = versions.latest_order_state(events(spark, rows)).collect()
    assert [r["event_id"] for r in state] == [1]


def test_copies_count_once(spark):
    rows = [event(1, 10, "paid", "5.00")] * 3
    assert versions.dedup_events(events(spark, rows)).count() == 1


def test_zero_negative_amounts_and_all_canceled_customers(spark):
    rows = [
        event(1, 10, "paid", "0.00", customer_id=1),
        event(2, 11, "paid", "-3.25", customer_id=1),
        event(3, 12, "canceled", "4.00", customer_id=2),
    ]
    customer_daily, summary = build_layers(versions.dedup_events(events(spark, rows)))
    day = summary.first()
    assert day["total_customers"] == 2
    assert day["total_amount"] == Decimal("0.75")
    assert day["paid_amount"] == Decimal("-3.25")
    assert day["pending_amount"] == Decimal("0.00")
    assert day["pending_orders"] + day["paid_orders"] + day["canceled_orders"] == day["total_orders"]


def test_w2_of_w1_equals_w2(spark, tables):
    raw = tables("order_events")
    once = versions.latest_states(versions.dedup_events(raw))
    direct = versions.latest_order_state(raw)
    assert once.exceptAll(direct).count() == 0 and direct.exceptAll(once).count() == 0


def test_input_order_does_not_matter(spark, tables):
    raw = tables("order_events")
    shuffled = raw.orderBy(F.rand(7)).repartition(5)
    a = versions.dedup_events(raw)
    b = versions.dedup_events(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_measures_add_up(spark, tables):
    states = versions.latest_order_state(tables("order_events"))
    days = rollups.day_totals(rollups.customer_day_totals(states))
    broken = days.where(
        (F.col("pending_orders") + F.col("paid_orders") + F.col("canceled_orders") != F.col("total_orders"))
        | (F.col("pending_amount") + F.col("paid_amount") + F.col("canceled_amount") != F.col("total_amount"))
    )
    assert broken.count() == 0


@pytest.fixture
def tables(spark):
    from tests.conftest import tables_dir
    from tidemark.sources.tables import read_table

    return lambda name: read_table(spark, tables_dir("odd"), name)
