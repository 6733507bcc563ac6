"""Random made-up event sets: the Spark operators agree with a plain-Python model of the rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import rollups, versions
from tidemark.schemas import RAW_EVENTS

STATUSES = ["pending", "paid", "canceled", "PAID", "cancelled", None]
BASE = dt.datetime(2025, 11, 20, 8)


@st.composite
def event_sets(draw):
    """Up to 40 made-up events over few orders, customers, dates and instants, with copies."""
    n = draw(st.integers(1, 40))
    rows = []
    for event_id in range(1, n + 1):
        row = (
            event_id,
            draw(st.integers(1, 4)),
            draw(st.integers(1, 2)),
            draw(st.sampled_from(STATUSES)),
            draw(st.sampled_from([Decimal("1.00"), Decimal("-2.50"), Decimal("0.00"), None])),
            dt.date(2025, 11, 20) + dt.timedelta(days=draw(st.integers(0, 1))),
            BASE + dt.timedelta(minutes=draw(st.integers(0, 5))),
            None,
            "made-up",
        )
        rows.extend([row] * draw(st.integers(1, 2)))
    return rows


def newest_per(rows, key):
    valid = [r for r in rows if r[3] in ("pending", "paid", "canceled") and r[4] is not None]
    best = {}
    for r in valid:
        k = key(r)
        if k not in best or (r[6], r[0]) > (best[k][6], best[k][0]):
            best[k] = r
    return sorted(best.values())


def day_model(rows):
    states = newest_per(rows, lambda r: (r[1], r[2], r[5]))
    days = defaultdict(lambda: [set(), 0, Decimal("0")])
    for r in states:
        days[r[5]][0].add(r[2])
        days[r[5]][1] += 1
        days[r[5]][2] += r[4]
    return {d: (len(c), n, a) for d, (c, n, a) in days.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=event_sets())
def test_operators_follow_the_rules(spark, rows):
    df = spark.createDataFrame(rows, RAW_EVENTS)
    dedup = sorted(tuple(r) for r in versions.dedup_events(df).collect())
    assert [r[0] for r in dedup] == [r[0] for r in newest_per(rows, lambda r: (r[1], r[2], r[3], r[4], r[5]))]
    states = [r[0] for r in sorted(tuple(r) for r in versions.latest_order_state(df).collect())]
    assert states == [r[0] for r in newest_per(rows, lambda r: (r[1], r[2], r[5]))]
    days = {
        r["business_date"]: (r["total_customers"], r["total_orders"], r["total_amount"])
        for r in rollups.day_totals(rollups.customer_day_totals(versions.latest_order_state(df))).collect()
    }
    assert days == day_model(rows)
    again = versions.dedup_events(versions.dedup_events(df))
    assert sorted(tuple(r) for r in again.collect()) == dedup
