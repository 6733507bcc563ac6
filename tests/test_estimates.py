"""Approximate and model-based jobs stay within their stated bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tidemark.jobs import checks, trends
from tidemark.operators import versions
from tidemark.sources.tables import order_events


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.01")


def test_distinct_customers_within_five_percent(spark, folder):
    exact = order_events(spark, folder).groupBy("business_date").agg(F.count_distinct("customer_id").alias("exact"))
    joined = trends.approx_daily_distinct_customers(spark, folder).join(exact, "business_date", "full_outer").collect()
    assert joined and all(abs(r["approx_customers"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)


def test_quantiles_within_their_rank_band(spark, folder):
    states = versions.latest_order_state(order_events(spark, folder))
    values = states.groupBy("business_date").agg(F.array_sort(F.collect_list("amount")).alias("v"))
    estimates = {r["business_date"]: r for r in trends.approx_daily_amount_quantiles(spark, folder).collect()}
    for row in values.collect():
        v, n = row["v"], len(row["v"])
        for q, name in ((0.5, "p50"), (0.95, "p95")):
            low = min(max(math.floor((q - 0.01) * n), 1), n)
            high = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v[low - 1] <= estimates[row["business_date"]][name] <= v[high - 1]


def test_heavy_customers_meet_both_thresholds(spark, folder):
    events = order_events(spark, folder).dropDuplicates(["event_id"])
    n = events.count()
    exact = {r[0]: r[1] for r in events.groupBy("customer_id").count().collect()}
    found = {r["customer_id"]: r["approx_events"] for r in trends.approx_heavy_customers(spark, folder).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(found)
    assert all(exact[c] >= 0.005 * n and abs(k - exact[c]) <= 0.001 * n for c, k in found.items())


def test_forecast_covers_the_next_week(spark, folder):
    rows = trends.daily_amount_forecast(spark, folder).orderBy("business_date").collect()
    last = order_events(spark, folder).where("status IN ('pending','paid','canceled') AND amount IS NOT NULL").agg(
        F.max("business_date")
    ).first()[0]
    assert [r["horizon"] for r in rows] == list(range(1, 8))
    assert rows[0]["business_date"] > last
    assert all(r["basis_days"] > 0 and r["forecast_paid_orders"] >= 0 for r in rows)


def test_nowcast_scales_recent_dates_up(spark, folder):
    rows = trends.late_volume_nowcast(spark, folder).collect()
    assert rows
    for r in rows:
        assert 0 < r["arrived_share"] <= 1
        assert r["estimated_final_events"] >= r["events_so_far"]
