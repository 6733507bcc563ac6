"""Interrupted writes, damaged layers and values at the edge of a rule, on small made-up events."""

from __future__ import annotations

import datetime as dt
from itertools import combinations
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tests.helpers import DAY, event, events, ts
from tidemark.functions.text import parse_id, strip_spaces
from tidemark.functions.window import DateWindow, parse_iso_date
from tidemark.operators.validation import validated
from tidemark.operators.lifecycle import arrival_order_conflicts
from tidemark.operators.nowcast import nowcast_event_counts
from tidemark.operators.trends import customer_shares, volume_anomalies, weekday_forecast
from tidemark.plans import refresh
from tidemark.plans.store import LayerStore, MetricsLost
from tidemark.schemas import CUSTOMER_DAILY, EVENTS, columns
from tidemark.session import new_work_folder
from tidemark.streaming.layers import DeltaMerger, TouchedDateRefresher

WINDOW = DateWindow.between(DAY, DAY + dt.timedelta(days=2))
OLD, NEW = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)


@pytest.fixture
def store(spark) -> LayerStore:
    return LayerStore(spark, new_work_folder(spark, "test"))


def contents(store: LayerStore) -> dict[str, list]:
    return {layer: sorted(map(str, store.read(layer).collect())) for layer in (*refresh.STAGES, "quarantine")}


def test_lost_metrics_raise_and_delete_nothing(spark, store, monkeypatch):
    rows = refresh.refined_rows(events(spark, [event(1, 1, "paid", "5"), event(2, 2, "paid", "5", day=1)]), OLD)
    store.replace("refined", rows, WINDOW)
    monkeypatch.setattr(Observation, "get", property(lambda self: {}))
    with pytest.raises(MetricsLost):
        store.replace("refined", rows, WINDOW)
    assert store.read("refined").count() == 2


@pytest.mark.parametrize("stop", ["quarantine", "dates_not_emptied", "refined", "customer_daily", "summary"])
def test_resume_ends_like_an_uninterrupted_run(spark, store, monkeypatch, stop):
    before = events(spark, [event(1, 1, "paid", "5"), event(2, 2, "paid", "5", day=1), event(3, 3, "odd", "5")])
    after = events(spark, [event(1, 1, "paid", "5"), event(4, 4, "pending", "7"), event(5, 5, "odd", "5")])
    whole = LayerStore(spark, new_work_folder(spark, "test"))
    for one in (store, whole):
        refresh.refresh_window(one, before, WINDOW, OLD)
    refresh.refresh_window(whole, after, WINDOW, NEW)

    class Stopped(RuntimeError):
        pass

    def halt(*_):
        raise Stopped

    with monkeypatch.context() as patch:
        if stop == "quarantine":
            patch.setattr(refresh, "refined_rows", halt)
        elif stop == "dates_not_emptied":
            empty = LayerStore._empty_partition
            patch.setattr(
                LayerStore, "_empty_partition", lambda self, layer, day: halt() if layer.name == "refined" else empty(self, layer, day)
            )
        elif stop != "summary":
            patch.setattr(refresh, {"refined": "write_customer_daily", "customer_daily": "write_summary"}[stop], halt)
        try:
            refresh.refresh_window(store, after, WINDOW, NEW)
        except Stopped:
            pass
    refresh.resume_refresh(store, after, WINDOW, NEW)
    assert contents(store) == contents(whole)


def test_a_fault_in_each_stored_layer_shows(spark):
    raw = events(spark, [event(k, k, "paid", "5", customer_id=k % 2) for k in range(6)])
    refined = refresh.refined_rows(raw, OLD)
    customers, days = refresh.build_layers(refined, OLD)

    def report(*layers: DataFrame) -> dict[tuple, int]:
        found = {row["check"]: row["value"] for row in validated(raw, *layers, WINDOW).collect() if row["item"] == "all"}
        return {check: value for check, value in found.items() if not check.endswith("_rows")}

    assert set(report(refined, customers, days).values()) == {0}
    unstamped = customers.limit(1).withColumn("processing_ts", F.lit(None).cast("timestamp_ntz"))
    changed = days.withColumn("paid_amount", F.col("paid_amount") + 1).select(*days.columns)
    faulty = report(refined.union(refined), customers.union(unstamped.select(*columns(CUSTOMER_DAILY))), changed.union(changed))
    assert {key for key, value in faulty.items() if value} == {
        "refined_repeats",
        "customer_daily_repeats",
        "summary_repeats",
        "summary_differences",
        "customer_daily_null_stamps",
    }


def test_a_final_line_break_is_no_digit_date_or_space(spark):
    row = spark.createDataFrame([("100\n", "2025-11-20\n", " paid \n")], "id string, day string, status string")
    assert tuple(row.select(parse_id(F.col("id")), parse_iso_date("day"), strip_spaces("status")).first()) == (None, None, "paid \n")


def test_exactly_five_percent_of_a_day_counts(spark):
    rows = [(DAY, 1, Decimal("0.01")), (DAY, 2, Decimal("0.19"))]
    customers = spark.createDataFrame(rows, "business_date date, customer_id bigint, total_amount decimal(14,2)")
    days = customers.groupBy("business_date").agg(F.sum("total_amount").cast("decimal(14,2)").alias("total_amount"))
    assert {row["customer_id"] for row in customer_shares(customers, days).collect()} == {1, 2}


def test_anomalies_among_150_million_orders_a_day(spark):
    counts = [149_000_000, 151_000_000] * 14 + [160_000_000]
    days = spark.createDataFrame([(DAY + dt.timedelta(days=k), n) for k, n in enumerate(counts)], "business_date date, total_orders int")
    found = volume_anomalies(days).collect()
    assert [(row["baseline_mean"], row["baseline_std"], row["z"]) for row in found] == [pytest.approx((150e6, 1e6, 10.0))]


def test_nowcast_uses_the_share_of_the_last_known_delay(spark):
    mature = [event(k, k, "paid", "1", arrived=ts(late)) for k, late in enumerate((0, 0, 5))]
    recent = [event(10 + k, k, "paid", "1", day=20, arrived=ts(20)) for k in range(2)]
    now = [event(20, 1, "paid", "1", day=22, arrived=ts(22))]
    found = {row["business_date"]: row for row in nowcast_event_counts(events(spark, mature + recent + now)).collect()}
    assert found[DAY + dt.timedelta(days=20)]["estimated_final_events"] == pytest.approx(3.0)


def test_forecast_is_the_mean_of_the_same_weekday(spark):
    measures = [f"{status}_{what}" for status in ("pending", "paid", "canceled") for what in ("orders", "amount")]
    rows = [(DAY + dt.timedelta(days=k), *[10 * (k // 7) + k % 7] * len(measures)) for k in range(28)]
    days = spark.createDataFrame(rows, "business_date date, " + ", ".join(f"{name} int" for name in measures))
    found = {row["horizon"]: (row["basis_days"], row["forecast_paid_orders"]) for row in weekday_forecast(days).collect()}
    assert found == {ahead: (4, 14.0 + ahead) for ahead in range(1, 8)}


def test_arrival_conflicts_equal_a_count_of_all_pairs(spark):
    arrivals = [0, 3, 3, 1, 5, 2, 2, 0, 4, 4, 1]
    rows = [event(k, 1, "paid", "5", arrived=ts(late)) for k, late in enumerate(arrivals)]
    pairs = list(combinations(arrivals, 2))
    found = arrival_order_conflicts(events(spark, [*rows, rows[3], event(50, 2, "paid", "5")])).collect()
    expected = (sum(a > b for a, b in pairs), sum(a == b for a, b in pairs))
    assert [(row["order_id"], row["id_inversions"], row["arrival_ties"]) for row in found] == [(1, *expected)]


def test_a_streamed_batch_of_invalid_events_passes(spark, store):
    batch = events(spark, [event(1, 1, "odd", "5"), event(2, 2, None, None)])
    TouchedDateRefresher(store, OLD)(batch, 0)
    assert store.read("raw").count() == 2 and store.read("refined").count() == 0
    merged = LayerStore(spark, new_work_folder(spark, "test"))
    for _ in range(2):
        DeltaMerger(merged, run_ts=OLD)(batch, 0)
    assert sorted(row["event_id"] for row in merged.read("quarantine").collect()) == [1, 2]


def test_a_half_written_batch_is_completed(spark, store):
    rows = [event(k, k, "paid", "5") for k in range(4)]
    refresher = TouchedDateRefresher(store, OLD)
    refresher(events(spark, rows[:2]), 7)
    refresher(events(spark, rows), 7)
    assert sorted(row["event_id"] for row in store.read("raw").collect()) == [0, 1, 2, 3]
    assert store.read("refined").select(*columns(EVENTS)).count() == 4
