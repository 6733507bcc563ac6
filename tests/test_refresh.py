"""Laws of window refreshes over a store seeded with the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.helpers import DAY, event, events, ts
from tidemark.functions.window import DateWindow, timestamp_literal
from tidemark.operators import quality, versions
from tidemark.plans import refresh, replay
from tidemark.plans.store import LayerStore
from tidemark.schemas import EVENTS, columns
from tidemark.session import new_work_folder
from tidemark.sources.tables import order_events, refined_events, refresh_runs

WINDOW = DateWindow.lookback("2025-11-30", 7)
RUN_A = dt.datetime(2026, 1, 5, 3, 0, 0)
RUN_B = dt.datetime(2026, 1, 6, 3, 0, 0)


def same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def raw(spark):
    return order_events(spark, tables_dir("odd"))


@pytest.fixture
def seeded(spark):
    def make() -> LayerStore:
        store = LayerStore(spark, new_work_folder(spark, "test"))
        store.overwrite("refined", refined_events(spark, tables_dir("odd")))
        return store

    return make


def test_refresh_replaces_only_the_window(spark, raw, seeded):
    store = seeded()
    before = store.read("refined")
    refresh.refresh_window(store, raw, WINDOW, RUN_A)
    after = store.read("refined")
    assert same(after.where(~WINDOW.contains()), before.where(~WINDOW.contains()))
    expected = versions.dedup_events(raw.where(WINDOW.contains())).select(*columns(EVENTS))
    assert same(after.where(WINDOW.contains()).select(*columns(EVENTS)), expected)
    assert after.where(WINDOW.contains()).where(F.col("processing_ts") != timestamp_literal(RUN_A)).count() == 0


def test_repeating_a_refresh_changes_only_the_stamp(spark, raw, seeded):
    store = seeded()
    refresh.refresh_window(store, raw, WINDOW, RUN_A)
    first = {layer: store.read(layer).drop("processing_ts") for layer in ("refined", "customer_daily", "summary")}
    first = {k: v.checkpoint() for k, v in first.items()}
    refresh.refresh_window(store, raw, WINDOW, RUN_B)
    for layer, rows in first.items():
        assert same(store.read(layer).drop("processing_ts"), rows)
    assert store.read("summary").where(F.col("processing_ts") == timestamp_literal(RUN_B)).count() > 0


def test_a_date_without_raw_rows_leaves_every_layer(spark, raw, seeded):
    store = seeded()
    gone = dt.date(2025, 11, 25)
    refresh.refresh_window(store, raw, WINDOW, RUN_A)
    refresh.refresh_window(store, raw.where(F.col("business_date") != F.lit(gone)), WINDOW, RUN_B)
    for layer in ("refined", "customer_daily", "summary"):
        assert store.read(layer).where(F.col("business_date") == F.lit(gone)).count() == 0
    assert store.read("summary").count() == 7


def test_late_events_are_absorbed(spark, raw, seeded):
    store = seeded()
    cut_off = dt.datetime(2025, 11, 29)
    refresh.refresh_window(store, raw.where(F.col("ingested_at") <= timestamp_literal(cut_off)), WINDOW, RUN_A)
    early = store.read("customer_daily").drop("processing_ts").checkpoint()
    refresh.refresh_window(store, raw, WINDOW, RUN_B)
    late = store.read("customer_daily").drop("processing_ts")
    customer_daily, _ = refresh.build_layers(versions.dedup_events(raw.where(WINDOW.contains())))
    assert same(late, customer_daily.drop("processing_ts"))
    assert not same(early, late)


def test_overlapping_refreshes_equal_one_rebuild(spark, raw, seeded):
    rolled = seeded()
    refresh.refresh_window(rolled, raw, DateWindow.lookback("2025-11-20", 7), RUN_A)
    refresh.refresh_window(rolled, raw, DateWindow.lookback("2025-11-24", 7), RUN_A)
    once = seeded()
    refresh.refresh_window(once, raw, DateWindow(dt.date(2025, 11, 13), dt.date(2025, 11, 24)), RUN_A)
    for layer in ("refined", "customer_daily", "summary"):
        assert same(rolled.read(layer), once.read(layer))


def test_empty_window_changes_nothing_and_passes(spark, raw, seeded):
    store = seeded()
    before = store.read("refined").checkpoint()
    result = refresh.refresh_window(store, raw, DateWindow.lookback("2025-11-30", -3), RUN_A)
    assert result.stages == [] and same(store.read("refined"), before)
    result = refresh.refresh_window(store, raw, DateWindow.lookback("2031-01-01", 2), RUN_A)
    assert not any(check.failed for check in result.gate)


def test_strict_refresh_refuses_before_writing(spark, raw, seeded):
    store = seeded()
    before = store.read("refined").checkpoint()
    with pytest.raises(quality.CheckFailed):
        refresh.refresh_window(store, raw, WINDOW, RUN_A, strict=True)
    assert same(store.read("refined"), before)


def test_resume_finishes_like_one_run(spark, raw, seeded):
    stopped = seeded()
    refresh.write_refined(stopped, raw, WINDOW, RUN_A)
    assert refresh.unfinished_stage(stopped, WINDOW) == ("customer_daily", RUN_A)
    refresh.resume_refresh(stopped, raw, WINDOW)
    whole = seeded()
    refresh.refresh_window(whole, raw, WINDOW, RUN_A)
    for layer in ("refined", "customer_daily", "summary"):
        assert same(stopped.read(layer), whole.read(layer))
    assert refresh.unfinished_stage(stopped, WINDOW) is None


def test_stage_metrics_come_from_the_writes(spark, raw, seeded):
    store = seeded()
    result = refresh.refresh_window(store, raw, WINDOW, RUN_A)
    stages = {s.stage: s for s in result.stages}
    assert stages["dedup"].rows_read == raw.where(WINDOW.contains()).count()
    assert stages["dedup"].rows_written == store.read("refined", WINDOW).count()
    assert stages["customer_daily"].rows_written == store.read("customer_daily", WINDOW).count()
    assert stages["summary"].rows_written == store.read("summary", WINDOW).count() == 8


def test_rolling_in_one_pass_equals_run_by_run(spark, raw, seeded):
    one, each = seeded(), seeded()
    first, last = dt.date(2025, 11, 27), dt.date(2025, 11, 30)
    replay.rolling_refreshes(one, raw, first, last, 2, RUN_A, one_pass=True)
    replay.rolling_refreshes(each, raw, first, last, 2, RUN_A, one_pass=False)
    for layer in ("refined", "customer_daily", "summary"):
        assert same(one.read(layer), each.read(layer))


def test_replay_set_based_equals_run_by_run(spark, raw):
    # a few made-up refresh requests, including an invalid one and a backfill
    runs = spark.createDataFrame(
        [
            (1, "scheduled__a", dt.date(2025, 11, 20), dt.datetime(2025, 11, 21, 2), None, None),
            (2, "manual__b", dt.date(2025, 11, 21), dt.datetime(2025, 11, 21, 5), "2025-11-18", 3),
            (3, "manual__c", dt.date(2025, 11, 21), dt.datetime(2025, 11, 21, 6), "2025/11/18", 3),
            (4, "scheduled__d", dt.date(2025, 11, 22), dt.datetime(2025, 11, 23, 2), None, 1),
            (5, "manual__e", dt.date(2025, 11, 22), dt.datetime(2025, 11, 23, 2), None, -2),
        ],
        refresh_runs(spark, tables_dir("odd")).schema,
    )
    set_based = replay.replay_refresh_runs(runs, raw)
    store = LayerStore(spark, new_work_folder(spark, "replay-test"))
    in_order = replay.replay_in_order(store, runs, raw)
    reports = {row["run_id"]: (row["is_valid"], row["refined_rows"] > 0) for row in store.read("replayed_runs").collect()}
    assert reports == {1: (True, True), 2: (True, True), 3: (False, False), 4: (True, True), 5: (False, False)}
    assert same(set_based, in_order)


def test_published_totals_are_restated_by_the_request_that_sees_a_change(spark):
    # made-up events of one date: a late correction, a repeat that changes nothing, and one after the last request
    rows = [
        event(1, 10, "pending", "5.00", arrived=ts(0, 9)),
        event(2, 11, "paid", "2.00", arrived=ts(0, 9), customer_id=8),
        event(3, 10, "paid", "6.50", arrived=ts(1, 9)),
        event(4, 10, "paid", "6.50", arrived=ts(3, 9)),
        event(5, 12, "paid", "9.00", arrived=ts(5, 9)),
    ]
    requests = [(k, f"made-up__{k}", DAY, ts(k), None, -1 if k == 1 else 3) for k in range(5)]
    runs = spark.createDataFrame(requests, refresh_runs(spark, tables_dir("odd")).schema)
    found = replay.published_revisions(runs, events(spark, rows)).orderBy("revision").collect()
    assert [(row["run_id"], row["revision"], row["published_at"]) for row in found] == [(0, 1, ts(0)), (2, 2, ts(2))]
    assert [(row["total_customers"], row["pending_orders"], row["paid_orders"]) for row in found] == [(2, 1, 1), (2, 0, 2)]
    assert [str(row["amount_change"]) for row in found] == ["7.00", "1.50"]
    assert replay.published_revisions(runs, events(spark, [])).isEmpty()


def test_delete_window_empties_only_its_dates(spark, raw, seeded):
    store = seeded()
    refresh.refresh_window(store, raw, WINDOW, RUN_A)
    outside = store.read("refined").where(~WINDOW.contains()).count()
    store.delete_window(DateWindow.lookback("2025-11-30", 1))
    for layer in ("refined", "customer_daily", "summary"):
        assert store.read(layer, DateWindow.lookback("2025-11-30", 1)).count() == 0
    assert store.read("summary", WINDOW).count() == 6
    assert store.read("refined").where(~WINDOW.contains()).count() == outside


def test_command_line_refresh_then_resume(spark):
    from tidemark.__main__ import main

    folder = new_work_folder(spark, "cli-test")
    assert main(["refresh", "--tables", tables_dir("odd"), "--store", folder, "--reference-date", "2025-11-30"], spark) == 0
    assert main(["resume", "--tables", tables_dir("odd"), "--store", folder, "--reference-date", "2025-11-30"], spark) == 0
    store = LayerStore(spark, folder)
    assert store.read("summary", WINDOW).count() == 8
