"""Laws of repairs, checked appends, erasures and recoveries over the stored layers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.helpers import event, events, ts
from tidemark.functions.window import DateSet
from tidemark.operators import bursts, faults, pending
from tidemark.operators.quality import CheckFailed
from tidemark.plans import refresh, replay, upkeep
from tidemark.plans.store import LayerStore
from tidemark.schemas import RAW_EVENTS
from tidemark.session import new_work_folder
from tidemark.sources.tables import order_events, read_table, refresh_runs
from tidemark.streaming import tracking
from tidemark.streaming.layers import file_stream, run_stream

RUN = dt.datetime(2026, 1, 5, 3)
LAYERS = {"raw": "order_events", "refined": "refined_events", "customer_daily": "customer_daily", "summary": "daily_summary"}


def same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def stored_tables(spark, *layers: str) -> LayerStore:
    bases = {layer: read_table(spark, tables_dir("odd"), LAYERS[layer]) for layer in layers}
    return LayerStore(spark, new_work_folder(spark, "upkeep-test"), bases=bases)


def written_files(store: LayerStore, layer: str) -> dict[str, float]:
    """Every data file of a layer with the time it was written."""
    root = store.path(layer).removeprefix("file:")
    paths = [os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")]
    return {path: os.stat(path).st_mtime_ns for path in paths}


def test_repaired_layers_equal_a_rebuild_and_need_no_second_repair(spark):
    store, raw = stored_tables(spark, "refined", "customer_daily", "summary"), order_events(spark, tables_dir("odd"))
    located = faults.all_faults({shape.name: store.read(shape.name) for shape in faults.SHAPES}, raw)
    wanted = {(row[0], row[1]): row[2] for row in located.groupBy("layer", "business_date").count().collect()}
    repaired = upkeep.repair(store, raw, RUN).collect()
    got = {(shape.name, row["business_date"]): row[f"{shape.name}_faults"] for shape in faults.SHAPES for row in repaired}
    assert {key: n for key, n in got.items() if n} == wanted
    for layer, right in faults.right_layers(raw).items():
        assert same(store.read(layer).drop("processing_ts"), right)
    before = written_files(store, "refined")
    assert upkeep.repair(store, raw, RUN).collect() == []
    assert written_files(store, "refined") == before


def test_a_repair_writes_only_faulty_dates(spark):
    raw = events(spark, [event(k, k, "paid", "5", day=k) for k in range(4)])
    store = LayerStore(spark, new_work_folder(spark, "repair-test"))
    refresh.refresh_window(store, raw, None, RUN)
    day = dt.date(2025, 11, 22)
    changed = store.read("customer_daily", DateSet.of([day])).withColumn("paid_orders", F.lit(9))
    store.replace("customer_daily", changed.checkpoint(), DateSet.of([day]))
    before = written_files(store, "refined")
    assert [tuple(row)[:5] for row in upkeep.repair(store, raw, RUN).collect()] == [(day, 0, 1, 0, 1)]
    after = written_files(store, "refined")
    assert {path for path in before if "2025-11-22" not in path} == {path for path in after if before.get(path) == after[path]}


def test_the_same_append_is_refused_the_second_time(spark):
    rows = refresh.refined_rows(events(spark, [event(900_000_000 + k, k, "paid", "5") for k in range(5)]), RUN)
    store = stored_tables(spark, "refined")
    before = store.read("refined").count()
    assert upkeep.append_checked(store, rows).collect() == []
    assert store.read("refined").count() == before + 5
    clashes = upkeep.append_checked(store, rows.unionByName(rows.limit(1).withColumn("event_id", F.lit(1).cast("bigint")))).collect()
    assert {row["event_id"] for row in clashes} >= {900_000_000 + k for k in range(5)}
    assert store.read("refined").count() == before + 5
    with pytest.raises(CheckFailed):
        upkeep.append_checked(store, rows, enforce=True)


def test_keys_are_found_alike_with_and_without_a_broadcast(spark):
    stored = spark.range(0, 1000, 3).select(F.col("id").alias("event_id"))
    new = spark.range(100).select(F.col("id").alias("event_id"))
    found = [upkeep.clashing_keys(stored.union(stored), new, broadcast_keys=limit) for limit in (0, 1000)]
    assert same(*found) and found[0].where("stored_rows = 2").count() == 34


def test_erased_customers_leave_every_layer_and_nothing_else_changes(spark):
    store = stored_tables(spark, *LAYERS)
    busiest = store.read("customer_daily").groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").limit(2).collect()
    gone = [row["customer_id"] for row in busiest]
    before = {layer: store.read(layer) for layer in LAYERS}
    touched = [row["business_date"] for row in upkeep.erase_customers(store, gone, RUN).collect()]
    for layer in ("raw", "refined", "customer_daily"):
        assert same(store.read(layer), before[layer].where(~F.col("customer_id").isin(gone)))
    assert same(store.read("summary").where(~F.col("business_date").isin(touched)), before["summary"].where(~F.col("business_date").isin(touched)))
    assert upkeep.erase_customers(store, gone, RUN).collect() == []


def test_a_replay_can_be_read_as_any_request_left_it(spark):
    folder = tables_dir("odd")
    runs, raw = refresh_runs(spark, folder), order_events(spark, folder)
    store = LayerStore(spark, new_work_folder(spark, "replay-test"))
    assert same(replay.replay_in_order(store, runs, raw), replay.replay_refresh_runs(runs, raw))
    first = runs.orderBy("requested_at", "run_id").limit(40)
    assert same(replay.replayed_layer(store, after=40), replay.replay_refresh_runs(first, raw))


@pytest.mark.parametrize("seed", [1, 2])
def test_tracked_periods_and_bursts_do_not_depend_on_batches_or_restarts(spark, seed):
    raw = order_events(spark, tables_dir("odd"))
    store, folder = LayerStore(spark, new_work_folder(spark, "track")), new_work_folder(spark, "track-in")
    trackers = {"pending": tracking.PendingTracker(store), "arrivals": tracking.ArrivalTracker(store)}
    for part in raw.orderBy(F.rand(seed)).randomSplit([0.5, 0.3, 0.2], seed):
        part.coalesce(1).write.mode("append").parquet(folder)
        for name, tracker in trackers.items():
            run_stream(file_stream(spark, folder, RAW_EVENTS, 1), tracker, f"{store.root}/_progress/{name}")
    trackers["pending"](raw.limit(50), 99)
    last = raw.where("status in ('pending', 'paid', 'canceled') and amount is not null").agg(F.max("ingested_at").alias("last_arrival"))
    whole = pending.longer_than(pending.pending_periods(pending.status_marks(raw)), last, 24)
    assert same(tracking.stuck_orders(store, 24), whole)
    assert same(tracking.bursts(store, 10), bursts.delivery_bursts(raw, 10))


def test_a_late_payment_splits_a_pending_period(spark):
    rows = [event(1, 1, "pending", "5", arrived=ts(0)), event(3, 1, "pending", "6", arrived=ts(3)), event(4, 1, "paid", "6", arrived=ts(5))]

    def periods(found: list[tuple]) -> list[tuple]:
        return sorted(tuple(row)[3:] for row in pending.pending_periods(pending.status_marks(events(spark, found))).collect())

    assert periods(rows) == [(ts(0), ts(5))]
    assert periods([*rows, event(2, 1, "paid", "5", arrived=ts(1))]) == [(ts(0), ts(1)), (ts(3), ts(5))]
