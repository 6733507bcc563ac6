"""Streams over split files give the batch result, also after a restart from their checkpoint."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tidemark.jobs import streams
from tidemark.operators import rollups, versions
from tidemark.plans import loads
from tidemark.plans.store import LayerStore
from tidemark.schemas import EVENTS, LANDED_LINES, RAW_EVENTS, columns
from tidemark.session import new_work_folder
from tidemark.sources.tables import landed_events, order_events, read_table
from tidemark.functions.window import DateSet
from tidemark.streaming.layers import DeltaMerger, LayerMerger, LineLoader, compact, file_stream, read_layer, run_stream

RUN = dt.datetime(2026, 1, 3)


def same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def raw(spark):
    return order_events(spark, tables_dir("odd"))


def write_parts(df: DataFrame, folder: str, parts: int, seed: int) -> None:
    df.withColumn("_part", (F.rand(seed) * parts).cast("int")).repartition(parts, "_part").drop("_part").write.mode(
        "append"
    ).parquet(folder)


def test_layers_from_split_batches_equal_batch_layers(spark, raw):
    folder = new_work_folder(spark, "stream-in")
    write_parts(raw, folder, 4, 11)
    store = LayerStore(spark, new_work_folder(spark, "stream-out"))
    stream = file_stream(spark, folder, RAW_EVENTS, files_per_batch=1)
    run_stream(stream, LayerMerger(store, ("refined", "latest", "customer_daily", "summary"), RUN), f"{store.root}/_p")
    assert same(store.read("refined").select(*columns(EVENTS)), versions.dedup_events(raw))
    assert same(store.read("latest"), versions.latest_order_state(raw))
    customer_days = rollups.customer_day_totals(versions.latest_order_state(raw))
    assert same(store.read("customer_daily").drop("processing_ts"), customer_days)
    assert same(store.read("summary").drop("processing_ts"), rollups.day_totals(customer_days))


def test_restart_from_checkpoint_neither_loses_nor_doubles(spark, raw):
    folder = new_work_folder(spark, "stream-restart-in")
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    write_parts(first, folder, 2, 5)
    store = LayerStore(spark, new_work_folder(spark, "stream-restart-out"))
    progress = f"{store.root}/_p"
    run_stream(file_stream(spark, folder, RAW_EVENTS, 1), LayerMerger(store, ("refined", "customer_daily"), RUN), progress)
    write_parts(second, folder, 2, 6)
    run_stream(file_stream(spark, folder, RAW_EVENTS, 1), LayerMerger(store, ("refined", "customer_daily"), RUN), progress)
    assert same(store.read("refined").select(*columns(EVENTS)), versions.dedup_events(raw))
    customer_days = rollups.customer_day_totals(versions.latest_order_state(raw))
    assert same(store.read("customer_daily").drop("processing_ts"), customer_days)


def test_replaying_a_batch_changes_nothing(spark, raw):
    store = LayerStore(spark, new_work_folder(spark, "stream-replay"))
    merge = LayerMerger(store, ("refined", "latest"), RUN)
    merge(raw, 0)
    merge(raw, 0)
    assert same(store.read("refined").select(*columns(EVENTS)), versions.dedup_events(raw))
    assert same(store.read("latest"), versions.latest_order_state(raw))


def test_landed_lines_stream_equals_one_append(spark):
    lines = landed_events(spark, tables_dir("odd"))
    base = order_events(spark, tables_dir("odd"))
    folder = new_work_folder(spark, "landed-in")
    for low, high in ((0, 120), (120, 250), (250, 10**9)):
        lines.where((F.col("line_id") > low) & (F.col("line_id") <= high)).coalesce(1).write.mode("append").parquet(folder)
    streamed = LayerStore(spark, new_work_folder(spark, "landed-stream"), raw_base=base)
    run_stream(file_stream(spark, folder, LANDED_LINES, 1), LineLoader(streamed), f"{streamed.root}/_p")
    batch = LayerStore(spark, new_work_folder(spark, "landed-batch"), raw_base=base)
    loads.append_batch(batch, lines)
    cols = [c for c in columns(RAW_EVENTS) if c != "created_at"]
    assert same(loads.batch_in_log(streamed, lines).select(*cols), loads.batch_in_log(batch, lines).select(*cols))


def test_delta_layers_from_split_batches_equal_batch_layers(spark, raw):
    folder = new_work_folder(spark, "delta-in")
    first, second = raw.randomSplit([0.6, 0.4], seed=9)
    write_parts(first, folder, 3, 21)
    store = LayerStore(spark, new_work_folder(spark, "delta-out"))
    progress = f"{store.root}/_p"
    merge = DeltaMerger(store, ("refined", "latest", "customer_daily", "summary"), RUN)
    run_stream(file_stream(spark, folder, RAW_EVENTS, files_per_batch=1), merge, progress)
    write_parts(second, folder, 2, 22)
    run_stream(file_stream(spark, folder, RAW_EVENTS, files_per_batch=1), merge, progress)
    merge(second, 99)
    merge(second, 99)
    assert same(read_layer(store, "refined"), versions.dedup_events(raw))
    assert same(read_layer(store, "latest"), versions.latest_order_state(raw))
    customer_days = rollups.customer_day_totals(versions.latest_order_state(raw))
    assert same(read_layer(store, "customer_daily").drop("processing_ts"), customer_days)
    assert same(read_layer(store, "summary").drop("processing_ts"), rollups.day_totals(customer_days))


def test_compaction_keeps_the_current_rows(spark, raw):
    store = LayerStore(spark, new_work_folder(spark, "compact"))
    merge = DeltaMerger(store, ("latest", "customer_daily"), RUN)
    first, second = raw.randomSplit([0.5, 0.5], seed=4)
    merge(first, 0)
    merge(second, 1)
    days = DateSet.of(r[0] for r in raw.select("business_date").distinct().collect())
    compact(store, "latest", days)
    compact(store, "customer_daily", days)
    assert store.read("latest_deltas").count() == read_layer(store, "latest").count()
    assert same(read_layer(store, "latest"), versions.latest_order_state(raw))
    customer_days = rollups.customer_day_totals(versions.latest_order_state(raw))
    assert same(read_layer(store, "customer_daily").drop("processing_ts"), customer_days)


def test_scheduled_compaction_keeps_results(spark, raw):
    folder = new_work_folder(spark, "compact-every-in")
    write_parts(raw, folder, 4, 31)
    store = LayerStore(spark, new_work_folder(spark, "compact-every-out"))
    merge = DeltaMerger(store, ("refined", "summary"), RUN, compact_every=2)
    run_stream(file_stream(spark, folder, RAW_EVENTS, files_per_batch=1), merge, f"{store.root}/_p")
    assert same(read_layer(store, "refined"), versions.dedup_events(raw))
    customer_days = rollups.customer_day_totals(versions.latest_order_state(raw))
    assert same(read_layer(store, "summary").drop("processing_ts"), rollups.day_totals(customer_days))


@pytest.fixture(scope="module")
def tables_of_many_files(spark):
    folder = new_work_folder(spark, "many-files")
    for name in ("order_events", "refined_events", "landed_events"):
        read_table(spark, tables_dir("odd"), name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


BACKLOG_JOBS = [
    streams.stream_refresh_touched_dates,
    streams.stream_stuck_pending_orders,
    streams.stream_daily_summary,
    streams.stream_customer_daily_totals,
    streams.stream_dedup_events,
    streams.stream_ingest_landed_files,
    streams.stream_latest_order_state,
    streams.stream_delivery_sessions,
]


@pytest.mark.parametrize("job", BACKLOG_JOBS)
def test_a_backlog_of_many_files_is_one_batch(spark, tables_of_many_files, monkeypatch, job):
    queries = []
    monkeypatch.setattr(streams, "run_stream", lambda *args: queries.append(run_stream(*args)))
    job(spark, tables_of_many_files)
    assert [p["batchId"] for p in queries[0].recentProgress if p["numInputRows"]] == [0]
