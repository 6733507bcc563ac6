"""Streaming jobs: the feed's tables read as streams of files into the layers.

Each job drains what is available (``availableNow``) and returns the layer it keeps.
Progress is kept in a checkpoint folder beside the layers, so starting the same job
again over the same folder resumes where it stopped.

Every micro-batch reads what is stored of the dates it touches and writes files for each.
So a backlog is one micro-batch, however many files it came in; ``files_per_batch`` cuts
it smaller, for less to repeat after a stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs import new_store
from tidemark.plans.store import LayerStore
from tidemark.schemas import LANDED_LINES, RAW_EVENTS, columns
from tidemark.sources.tables import order_events, refined_events, table_path
from tidemark.streaming import tracking
from tidemark.streaming.layers import DeltaMerger, LineLoader, TouchedDateRefresher, file_stream, read_layer, run_stream


def _events_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None) -> DataFrame:
    return file_stream(spark, table_path(tables_dir, "order_events*"), RAW_EVENTS, files_per_batch)


def maintain_layers(
    spark: SparkSession, stream: DataFrame, store: LayerStore, layers: tuple[str, ...], run_ts: dt.datetime | None = None
) -> None:
    run_stream(stream, DeltaMerger(store, layers, run_ts), f"{store.root}/_progress/layers")


def stream_dedup_events(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    store = new_store(spark, "stream-dedup")
    maintain_layers(spark, _events_stream(spark, tables_dir, files_per_batch), store, ("refined",))
    return read_layer(store, "refined")


def stream_latest_order_state(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    store = new_store(spark, "stream-latest")
    maintain_layers(spark, _events_stream(spark, tables_dir, files_per_batch), store, ("latest",))
    return read_layer(store, "latest")


def stream_customer_daily_totals(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    store = new_store(spark, "stream-customer-daily")
    maintain_layers(spark, _events_stream(spark, tables_dir, files_per_batch), store, ("customer_daily",))
    return read_layer(store, "customer_daily").drop("processing_ts")


def stream_daily_summary(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    store = new_store(spark, "stream-summary")
    maintain_layers(spark, _events_stream(spark, tables_dir, files_per_batch), store, ("summary",))
    return read_layer(store, "summary").drop("processing_ts")


def stream_refresh_touched_dates(
    spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Streams raw events over the stored refined layer, refreshing the dates each batch touches."""
    store = new_store(spark, "stream-touched", bases={"refined": refined_events(spark, tables_dir)})
    stream = _events_stream(spark, tables_dir, files_per_batch)
    run_stream(stream, TouchedDateRefresher(store, run_ts), f"{store.root}/_progress/touched")
    return store.read("refined")


def stream_ingest_landed_files(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingests delivered line files as a stream into the raw log after order_events; returns the appended rows."""
    store = new_store(spark, "stream-ingest", raw_base=order_events(spark, tables_dir))
    stream = file_stream(spark, table_path(tables_dir, "landed_events*"), LANDED_LINES, files_per_batch)
    run_stream(stream, LineLoader(store), f"{store.root}/_progress/ingest")
    return store.read_raw_lineage().where("line_id IS NOT NULL").select(*columns(RAW_EVENTS))


def stream_stuck_pending_orders(spark: SparkSession, tables_dir: str, hours: int = 24, files_per_batch: int | None = None) -> DataFrame:
    """Orders that stayed pending for more than ``hours``, and when they left that status (null: not yet)."""
    store = new_store(spark, "stream-pending")
    run_stream(_events_stream(spark, tables_dir, files_per_batch), tracking.PendingTracker(store), f"{store.root}/_progress/pending")
    return tracking.stuck_orders(store, hours).withColumnsRenamed({"since": "pending_since", "left": "left_pending_at"})


def stream_delivery_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 10, files_per_batch: int | None = None) -> DataFrame:
    """Bursts in which each source file's events arrived, with their events and orders."""
    store = new_store(spark, "stream-arrivals")
    run_stream(_events_stream(spark, tables_dir, files_per_batch), tracking.ArrivalTracker(store), f"{store.root}/_progress/arrivals")
    return tracking.bursts(store, gap_minutes)
