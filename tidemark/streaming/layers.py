"""Keeping the layers current while events stream in.

Every micro-batch goes through ``foreachBatch`` into the date-partitioned tables of a
``LayerStore``, so the state lives in tables, not in an unbounded state store.

Two ways are offered. ``DeltaMerger`` (used by the streaming jobs) appends each
batch's newest rows as deltas and recomputes only the customer-days and days it
touched; readers take the newest version of every key. ``LayerMerger`` instead reads,
merges and rewrites the dates a batch touches, leaving plain layer tables.

Both are idempotent: the newest row per key wins, and merging a row already merged
changes nothing. Together with the stream checkpoint (which replays an unfinished
batch after a restart) no row is lost or doubled. Rewritten rows are checkpointed
before they overwrite the dates they were read from, which cuts their lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.events import is_valid_event
from tidemark.functions.window import DateSet, run_timestamp
from tidemark.operators.dimensions import per_date
from tidemark.operators.quality import quarantined
from tidemark.operators.rollups import customer_day_totals, day_totals, stamped
from tidemark.operators.versions import dedup_events, keep_newest, valid_events
from tidemark.plans import loads, refresh
from tidemark.plans.store import QUARANTINE, LayerStore
from tidemark.schemas import CUSTOMER_DAILY, DAILY_SUMMARY, EVENT_GRAIN, EVENTS, RAW_EVENTS, REFINED_EVENTS, STATE_KEY, columns

ALL_LAYERS = ("refined", "latest", "customer_daily", "summary")


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of Parquet files under ``path`` (a folder or a glob) read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _touched(batch: DataFrame) -> DateSet:
    return DateSet.of(r[0] for r in batch.select("business_date").distinct().collect() if r[0] is not None)


def quarantine_batch(store: LayerStore, batch: DataFrame) -> None:
    """Adds a batch's invalid events to the quarantine, each once however often the batch is replayed."""
    invalid = quarantined(batch.where(~F.coalesce(is_valid_event(), F.lit(False)))).dropDuplicates(["event_id"])
    held = store.read("quarantine", _touched(invalid)).select("event_id")
    store.append("quarantine", invalid.select(*columns(QUARANTINE)).join(held, "event_id", "left_anti").checkpoint())


class LayerMerger:
    """``foreachBatch`` function that folds each batch of raw events into the chosen layers."""

    def __init__(self, store: LayerStore, layers: tuple[str, ...] = ALL_LAYERS, run_ts: dt.datetime | None = None):
        self.store = store
        self.layers = layers
        self.run_ts = run_ts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        valid = valid_events(batch).select(*columns(EVENTS)).persist()
        try:
            touched = _touched(valid)
            if touched.is_empty:
                return
            stamp = run_timestamp(self.run_ts)
            if "refined" in self.layers:
                stored = self.store.read("refined", touched).select(*columns(EVENTS))
                merged = dedup_events(stored.unionByName(valid)).checkpoint()
                self.store.replace("refined", stamped(merged, stamp).select(*columns(REFINED_EVENTS)), touched)
            if "latest" in self.layers or "customer_daily" in self.layers or "summary" in self.layers:
                stored = self.store.read("latest", touched)
                merged = keep_newest(stored.unionByName(valid), STATE_KEY).checkpoint()
                self.store.replace("latest", merged, touched)
            if "customer_daily" in self.layers or "summary" in self.layers:
                states = self.store.read("latest", touched)
                rows = stamped(customer_day_totals(states), stamp).select(*columns(CUSTOMER_DAILY))
                self.store.replace("customer_daily", rows, touched)
            if "summary" in self.layers:
                days = self.store.read("customer_daily", touched)
                self.store.replace("summary", stamped(day_totals(days), stamp).select(*columns(DAILY_SUMMARY)), touched)
        finally:
            valid.unpersist()


class DeltaMerger:
    """``foreachBatch`` function that keeps the layers as append-only deltas per micro-batch.

    Each batch appends its own newest rows per event grain and per order state, then
    recomputes only the customer-days and days it touched and appends those. Readers
    take the newest row per key (``read_layer``). A batch scans the deltas of the dates
    it touches but sorts and totals only the customer-days it touches; compaction now
    and then keeps the deltas short. A replayed batch appends rows identical to its
    first attempt, which the newest-per-key read collapses.
    """

    def __init__(
        self,
        store: LayerStore,
        layers: tuple[str, ...] = ALL_LAYERS,
        run_ts: dt.datetime | None = None,
        compact_every: int | None = 20,
    ):
        """``compact_every``: after every that many batches, collapse the touched dates' versions (None: never)."""
        self.store = store
        self.layers = layers
        self.run_ts = run_ts
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if "refined" in self.layers:
            quarantine_batch(self.store, batch)
        valid = valid_events(batch).select(*columns(EVENTS)).persist()
        try:
            touched = _touched(valid)
            if touched.is_empty:
                return
            self._append(valid, batch_id, touched)
            if self.compact_every and (batch_id + 1) % self.compact_every == 0:
                for layer in self._kept():
                    compact(self.store, layer, touched)
        finally:
            valid.unpersist()

    def _kept(self) -> list[str]:
        kept = [layer for layer in ("refined", "latest") if layer in self.layers]
        if "customer_daily" in self.layers or "summary" in self.layers:
            kept = [*dict.fromkeys([*kept, "latest", "customer_daily"])]
        if "summary" in self.layers:
            kept.append("summary")
        return kept

    def _append(self, valid: DataFrame, batch_id: int, touched: DateSet) -> None:
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        if "refined" in self.layers:
            self.store.append("refined_deltas", dedup_events(valid).select("*", tag))
        wants_totals = "customer_daily" in self.layers or "summary" in self.layers
        if "latest" in self.layers or wants_totals:
            self.store.append("latest_deltas", keep_newest(valid, STATE_KEY).select("*", tag))
        if wants_totals:
            stamp = run_timestamp(self.run_ts)
            pairs = valid.select("business_date", "customer_id").distinct()
            states = read_layer(self.store, "latest", touched, only=pairs)
            rows = stamped(customer_day_totals(states), stamp).select(*columns(CUSTOMER_DAILY), tag)
            self.store.append("customer_daily_deltas", rows)
            if "summary" in self.layers:
                days = read_layer(self.store, "customer_daily", touched)
                self.store.append("summary_deltas", stamped(day_totals(days), stamp).select(*columns(DAILY_SUMMARY), tag))


# key of each delta layer; the newest version of a key wins
DELTA_KEYS = {
    "refined": (EVENT_GRAIN, None),
    "latest": (STATE_KEY, None),
    "customer_daily": (("business_date", "customer_id"), "batch_id"),
    "summary": (("business_date",), "batch_id"),
}


def read_layer(store: LayerStore, layer: str, dates=None, only: DataFrame | None = None) -> DataFrame:
    """The current rows of a layer kept as deltas: the newest version of every key.

    ``only`` limits them to the keys it names; its columns are all part of the layer's key.
    """
    keys, version = DELTA_KEYS[layer]
    deltas = store.read(f"{layer}_deltas", dates)
    if only is not None:
        deltas = deltas.join(only, only.columns, "left_semi")
    order = [F.col(version).desc()] if version else None
    return keep_newest(deltas, keys, order).drop("batch_id")


def compact(store: LayerStore, layer: str, dates) -> None:
    """Rewrites the given dates of a delta layer as one version per key.

    Readers then merge one version instead of one per batch. The current rows are
    checkpointed before they overwrite the dates they were read from.
    """
    deltas = store.read(f"{layer}_deltas", dates)
    newest = deltas.groupBy("business_date").agg(F.max("batch_id").alias("batch_id"))
    current = read_layer(store, layer, dates).join(per_date(newest), "business_date")
    store.replace(f"{layer}_deltas", current.checkpoint(), dates)


class TouchedDateRefresher:
    """``foreachBatch`` function: append the batch to the raw log, then refresh the dates it touched."""

    MARK = "stream-batch"

    def __init__(self, store: LayerStore, run_ts: dt.datetime | None = None):
        self.store = store
        self.run_ts = run_ts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lineage = self.store.read_raw_lineage()
        marked = lineage.where((F.col("line_source_file") == self.MARK) & (F.col("line_no") == batch_id))
        rows = batch.select(*columns(RAW_EVENTS))
        if not marked.isEmpty():  # a replay adds what an earlier attempt left out
            rows = rows.exceptAll(marked.select(*columns(RAW_EVENTS))).checkpoint()
        self.store.append(
            "raw",
            rows.withColumn("line_source_file", F.lit(self.MARK))
            .withColumn("line_no", F.lit(batch_id).cast("int"))
            .withColumn("line_id", F.lit(None).cast("bigint")),
        )
        touched = _touched(batch)
        if not touched.is_empty:
            raw = self.store.read("raw")
            result = refresh.refresh_window(self.store, raw, touched, self.run_ts, gate=False)
            # Dates that hold only invalid events rightly leave every layer empty.
            if not valid_events(raw.where(touched.contains())).isEmpty():
                refresh.enforce_gate(result.gate, touched)


class LineLoader:
    """``foreachBatch`` function that appends each batch of landed lines to the raw log."""

    def __init__(self, store: LayerStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        loads.append_batch(self.store, batch)


def run_stream(stream: DataFrame, handler, checkpoint: str, name: str | None = None, until_drained: bool = True) -> StreamingQuery:
    """Starts ``stream`` into ``handler`` with progress kept at ``checkpoint``.

    With ``until_drained`` the query processes everything available and stops
    (``availableNow``); otherwise it keeps running on new files.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if until_drained:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_drained:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
