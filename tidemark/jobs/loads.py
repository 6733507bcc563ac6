"""Loading delivered text batches and acting on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.window import run_timestamp
from tidemark.jobs import new_store
from tidemark.plans import loads
from tidemark.schemas import RAW_EVENTS, columns
from tidemark.sources.tables import landed_events, order_events, refined_events


def raw_truncate_load(spark: SparkSession, tables_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Empties a raw table and loads the delivered batch into it; returns the new raw table."""
    store = new_store(spark, "truncate-load")
    loads.truncate_load(store, landed_events(spark, tables_dir), load_ts)
    return store.read("raw")


def append_landed_batch(spark: SparkSession, tables_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Appends the delivered batch to the raw log; returns the rows the batch became."""
    store = new_store(spark, "append", raw_base=order_events(spark, tables_dir))
    lines = landed_events(spark, tables_dir)
    loads.append_batch(store, lines, load_ts)
    return loads.batch_in_log(store, lines)


def refresh_touched_dates(
    spark: SparkSession,
    tables_dir: str,
    load_ts: dt.datetime | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Appends the batch, rebuilds the dates it touched; returns the refined rows of those dates."""
    bases = {"refined": refined_events(spark, tables_dir)}
    store = new_store(spark, "touched", raw_base=order_events(spark, tables_dir), bases=bases)
    lines = landed_events(spark, tables_dir)
    loads.refresh_touched_dates(store, lines, load_ts, run_ts)
    touched = loads.batch_in_log(store, lines).select("business_date").distinct()
    return store.read("refined").join(touched, "business_date", "left_semi")


def upsert_latest_order_state(spark: SparkSession, tables_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Merges the delivered batch into the table of latest valid states per order, customer and date."""
    events = order_events(spark, tables_dir)
    store = new_store(spark, "upsert", raw_base=events)
    store.overwrite("latest", loads.latest_valid_states(events))
    accepted, _ = loads.batch_rows(landed_events(spark, tables_dir), store.read_raw_lineage(), events, run_timestamp(load_ts))
    loads.upsert_latest_states(store, accepted.select(*columns(RAW_EVENTS)))
    return store.read("latest")
