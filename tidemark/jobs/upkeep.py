"""Jobs that compare the stored layers with the raw log, mend them, or change what they hold.

The stored layers are read from the given tables; dates that change are written to the
job's own store, which reads all others from those tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.window import run_timestamp
from tidemark.jobs import LOOKBACK_DAYS, new_store, window
from tidemark.operators import faults
from tidemark.plans import refresh, upkeep
from tidemark.plans.store import LayerStore
from tidemark.sources.tables import order_events, read_table, refined_events

# The business partner that sends about a tenth of all events.
PARTNER = 7_700_000_001


def _stored_layers(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    tables = {"refined": "refined_events", "customer_daily": "customer_daily", "summary": "daily_summary"}
    return {layer: read_table(spark, tables_dir, name) for layer, name in tables.items()}


def _store_over_tables(spark: SparkSession, tables_dir: str, purpose: str, **more: DataFrame) -> LayerStore:
    return new_store(spark, purpose, bases=_stored_layers(spark, tables_dir) | more)


def repair_stored_layers(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Rebuilds just the dates whose stored layers disagree with the raw log; one row for each."""
    return upkeep.repair(_store_over_tables(spark, tables_dir, "repair"), order_events(spark, tables_dir), run_ts)


def locate_layer_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key on which a stored layer departs from the raw log, and the columns that are wrong."""
    found = faults.all_faults(_stored_layers(spark, tables_dir), order_events(spark, tables_dir))
    return found.select("layer", "business_date", "id", "difference", "changed_columns")


def append_refined_checked(
    spark: SparkSession,
    tables_dir: str,
    reference_date: str = "2025-12-30",
    lookback_days: int = LOOKBACK_DAYS,
    run_ts: dt.datetime | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Appends the window's deduplicated events to the refined layer, or returns the keys that forbid it."""
    w = window(reference_date, lookback_days)
    store = new_store(spark, "checked-append", bases={"refined": refined_events(spark, tables_dir)})
    rows = refresh.refined_rows(order_events(spark, tables_dir).where(w.contains()), run_timestamp(run_ts))
    return upkeep.append_checked(store, rows, enforce)


def erase_customers(
    spark: SparkSession, tables_dir: str, customers: Sequence[int] = (PARTNER,), run_ts: dt.datetime | None = None
) -> DataFrame:
    """Erases customers from the raw log and every layer; one row for each date they appeared on."""
    store = _store_over_tables(spark, tables_dir, "erasure", raw=order_events(spark, tables_dir))
    return upkeep.erase_customers(store, customers, run_ts)


def recover_misspelled_events(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Brings misspelled statuses to standard, rebuilds the layers with their events, and shows what that changes."""
    return upkeep.recover_events(new_store(spark, "recovery"), order_events(spark, tables_dir), run_ts)
