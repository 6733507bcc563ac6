"""Changes to stored layers outside the regular refreshes: repairs, checked appends, erasures.

Each finds the business dates it concerns first and writes only those; every other date
keeps its files. Running one again finds nothing left to do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.window import DateSet, run_timestamp
from tidemark.operators import quality
from tidemark.operators.dimensions import per_date
from tidemark.operators.faults import SHAPES, all_faults, right_layers
from tidemark.operators.recovery import standardised
from tidemark.operators.rollups import added_by_customer
from tidemark.plans import refresh
from tidemark.plans.store import RECOVERED, LayerStore
from tidemark.schemas import ALLOWED_STATUSES, columns

# So many new keys (8 bytes each) are sent to every task; more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000


def _dates(rows: DataFrame) -> DateSet:
    return DateSet.of(row[0] for row in rows.select("business_date").distinct().collect() if row[0] is not None)


def repair(store: LayerStore, events: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Rebuilds every date on which a stored layer departs from the raw log, in all three layers.

    Returns a row for each such date: its faulty keys by layer before the repair, and the
    totals it has now.
    """
    stored = {shape.name: store.read(shape.name) for shape in SHAPES}
    counts = [F.count_if(F.col("layer") == s.name).cast("bigint").alias(f"{s.name}_faults") for s in SHAPES]
    faults = all_faults(stored, events).groupBy("business_date").agg(*counts).checkpoint()
    faulty = _dates(faults)
    if not faulty.is_empty:
        refresh.refresh_window(store, events, faulty, run_ts, gate=False)
    totals = store.read("summary", faulty).select("business_date", "total_orders", "total_amount")
    return faults.join(per_date(totals), "business_date", "left").select(
        *faults.columns,
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        F.coalesce("total_amount", F.lit(0)).cast("decimal(14,2)").alias("total_amount"),
    )


def clashing_keys(stored: DataFrame, new: DataFrame, key: str = "event_id", broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """Keys of ``new`` that ``stored`` already holds, with ``stored_rows``, how often.

    Up to ``broadcast_keys`` new keys are looked up where the stored rows lie, so only
    clashes are shuffled, however large the stored layer is.
    """
    keys = new.select(key).distinct()
    if new.count() <= broadcast_keys:
        keys = F.broadcast(keys)
    return stored.select(key).join(keys, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("stored_rows"))


def append_checked(store: LayerStore, rows: DataFrame, enforce: bool = False) -> DataFrame:
    """Appends refined rows unless the layer holds any of their event ids; returns the clashes.

    All rows are added in one write, or none. With ``enforce`` a clash is an error.
    """
    new = rows.checkpoint()
    held = clashing_keys(store.read("refined"), new)
    clashes = new.join(held, "event_id").select("event_id", "business_date", "stored_rows").checkpoint()
    if enforce:
        quality.enforce(clashes, "append of refined events")
    if clashes.isEmpty():
        store.append("refined", new)
    return clashes


ERASED_LAYERS = ("raw", "refined", "customer_daily")


def erase_customers(store: LayerStore, customers: Sequence[int], run_ts: dt.datetime | None = None) -> DataFrame:
    """Removes all rows of the given customers and adds up the days they appeared on anew.

    Each layer is rewritten only on the dates where it lost rows. Returns a row for each
    touched date: rows removed by layer, and the totals of those that remain.
    """
    run_ts = run_timestamp(run_ts)
    listed = F.coalesce(F.col("customer_id").isin(list(customers)), F.lit(False))
    lost = reduce(
        DataFrame.unionByName,
        (store.read(layer).where(listed).select("business_date", F.lit(layer).alias("layer")) for layer in ERASED_LAYERS),
    )
    counts = [F.count_if(F.col("layer") == layer).cast("bigint").alias(f"{layer}_removed") for layer in ERASED_LAYERS]
    removed = lost.groupBy("business_date").agg(*counts).checkpoint()
    touched = _dates(removed)
    if not touched.is_empty:
        for layer in ERASED_LAYERS:
            dates = _dates(removed.where(F.col(f"{layer}_removed") > 0))
            if dates.is_empty:
                continue
            rest = store.stored_rows(layer, dates).where(~listed)
            store.replace(layer, rest.checkpoint() if store.holds(layer, dates) else rest, dates)
        remaining = added_by_customer(store.read("customer_daily", touched))
        store.replace("summary", refresh.summary_rows(remaining, run_ts), touched)
    totals = store.read("summary", touched).select("business_date", "total_customers", "total_orders", "total_amount")
    zero = {name: F.coalesce(name, F.lit(0)).cast(totals.schema[name].dataType).alias(name) for name in totals.columns[1:]}
    return removed.join(per_date(totals), "business_date", "left").select(*removed.columns, *zero.values())


def recover_events(store: LayerStore, events: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Rebuilds all layers with statuses brought to standard spelling; returns the dates with recovered events.

    The store keeps each recovered event with its original status (``recovered``), and
    quarantines what stays invalid. Changes are against a rebuild from the events as they are.
    """
    spelled = standardised(events)
    regained = spelled.where("original_status is not null").select(*columns(RECOVERED)).distinct()
    store.overwrite("recovered", regained)
    refresh.refresh_window(store, spelled.drop("original_status"), None, run_ts)
    counts = store.read("recovered").groupBy("business_date").agg(F.count(F.lit(1)).alias("recovered_events"))
    measures = ["total_orders", "total_amount", *(f"{s}_amount" for s in ALLOWED_STATUSES)]
    was = right_layers(events)["summary"].select("business_date", *(F.col(m).alias(f"was_{m}") for m in measures))
    joined = counts.join(per_date(store.read("summary")), "business_date").join(per_date(was), "business_date", "left")

    def change(measure: str, name: str) -> Column:
        kind = joined.schema[measure].dataType
        return (F.col(measure) - F.coalesce(f"was_{measure}", F.lit(0))).cast(kind).alias(name)

    return joined.select(
        "business_date",
        "recovered_events",
        "total_orders",
        "total_amount",
        change("total_orders", "orders_change"),
        *(change(f"{s}_amount", f"{s}_amount_change") for s in ALLOWED_STATUSES),
    )
