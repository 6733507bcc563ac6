"""Pending periods and delivery bursts kept current while events stream in, in any order.

An event that arrives late can open, split or close a pending period, or join two bursts.
So each micro-batch adds a slim copy of its events to a table, and what they touch is
worked out from all copies of it, old and new. Copies repeat if a batch is replayed after
a restart; they are equal rows and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.window import DateSet
from tidemark.operators.bursts import delivery_bursts
from tidemark.operators.pending import longer_than, pending_periods, status_marks
from tidemark.operators.versions import keep_newest
from tidemark.plans.store import ARRIVALS, LayerStore
from tidemark.schemas import STATE_KEY, columns


class PendingTracker:
    """``foreachBatch`` function that works out the pending periods of the orders a batch touches."""

    def __init__(self, store: LayerStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        marks = status_marks(batch).persist()
        try:
            touched = DateSet.of(row[0] for row in marks.select("business_date").distinct().collect())
            if touched.is_empty:
                return
            self.store.append("status_marks", marks)
            orders = marks.select(*STATE_KEY).distinct()
            known = self.store.read("status_marks", touched).distinct().join(orders, list(STATE_KEY), "left_semi")
            listed = F.array_sort(F.collect_list(F.struct("since", "left"))).alias("periods")
            periods = pending_periods(known).groupBy(*STATE_KEY).agg(listed)
            self.store.append("pending_periods", periods.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        finally:
            marks.unpersist()


def stuck_orders(store: LayerStore, hours: int) -> DataFrame:
    """Periods of more than ``hours`` by what has arrived so far: the newest version of every order's periods."""
    newest = keep_newest(store.read("pending_periods"), STATE_KEY, [F.col("batch_id").desc()])
    last = store.read("status_marks").agg(F.max("ingested_at").alias("last_arrival"))
    return longer_than(newest.select(*STATE_KEY, F.inline("periods")), last, hours)


class ArrivalTracker:
    """``foreachBatch`` function that keeps when each event of a source file arrived."""

    def __init__(self, store: LayerStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store.append("arrivals", batch.select(*columns(ARRIVALS)).distinct())


def bursts(store: LayerStore, gap_minutes: int) -> DataFrame:
    return delivery_bursts(store.read("arrivals"), gap_minutes)
