"""Newest-row selection: deduplicated events and latest order states.

Both keep the whole newest row of a group, newest meaning the latest ``ingested_at``
and then the highest ``event_id``. ``row_number() == 1`` over that ordering plans as
a ``WindowGroupLimit`` on both sides of the shuffle, so a hot group is cut to one row
per map task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.events import is_valid_event, newest_first
from tidemark.schemas import EVENT_GRAIN, EVENTS, STATE_KEY, columns

EVENT_COLUMNS = columns(EVENTS)


def keep_newest(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """The first row of every ``keys`` group under ``order`` (default: newest first)."""
    window = Window.partitionBy(*keys).orderBy(*(order or newest_first()))
    return df.withColumn("_newest", F.row_number().over(window)).where(F.col("_newest") == 1).drop("_newest")


def valid_events(events: DataFrame) -> DataFrame:
    """Events whose status is exactly pending, paid or canceled and whose amount is present."""
    return events.where(is_valid_event())


def dedup_events(events: DataFrame) -> DataFrame:
    """Collapses re-sent events: the newest valid row per (order, customer, status, amount, date).

    A real change of status or amount stays a separate row; a status that returns
    (pending, paid, pending) keeps only the last pending. Identical copies count once.
    """
    return keep_newest(valid_events(events).select(*EVENT_COLUMNS), EVENT_GRAIN)


def latest_states(events: DataFrame) -> DataFrame:
    """Newest row per (order, customer, business date) of already-valid events.

    Applied to deduplicated events it gives the same rows as on the raw events,
    because the state key is part of the event grain.
    """
    return keep_newest(events, STATE_KEY)


def latest_order_state(events: DataFrame) -> DataFrame:
    """The newest valid event per (order, customer, business date); newer invalid events do not count."""
    return latest_states(valid_events(events).select(*EVENT_COLUMNS))


def current_order_status(events: DataFrame) -> DataFrame:
    """Every order's newest valid event across all its dates and customers."""
    newest = keep_newest(valid_events(events), ["order_id"])
    return newest.select("order_id", "event_id", "customer_id", "business_date", "status", "amount", "ingested_at")
