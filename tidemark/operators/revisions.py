"""How a business date's totals were revised as its events arrived.

A late event changes a total by what it adds less what it replaces. Adding up these signed
changes per day of arrival gives the totals as known on every day from one reading of the
log, without a rebuild for each day. The same holds for the refreshes that publish events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.versions import keep_newest, valid_events
from tidemark.schemas import ALLOWED_STATUSES, AMOUNT_MEASURES, COUNT_MEASURES, CUSTOMER_DAY_KEY, STATE_KEY, TOTAL_AMOUNT

REVISED = ("total_customers", *COUNT_MEASURES, *AMOUNT_MEASURES)


def _contributions(state: str) -> dict[str, Column]:
    """What one order's state, a struct of status and amount or null, adds to each measure of its day."""
    status, amount = F.col(f"{state}.status"), F.coalesce(f"{state}.amount", F.lit(0))
    one = F.col(state).isNotNull().cast("int")
    found = {"total_orders": one, "total_amount": amount}
    for name in ALLOWED_STATUSES:
        is_status = F.coalesce(status == name, F.lit(False))
        found |= {f"{name}_orders": is_status.cast("int"), f"{name}_amount": F.when(is_status, amount).otherwise(0)}
    return found


def total_changes(events: DataFrame, known_on: Column) -> DataFrame:
    """Per ``business_date`` and ``known_on``, by how much each measure changed.

    ``known_on`` says when an event became known and must not fall as arrivals go on. Of the
    events of an order's state that became known together only the newest counts: it replaces
    what was known before.
    """
    known = valid_events(events).select(*STATE_KEY, "status", "amount", "ingested_at", "event_id", known_on.alias("known_on"))
    daily = keep_newest(known, [*STATE_KEY, "known_on"]).withColumn("state", F.struct("status", "amount"))
    before = F.lag("state").over(Window.partitionBy(*STATE_KEY).orderBy("known_on"))
    steps = daily.withColumn("replaced", before)
    now, then = _contributions("state"), _contributions("replaced")
    orders = steps.select("business_date", "known_on", F.lit(0).alias("total_customers"), *((now[m] - then[m]).alias(m) for m in now))
    customers = known.groupBy(*CUSTOMER_DAY_KEY).agg(F.min("known_on").alias("known_on")).select(
        "business_date", "known_on", F.lit(1).alias("total_customers"), *(F.lit(0).alias(m) for m in now)
    )
    return orders.unionByName(customers).groupBy("business_date", "known_on").agg(*(F.sum(m).alias(m) for m in REVISED))


def summary_revisions(events: DataFrame, known_on: Column | None = None) -> DataFrame:
    """The day totals after each ``known_on`` (default: day of arrival) that changed them, numbered from 1 per business date."""
    changes = total_changes(events, F.to_date("ingested_at") if known_on is None else known_on)
    changed = changes.where(" or ".join(f"{m} <> 0" for m in REVISED))
    # a business date has at most one row for each day of arrival, or refresh
    order = Window.partitionBy("business_date").orderBy("known_on")
    kinds = {m: "int" if m not in AMOUNT_MEASURES else TOTAL_AMOUNT for m in REVISED}
    return changed.select(
        "business_date",
        "known_on",
        F.row_number().over(order).alias("revision"),
        *(F.sum(m).over(order).cast(kinds[m]).alias(m) for m in REVISED),
        F.col("total_amount").cast(TOTAL_AMOUNT).alias("amount_change"),
    )
