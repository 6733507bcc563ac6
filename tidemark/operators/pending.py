"""Orders that wait for payment: how long each stayed pending, and how many did on every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.events import oldest_first
from tidemark.operators.dimensions import per_date
from tidemark.operators.trends import calendar
from tidemark.operators.versions import keep_newest, valid_events
from tidemark.schemas import STATE_KEY


def status_marks(events: DataFrame) -> DataFrame:
    """Valid events reduced to what a pending period needs: key, arrival, and whether the order was pending."""
    pending = (F.col("status") == "pending").alias("pending")
    return valid_events(events).select(*STATE_KEY, "event_id", "ingested_at", pending).distinct()


def pending_periods(marks: DataFrame) -> DataFrame:
    """Per order, customer and business date every stretch of pending events, as ``since`` and ``left`` (null: open).

    Events count in order of arrival, then id. Only those at which an order becomes
    pending or stops being so matter: an order re-sent or repriced while pending waits on.
    """
    order = Window.partitionBy(*STATE_KEY).orderBy(*oldest_first())
    turns = marks.withColumn("was", F.lag("pending").over(order)).where("was is null or was <> pending")
    return turns.withColumn("left", F.lead("ingested_at").over(order)).where("pending").select(
        *STATE_KEY, F.col("ingested_at").alias("since"), "left"
    )


def longer_than(periods: DataFrame, last_arrival: DataFrame, hours: int) -> DataFrame:
    """Periods of more than ``hours``; open ones last until the ``last_arrival`` (one row)."""
    until = F.coalesce("left", "last_arrival")
    return periods.crossJoin(last_arrival).where(until > F.col("since") + F.make_dt_interval(hours=F.lit(hours))).drop("last_arrival")


def pending_balance(events: DataFrame) -> DataFrame:
    """For the end of every day how many orders and how much money stood pending, and how many came or went.

    An order changes the balance only on days it has arrivals, by its state after them less
    the one before. The changes per day, added up over the calendar, give the balance.
    """
    known = valid_events(events).select("order_id", "status", "amount", "ingested_at", "event_id", F.to_date("ingested_at").alias("business_date"))
    daily = keep_newest(known, ["order_id", "business_date"]).select(
        "order_id",
        "business_date",
        (F.col("status") == "pending").cast("int").alias("now"),
        F.when(F.col("status") == "pending", F.col("amount")).otherwise(0).alias("amount"),
    )
    order = Window.partitionBy("order_id").orderBy("business_date")
    before = {c: F.coalesce(F.lag(c).over(order), F.lit(0)) for c in ("now", "amount")}
    steps = daily.select("business_date", (F.col("now") - before["now"]).alias("step"), (F.col("amount") - before["amount"]).alias("money"))
    changes = steps.groupBy("business_date").agg(
        F.count_if(F.col("step") > 0).alias("opened"), F.count_if(F.col("step") < 0).alias("closed"), F.sum("money").alias("money")
    ).checkpoint()
    whole = calendar(changes).join(per_date(changes), "business_date", "left").fillna(0, ["opened", "closed"])
    # one row for each day of the calendar
    so_far = Window.orderBy("business_date")
    return whole.select(
        F.col("business_date").alias("as_of_date"),
        F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("pending_orders"),
        F.coalesce(F.sum("money").over(so_far), F.lit(0)).cast("decimal(18,2)").alias("pending_amount"),
        F.col("opened").alias("opened_orders"),
        F.col("closed").alias("closed_orders"),
    )
