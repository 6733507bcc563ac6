"""Orders that repeat an earlier one under a new id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.events import oldest_first
from tidemark.operators.versions import keep_newest, valid_events


def placed_orders(events: DataFrame) -> DataFrame:
    """Each order as first seen: customer, amount and arrival of its earliest valid event."""
    return keep_newest(valid_events(events), ["order_id"], oldest_first()).select("order_id", "customer_id", "amount", "ingested_at", "event_id")


def repeated_orders(events: DataFrame, within_hours: int = 24) -> DataFrame:
    """Orders placed at most ``within_hours`` after others of the same customer and amount.

    Orders are looked at in stretches of that length. Each also joins the next stretch, as
    one that later orders there may repeat, so a customer who orders without pause is many
    small groups and no order is compared with others one by one.
    """
    span = within_hours * 3_600_000_000
    at = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    own = placed_orders(events).withColumn("at", at).withColumn("stretch", F.floor(F.col("at") / span))
    placed = own.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("stretch", F.col("stretch") + F.col("later"))
    group = Window.partitionBy("customer_id", "amount", "stretch")
    order = group.orderBy("at", "event_id")
    too_early = F.count(F.lit(1)).over(group.orderBy("at").rangeBetween(Window.unboundedPreceding, -span - 1))
    ranked = placed.select(
        "*",
        (F.row_number().over(order) - 1 - too_early).alias("repeated_orders"),
        F.lag("order_id").over(order).alias("previous_order_id"),
        F.lag("at").over(order).alias("previous_at"),
    )
    return ranked.where("later = 0 and repeated_orders > 0").select(
        "order_id",
        "customer_id",
        "amount",
        F.col("ingested_at").alias("placed_at"),
        "repeated_orders",
        "previous_order_id",
        F.floor((F.col("at") - F.col("previous_at")) / 1_000_000).alias("seconds_apart"),
    )
