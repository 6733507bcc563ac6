"""Totals by final status: per customer and day, and per day.

Latest states are unique per (order, customer, date) and customer-day rows are unique
per (date, customer), so distinct counts reduce to plain counts. Every aggregate is
then partial-aggregated before its shuffle, which also keeps a very large customer
or a peak day from landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.window import timestamp_literal
from tidemark.schemas import ALLOWED_STATUSES, AMOUNT_MEASURES, COUNT_MEASURES, TOTAL_AMOUNT


def status_breakdown(status: str = "status", amount: str = "amount") -> list[Column]:
    """One count and one amount per accepted status; 0 where the status is absent."""
    counts = [
        F.count_if(F.col(status) == s).cast("int").alias(f"{s}_orders") for s in ALLOWED_STATUSES
    ]
    amounts = [
        F.sum(F.when(F.col(status) == s, F.col(amount)).otherwise(F.lit(0))).cast(TOTAL_AMOUNT).alias(f"{s}_amount")
        for s in ALLOWED_STATUSES
    ]
    return counts, amounts


def customer_day_totals(states: DataFrame) -> DataFrame:
    """Per (business_date, customer_id): orders and amounts by final status, newest arrival.

    ``states`` must hold one row per (order, customer, date), as ``latest_states`` gives.
    """
    counts, amounts = status_breakdown()
    return states.groupBy("business_date", "customer_id").agg(
        F.count(F.lit(1)).cast("int").alias("total_orders"),
        *counts,
        F.sum("amount").cast(TOTAL_AMOUNT).alias("total_amount"),
        *amounts,
        F.max("ingested_at").alias("last_ingested_at"),
    )


def day_totals(customer_days: DataFrame) -> DataFrame:
    """Per business_date: distinct customers and the sums of the customer-day measures."""
    return customer_days.groupBy("business_date").agg(
        F.count(F.lit(1)).cast("int").alias("total_customers"),
        *[F.sum(m).cast("int").alias(m) for m in COUNT_MEASURES],
        *[F.sum(m).cast(TOTAL_AMOUNT).alias(m) for m in AMOUNT_MEASURES],
        F.max("last_ingested_at").alias("last_ingested_at"),
    )


def added_by_customer(customer_days: DataFrame) -> DataFrame:
    """Stored customer-day rows added up per customer and date, so that a repeated row is no further customer."""
    return customer_days.groupBy("business_date", "customer_id").agg(
        *[F.sum(m).cast("int").alias(m) for m in COUNT_MEASURES],
        *[F.sum(m).cast(TOTAL_AMOUNT).alias(m) for m in AMOUNT_MEASURES],
        F.max("last_ingested_at").alias("last_ingested_at"),
    )


def stamped(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Adds ``processing_ts``, the run's stamp, equal on every row."""
    return df.withColumn("processing_ts", timestamp_literal(run_ts))
