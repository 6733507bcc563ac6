"""Totals over calendar weeks and months, and how customers return from week to week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dimensions import per_date
from tidemark.schemas import AMOUNT_MEASURES, COUNT_MEASURES


def monday(day: str = "business_date") -> Column:
    return F.trunc(day, "week")


def period_totals(customer_days: DataFrame) -> DataFrame:
    """Totals and distinct customers per calendar week and month that has any customer-day.

    Rows are summed per customer first, so that counting customers needs no second pass.
    """
    periods = F.explode(
        F.array(
            *(F.struct(F.lit(name).alias("period"), F.trunc("business_date", name).alias("start_date")) for name in ("week", "month"))
        )
    )
    key = ["period", "start_date"]
    placed = customer_days.withColumn("_in", periods).select("*", "_in.*")
    measures = [*COUNT_MEASURES, *AMOUNT_MEASURES]
    customers = placed.groupBy(*key, "customer_id").agg(*(F.sum(m).alias(m) for m in measures))
    totals = customers.groupBy(*key).agg(F.count(F.lit(1)).alias("total_customers"), *(F.sum(m).alias(m) for m in measures))
    days = placed.select(*key, "business_date").distinct().groupBy(*key).agg(F.count(F.lit(1)).cast("int").alias("active_days"))
    return totals.join(days, key).select(
        *key,
        "active_days",
        "total_customers",
        *COUNT_MEASURES,
        *(F.col(m).cast("decimal(18,2)").alias(m) for m in AMOUNT_MEASURES),
    )


def cohort_retention(customer_days: DataFrame) -> DataFrame:
    """Per week of a customer's first order, the share active in it and in every later week."""
    active = customer_days.select("customer_id", monday().alias("week")).distinct()
    first = active.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    counts = active.join(first, "customer_id").groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    sizes = counts.where("week = cohort_week").select("cohort_week", F.col("active").alias("cohort_customers"))
    last = counts.agg(F.max("week").alias("last_week"))
    weeks = F.explode(F.sequence("cohort_week", "last_week", F.expr("interval 7 days"))).alias("week")
    every = sizes.join(F.broadcast(last)).select("cohort_week", "cohort_customers", weeks)
    found = every.join(per_date(counts), ["cohort_week", "week"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return found.select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "cohort_customers",
        F.col("active").alias("active_customers"),
        (F.col("active") / F.col("cohort_customers")).alias("retention"),
    )
