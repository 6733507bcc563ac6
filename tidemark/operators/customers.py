"""What customer-day rows tell about customers: how many a stretch of dates had, and what each is worth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.dimensions import per_date

SCORES = 5
# Boundaries between the value ranges that are ranked apart.
RANGES = 200


def return_profile(customer_days: DataFrame) -> DataFrame:
    """One row for each business date: ``returning``, its customers counted by the date they last ordered before.

    The customers of any stretch of dates are those whose earlier date lies before its
    start, each counted on the first of their dates in it. So these counts, at most one
    for each earlier date, answer every stretch exactly.
    """
    before = F.lag("business_date").over(Window.partitionBy("customer_id").orderBy("business_date"))
    seen = customer_days.select("customer_id", "business_date").distinct().withColumn("before", before)
    counts = seen.groupBy("business_date", "before").agg(F.count(F.lit(1)).alias("customers"))
    return counts.groupBy("business_date").agg(F.collect_list(F.struct("before", "customers")).alias("returning"))


def customers_in_ranges(profile: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct customers of each ``start_date`` to ``end_date``, both included, from a ``return_profile``."""
    flat = profile.select("business_date", F.inline("returning"))
    inside = F.col("business_date").between(F.col("start_date"), F.col("end_date"))
    new = F.col("before").isNull() | (F.col("before") < F.col("start_date"))
    found = ranges.distinct().join(per_date(flat), inside & new, "left").groupBy("start_date", "end_date")
    return found.agg(F.coalesce(F.sum("customers"), F.lit(0)).alias("approx_customers"))


def _share_below(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """The distinct values of a whole-number column with the score of their rank among all rows.

    Values are counted first, then cut into ranges at approximate quantiles. Exact counts
    of the ranges tell how many rows lie below each, so only a range is ever sorted at once.
    """
    counts = rows.groupBy(value.alias(name)).agg(F.count(F.lit(1)).alias("n"))
    bounds = sorted(set(rows.select(value.cast("double").alias("v")).approxQuantile("v", [k / RANGES for k in range(1, RANGES)], 1 / (2 * RANGES))))
    place = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < F.col(name))) if bounds else F.lit(0)
    placed = counts.withColumn("place", place)
    totals = placed.groupBy("place").agg(F.sum("n").alias("held"))
    # at most RANGES rows
    below = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("place", F.coalesce(F.sum("held").over(below), F.lit(0)).alias("lower"), F.sum("held").over(Window.partitionBy()).alias("everyone"))
    within = Window.partitionBy("place").orderBy(name).rowsBetween(Window.unboundedPreceding, -1)
    rank = F.col("lower") + F.coalesce(F.sum("n").over(within), F.lit(0))
    ranked = placed.join(F.broadcast(offsets), "place").withColumn("rank", rank)
    return ranked.select(name, (1 + F.floor(SCORES * F.col("rank") / F.col("everyone"))).cast("int").alias(f"{name}_score"))


def value_scores(customer_days: DataFrame) -> DataFrame:
    """Every customer's last date, orders and paid amount, each scored from 1 to 5 by the share of customers below."""
    customers = customer_days.groupBy("customer_id").agg(
        F.max("business_date").alias("last_order_date"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("paid_amount").cast("decimal(18,2)").alias("paid_amount"),
    ).checkpoint()
    measured = {
        "recency": F.unix_date("last_order_date").cast("bigint"),
        "frequency": F.col("total_orders"),
        "amount": (F.col("paid_amount") * 100).cast("bigint"),
    }
    scored = reduce(lambda df, m: df.withColumn(m, measured[m]).join(_share_below(customers, measured[m], m), m), measured, customers)
    return scored.select(*customers.columns, *(f"{m}_score" for m in measured))
