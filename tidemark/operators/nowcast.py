"""Nowcasting: a recent business date's final event count from what has arrived so far.

Late arrivals follow a stable delay profile. From "mature" dates, old enough that
their events have all arrived, the share of a date's events that arrive within
``d`` days of it is estimated for every ``d``. A recent date whose events have had
``d`` days to arrive is then scaled up by that share (a chain-ladder estimate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.lifecycle import distinct_events


def delay_profile(mature: DataFrame, mature_after_days: int) -> DataFrame:
    """(delay_days, arrived_share): share of the mature dates' events arrived within that many days."""
    capped = mature.groupBy(F.least("delay_days", F.lit(mature_after_days)).alias("delay_days")).agg(F.sum("n").alias("n"))
    # at most mature_after_days + 1 rows on both sides; days without an arrival keep the share before them
    days = capped.agg(F.sum("n").alias("all")).select("all", F.explode(F.sequence(F.lit(0), F.lit(mature_after_days))).alias("day"))
    arrived = days.join(capped, F.col("delay_days") <= F.col("day"), "left").groupBy("day", "all").agg(F.sum("n").alias("n"))
    return arrived.select(F.col("day").alias("delay_days"), (F.coalesce("n", F.lit(0)) / F.col("all")).alias("arrived_share"))


def nowcast_event_counts(events: DataFrame, mature_after_days: int = 14) -> DataFrame:
    """Per recent business date: events so far, expected share arrived and the estimated final count.

    The log is read once, for the counts per business date and day of arrival that are
    written and read back for everything else.
    """
    distinct = distinct_events(events.select("event_id", "business_date", "ingested_at"))
    arrivals = distinct.groupBy("business_date", F.to_date("ingested_at").alias("arrived_on")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    aged = arrivals.crossJoin(arrivals.agg(F.max("arrived_on").alias("as_of"))).select(
        "business_date",
        "n",
        F.greatest(F.datediff("arrived_on", "business_date"), F.lit(0)).alias("delay_days"),
        F.datediff("as_of", "business_date").alias("age_days"),
    )
    profile = delay_profile(aged.where(F.col("age_days") > mature_after_days), mature_after_days)
    recent = aged.where(F.col("age_days") <= mature_after_days)
    so_far = recent.groupBy("business_date", "age_days").agg(F.sum("n").alias("events_so_far"))
    joined = so_far.join(profile, so_far["age_days"] == profile["delay_days"], "left")
    share = F.coalesce(F.col("arrived_share"), F.lit(1.0))
    return joined.select(
        "business_date",
        F.col("age_days").cast("int"),
        F.col("events_so_far").cast("bigint"),
        share.cast("double").alias("arrived_share"),
        F.when(share > 0, F.col("events_so_far") / share).cast("double").alias("estimated_final_events"),
    )
