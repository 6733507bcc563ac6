"""How refresh requests cover the business dates, and how long events wait for one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.dimensions import per_date


def coverage_stretches(windows: DataFrame, events: DataFrame) -> DataFrame:
    """The longest stretches of dates that equally many windows cover, gaps included, with their distinct events.

    Each window (``start_date`` to ``end_date``) adds one where it starts and takes one away
    after its end; added up in order of date these steps give the cover. Dates outside the
    events' own range are cut off.
    """
    counts = events.select("event_id", "business_date").distinct().groupBy("business_date").agg(F.count(F.lit(1)).alias("events")).checkpoint()
    bounds = counts.agg(F.min("business_date").alias("first"), F.max("business_date").alias("last"))
    clipped = windows.crossJoin(F.broadcast(bounds)).select(
        F.greatest("start_date", "first").alias("lo"), F.least("end_date", "last").alias("hi")
    ).where("lo <= hi")
    ends = F.inline(F.array(F.struct(F.col("lo").alias("at"), F.lit(1).alias("step")), F.struct(F.date_add("hi", 1).alias("at"), F.lit(-1).alias("step"))))
    edges = clipped.select(ends).union(bounds.where("first is not null").select("first", F.lit(0)))
    # at most one row for each date of the calendar
    steps = edges.groupBy("at").agg(F.sum("step").alias("step")).crossJoin(F.broadcast(bounds)).where("at = first or (step <> 0 and at <= last)")
    by_date = Window.orderBy("at")
    stretches = steps.select(
        F.col("at").alias("start_date"),
        F.coalesce(F.date_sub(F.lead("at").over(by_date), 1), "last").alias("end_date"),
        F.sum("step").over(by_date).alias("covering_runs"),
    )
    inside = F.col("business_date").between(F.col("start_date"), F.col("end_date"))
    return stretches.join(per_date(counts), inside, "left").groupBy("start_date", "end_date", "covering_runs").agg(
        F.coalesce(F.sum("events"), F.lit(0)).alias("events")
    )


def delay_summary(published: DataFrame, on_time_hours: int, share: float = 0.95) -> DataFrame:
    """Per ``business_date``: events, how many were published and on time, and the delay that ``share`` of them kept.

    ``delay`` is in whole seconds, null for an event no refresh has published. Delays are
    counted per date and second first, so the ranking runs over at most one row a second.
    """
    counts = published.groupBy("business_date", "delay").agg(F.count(F.lit(1)).alias("n"))
    of_date = Window.partitionBy("business_date")
    known = F.when(F.col("delay").isNotNull(), F.col("n"))
    so_far = F.sum(known).over(of_date.orderBy(F.col("delay").asc_nulls_last()))
    ranked = counts.withColumns({"so_far": so_far, "published": F.sum(known).over(of_date)})
    enough = F.col("so_far") >= F.lit(share).cast("decimal(6,4)") * F.col("published")
    return ranked.groupBy("business_date").agg(
        F.sum("n").alias("events"),
        F.coalesce(F.sum(known), F.lit(0)).alias("published_events"),
        F.coalesce(F.sum(F.when(F.col("delay") <= on_time_hours * 3600, F.col("n"))), F.lit(0)).alias("on_time_events"),
        F.min(F.when(enough, F.col("delay"))).alias("p95_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
    )
