"""Arrivals of each source file grouped into bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def delivery_bursts(arrivals: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Per ``source_file`` stretches of arrivals without a pause of more than ``gap_minutes``.

    Arrivals within one stretch of clock time as long as the gap always belong together.
    They become one piece, with its first and last arrival, and pieces are joined into
    bursts; so even a file with very many arrivals is a short list.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    distinct = arrivals.select("source_file", "ingested_at", "event_id", "order_id").distinct()
    placed = distinct.withColumns({"at": at, "piece": F.floor(at / gap)})
    pieces = placed.groupBy("source_file", "piece").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    of_file = Window.partitionBy("source_file").orderBy("piece")
    opens = (F.col("first") - F.lag("last").over(of_file) > gap) | F.lag("last").over(of_file).isNull()
    numbered = pieces.withColumn("opens", opens.cast("int")).select("source_file", "piece", F.sum("opens").over(of_file).alias("burst"))
    joined = placed.join(numbered, ["source_file", "piece"])
    per_order = joined.groupBy("source_file", "burst", "order_id").agg(
        F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"), F.count(F.lit(1)).alias("events")
    )
    return per_order.groupBy("source_file", "burst").agg(
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        F.sum("events").alias("events"),
        F.count(F.lit(1)).alias("orders"),
    ).drop("burst")
