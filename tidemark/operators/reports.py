"""Counts and listings for reviewing the layers of a window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.window import DateWindow
from tidemark.schemas import EVENT_GRAIN

LAYER_NAMES = ("raw", "refined", "customer_daily", "summary")


def layer_row_counts(layers: dict[str, DataFrame], window: DateWindow) -> DataFrame:
    """(layer, row_count) for each named layer's rows in the window, zeros included."""
    counts = None
    for name in LAYER_NAMES:
        one = layers[name].where(window.contains()).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("layer"), F.col("row_count").cast("bigint")
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def rows_per_date(df: DataFrame, window: DateWindow, name: str) -> DataFrame:
    return df.where(window.contains()).groupBy("business_date").agg(F.count(F.lit(1)).alias(name))


def daily_row_counts(raw: DataFrame, refined: DataFrame, window: DateWindow) -> DataFrame:
    """Raw rows beside stored refined rows per window date, 0 where a layer has none."""
    joined = rows_per_date(raw, window, "raw_rows").join(
        rows_per_date(refined, window, "dedup_rows"), "business_date", "full_outer"
    )
    return joined.select(
        "business_date",
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce("dedup_rows", F.lit(0)).cast("bigint").alias("dedup_rows"),
    ).orderBy("business_date")


def duplicate_groups(raw: DataFrame, window: DateWindow) -> DataFrame:
    """Raw grains delivered more than once in the window, with first and last arrival."""
    return (
        raw.where(window.contains())
        .groupBy(*EVENT_GRAIN)
        .agg(
            F.count(F.lit(1)).alias("qty"),
            F.min("ingested_at").alias("min_ingested_at"),
            F.max("ingested_at").alias("max_ingested_at"),
        )
        .where(F.col("qty") > 1)
        .orderBy("business_date", "order_id")
    )


def window_listing(table: DataFrame, window: DateWindow, *order: str) -> DataFrame:
    """A stored window in a fixed ascending order, all columns as stored."""
    return table.where(window.contains()).orderBy(*order)


def summary_history(summary: DataFrame) -> DataFrame:
    """Every stored day without its two timestamps, by date."""
    return summary.drop("last_ingested_at", "processing_ts").orderBy("business_date")
