"""The validation of the stored layers after a load, as one table of named counts.

Every check has one value for each date of the window and one for all of them. Counts of
rows describe the load. Repeats, differences and missing stamps are zero in healthy layers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.window import DateWindow
from tidemark.operators.faults import SHAPES, differing_keys
from tidemark.operators.quality import duplicate_keys, missing_stamps
from tidemark.operators.rollups import added_by_customer, customer_day_totals, day_totals
from tidemark.operators.versions import latest_states
from tidemark.schemas import CUSTOMER_DAY_KEY, EVENT_GRAIN

LAYERS = ("raw", "refined", "customer_daily", "summary")
GRAINS = {"raw": EVENT_GRAIN, "refined": EVENT_GRAIN, "customer_daily": CUSTOMER_DAY_KEY, "summary": ("business_date",)}


def recomputed_totals(layers: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Customer-day and day rows, each rebuilt from the stored layer below it."""
    return {
        "customer_daily": customer_day_totals(latest_states(layers["refined"])),
        "summary": day_totals(added_by_customer(layers["customer_daily"])),
    }


def validated(raw: DataFrame, refined: DataFrame, customer_daily: DataFrame, summary: DataFrame, window: DateWindow) -> DataFrame:
    """``check``, ``item`` (a date of the window or ``all``) and ``value``."""
    layers = {name: df.where(window.contains()) for name, df in zip(LAYERS, (raw, refined, customer_daily, summary))}
    recomputed = recomputed_totals(layers)
    found = {f"{name}_rows": df for name, df in layers.items()}
    found |= {f"{name}_repeats": duplicate_keys(df, GRAINS[name]) for name, df in layers.items()}
    found |= {f"{s.name}_differences": differing_keys(layers[s.name], recomputed[s.name], s) for s in SHAPES if s.name in recomputed}
    counts = [
        df.groupBy("business_date").agg(F.count(F.lit(1)).alias("value")).select(F.lit(check).alias("check"), "business_date", "value")
        for check, df in found.items()
    ]
    spark = raw.sparkSession
    # a row for each check and date, so that dates without rows count as zero
    zeros = spark.createDataFrame([(check, day, 0) for check in found for day in window.dates()], counts[0].schema)
    items = F.explode(F.array(F.col("business_date").cast("string"), F.lit("all"))).alias("item")
    per_item = reduce(DataFrame.unionByName, counts, zeros).select("check", items, "value").groupBy("check", "item").agg(F.sum("value").alias("value"))
    stamps = missing_stamps(refined, customer_daily, summary)
    named = [F.struct(F.lit(c.replace("_nulls", "_null_stamps")).alias("check"), F.lit("all").alias("item"), F.col(c).alias("value")) for c in stamps.columns]
    return per_item.unionByName(stamps.select(F.inline(F.array(*named))))
