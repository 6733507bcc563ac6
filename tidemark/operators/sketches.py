"""Cheap estimates: distinct customers per day, amount quantiles, heavy senders.

Each is one partial-aggregated group-by whose per-group state has a fixed size
(HyperLogLog++ registers, a quantile summary), so a hot day or a huge customer adds
no memory pressure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import AMOUNT

# Relative standard deviation of the distinct-count sketch; 1% keeps every estimate
# well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_day(events: DataFrame, column: str = "customer_id", rsd: float = DISTINCT_RSD) -> DataFrame:
    return events.groupBy("business_date").agg(
        F.approx_count_distinct(column, rsd).cast("bigint").alias("approx_customers")
    )


def approx_quantiles_per_day(
    values: DataFrame, column: str = "amount", quantiles: tuple[float, ...] = (0.5, 0.95), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    estimates = values.groupBy("business_date").agg(
        F.percentile_approx(column, list(quantiles), accuracy).alias("q")
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return estimates.select("business_date", *[F.col("q")[i].cast(AMOUNT).alias(n) for i, n in enumerate(names)])


def heavy_senders(events: DataFrame, key: str = "customer_id", min_share: float = 0.01) -> DataFrame:
    """Keys sending at least ``min_share`` of all distinct events, with their event counts.

    Copies of an event (same event_id) count once. Counts are exact, which is within
    any approximation bound; the per-key counting is a partial-aggregated group-by,
    so the heaviest key costs no more than any other.
    """
    distinct = events.select("event_id", key).dropDuplicates(["event_id"])
    per_key = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("approx_events"))
    total = distinct.agg(F.count(F.lit(1)).alias("n"))
    return per_key.crossJoin(total).where(F.col("approx_events") >= F.col("n") * F.lit(min_share)).select(
        key, F.col("approx_events").cast("bigint")
    )
