"""Trends over the daily totals: moving averages, rankings, shares, rates, anomalies, forecasts.

Day series are small (one row per date) but are still computed without a global,
single-partition window: a value that feeds the following ``k`` days is copied to
those days with ``explode(sequence(...))`` and summed per target day, so every
step is an ordinary partial-aggregated group-by.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.dimensions import per_date
from tidemark.schemas import ALLOWED_STATUSES, TOTAL_AMOUNT


def calendar(days: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last ``business_date`` of ``days``."""
    bounds = days.agg(F.min("business_date").alias("first"), F.max("business_date").alias("last"))
    return bounds.select(F.explode(F.sequence("first", "last")).alias("business_date"))


def complete_series(day_rows: DataFrame, *measures: str) -> DataFrame:
    """Day rows over the full calendar, measures 0 on days without a row."""
    spine = calendar(day_rows)
    joined = spine.join(day_rows.select("business_date", *measures), "business_date", "left")
    return joined.select("business_date", *[F.coalesce(m, F.lit(0)).alias(m) for m in measures])


def trailing_sums(series: DataFrame, offsets: tuple[int, int], *measures: str) -> DataFrame:
    """For each date d, sums (and the count) of measures over dates d-offsets[1] .. d-offsets[0]."""
    lo, hi = offsets
    spread = series.select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("lag"), "business_date", *measures
    ).withColumn("target", F.date_add("business_date", F.col("lag")))
    return spread.groupBy(F.col("target").alias("business_date")).agg(
        F.count(F.lit(1)).alias("days"), *[F.sum(m).alias(f"{m}_sum") for m in measures],
    )


def moving_average(day_rows: DataFrame, days: int = 7) -> DataFrame:
    """Orders and amount per calendar day with their trailing ``days``-day averages (missing days 0)."""
    series = complete_series(day_rows, "total_orders", "total_amount")
    sums = trailing_sums(series, (0, days - 1), "total_orders", "total_amount")
    joined = series.join(sums, "business_date", "left")
    return joined.select(
        "business_date",
        F.col("total_orders").cast("int").alias("total_orders"),
        F.col("total_amount").cast(TOTAL_AMOUNT).alias("total_amount"),
        (F.col("total_orders_sum") / F.lit(days)).cast("double").alias("orders_7d_avg"),
        (F.col("total_amount_sum").cast("double") / F.lit(days)).alias("amount_7d_avg"),
    )


def volume_anomalies(day_rows: DataFrame, baseline_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose order count departs from the previous ``baseline_days`` by more than ``threshold`` sigmas."""
    series = complete_series(day_rows, "total_orders")
    feeds = series.select(
        F.explode(F.sequence(F.lit(1), F.lit(baseline_days))).alias("lag"), "business_date", F.col("total_orders").cast("double")
    )
    stats = (
        feeds.groupBy(F.date_add("business_date", F.col("lag")).alias("business_date"))
        .agg(F.count(F.lit(1)).alias("days"), F.avg("total_orders").alias("baseline_mean"), F.stddev_pop("total_orders").alias("baseline_std"))
        .where(F.col("days") == baseline_days)
    )
    joined = series.join(stats, "business_date")
    z = F.when(F.col("baseline_std") > 0, (F.col("total_orders") - F.col("baseline_mean")) / F.col("baseline_std"))
    return joined.where(F.col("baseline_std") > 0).select(
        "business_date",
        F.col("total_orders").cast("int").alias("total_orders"),
        F.col("baseline_mean").cast("double"),
        F.col("baseline_std").cast("double"),
        z.cast("double").alias("z"),
    ).where(F.abs("z") > threshold)


def top_customers(customer_days: DataFrame, measure: str = "paid_amount", k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest ``measure`` per business date, ties by smaller id.

    ``rank <= k`` over the date window plans as a ``WindowGroupLimit`` before and after
    the shuffle, so at most ``k`` rows per date leave each map task.
    """
    window = Window.partitionBy("business_date").orderBy(F.col(measure).desc(), F.col("customer_id").asc())
    ranked = customer_days.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    return ranked.select("business_date", F.col("rank").cast("int"), "customer_id", measure)


def customer_shares(customer_days: DataFrame, day_rows: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Customers making up at least ``min_share`` of a day's (positive) order amount."""
    days = day_rows.where(F.col("total_amount") > 0).select("business_date", F.col("total_amount").alias("day_amount"))
    joined = customer_days.select("business_date", "customer_id", F.col("total_amount").alias("customer_amount")).join(
        per_date(days), "business_date"
    )
    share = F.col("customer_amount").cast("double") / F.col("day_amount").cast("double")
    return joined.where(F.col("customer_amount") >= F.col("day_amount") * F.lit(Decimal(str(min_share)))).select(
        "business_date", "customer_id", "customer_amount", "day_amount", share.alias("share")
    )


def cancellation_rates(day_rows: DataFrame) -> DataFrame:
    return day_rows.select(
        "business_date",
        "total_orders",
        "canceled_orders",
        (F.col("canceled_orders") / F.col("total_orders")).cast("double").alias("order_cancel_rate"),
        F.when(F.col("total_amount") != 0, F.col("canceled_amount").cast("double") / F.col("total_amount").cast("double"))
        .cast("double")
        .alias("amount_cancel_rate"),
    )


def rolling_customer_totals(customer_days: DataFrame, days: int = 7) -> DataFrame:
    """Per customer-day, orders and paid amount over the ``days`` calendar days ending that day.

    The window is partitioned by customer; a customer holds at most one row per day,
    so even the largest customer's partition is bounded by the number of dates.
    """
    window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("business_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return customer_days.select(
        "customer_id",
        "business_date",
        F.sum("total_orders").over(window).cast("int").alias("orders_7d"),
        F.sum("paid_amount").over(window).cast("decimal(16,2)").alias("paid_amount_7d"),
    )


def weekday_forecast(day_rows: DataFrame, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Next ``horizon`` days' counts and amounts by status: the mean of the same weekday over ``weeks`` weeks.

    A seasonal-naive model: weekly cycles dominate order volume, and a mean over
    several weeks damps one-off peaks. ``basis_days`` says how many past days fed
    each forecast.
    """
    measures = [f"{s}_orders" for s in ALLOWED_STATUSES] + [f"{s}_amount" for s in ALLOWED_STATUSES]
    series = complete_series(day_rows, *measures)
    last = day_rows.agg(F.max("business_date").alias("last_date"))
    targets = last.select(
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"), "last_date"
    ).withColumn("business_date", F.date_add("last_date", F.col("horizon")))
    # every past day feeds the target days 7, 14, ... days after it
    spread = series.select(
        F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"), "business_date", *measures
    ).withColumn("target", F.date_add("business_date", F.col("week") * 7))
    feeds = spread.groupBy(F.col("target").alias("business_date")).agg(
        F.count(F.lit(1)).alias("basis_days"), *[F.avg(F.col(m).cast("double")).alias(m) for m in measures]
    )
    # a target more than a week out is fed only by days already in the history
    joined = targets.join(feeds, "business_date", "left")
    return joined.select(
        "business_date", F.col("horizon").cast("int"), F.coalesce("basis_days", F.lit(0)).cast("int").alias("basis_days"),
        *[F.col(m).alias(f"forecast_{m}") for m in measures],
    )
