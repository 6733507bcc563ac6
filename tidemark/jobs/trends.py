"""Daily trends, rankings and estimates over the totals a full rebuild gives."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import customers, nowcast, pending, periods, rollups, sketches, trends, versions
from tidemark.session import new_work_folder, shared_root
from tidemark.sources.tables import order_events


def _totals(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Customer-day and day rows over every date, as a full rebuild of the layers gives them."""
    states = versions.latest_order_state(order_events(spark, tables_dir))
    customer_days = rollups.customer_day_totals(states)
    return customer_days, rollups.day_totals(customer_days)


def _day_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day rows written once and read back, for jobs that use the series more than once."""
    return _totals(spark, tables_dir)[1].checkpoint()


def daily_summary_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day order counts and amounts over every calendar day, with seven-day moving averages."""
    return trends.moving_average(_day_series(spark, tables_dir), 7)


def top_customers_by_paid_amount(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest paid amount on each business date, ties by smaller id."""
    customer_days, _ = _totals(spark, tables_dir)
    return trends.top_customers(customer_days, "paid_amount", k)


def customer_share_of_day(spark: SparkSession, tables_dir: str, min_share: float = 0.05) -> DataFrame:
    """Customers making up at least ``min_share`` of a day's positive order amount."""
    customer_days, days = _totals(spark, tables_dir)
    return trends.customer_shares(customer_days, days, min_share)


def daily_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business date, the share of orders and of amount that ended canceled."""
    _, days = _totals(spark, tables_dir)
    return trends.cancellation_rates(days)


def daily_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose order count is more than three standard deviations from the previous 28 days."""
    return trends.volume_anomalies(_day_series(spark, tables_dir), 28, 3.0)


def customer_rolling_7day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer-day, orders and paid amount over the seven calendar days ending that day."""
    customer_days, _ = _totals(spark, tables_dir)
    return trends.rolling_customer_totals(customer_days, 7)


def daily_amount_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """The next ``horizon`` days' counts and amounts by status: the same weekday's mean over four weeks."""
    return trends.weekday_forecast(_day_series(spark, tables_dir), horizon)


def late_volume_nowcast(spark: SparkSession, tables_dir: str, mature_after_days: int = 14) -> DataFrame:
    """Each recent date's expected final event count, scaled up by the delay profile of mature dates."""
    return nowcast.nowcast_event_counts(order_events(spark, tables_dir), mature_after_days)


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per business date from a HyperLogLog++ sketch (about 1% standard error)."""
    return sketches.approx_distinct_per_day(order_events(spark, tables_dir))


def approx_daily_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile of latest-state amounts per business date from a quantile summary."""
    states = versions.latest_order_state(order_events(spark, tables_dir))
    return sketches.approx_quantiles_per_day(states, "amount", (0.5, 0.95))


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers sending at least 1% of all distinct events, with their event counts."""
    return sketches.heavy_senders(order_events(spark, tables_dir), "customer_id", 0.01)


def calendar_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals by final status per calendar week and month, with customers counted once per period."""
    customer_days, _ = _totals(spark, tables_dir)
    return periods.period_totals(customer_days)


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week of first order, how many customers came back in each later week."""
    customer_days, _ = _totals(spark, tables_dir)
    return periods.cohort_retention(customer_days)


def customers_in_any_range(spark: SparkSession, tables_dir: str, ranges: Iterable[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Distinct customers of any stretch of dates (default: every pair of dates), from one stored summary a date."""
    folder = new_work_folder(spark, "return-profile")
    customers.return_profile(_totals(spark, tables_dir)[0]).write.parquet(folder)
    profile = spark.read.parquet(folder)
    if ranges is not None:
        asked = spark.createDataFrame(list(ranges), "start_date date, end_date date")
    else:
        days = profile.select("business_date")
        asked = days.toDF("start_date").join(F.broadcast(days.toDF("end_date")), F.col("start_date") <= F.col("end_date"))
    return customers.customers_in_ranges(profile, asked)


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer scored from 1 to 5 by how recently, how often and for how much they ordered."""
    shared_root(spark)
    return customers.value_scores(_totals(spark, tables_dir)[0])


def pending_balance_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and money standing pending at the end of every day, and how many orders entered or left that state."""
    shared_root(spark)
    return pending.pending_balance(order_events(spark, tables_dir))
