"""Order histories over the whole raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import lifecycle, resent, revisions, versions
from tidemark.sources.tables import order_events


def order_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's current status and amount, from its newest valid event across all dates and customers."""
    return versions.current_order_status(order_events(spark, tables_dir))


def order_lifecycle_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, first arrival of pending, paid and canceled, and whole seconds from pending to paid and to canceled."""
    return lifecycle.order_lifecycle_durations(order_events(spark, tables_dir))


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business date, how often an order state's status changed between adjacent deliveries (from, to)."""
    return lifecycle.status_transition_counts(order_events(spark, tables_dir))


def status_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order states whose status went backwards (paid then pending, reopened after cancel), with the final status."""
    return lifecycle.status_regressions(order_events(spark, tables_dir))


def repriced_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order states whose amount changed under one status, with the first and last amount; only the last is counted."""
    return lifecycle.repriced_orders(order_events(spark, tables_dir))


def arrival_order_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order states where ids disagree with arrival order or two deliveries share an instant, so the tie-break decides."""
    return lifecycle.arrival_order_conflicts(order_events(spark, tables_dir))


def orders_split_across_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders delivered under more than one business date or customer, which the totals count once under each."""
    return lifecycle.orders_split_across_keys(order_events(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business date, how many days after it its distinct events arrived, to choose a lookback."""
    return lifecycle.late_arrival_profile(order_events(spark, tables_dir))


def source_file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivering file: rows, distinct events, exact re-deliveries and events that survive deduplication."""
    return lifecycle.source_file_lineage(order_events(spark, tables_dir))


def order_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every order state with its validity period, returned states included."""
    return lifecycle.state_history(order_events(spark, tables_dir))


def daily_summary_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each business date's totals changed as its events arrived, one row for each day that changed them."""
    return revisions.summary_revisions(order_events(spark, tables_dir))


def orders_resent_under_new_ids(spark: SparkSession, tables_dir: str, within_hours: int = 24) -> DataFrame:
    """Orders that look like an earlier one sent again: same customer and amount, shortly after."""
    return resent.repeated_orders(order_events(spark, tables_dir), within_hours)
