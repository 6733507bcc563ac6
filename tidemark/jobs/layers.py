"""Jobs that build, refresh and replay the three layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.window import DateWindow, as_date, run_timestamp
from tidemark.jobs import LOOKBACK_DAYS, REFERENCE_DATE, new_store, window
from tidemark.operators import coverage, lifecycle, rollups, versions
from tidemark.operators.quality import differences
from tidemark.plans import refresh, replay
from tidemark.schemas import MEASURES
from tidemark.session import shared_root
from tidemark.sources.tables import order_events, refined_events, refresh_runs

CUT_OFF = "2025-11-30 00:00:00"


def build_orders_events_dedup(
    spark: SparkSession,
    tables_dir: str,
    reference_date: str = REFERENCE_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Rebuilds the deduplicated layer for the window from the raw log; returns its window rows.

    Reads only the window's dates, quarantines the window's invalid events with their
    reasons, and replaces the window in the refined table.
    """
    w = window(reference_date, lookback_days)
    store = new_store(spark, "dedup")
    refresh.write_refined(store, order_events(spark, tables_dir), w, run_timestamp(run_ts))
    return store.read("refined", w)


def build_customer_orders_daily(
    spark: SparkSession,
    tables_dir: str,
    reference_date: str = REFERENCE_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Customer-day totals for the window from the stored refined layer, written and read back."""
    w = window(reference_date, lookback_days)
    store = new_store(spark, "customer-daily")
    refined = refined_events(spark, tables_dir).where(w.contains())
    refresh.write_customer_daily(store, w, run_timestamp(run_ts), refined)
    return store.read("customer_daily", w)


def build_orders_daily_summary(
    spark: SparkSession,
    tables_dir: str,
    reference_date: str = REFERENCE_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Day totals for the window from the customer-day rows of the stored refined layer."""
    w = window(reference_date, lookback_days)
    run_ts = run_timestamp(run_ts)
    store = new_store(spark, "summary")
    refined = refined_events(spark, tables_dir).where(w.contains())
    refresh.write_customer_daily(store, w, run_ts, refined)
    refresh.write_summary(store, w, run_ts)
    return store.read("summary", w)


def refresh_window(
    spark: SparkSession,
    tables_dir: str,
    reference_date: str = REFERENCE_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """One refresh run over the stored refined layer; returns the whole refined table after it."""
    store = new_store(spark, "refresh", bases={"refined": refined_events(spark, tables_dir)})
    refresh.refresh_window(store, order_events(spark, tables_dir), window(reference_date, lookback_days), run_ts)
    return store.read("refined")


def stage_row_metrics(
    spark: SparkSession,
    tables_dir: str,
    reference_date: str = REFERENCE_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Rows read, selected and written by each stage of a refresh, measured by its writes."""
    store = new_store(spark, "stage-metrics")
    result = refresh.refresh_window(
        store, order_events(spark, tables_dir), window(reference_date, lookback_days), run_ts, gate=False
    )
    return result.stage_frame(spark)


def rolling_daily_refreshes(
    spark: SparkSession,
    tables_dir: str,
    first_reference: str = "2025-11-01",
    last_reference: str = "2025-11-30",
    lookback_days: int = LOOKBACK_DAYS,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Daily refreshes for each reference date in the range, in order; returns the final refined table."""
    store = new_store(spark, "rolling", bases={"refined": refined_events(spark, tables_dir)})
    first, last = as_date(first_reference), as_date(last_reference)
    replay.rolling_refreshes(store, order_events(spark, tables_dir), first, last, lookback_days, run_ts, one_pass=False)
    return store.read("refined")


def full_history_rebuild(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Backfills all three layers over every date; returns the day totals without their stamp."""
    store = new_store(spark, "full-history")
    replay.full_history_rebuild(store, order_events(spark, tables_dir), run_ts)
    return store.read("summary").drop("processing_ts")


def resolve_run_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each refresh request's effective window, with defaults applied and unusable requests flagged."""
    return replay.resolve_run_windows(refresh_runs(spark, tables_dir))


def replay_refresh_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refined layer left by every refresh request in order, each seeing the log as it stood.

    Requests are applied one at a time; those that cannot run are skipped and reported.
    """
    return replay.replay_in_order(new_store(spark, "replay"), refresh_runs(spark, tables_dir), order_events(spark, tables_dir))


def replay_refresh_runs_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each refresh request the rows it wrote to each layer, those it replaced, and the dates it left empty.

    The replayed refined, customer-day and day layers stay written.
    """
    store = new_store(spark, "replay-history")
    final = replay.replay_in_order(store, refresh_runs(spark, tables_dir), order_events(spark, tables_dir))
    replay.write_replayed_totals(store, final)
    return store.read("replayed_runs")


def published_summary_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each business date's published totals changed, one row for each refresh request that changed them.

    Shows what readers of the day totals saw and when a refresh restated it; events that no
    refresh has carried into the layers yet are left out.
    """
    return replay.published_revisions(refresh_runs(spark, tables_dir), order_events(spark, tables_dir))


def events_missed_by_refreshes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events that arrived after the last refresh covering their business date."""
    events = order_events(spark, tables_dir)
    last = replay.last_covering_runs(refresh_runs(spark, tables_dir), events).select(
        "business_date", F.col("requested_at").alias("last_covering_run_at")
    )
    return lifecycle.missed_events(events, last)


# reads straight from the raw log --------------------------------------------------------


def latest_order_state(
    spark: SparkSession, tables_dir: str, reference_date: str = REFERENCE_DATE, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """The newest valid event per order, customer and business date in the window, from the raw log."""
    w = window(reference_date, lookback_days)
    return versions.latest_order_state(order_events(spark, tables_dir).where(w.contains()))


def window_daily_status_totals(
    spark: SparkSession, tables_dir: str, reference_date: str = REFERENCE_DATE, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Per day of the window: orders and amounts by final status, straight from the raw log."""
    w = window(reference_date, lookback_days)
    states = versions.latest_order_state(order_events(spark, tables_dir).where(w.contains()))
    return rollups.day_totals(rollups.customer_day_totals(states))


def point_in_time_customer_daily(
    spark: SparkSession,
    tables_dir: str,
    reference_date: str = REFERENCE_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    known_at: str = CUT_OFF,
) -> DataFrame:
    """Customer-day totals for the window as known at ``known_at``, ignoring later arrivals."""
    w = window(reference_date, lookback_days)
    states = lifecycle.point_in_time_states(order_events(spark, tables_dir), w, dt.datetime.fromisoformat(known_at))
    return rollups.customer_day_totals(states)


def late_corrections_customer_daily(
    spark: SparkSession,
    tables_dir: str,
    reference_date: str = REFERENCE_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    known_at: str = CUT_OFF,
) -> DataFrame:
    """Customer-day totals in the window that events arriving after ``known_at`` changed."""
    w = window(reference_date, lookback_days)
    events = order_events(spark, tables_dir)
    before = rollups.customer_day_totals(lifecycle.point_in_time_states(events, w, dt.datetime.fromisoformat(known_at)))
    after = rollups.customer_day_totals(versions.latest_order_state(events.where(w.contains())))
    return late_corrections(before, after)


def late_corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    key = ["business_date", "customer_id"]
    compared = ["total_orders", "paid_orders", "canceled_orders", "total_amount"]
    b = before.select(*key, *[F.col(c).alias(f"b_{c}") for c in compared])
    a = after.select(*key, *[F.col(c).alias(f"a_{c}") for c in compared])
    joined = b.join(a, key, "full_outer")
    changed = F.lit(False)
    for c in compared:
        changed = changed | ~F.coalesce(F.col(f"b_{c}"), F.lit(0)).eqNullSafe(F.coalesce(F.col(f"a_{c}"), F.lit(0)))
    return joined.where(changed).select(
        *key,
        F.coalesce("b_total_orders", F.lit(0)).cast("int").alias("orders_before"),
        F.coalesce("a_total_orders", F.lit(0)).cast("int").alias("orders_after"),
        F.coalesce("b_total_amount", F.lit(0)).cast("decimal(14,2)").alias("amount_before"),
        F.coalesce("a_total_amount", F.lit(0)).cast("decimal(14,2)").alias("amount_after"),
    )


def reconcile_customer_days(stored: DataFrame, refined: DataFrame, w: DateWindow) -> DataFrame:
    """Customer-days where a stored customer-daily table disagrees with a rebuild from refined rows."""
    recomputed = rollups.customer_day_totals(versions.latest_states(refined.where(w.contains())))
    return differences(stored.where(w.contains()), recomputed, ["business_date", "customer_id"], MEASURES)


def reconcile_days(stored: DataFrame, customer_daily: DataFrame, w: DateWindow) -> DataFrame:
    """Dates where a stored summary disagrees with a rebuild from customer-day rows."""
    recomputed = rollups.day_totals(customer_daily.where(w.contains()))
    return differences(stored.where(w.contains()), recomputed, ["business_date"], ("total_customers", *MEASURES))


def refresh_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of business dates by how many refresh requests covered them; 0 is a gap."""
    shared_root(spark)
    windows = replay.resolve_run_windows(refresh_runs(spark, tables_dir)).where("is_valid")
    return coverage.coverage_stretches(windows, order_events(spark, tables_dir))


def publication_delays(spark: SparkSession, tables_dir: str, on_time_hours: int = 24) -> DataFrame:
    """Per business date how long its events waited until a refresh carried them into the layers."""
    events = lifecycle.distinct_events(order_events(spark, tables_dir))
    seen = replay.first_covering_runs(refresh_runs(spark, tables_dir), events)
    waited = F.timestamp_diff("MICROSECOND", F.col("ingested_at"), F.col("seen_by.requested_at"))
    return coverage.delay_summary(seen.select("business_date", F.floor(waited / 1_000_000).alias("delay")), on_time_hours)
