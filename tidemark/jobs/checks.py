"""Quality checks, audits, reconciliations and review listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.window import DateWindow
from tidemark.jobs import LOOKBACK_DAYS, REFERENCE_DATE, new_store, window
from tidemark.operators import lifecycle, quality, reports, validation
from tidemark.operators.versions import dedup_events
from tidemark.plans import refresh
from tidemark.plans.store import without_lineage
from tidemark.schemas import EVENTS, columns
from tidemark.session import new_work_folder
from tidemark.sources.tables import order_events, read_table, refined_events

# The layers as earlier refreshes left them.
STORED_LAYERS = ("refined_events", "customer_daily", "daily_summary")


def check_not_null(spark: SparkSession, tables_dir: str, enforce: bool = False) -> DataFrame:
    """NULL count per required column of the raw log; ``enforce`` refuses a log with any."""
    counts = quality.null_counts(order_events(spark, tables_dir))
    if enforce:
        quality.enforce(counts.where(F.col("null_count") > 0), "not-null check")
    return counts


def check_status_domain(
    spark: SparkSession,
    tables_dir: str,
    reference_date: str = REFERENCE_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    enforce: bool = False,
) -> DataFrame:
    """Window events whose status the refined layer rejects, superseded or not."""
    bad = quality.status_domain_violations(order_events(spark, tables_dir), window(reference_date, lookback_days))
    return quality.enforce(bad, "status check") if enforce else bad


def check_primary_key(spark: SparkSession, tables_dir: str, enforce: bool = False) -> DataFrame:
    """Event ids held by more than one raw row; ``enforce`` refuses a log with any."""
    bad = quality.primary_key_violations(order_events(spark, tables_dir))
    return quality.enforce(bad, "primary-key check") if enforce else bad


def check_type_bounds(spark: SparkSession, tables_dir: str, enforce: bool = False) -> DataFrame:
    """Raw values over their declared widths (status 20, source label 50) or outside ``decimal(12,2)``."""
    bad = quality.type_bound_violations(order_events(spark, tables_dir))
    return quality.enforce(bad, "width check") if enforce else bad


def quarantine_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splits the raw log: writes the quarantined rows with reasons and the loadable rest.

    Returns one row per quarantined event with its sorted reasons.
    """
    events = order_events(spark, tables_dir)
    store = new_store(spark, "quarantine")
    store.overwrite("quarantine", quality.quarantined(events))
    store.overwrite("raw", without_lineage(quality.loadable(events)))
    return store.read("quarantine").select("event_id", "reasons").dropDuplicates(["event_id"])


def status_variants_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw status text with its row count and whether the refined layer accepts it."""
    return lifecycle.status_variants_report(order_events(spark, tables_dir))


def audit_refined_unique(
    spark: SparkSession, tables_dir: str, reference_date: str = REFERENCE_DATE, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Refined grains stored more than once in the window; a healthy layer returns nothing."""
    return quality.repeated_grains(refined_events(spark, tables_dir), window(reference_date, lookback_days))


def audit_processing_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing write stamps in the three stored layers, over every date."""
    return quality.missing_stamps(*(read_table(spark, tables_dir, name) for name in STORED_LAYERS))


def reconcile_refined_with_raw(
    spark: SparkSession, tables_dir: str, reference_date: str = REFERENCE_DATE, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Events where the stored refined window differs from a fresh deduplication of the raw log."""
    w = window(reference_date, lookback_days)
    recomputed = dedup_events(order_events(spark, tables_dir).where(w.contains()))
    stored = refined_events(spark, tables_dir).where(w.contains()).select(*columns(EVENTS)).dropDuplicates()
    compared = [c for c in columns(EVENTS) if c != "event_id"]
    return quality.differences(stored, recomputed, ["event_id"], compared, carried=["business_date"]).select(
        "event_id", "business_date", "difference"
    )


def stale_refined_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates whose stored refined rows predate valid raw events that arrived later, to rebuild next."""
    return lifecycle.stale_refined_dates(order_events(spark, tables_dir), refined_events(spark, tables_dir))


def gate_layers_non_empty(
    spark: SparkSession,
    tables_dir: str,
    reference_date: str = "2025-12-31",
    lookback_days: int = 2,
    enforce: bool = False,
) -> DataFrame:
    """Row counts of each adjacent layer pair in the window, flagging a downstream layer left empty."""
    w = window(reference_date, lookback_days)
    counts = _layer_counts(spark, tables_dir, w)
    checks = refresh.gate_checks(counts)
    if enforce:
        refresh.enforce_gate(checks, w)
    return refresh.gate_frame(spark, checks)


def _layer_counts(spark: SparkSession, tables_dir: str, w) -> dict[str, int]:
    rows = _layer_count_frame(spark, tables_dir, w).collect()
    return {r["layer"]: r["row_count"] for r in rows}


def _layer_count_frame(spark: SparkSession, tables_dir: str, w) -> DataFrame:
    refined = refined_events(spark, tables_dir).where(w.contains())
    customer_daily, summary = refresh.build_layers(refined)
    layers = {
        "raw": order_events(spark, tables_dir),
        "refined": refined,
        "customer_daily": customer_daily,
        "summary": summary,
    }
    return reports.layer_row_counts(layers, w)


def layer_row_counts(
    spark: SparkSession, tables_dir: str, reference_date: str = REFERENCE_DATE, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Rows of the raw log, refined layer and the layers built from it in the window."""
    return _layer_count_frame(spark, tables_dir, window(reference_date, lookback_days))


def daily_row_counts(
    spark: SparkSession, tables_dir: str, reference_date: str = REFERENCE_DATE, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Raw rows beside stored refined rows per window date, to show what deduplication removed."""
    return reports.daily_row_counts(
        order_events(spark, tables_dir), refined_events(spark, tables_dir), window(reference_date, lookback_days)
    )


def duplicate_groups(
    spark: SparkSession, tables_dir: str, reference_date: str = REFERENCE_DATE, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Raw grains delivered more than once in the window, with first and last arrival."""
    return reports.duplicate_groups(order_events(spark, tables_dir), window(reference_date, lookback_days))


def list_refined_window(
    spark: SparkSession, tables_dir: str, reference_date: str = REFERENCE_DATE, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """The stored refined rows of the window in review order."""
    return reports.window_listing(
        refined_events(spark, tables_dir),
        window(reference_date, lookback_days),
        "business_date", "order_id", "customer_id", "status", "ingested_at",
    )


def list_customer_daily_window(
    spark: SparkSession,
    tables_dir: str,
    reference_date: str = REFERENCE_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Customer-day rows built from the refined window, ordered by date and customer."""
    w = window(reference_date, lookback_days)
    customer_daily, _ = refresh.build_layers(refined_events(spark, tables_dir).where(w.contains()), run_ts)
    return reports.window_listing(customer_daily, w, "business_date", "customer_id")


def list_summary_window(
    spark: SparkSession,
    tables_dir: str,
    reference_date: str = REFERENCE_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Day rows built from the refined window, ordered by date."""
    w = window(reference_date, lookback_days)
    _, summary = refresh.build_layers(refined_events(spark, tables_dir).where(w.contains()), run_ts)
    return reports.window_listing(summary, w, "business_date")


def summary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's totals built from the whole refined layer, without the two timestamps."""
    _, summary = refresh.build_layers(refined_events(spark, tables_dir))
    return reports.summary_history(summary)


def validation_report(
    spark: SparkSession, tables_dir: str, reference_date: str = REFERENCE_DATE, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """The post-load validation of the stored layers for a window, as ``check``, ``item`` and ``value``.

    What the counts sum up is written beside it for review: see ``write_listings``.
    """
    w = window(reference_date, lookback_days)
    stored = [order_events(spark, tables_dir), *(read_table(spark, tables_dir, name) for name in STORED_LAYERS)]
    write_listings(new_work_folder(spark, "validation"), dict(zip(validation.LAYERS, stored)), w)
    return validation.validated(*stored, w)


def write_listings(folder: str, layers: dict[str, DataFrame], w: DateWindow) -> None:
    """Writes the window's rows in review order, every day's totals, repeated keys, and recomputed totals beside stored ones."""
    inside = {name: df.where(w.contains()) for name, df in layers.items()}
    orders = {"refined": ["business_date", "order_id", "customer_id", "status", "ingested_at"], "customer_daily": ["business_date", "customer_id"], "summary": ["business_date"]}
    for name, order in orders.items():
        reports.window_listing(layers[name], w, *order).write.parquet(f"{folder}/{name}_window")
    reports.summary_history(layers["summary"]).write.parquet(f"{folder}/summary_history")
    for name, df in inside.items():
        quality.duplicate_keys(df, validation.GRAINS[name]).write.parquet(f"{folder}/{name}_repeats")
    for name, rebuilt in validation.recomputed_totals(inside).items():
        key = list(validation.GRAINS[name])
        measures = [c for c in rebuilt.columns if c not in key]
        beside = rebuilt.select(*key, F.struct(*measures).alias("recomputed"))
        inside[name].select(*key, F.struct(*measures).alias("stored")).join(beside, key, "full_outer").write.parquet(f"{folder}/{name}_recomputed")
