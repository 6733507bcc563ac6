"""Refresh requests: their windows, replays of their history, rolling and full rebuilds.

A refresh replaces whole dates, so after any sequence of runs a date holds what the
last run covering it wrote. Replays use that: the last covering run per date is
found with one small aggregation over the requests, and every date is rebuilt once
from the raw log as that run saw it. ``replay_in_order`` applies the runs one at a
time instead and keeps what each of them changed; both leave the same layer.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.window import DEFAULT_LOOKBACK_DAYS, DateSet, DateWindow, parse_iso_date, run_timestamp
from tidemark.operators.dimensions import per_date
from tidemark.operators.revisions import summary_revisions
from tidemark.operators.versions import keep_newest, valid_events
from tidemark.plans import refresh
from tidemark.plans.store import REPLAYED_DATES, REPLAYED_RUNS, LayerStore
from tidemark.schemas import CUSTOMER_DAY_KEY, EVENT_GRAIN, EVENTS, columns


def resolve_run_windows(runs: DataFrame) -> DataFrame:
    """Each request's effective window: defaults applied, unusable requests flagged."""
    reference = F.when(F.col("reference_date").isNull(), F.col("logical_date")).otherwise(parse_iso_date("reference_date"))
    lookback = F.coalesce(F.col("lookback_days"), F.lit(DEFAULT_LOOKBACK_DAYS)).cast("int")
    resolved = runs.select("run_id", reference.alias("reference_date"), lookback.alias("lookback_days"))
    return resolved.select(
        "run_id",
        "reference_date",
        "lookback_days",
        F.date_sub("reference_date", F.col("lookback_days")).alias("start_date"),
        F.col("reference_date").alias("end_date"),
        (F.col("reference_date").isNotNull() & (F.col("lookback_days") >= 0)).alias("is_valid"),
    )


def covered_dates(runs: DataFrame, events: DataFrame) -> DataFrame:
    """(business_date, run_id, requested_at) for every date a valid run covers.

    Windows are clipped to the dates the log holds, so a huge lookback cannot
    explode into dates nothing refers to.
    """
    resolved = resolve_run_windows(runs).where("is_valid").join(runs.select("run_id", "requested_at"), "run_id")
    bounds = events.agg(F.min("business_date").alias("first_date"), F.max("business_date").alias("last_date"))
    clipped = resolved.crossJoin(bounds).select(
        "run_id",
        "requested_at",
        F.greatest("start_date", "first_date").alias("lo"),
        F.least("end_date", "last_date").alias("hi"),
    ).where(F.col("lo") <= F.col("hi"))
    return clipped.select(F.explode(F.sequence("lo", "hi")).alias("business_date"), "run_id", "requested_at")


def last_covering_runs(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Per business date, the last valid run (by request time, then run_id) covering it."""
    order = F.struct("requested_at", "run_id")
    return covered_dates(runs, events).groupBy("business_date").agg(
        F.max_by("run_id", order).alias("run_id"), F.max("requested_at").alias("requested_at")
    )


def replay_refresh_runs(runs: DataFrame, events: DataFrame) -> DataFrame:
    """The refined layer every request, in order, leaves behind, with the run that last wrote each date.

    Each date is rebuilt once, from the events that had arrived when its last
    covering run was requested. The per-date run table has one row per date, so
    the join with the log broadcasts it once AQE has measured it.
    """
    last = last_covering_runs(runs, events)
    seen = events.join(per_date(last), "business_date").where(F.col("ingested_at") <= F.col("requested_at"))
    return keep_newest(valid_events(seen), EVENT_GRAIN).select(*columns(EVENTS), "run_id")


@dataclass
class DateState:
    """What the replayed layers hold for one date: rows of the refined and customer-day layers."""

    refined: int = 0
    customers: int = 0


def first_covering_runs(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Valid events with ``seen_by``, the first run (``requested_at``, ``run_id``) after their arrival that covers their date.

    Null for an event that no run has seen. Runs are sent along as one list for each date.
    """
    order = F.array_sort(F.collect_list(F.struct("requested_at", "run_id")))
    covering = covered_dates(runs, events).groupBy("business_date").agg(order.alias("covering"))
    seen = F.filter("covering", lambda run: run["requested_at"] >= F.col("ingested_at"))
    joined = valid_events(events).join(per_date(covering), "business_date", "left")
    return joined.withColumn("seen_by", F.get(seen, F.lit(0))).drop("covering")


def published_revisions(runs: DataFrame, events: DataFrame) -> DataFrame:
    """The day totals after each request that changed them, numbered from 1 per business date.

    An event counts from the first request that saw it, so the log is read once however many
    requests cover a date. Events that no request has seen are left out.
    """
    seen = first_covering_runs(runs, events).where("seen_by IS NOT NULL")
    revised = summary_revisions(seen, F.col("seen_by"))
    request = [F.col("known_on.run_id").alias("run_id"), F.col("known_on.requested_at").alias("published_at")]
    return revised.select("business_date", *request, *(c for c in revised.columns if c not in ("business_date", "known_on")))


def _gains(versions: DataFrame) -> dict[tuple[int, dt.date], DateState]:
    """New refined and customer-day rows by run and date: a state or customer counts where it is first seen."""

    def first(keys: tuple[str, ...], name: str) -> DataFrame:
        seen = versions.groupBy(*keys).agg(F.min("run_no").alias("run_no"))
        return seen.groupBy("run_no", "business_date").agg(F.count(F.lit(1)).alias("n")).withColumn("layer", F.lit(name))

    gained: dict[tuple[int, dt.date], DateState] = defaultdict(DateState)
    for run_no, day, rows, layer in first(EVENT_GRAIN, "refined").union(first(CUSTOMER_DAY_KEY, "customers")).collect():
        setattr(gained[run_no, day], layer, rows)
    return gained


def replay_in_order(store: LayerStore, runs: DataFrame, events: DataFrame) -> DataFrame:
    """Applies the refresh requests one at a time, in request order; returns the refined rows they leave.

    A date changes only when a run covering it finds arrivals that earlier runs had not
    seen. These are written once, as versions marked with that run. Each request then
    moves the dates of its window to the arrivals known to it: what a date gained since
    its last refresh is added, and nothing is rewritten for dates that gained nothing.

    Rows come with the ``run_id`` that last rewrote their date. The store keeps the
    versions, the run that rewrote each date (``replayed_dates``, so the layer can be read
    as any run left it) and one row for each request in ``replayed_runs``, invalid ones
    included: these change nothing.
    """
    resolved = resolve_run_windows(runs).join(runs.select("run_id", "requested_at"), "run_id")
    requests = resolved.orderBy("requested_at", "run_id").collect()
    spark = events.sparkSession
    numbers = spark.createDataFrame([(run["run_id"], k) for k, run in enumerate(requests)], "run_id bigint, run_no int")
    first = first_covering_runs(runs, events).withColumn("run_id", F.col("seen_by.run_id"))
    seen = first.join(F.broadcast(numbers), "run_id").select(*columns(EVENTS), "run_no")
    store.overwrite("refined_versions", keep_newest(seen, [*EVENT_GRAIN, "run_no"]))
    gained = _gains(store.read("refined_versions"))
    held: dict[dt.date, DateState] = defaultdict(DateState)
    arrivals: dict[dt.date, list[int]] = defaultdict(list)
    for run_no, day in sorted(gained):
        arrivals[day].append(run_no)
    reports, rewritten = [], []
    for k, run in enumerate(requests):
        if not run["is_valid"]:
            reports.append((run["run_id"], False, 0, 0, 0, 0, []))
            continue
        days = DateWindow(run["start_date"], run["end_date"]).dates()
        removed = sum(held[day].refined for day in days if day in held)
        for day in days:
            while arrivals.get(day) and arrivals[day][0] <= k:
                new = gained[arrivals[day].pop(0), day]
                held[day] = DateState(held[day].refined + new.refined, held[day].customers + new.customers)
        filled = [day for day in days if day in held]
        rewritten += [(day, k, run["run_id"]) for day in filled]
        written = [sum(held[day].refined for day in filled), sum(held[day].customers for day in filled), len(filled)]
        reports.append((run["run_id"], True, removed, *written, [day for day in days if day not in held]))
    store.append("replayed_runs", spark.createDataFrame(reports, REPLAYED_RUNS))
    store.append("replayed_dates", spark.createDataFrame(rewritten, REPLAYED_DATES))
    return replayed_layer(store)


def replayed_layer(store: LayerStore, after: int | None = None) -> DataFrame:
    """The refined layer as the replay left it, or as it stood ``after`` that many requests."""
    dates, rows = store.read("replayed_dates"), store.read("refined_versions")
    if after is not None:
        dates = dates.where(F.col("run_no") < after)
    last = dates.groupBy("business_date").agg(F.max("run_no").alias("last_run"), F.max_by("run_id", "run_no").alias("run_id"))
    known = rows.join(per_date(last), "business_date").where("run_no <= last_run")
    return keep_newest(known, EVENT_GRAIN).select(*columns(EVENTS), "run_id")


def write_replayed_totals(store: LayerStore, replayed: DataFrame, run_ts: dt.datetime | None = None) -> None:
    """Writes the customer-day and day layers that belong to a replayed refined layer."""
    run_ts = run_timestamp(run_ts)
    store.overwrite("customer_daily", refresh.customer_daily_rows(replayed, run_ts))
    store.overwrite("summary", refresh.summary_rows(store.read("customer_daily"), run_ts))


def rolling_refreshes(
    store: LayerStore,
    raw: DataFrame,
    first_reference: dt.date,
    last_reference: dt.date,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    run_ts: dt.datetime | None = None,
    *,
    one_pass: bool = True,
) -> list[refresh.GateCheck]:
    """Daily refreshes for every reference date from ``first_reference`` to ``last_reference``.

    A refresh has no arrival cut-off, so every run writes the same rows for a date and
    the runs in order leave exactly what one refresh over the union of their windows
    leaves. ``one_pass`` (the default) does that single refresh and then evaluates
    each run's gate from per-date layer counts; ``one_pass=False`` runs them one by one,
    each rebuilding the dates of its window that no earlier run has rebuilt from this log.
    Returns the failing gate checks (none when every run passes); raises on the first.
    """
    run_ts = run_timestamp(run_ts)
    days = DateWindow(first_reference, last_reference).dates()
    if not one_pass:
        rebuilt: set[dt.date] = set()
        for day in days:
            changed = DateSet.of(set(DateWindow.lookback(day, lookback_days).dates()) - rebuilt)
            refresh.refresh_window(store, raw, changed, run_ts)
            rebuilt.update(changed.days)
        return []
    union = DateWindow(first_reference - dt.timedelta(days=lookback_days), last_reference)
    refresh.refresh_window(store, raw, union, run_ts, gate=False)
    per_date = {layer: _rows_per_date(store.read(layer, union) if layer != "raw" else raw.where(union.contains()))
                for layer in refresh.LAYER_ORDER}
    for day in days:
        window = DateWindow.lookback(day, lookback_days)
        counts = {layer: sum(n for d, n in per_date[layer].items() if window.includes(d)) for layer in per_date}
        refresh.enforce_gate(refresh.gate_checks(counts), window)
    return []


def _rows_per_date(df: DataFrame) -> dict[dt.date, int]:
    return {r[0]: r[1] for r in df.groupBy("business_date").count().collect()}


def full_history_rebuild(store: LayerStore, raw: DataFrame, run_ts: dt.datetime | None = None) -> refresh.RefreshResult:
    """Backfills all three layers over every business date of the raw log."""
    return refresh.refresh_window(store, raw, None, run_ts)
