"""Refreshing a window of business dates in all three layers.

One refresh reads the raw log for the window, writes the deduplicated events, then
reads the refined window back (a written table, which also cuts the lineage) to build
customer-day totals, and reads those back to build day totals. Row counts come from
``Observation``s on the writes themselves, so no stage is computed twice. After the
writes, the gate fails when a layer has window rows and the next layer has none.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.events import is_valid_event
from tidemark.functions.window import DateWindow, run_timestamp, timestamp_literal
from tidemark.operators.quality import CheckFailed, quarantined, status_domain_violations
from tidemark.operators.rollups import customer_day_totals, day_totals, stamped
from tidemark.operators.versions import dedup_events, latest_states
from tidemark.plans.store import LayerStore, observed
from tidemark.schemas import CUSTOMER_DAILY, DAILY_SUMMARY, REFINED_EVENTS, columns

LAYER_ORDER = ("raw", "refined", "customer_daily", "summary")


class GateFailed(RuntimeError):
    """A layer has rows in the window but the layer built from it has none."""


@dataclass
class StageMetrics:
    stage: str
    rows_read: int | None
    rows_selected: int | None
    rows_written: int | None


@dataclass
class GateCheck:
    upstream: str
    downstream: str
    upstream_rows: int
    downstream_rows: int

    @property
    def failed(self) -> bool:
        return self.upstream_rows > 0 and self.downstream_rows == 0


@dataclass
class RefreshResult:
    run_id: str
    window: DateWindow
    run_ts: dt.datetime
    stages: list[StageMetrics] = field(default_factory=list)
    layer_rows: dict[str, int] = field(default_factory=dict)

    @property
    def gate(self) -> list[GateCheck]:
        return gate_checks(self.layer_rows)

    def stage_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(s.stage, s.rows_read, s.rows_selected, s.rows_written) for s in self.stages],
            "stage string, rows_read bigint, rows_selected bigint, rows_written bigint",
        )

    def layer_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(layer, self.layer_rows.get(layer, 0)) for layer in LAYER_ORDER], "layer string, row_count bigint"
        )


def gate_checks(layer_rows: dict[str, int]) -> list[GateCheck]:
    return [
        GateCheck(up, down, layer_rows.get(up, 0), layer_rows.get(down, 0))
        for up, down in zip(LAYER_ORDER, LAYER_ORDER[1:])
    ]


def gate_frame(spark: SparkSession, checks: list[GateCheck]) -> DataFrame:
    return spark.createDataFrame(
        [(c.upstream, c.downstream, c.upstream_rows, c.downstream_rows, c.failed) for c in checks],
        "upstream string, downstream string, upstream_rows bigint, downstream_rows bigint, failed boolean",
    )


def enforce_gate(checks: list[GateCheck], window: DateWindow | None = None) -> None:
    for check in checks:
        if check.failed:
            raise GateFailed(
                f"{check.downstream} has no rows in window {window} although {check.upstream} has {check.upstream_rows}"
            )


# what each layer holds -----------------------------------------------------------------


def refined_rows(raw_window: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The refined layer's rows for raw events already limited to the window."""
    return stamped(dedup_events(raw_window), run_ts).select(*columns(REFINED_EVENTS))


def customer_daily_rows(refined_window: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return stamped(customer_day_totals(latest_states(refined_window)), run_ts).select(*columns(CUSTOMER_DAILY))


def summary_rows(customer_daily_window: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return stamped(day_totals(customer_daily_window), run_ts).select(*columns(DAILY_SUMMARY))


def build_layers(refined: DataFrame, run_ts: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Customer-day and day rows built from refined rows, without storing them."""
    run_ts = run_timestamp(run_ts)
    customer_daily = customer_daily_rows(refined, run_ts)
    return customer_daily, summary_rows(customer_daily, run_ts)


# the stages ----------------------------------------------------------------------------


@dataclass
class Counted:
    """Rows that are counted as the write they feed reads them."""

    source: DataFrame
    observation: Observation = field(default_factory=lambda: Observation(f"rows_{uuid.uuid4().hex[:8]}"))

    @property
    def rows(self) -> DataFrame:
        return self.source.observe(self.observation, F.count(F.lit(1)).alias("rows"))

    @property
    def count(self) -> int:
        return int(observed(self.observation, self.source).get("rows") or 0)


def report(store: LayerStore, metrics: StageMetrics, run_ts: dt.datetime) -> StageMetrics:
    """Adds a stage's row counts to the store's run reports."""
    counts = [(metrics.stage, metrics.rows_read, metrics.rows_selected, metrics.rows_written)]
    rows = store.spark.createDataFrame(counts, "stage string, rows_read bigint, rows_selected bigint, rows_written bigint")
    store.append("run_reports", rows.withColumn("processing_ts", timestamp_literal(run_ts)))
    return metrics


def write_refined(store: LayerStore, raw: DataFrame, window: DateWindow | None, run_ts: dt.datetime) -> StageMetrics:
    """Quarantines the window's invalid events, then replaces the window in the refined layer.

    In this order a refined window with the run's stamp tells that both are done.
    """
    raw_window = raw if window is None else raw.where(window.contains())
    invalid = ~F.coalesce(is_valid_event(), F.lit(False))
    store.replace("quarantine", quarantined(raw_window.where(invalid)), window)
    read = Counted(raw_window)
    result = store.replace("refined", refined_rows(read.rows, run_ts), window)
    return report(store, StageMetrics("dedup", read.count, None, result.rows), run_ts)


def write_customer_daily(
    store: LayerStore, window: DateWindow | None, run_ts: dt.datetime, refined: DataFrame | None = None
) -> StageMetrics:
    """Replaces the window's customer-day totals, from the store's refined layer unless given one."""
    read = Counted(store.read("refined", window) if refined is None else refined)
    states = Counted(latest_states(read.rows))
    rows = stamped(customer_day_totals(states.rows), run_ts).select(*columns(CUSTOMER_DAILY))
    result = store.replace("customer_daily", rows, window)
    return report(store, StageMetrics("customer_daily", read.count, states.count, result.rows), run_ts)


def write_summary(store: LayerStore, window: DateWindow | None, run_ts: dt.datetime) -> StageMetrics:
    read = Counted(store.read("customer_daily", window))
    result = store.replace("summary", summary_rows(read.rows, run_ts), window)
    return report(store, StageMetrics("summary", read.count, None, result.rows), run_ts)


STAGES = ("refined", "customer_daily", "summary")


def refresh_window(
    store: LayerStore,
    raw: DataFrame,
    window: DateWindow | None,
    run_ts: dt.datetime | None = None,
    *,
    strict: bool = False,
    gate: bool = True,
    run_id: str | None = None,
    from_stage: str = "refined",
) -> RefreshResult:
    """Rebuilds the refined, customer-daily and summary layers for ``window`` from ``raw``.

    ``window=None`` rebuilds every date. An empty window changes nothing and passes.
    With ``strict`` the run refuses, before writing anything, a window holding a
    status the refined layer rejects. Repeating a refresh changes only ``processing_ts``.
    """
    run_ts = run_timestamp(run_ts)
    run_id = run_id or uuid.uuid4().hex
    result = RefreshResult(run_id, window, run_ts)
    if window is not None and window.is_empty:
        return result
    if strict:
        bad = status_domain_violations(raw, window)
        if bad.limit(1).count() > 0:
            raise CheckFailed(f"window {window} holds statuses the refined layer rejects")
    stages = STAGES[STAGES.index(from_stage):]
    for stage in stages:
        if stage == "refined":
            metrics = write_refined(store, raw, window, run_ts)
        elif stage == "customer_daily":
            metrics = write_customer_daily(store, window, run_ts)
        else:
            metrics = write_summary(store, window, run_ts)
        result.stages.append(metrics)
    by_stage = {m.stage: m for m in result.stages}
    if "dedup" in by_stage:
        result.layer_rows["raw"] = by_stage["dedup"].rows_read or 0
        result.layer_rows["refined"] = by_stage["dedup"].rows_written or 0
    else:
        result.layer_rows["raw"] = raw.where(window.contains()).count() if window is not None else raw.count()
        resumed = by_stage.get("customer_daily")
        result.layer_rows["refined"] = resumed.rows_read or 0 if resumed else store.read("refined", window).count()
    result.layer_rows["customer_daily"] = by_stage["summary"].rows_read or 0
    result.layer_rows["summary"] = by_stage["summary"].rows_written or 0
    if gate:
        enforce_gate(result.gate, window)
    return result


def unfinished_stage(store: LayerStore, window: DateWindow | None) -> tuple[str, dt.datetime] | None:
    """The first stage to redo so that the window ends as its last run would have left it, with that run's stamp.

    Every stage stamps the rows it writes with the run's ``processing_ts``. A window is
    finished when each of its dates has that one stamp in all three layers and no layer
    holds a date that the layer below it lacks. Dates of the refined layer with older
    stamps may be waiting to be emptied, so they call for the whole run.
    """
    stamps = {}
    for layer in STAGES:
        per_date = store.read(layer, window).groupBy("business_date")
        rows = per_date.agg(F.min("processing_ts"), F.max("processing_ts")).collect()
        stamps[layer] = {row[0]: (row[1], row[2]) for row in rows}
    run_ts = max((last for _, last in stamps["refined"].values() if last is not None), default=None)
    if run_ts is None:
        return None
    if any(stamp != (run_ts, run_ts) for stamp in stamps["refined"].values()):
        return "refined", run_ts
    for stage in STAGES[1:]:
        if stamps[stage] != stamps["refined"]:
            return stage, run_ts
    return None


def resume_refresh(
    store: LayerStore,
    raw: DataFrame,
    window: DateWindow | None,
    run_ts: dt.datetime | None = None,
) -> RefreshResult:
    """Finishes a refresh of ``window`` that stopped part-way, or runs it afresh when none did.

    A stopped run is finished with its own stamp, redoing only the stages it did not
    reach, so the layers end as one uninterrupted run leaves them. Without a stopped
    run this is a plain refresh, which changes only ``processing_ts``.
    """
    pending = unfinished_stage(store, window)
    if pending is None:
        return refresh_window(store, raw, window, run_ts)
    stage, stopped_ts = pending
    return refresh_window(store, raw, window, stopped_ts, from_stage=stage)
