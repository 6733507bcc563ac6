"""Loading delivered text batches into the raw log, and what follows a load.

Raw rows keep the landed line (source file and line number) they came from, so the
raw table is its own ledger of loaded lines: a load skips lines already present,
and event ids are computed against the log without this batch's own rows, which
makes a re-run after a stop append nothing twice and give the same ids.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.window import DateSet, run_timestamp
from tidemark.operators.versions import keep_newest, valid_events
from tidemark.plans import refresh
from tidemark.plans.store import LayerStore
from tidemark.schemas import EVENTS, RAW_EVENTS, STATE_KEY, columns
from tidemark.sources.landed import accepted_rows, first_deliveries, rejected_rows, type_lines

LINE_KEY = ["source_file", "line_no"]


@dataclass
class LoadResult:
    appended: int
    rejected: int
    dates: list[dt.date]


def truncate_load(store: LayerStore, lines: DataFrame, load_ts: dt.datetime | None = None) -> LoadResult:
    """Empties the store's raw table and loads every accepted line, repeats included, ids from 1."""
    load_ts = run_timestamp(load_ts)
    typed = type_lines(lines)
    written = store.overwrite("raw", accepted_rows(typed, 1, load_ts))
    rejected = store.append("rejected_lines", rejected_rows(typed))
    return LoadResult(written.rows, rejected, written.dates)


def _next_id(raw_lineage: DataFrame, raw_base: DataFrame | None, batch_line_ids: DataFrame) -> DataFrame:
    """One row ``first``: 1 + the greatest event_id of the log, leaving out this batch's own rows."""
    others = raw_lineage.join(batch_line_ids, "line_id", "left_anti").select("event_id")
    if raw_base is not None:
        others = others.unionByName(raw_base.select("event_id"))
    return others.agg((F.coalesce(F.max("event_id"), F.lit(0)) + F.lit(1)).alias("first"))


def batch_rows(
    lines: DataFrame,
    raw_lineage: DataFrame,
    raw_base: DataFrame | None,
    load_ts: dt.datetime,
    rejected_before: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(accepted rows numbered after the log, rejected lines) for lines not delivered before.

    A line repeats an earlier one when its (source_file, line_no) was already loaded
    or rejected by another batch, or appears with a lower line_id in this batch.
    Rows this same batch left in the log on an earlier, stopped attempt neither
    count as earlier deliveries nor move the first id, so a re-run numbers alike.
    """
    batch_line_ids = lines.select("line_id")
    earlier = raw_lineage.where(F.col("line_source_file").isNotNull()).join(batch_line_ids, "line_id", "left_anti")
    seen = earlier.select(F.col("line_source_file").alias("source_file"), "line_no")
    if rejected_before is not None:
        seen = seen.unionByName(rejected_before.join(batch_line_ids, "line_id", "left_anti").select(*LINE_KEY))
    fresh = first_deliveries(lines).join(seen, LINE_KEY, "left_anti")
    typed = type_lines(fresh)
    first_id = _next_id(raw_lineage, raw_base, batch_line_ids)
    return accepted_rows(typed, first_id, load_ts), rejected_rows(typed)


def append_batch(store: LayerStore, lines: DataFrame, load_ts: dt.datetime | None = None) -> LoadResult:
    """Appends a delivered batch to the raw log; lines delivered before are skipped.

    The raw table records each row's landed line, so running the same batch again,
    also after a stop part-way, appends nothing twice and gives the same ids.
    """
    load_ts = run_timestamp(load_ts)
    lineage = store.read_raw_lineage()
    rejected_before = store.read("rejected_lines")
    accepted, rejected = batch_rows(lines, lineage, store.raw_base, load_ts, rejected_before)
    already = lineage.where(F.col("line_id").isNotNull()).select("line_id")
    appended = store.append("raw", accepted.join(already, "line_id", "left_anti"))
    rejected_count = store.append("rejected_lines", rejected.join(rejected_before.select("line_id"), "line_id", "left_anti"))
    return LoadResult(appended, rejected_count, [])


def batch_in_log(store: LayerStore, lines: DataFrame) -> DataFrame:
    """The raw rows a batch's lines became, as stored."""
    rows = store.read_raw_lineage().join(lines.select("line_id"), "line_id", "left_semi")
    return rows.select(*columns(RAW_EVENTS))


def refresh_touched_dates(
    store: LayerStore,
    lines: DataFrame,
    load_ts: dt.datetime | None = None,
    run_ts: dt.datetime | None = None,
) -> tuple[LoadResult, refresh.RefreshResult | None]:
    """Appends a batch, then rebuilds only the business dates it touched in all three layers."""
    load = append_batch(store, lines, load_ts)
    touched = DateSet.of(r[0] for r in batch_in_log(store, lines).select("business_date").distinct().collect())
    if touched.is_empty:
        return load, None
    return load, refresh.refresh_window(store, store.read("raw"), touched, run_ts)


def latest_valid_states(events: DataFrame) -> DataFrame:
    return keep_newest(valid_events(events).select(*columns(EVENTS)), STATE_KEY)


def upsert_latest_states(store: LayerStore, batch: DataFrame) -> DateSet:
    """Merges events into the store's ``latest`` table, a state replaced only by a newer event.

    Only the batch's business dates are read and rewritten; merging the same batch
    again leaves the table as it is.
    """
    valid = valid_events(batch).select(*columns(EVENTS))
    touched = DateSet.of(r[0] for r in valid.select("business_date").distinct().collect())
    if touched.is_empty:
        return touched
    current = store.read("latest", touched)
    merged = keep_newest(current.unionByName(valid), STATE_KEY).checkpoint()
    store.replace("latest", merged, touched)
    return touched
