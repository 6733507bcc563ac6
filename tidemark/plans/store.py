"""Layers kept as date-partitioned Parquet tables.

Each layer is a Spark table over ``<root>/<layer>``, partitioned by ``business_date``
and created with ``partitionOverwriteMode 'dynamic'``. Replacing a window is then one
dynamic ``INSERT OVERWRITE`` for the dates that received rows, plus a static
``INSERT OVERWRITE ... PARTITION`` with no rows for window dates that received none,
so Spark itself removes their old files and every date outside the window keeps its
files untouched. Tables are registered in a database of their own per store, and an
existing root is picked up again with ``RECOVER PARTITIONS``.

A layer can start from a base, a table kept elsewhere: each date is read from there until
it is written here, so changing a few dates of a large table writes only those. A date
emptied here stays registered without files, which hides the base's rows of that date.

Replacement is not atomic across layers and assumes one writer per store; a failed
run is repaired by running it again (see ``tidemark.plans.refresh.resume_refresh``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.window import DateSet, DateWindow
from tidemark.schemas import CUSTOMER_DAILY, DAILY_SUMMARY, LANDED_LINES, RAW_EVENTS, REFINED_EVENTS, EVENTS, columns

# Raw rows keep the landed line they came from, so loads can tell what is already in.
RAW_STORED = T.StructType(
    RAW_EVENTS.fields
    + [
        T.StructField("line_source_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line_id", T.LongType(), True),
    ]
)
QUARANTINE = T.StructType(RAW_EVENTS.fields + [T.StructField("reasons", T.ArrayType(T.StringType()), True)])
RUN_REPORT = T.StructType(
    [T.StructField("stage", T.StringType(), True)]
    + [T.StructField(name, T.LongType(), True) for name in ("rows_read", "rows_selected", "rows_written")]
    + [T.StructField("processing_ts", T.TimestampNTZType(), True)]
)
REPLAYED_RUNS = T.StructType(
    [T.StructField("run_id", T.LongType(), True), T.StructField("is_valid", T.BooleanType(), True)]
    + [T.StructField(name, T.LongType(), True) for name in ("removed_rows", "refined_rows", "customer_daily_rows", "summary_rows")]
    + [T.StructField("emptied_dates", T.ArrayType(T.DateType()), True)]
)
# An event as the newest of its state when a run, numbered in the order of requests, first saw it.
REFINED_VERSIONS = T.StructType(EVENTS.fields + [T.StructField("run_no", T.IntegerType(), True)])
# Which run last rewrote a date, for each run in turn.
REPLAYED_DATES = T.StructType(
    [T.StructField("business_date", T.DateType(), True), T.StructField("run_no", T.IntegerType(), True), T.StructField("run_id", T.LongType(), True)]
)
# Valid events and arrivals as streams keep them, and an order's pending periods as a micro-batch left them.
STATUS_MARKS = T.StructType(
    [f for f in EVENTS.fields if f.name in ("order_id", "customer_id", "business_date", "event_id", "ingested_at")]
    + [T.StructField("pending", T.BooleanType(), True)]
)
ARRIVALS = T.StructType([f for f in EVENTS.fields if f.name in ("source_file", "ingested_at", "event_id", "order_id", "business_date")])
PERIOD = T.StructType([T.StructField(name, T.TimestampNTZType(), True) for name in ("since", "left")])
PENDING_PERIODS = T.StructType(
    [f for f in EVENTS.fields if f.name in ("order_id", "customer_id", "business_date")]
    + [T.StructField("periods", T.ArrayType(PERIOD), True), T.StructField("batch_id", T.LongType(), True)]
)
RECOVERED = T.StructType(EVENTS.fields + [T.StructField("original_status", T.StringType(), True)])
REJECTED_LINES = T.StructType(LANDED_LINES.fields + [T.StructField("reason", T.StringType(), True)])


def _with_batch(schema: T.StructType) -> T.StructType:
    """A delta layer's layout: the layer's columns plus the micro-batch that wrote the row."""
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType(), True)])


@dataclass(frozen=True)
class Layer:
    name: str
    schema: T.StructType
    partitioned: bool = True


LAYERS = {
    layer.name: layer
    for layer in (
        Layer("raw", RAW_STORED),
        Layer("refined", REFINED_EVENTS),
        Layer("customer_daily", CUSTOMER_DAILY),
        Layer("summary", DAILY_SUMMARY),
        Layer("latest", EVENTS),
        Layer("quarantine", QUARANTINE),
        Layer("rejected_lines", REJECTED_LINES, partitioned=False),
        Layer("run_reports", RUN_REPORT, partitioned=False),
        Layer("replayed_runs", REPLAYED_RUNS, partitioned=False),
        Layer("replayed_dates", REPLAYED_DATES, partitioned=False),
        Layer("refined_versions", REFINED_VERSIONS),
        Layer("status_marks", STATUS_MARKS),
        Layer("pending_periods", PENDING_PERIODS),
        Layer("arrivals", ARRIVALS),
        Layer("recovered", RECOVERED),
        Layer("refined_deltas", _with_batch(EVENTS)),
        Layer("latest_deltas", _with_batch(EVENTS)),
        Layer("customer_daily_deltas", _with_batch(CUSTOMER_DAILY)),
        Layer("summary_deltas", _with_batch(DAILY_SUMMARY)),
    )
}


@dataclass
class WriteResult:
    """What one layer write did, measured by the write itself."""

    rows: int
    dates: list[dt.date] = field(default_factory=list)
    emptied: list[dt.date] = field(default_factory=list)


class MetricsLost(RuntimeError):
    """A write finished, but what it wrote is not known."""


def observed(observation: Observation, rows: DataFrame) -> dict:
    """Metrics an ``Observation`` collected on ``rows``.

    Spark drops the metrics of a plan it proves empty, so missing ones are taken as
    zero only after looking; otherwise they are an error.
    """
    try:
        found = observation.get
    except Exception:  # how a lost metric shows depends on where it was lost
        found = None
    if found:
        return found
    if rows.isEmpty():
        return {}
    raise MetricsLost("the metrics of a write were lost; repeat the run, nothing was emptied")


def without_lineage(raw_rows: DataFrame) -> DataFrame:
    """Raw rows that did not come from a landed line (lineage columns NULL)."""
    return (
        raw_rows.withColumn("line_source_file", F.lit(None).cast("string"))
        .withColumn("line_no", F.lit(None).cast("int"))
        .withColumn("line_id", F.lit(None).cast("bigint"))
    )


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class LayerStore:
    """The refined, customer-daily and summary layers (and their companions) under one root."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw_base: DataFrame | None = None,
        bases: Mapping[str, DataFrame] | None = None,
    ):
        """``raw_base`` is a log that the raw layer continues; ``bases`` are tables that layers start from."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_base = raw_base
        self.bases = dict(bases or {})
        self.database = "tidemark_" + hashlib.sha256(self.root.encode()).hexdigest()[:16]
        self._registered: set[str] = set()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'")

    def _register(self, layer: Layer) -> None:
        name = f"{self.database}.{layer.name}"
        stored = self._stored_order(layer)
        partition = "PARTITIONED BY (business_date)" if layer.partitioned else ""
        options = "OPTIONS (partitionOverwriteMode 'dynamic')" if layer.partitioned else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(stored)}) USING parquet "
            f"{partition} LOCATION '{self.path(layer.name)}' {options}"
        )
        if layer.partitioned:
            try:
                self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
            except Exception as error:  # a new root has no folder to scan yet
                if "does not exist" not in str(error):
                    raise

    @staticmethod
    def _stored_order(layer: Layer) -> T.StructType:
        if not layer.partitioned:
            return layer.schema
        data = [f for f in layer.schema.fields if f.name != "business_date"]
        return T.StructType(data + [T.StructField("business_date", T.DateType(), True)])

    def table(self, layer: str) -> str:
        """The layer's table name, registering the table over its folder on first use."""
        if layer not in self._registered:
            self._register(LAYERS[layer])
            self._registered.add(layer)
        return f"{self.database}.{layer}"

    def path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    # reading -----------------------------------------------------------------------------

    def read(self, layer: str, window: DateWindow | None = None) -> DataFrame:
        """The layer in its own column order; a window prunes partitions at the scan.

        The table's cached file listing is refreshed first: a write from another session
        (such as a streaming micro-batch) does not refresh this session's cache.
        """
        if layer in self.bases:
            return self.stored_rows(layer, window).select(*columns(RAW_EVENTS if layer == "raw" else LAYERS[layer].schema))
        df = self._fresh(layer)
        if window is not None:
            df = df.where(window.contains())
        if layer == "raw":
            df = df.select(*columns(RAW_EVENTS))
            if self.raw_base is not None:
                base = self.raw_base.select(*columns(RAW_EVENTS))
                if window is not None:
                    base = base.where(window.contains())
                df = base.unionByName(df)
            return df
        return df.select(*columns(LAYERS[layer].schema))

    def _base_rows(self, layer: str, window: DateWindow | None = None) -> DataFrame:
        """The base's rows of dates that were not written here yet."""
        base = self.bases[layer]
        written = self.partitions(layer)
        if written:
            base = base.where(F.col("business_date").isNull() | ~F.col("business_date").isin(written))
        return base if window is None else base.where(window.contains())

    def stored_rows(self, layer: str, window: DateWindow | None = None) -> DataFrame:
        """The layer with every column it stores, base included, ready to be written again."""
        own = self._fresh(layer)
        if window is not None:
            own = own.where(window.contains())
        if layer not in self.bases:
            return own
        base = self._base_rows(layer, window)
        base = (without_lineage(base) if layer == "raw" else base).select(*columns(LAYERS[layer].schema))
        return base.unionByName(own) if self.holds(layer, window) else base

    def holds(self, layer: str, window: DateWindow | None = None) -> bool:
        """Whether any date of the window was written here, rather than in the layer's base."""
        return any(window is None or window.includes(day) for day in self.partitions(layer))

    def read_raw_lineage(self) -> DataFrame:
        """Raw rows this store loaded, with the landed line each came from."""
        return self._fresh("raw")

    def _fresh(self, layer: str) -> DataFrame:
        name = self.table(layer)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def partitions(self, layer: str) -> list[dt.date]:
        """Business dates the layer holds, from the catalog rather than the data."""
        dates = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.table(layer)}").collect():
            value = row[0].split("=", 1)[1]
            if value != "__HIVE_DEFAULT_PARTITION__":
                dates.append(dt.date.fromisoformat(value))
        return dates

    # writing -----------------------------------------------------------------------------

    def replace(self, layer: str, rows: DataFrame, window: DateWindow | None) -> WriteResult:
        """Makes the layer's dates in ``window`` (all dates when None) hold exactly ``rows``.

        Rows outside the window stop the write with an error; dates outside the window
        are never touched. Window dates that get no rows are emptied.
        """
        meta = LAYERS[layer]
        if window is not None and window.is_empty:
            return WriteResult(0)
        guarded = rows
        if window is not None:
            guarded = rows.withColumn(
                "business_date",
                F.when(window.contains(), F.col("business_date")).otherwise(
                    F.raise_error(F.lit(f"row outside the window {window} written to {layer}")).cast("date")
                ),
            )
        observation = Observation(f"{layer}_{uuid.uuid4().hex[:8]}")
        watched = guarded.observe(
            observation, F.count(F.lit(1)).alias("rows"), F.collect_set("business_date").alias("dates")
        )
        ordered = watched.select(*columns(self._stored_order(meta)))
        ordered.hint("rebalance", "business_date").write.insertInto(self.table(layer), overwrite=True)
        metrics = observed(observation, rows)
        written = sorted(metrics.get("dates") or [])
        held = self.partitions(layer)
        if layer in self.bases:
            held += [row[0] for row in self._base_rows(layer, window).select("business_date").distinct().collect() if row[0]]
        emptied = [d for d in held if d not in set(written) and (window is None or window.includes(d))]
        for day in emptied:
            self._empty_partition(meta, day)
        return WriteResult(int(metrics.get("rows") or 0), written, emptied)

    def _empty_partition(self, layer: Layer, day: dt.date) -> None:
        data = [f for f in layer.schema.fields if f.name != "business_date"]
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data)
        table = self.table(layer.name)
        self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (business_date = DATE'{day.isoformat()}') SELECT {nulls} WHERE false")
        change = "ADD IF NOT EXISTS" if layer.name in self.bases else "DROP IF EXISTS"
        self.spark.sql(f"ALTER TABLE {table} {change} PARTITION (business_date = DATE'{day.isoformat()}')")

    def delete_window(self, window: DateWindow, layers: tuple[str, ...] = ("summary", "customer_daily", "refined")) -> None:
        """Empties the window's dates in the given layers, the most derived first."""
        for layer in layers:
            for day in self.partitions(layer):
                if window.includes(day):
                    self._empty_partition(LAYERS[layer], day)

    def append(self, layer: str, rows: DataFrame) -> int:
        """Adds ``rows`` in one write; the base's rows of dates that get some are carried over in the same write."""
        meta = LAYERS[layer]
        observation = Observation(f"{layer}_{uuid.uuid4().hex[:8]}")
        ordered = rows.observe(observation, F.count(F.lit(1)).alias("rows")).select(*columns(self._stored_order(meta)))
        if layer in self.bases:
            dates = DateSet.of(row[0] for row in rows.select("business_date").distinct().collect())
            ordered = ordered.unionByName(self._base_rows(layer, dates).select(*ordered.columns))
        if meta.partitioned:
            ordered = ordered.hint("rebalance", "business_date")
        ordered.write.insertInto(self.table(layer), overwrite=False)
        return int(observed(observation, rows).get("rows") or 0)

    def overwrite(self, layer: str, rows: DataFrame) -> WriteResult:
        """Replaces the whole layer (every date) with ``rows``."""
        return self.replace(layer, rows, None)
