"""Layouts of the event tables and layers, and the rules each layer enforces."""

from __future__ import annotations

from pyspark.sql import types as T

# The only statuses the refined layer accepts; compared exactly (case and spaces matter).
ALLOWED_STATUSES = ("pending", "paid", "canceled")

# Declared widths of the raw event log.
STATUS_MAX_CHARS = 20
SOURCE_FILE_MAX_CHARS = 50

AMOUNT = T.DecimalType(12, 2)
TOTAL_AMOUNT = T.DecimalType(14, 2)

# Grain of the refined layer: one row per distinct order state.
EVENT_GRAIN = ("order_id", "customer_id", "status", "amount", "business_date")
# Grain of an order's latest state.
STATE_KEY = ("order_id", "customer_id", "business_date")
CUSTOMER_DAY_KEY = ("business_date", "customer_id")


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_EVENT_FIELDS = (
    ("event_id", T.LongType()),
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("status", T.StringType()),
    ("amount", AMOUNT),
    ("business_date", T.DateType()),
    ("ingested_at", T.TimestampNTZType()),
)

RAW_EVENTS = _struct(
    *_EVENT_FIELDS,
    ("created_at", T.TimestampNTZType()),
    ("source_file", T.StringType()),
)

EVENTS = _struct(*_EVENT_FIELDS, ("source_file", T.StringType()))

REFINED_EVENTS = _struct(
    *_EVENT_FIELDS,
    ("source_file", T.StringType()),
    ("processing_ts", T.TimestampNTZType()),
)

_TOTAL_FIELDS = (
    ("total_orders", T.IntegerType()),
    ("pending_orders", T.IntegerType()),
    ("paid_orders", T.IntegerType()),
    ("canceled_orders", T.IntegerType()),
    ("total_amount", TOTAL_AMOUNT),
    ("pending_amount", TOTAL_AMOUNT),
    ("paid_amount", TOTAL_AMOUNT),
    ("canceled_amount", TOTAL_AMOUNT),
    ("last_ingested_at", T.TimestampNTZType()),
)

CUSTOMER_DAILY = _struct(
    ("business_date", T.DateType()),
    ("customer_id", T.LongType()),
    *_TOTAL_FIELDS,
    ("processing_ts", T.TimestampNTZType()),
)

DAILY_SUMMARY = _struct(
    ("business_date", T.DateType()),
    ("total_customers", T.IntegerType()),
    *_TOTAL_FIELDS,
    ("processing_ts", T.TimestampNTZType()),
)

LANDED_LINES = _struct(
    ("line_id", T.LongType()),
    ("source_file", T.StringType()),
    ("line_no", T.IntegerType()),
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("status", T.StringType()),
    ("amount", T.StringType()),
    ("business_date", T.StringType()),
    ("ingested_at", T.StringType()),
)

REFRESH_RUNS = _struct(
    ("run_id", T.LongType()),
    ("run_key", T.StringType()),
    ("logical_date", T.DateType()),
    ("requested_at", T.TimestampNTZType()),
    ("reference_date", T.StringType()),
    ("lookback_days", T.IntegerType()),
)

MEASURES = tuple(name for name, _ in _TOTAL_FIELDS)
COUNT_MEASURES = MEASURES[:4]
AMOUNT_MEASURES = MEASURES[4:8]


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


def without(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in names])
