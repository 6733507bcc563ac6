"""Typing delivered text lines into raw events.

A line is accepted when every column parses strictly (see ``tidemark.functions.text``);
otherwise it is rejected with the first column, in table order, that failed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import parse_amount, parse_date, parse_id, parse_status, parse_timestamp, strip_spaces
from tidemark.functions.window import timestamp_literal
from tidemark.operators.ids import number_in_order
from tidemark.operators.versions import keep_newest
from tidemark.schemas import RAW_EVENTS, columns

PARSERS = (
    ("order_id", parse_id),
    ("customer_id", parse_id),
    ("status", parse_status),
    ("amount", parse_amount),
    ("business_date", parse_date),
    ("ingested_at", parse_timestamp),
)


def type_lines(lines: DataFrame) -> DataFrame:
    """Lines with their typed columns (``typed_*``) and ``reason``: NULL when accepted."""
    typed = lines
    for name, parse in PARSERS:
        typed = typed.withColumn(f"typed_{name}", parse(strip_spaces(name)))
    reason = None
    for name, _ in PARSERS:
        test = F.col(f"typed_{name}").isNull()
        reason = F.when(test, F.lit(name)) if reason is None else reason.when(test, F.lit(name))
    return typed.withColumn("reason", reason)


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Only the lowest line_id of each (source_file, line_no): later copies are re-deliveries."""
    return keep_newest(lines, ["source_file", "line_no"], [F.col("line_id").asc()])


def accepted_rows(typed: DataFrame, first_id: int | DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Accepted lines as raw events numbered from ``first_id`` in line_id order, with their lineage."""
    accepted = typed.where(F.col("reason").isNull())
    numbered = number_in_order(accepted, "line_id", first_id, name="event_id")
    return numbered.select(
        "event_id",
        *[F.col(f"typed_{name}").alias(name) for name, _ in PARSERS],
        timestamp_literal(load_ts).alias("created_at"),
        "source_file",
        F.col("source_file").alias("line_source_file"),
        "line_no",
        "line_id",
    )


def rejected_rows(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNotNull()).select(
        "line_id", "source_file", "line_no", "order_id", "customer_id", "status", "amount", "business_date",
        "ingested_at", "reason",
    )


RAW_COLUMNS = columns(RAW_EVENTS)
