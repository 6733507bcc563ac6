"""Small made-up order events for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import RAW_EVENTS

DAY = dt.date(2025, 11, 20)


def ts(day_offset: int, hour: int = 10, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime.combine(DAY + dt.timedelta(days=day_offset), dt.time(hour, minute, second))


def event(
    event_id: int,
    order_id: int,
    status: str | None,
    amount: str | None,
    day: int = 0,
    arrived: dt.datetime | None = None,
    customer_id: int = 7,
    source_file: str = "made-up/file.jsonl",
) -> tuple:
    """One raw event (made up for the test): business date DAY + day, arrival defaults to that day 10:00."""
    return (
        event_id,
        order_id,
        customer_id,
        status,
        Decimal(amount) if amount is not None else None,
        DAY + dt.timedelta(days=day),
        arrived or ts(day),
        None,
        source_file,
    )


def events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_EVENTS)
