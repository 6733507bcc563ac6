"""Statuses written in another way, brought to the spelling that the layers accept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.events import is_valid_event

OUTER_SPACE = r"(?U)^\s+|\s+$"
SPELLINGS = {"cancelled": "canceled"}
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def standard_status(status: str = "status") -> Column:
    """The status without outer white space of any kind, in lower case, a known misspelling corrected."""
    plain = F.translate(F.regexp_replace(status, OUTER_SPACE, ""), _CAPITALS, _CAPITALS.lower())
    found = F
    for wrong, right in SPELLINGS.items():
        found = found.when(plain == wrong, F.lit(right))
    return found.otherwise(plain)


def standardised(events: DataFrame) -> DataFrame:
    """The events with standard statuses; ``original_status`` is set on those that this makes valid."""
    was_valid = F.coalesce(is_valid_event(), F.lit(False))
    spelled = events.withColumns({"original_status": F.when(~was_valid, F.col("status")), "status": standard_status()})
    return spelled.withColumn("original_status", F.when(is_valid_event(), F.col("original_status")))
