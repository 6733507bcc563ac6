"""Small tables keyed by business date, joined to large ones.

A table with one row per business date is bounded by the number of dates (a few
hundred a year), never by the data volume, so it is broadcast explicitly. That keeps
the large side's own partitioning: a shuffle join on ``business_date`` alone would
put every event of a date into one task, and a following window or aggregate keyed
by a superset of ``business_date`` would reuse that partitioning without reshuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_date(table: DataFrame) -> DataFrame:
    """Marks a one-row-per-date table for broadcasting in the joins that use it."""
    return F.broadcast(table)
