"""Expressions over order events: validity, newest-first ordering and status rank."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import ALLOWED_STATUSES, AMOUNT, SOURCE_FILE_MAX_CHARS, STATUS_MAX_CHARS


def is_allowed_status(status: str = "status") -> Column:
    """True when the status is exactly one the refined layer accepts; False for NULL."""
    return F.coalesce(F.col(status).isin(*ALLOWED_STATUSES), F.lit(False))


def is_valid_event(status: str = "status", amount: str = "amount") -> Column:
    """An event the layers use: an accepted status and an amount present.

    A plain ``IN`` (NULL for a NULL status, which a filter drops) so the predicate
    reaches the Parquet scan.
    """
    return F.col(status).isin(*ALLOWED_STATUSES) & F.col(amount).isNotNull()


def newest_first(arrival: str = "ingested_at", tiebreak: str = "event_id") -> list[Column]:
    """Ordering that puts the current truth first: latest arrival, then highest id."""
    return [F.col(arrival).desc(), F.col(tiebreak).desc()]


def oldest_first(arrival: str = "ingested_at", tiebreak: str = "event_id") -> list[Column]:
    return [F.col(arrival).asc(), F.col(tiebreak).asc()]


def arrival_order(arrival: str = "ingested_at", tiebreak: str = "event_id") -> Column:
    """A comparable struct for ``max_by``/``min_by``: arrival, then id."""
    return F.struct(F.col(arrival), F.col(tiebreak))


def status_rank(status: str = "status") -> Column:
    """Lifecycle rank of a status: pending 0, paid 1, canceled 2."""
    return (
        F.when(F.col(status) == "pending", 0)
        .when(F.col(status) == "paid", 1)
        .when(F.col(status) == "canceled", 2)
    )


def status_too_long(status: str = "status") -> Column:
    return F.length(F.col(status)) > STATUS_MAX_CHARS


def source_file_too_long(source_file: str = "source_file") -> Column:
    return F.length(F.col(source_file)) > SOURCE_FILE_MAX_CHARS


def amount_out_of_range(amount: str = "amount") -> Column:
    """A present amount that does not fit ``decimal(12,2)``."""
    return F.col(amount).isNotNull() & F.col(amount).try_cast(AMOUNT).isNull()
