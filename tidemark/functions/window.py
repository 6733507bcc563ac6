"""The processing window: business dates from ``reference_date - lookback_days`` to ``reference_date``."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LOOKBACK_DAYS = 7


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class DateWindow:
    """Inclusive range of business dates; empty when ``start > end``.

    A lookback of 7 covers 8 dates and a lookback of 0 covers one. A negative
    lookback gives an empty window, which selects nothing.
    """

    start: dt.date
    end: dt.date

    @classmethod
    def lookback(cls, reference_date: dt.date | str, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> "DateWindow":
        end = as_date(reference_date)
        return cls(end - dt.timedelta(days=int(lookback_days)), end)

    @classmethod
    def between(cls, start: dt.date | str, end: dt.date | str) -> "DateWindow":
        return cls(as_date(start), as_date(end))

    @property
    def is_empty(self) -> bool:
        return self.start > self.end

    def contains(self, column: str | Column = "business_date") -> Column:
        col = F.col(column) if isinstance(column, str) else column
        if self.is_empty:
            return F.lit(False)
        return col.between(F.lit(self.start), F.lit(self.end))

    def includes(self, day: dt.date) -> bool:
        return self.start <= day <= self.end

    def dates(self) -> list[dt.date]:
        return [self.start + dt.timedelta(days=i) for i in range((self.end - self.start).days + 1)]

    def __str__(self) -> str:
        return f"[{self.start.isoformat()}, {self.end.isoformat()}]"


def run_timestamp(value: dt.datetime | None = None) -> dt.datetime:
    """The stamp of one run, fixed once so every row and every action agrees.

    The layers hold UTC wall-clock times without a zone.
    """
    if value is None:
        value = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return value.replace(tzinfo=None)


def timestamp_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal that does not depend on the session time zone."""
    return F.lit(value.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def _strict_date_expr(col: Column) -> Column:
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), col.try_cast("date"))


def parse_iso_date(text: str | Column) -> Column:
    """``YYYY-MM-DD`` text as a date; anything else (``/``, spaces, impossible dates) is NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return _strict_date_expr(col)


@dataclass(frozen=True)
class DateSet:
    """A set of business dates (such as those a delivered batch touched), used like a window."""

    days: tuple[dt.date, ...]

    @classmethod
    def of(cls, days) -> "DateSet":
        return cls(tuple(sorted({as_date(d) for d in days})))

    @property
    def is_empty(self) -> bool:
        return not self.days

    @property
    def start(self) -> dt.date | None:
        return self.days[0] if self.days else None

    @property
    def end(self) -> dt.date | None:
        return self.days[-1] if self.days else None

    def contains(self, column: str | Column = "business_date") -> Column:
        col = F.col(column) if isinstance(column, str) else column
        if self.is_empty:
            return F.lit(False)
        return col.isin(*[F.lit(d) for d in self.days])

    def includes(self, day: dt.date) -> bool:
        return day in self.days

    def dates(self) -> list[dt.date]:
        return list(self.days)

    def __str__(self) -> str:
        return "{" + ", ".join(d.isoformat() for d in self.days) + "}"
