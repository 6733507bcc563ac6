"""Strict parsing of delivered text lines.

Every parser returns NULL for text that breaks its format, so a line is accepted
only when every typed column is present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import AMOUNT, STATUS_MAX_CHARS

# Formats a landed line must follow, one per typed column; \z does not pass a final line break.
DIGITS = r"^[0-9]+\z"
DECIMAL_AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def strip_spaces(text: str | Column) -> Column:
    """Removes leading and trailing U+0020 only; other white space is kept."""
    col = F.col(text) if isinstance(text, str) else text
    return F.trim(col)


def parse_id(text: Column) -> Column:
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_AMOUNT), text.try_cast(AMOUNT))


def parse_date(text: Column) -> Column:
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    return F.when(text.rlike(ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_status(text: Column) -> Column:
    """Present (non-empty) status text of at most 20 characters, kept as given."""
    return F.when((F.length(text) > 0) & (F.length(text) <= STATUS_MAX_CHARS), text)
