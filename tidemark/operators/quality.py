"""Data-quality checks and audits.

Every check returns a DataFrame of violations (or counts) so it can be inspected,
stored or joined; ``enforce`` turns a non-empty result into an error for callers that
must refuse a load. Checks over the whole log are single aggregations with partial
aggregation; row-level checks shuffle only the offending rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.events import (
    amount_out_of_range,
    is_allowed_status,
    source_file_too_long,
    status_too_long,
)
from tidemark.functions.window import DateWindow
from tidemark.schemas import CUSTOMER_DAY_KEY, EVENT_GRAIN

# Columns the raw event log requires; created_at may be NULL.
REQUIRED_RAW_COLUMNS = (
    "event_id",
    "order_id",
    "customer_id",
    "status",
    "amount",
    "business_date",
    "ingested_at",
    "source_file",
)


class CheckFailed(RuntimeError):
    """A data-quality check found rows that must not be loaded."""


def enforce(violations: DataFrame, what: str) -> DataFrame:
    """Raises ``CheckFailed`` when ``violations`` has a row; returns it unchanged otherwise."""
    if violations.limit(1).count() > 0:
        raise CheckFailed(f"{what} failed")
    return violations


def null_counts(df: DataFrame, required: Sequence[str] = REQUIRED_RAW_COLUMNS) -> DataFrame:
    """One row per required column with its NULL count, zeros included, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in required])
    return counts.select(F.inline(pairs)).select("column_name", F.col("null_count").cast("bigint"))


def status_domain_violations(events: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Events (one row per event_id) whose status the refined layer would reject."""
    rows = events if window is None else events.where(window.contains())
    bad = rows.where(~is_allowed_status())
    return bad.select("event_id", "order_id", "business_date", "status").distinct()


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with ``qty`` = that number of rows."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("qty"))
        .where(F.col("qty") > 1)
    )


def primary_key_violations(events: DataFrame, key: str = "event_id") -> DataFrame:
    return duplicate_keys(events.select(key), [key])


def type_bound_violations(events: DataFrame) -> DataFrame:
    """(event_id, column_name, length) for every value over its declared width or range."""
    checks = F.array(
        F.struct(F.lit("status").alias("column_name"), F.length("status").alias("length"), status_too_long().alias("broken")),
        F.struct(
            F.lit("source_file").alias("column_name"),
            F.length("source_file").alias("length"),
            source_file_too_long().alias("broken"),
        ),
        F.struct(
            F.lit("amount").alias("column_name"),
            F.lit(None).cast("int").alias("length"),
            amount_out_of_range().alias("broken"),
        ),
    )
    flagged = events.select("event_id", F.explode(F.filter(checks, lambda c: F.coalesce(c["broken"], F.lit(False)))).alias("c"))
    return flagged.select("event_id", "c.column_name", F.col("c.length").cast("int").alias("length")).dropDuplicates(
        ["event_id", "column_name"]
    )


def quarantine_reasons() -> Column:
    """Sorted distinct reasons why a raw row breaks the layer rules; empty when it is loadable."""
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in REQUIRED_RAW_COLUMNS]
    reasons += [
        F.when(F.col("status").isNotNull() & ~is_allowed_status(), F.lit("status_not_allowed")),
        F.when(status_too_long(), F.lit("status_too_long")),
        F.when(source_file_too_long(), F.lit("source_file_too_long")),
    ]
    return F.array_sort(F.array_distinct(F.filter(F.array(*reasons), lambda r: r.isNotNull())))


def with_reasons(events: DataFrame) -> DataFrame:
    return events.withColumn("reasons", quarantine_reasons())


def quarantined(events: DataFrame) -> DataFrame:
    """Raw rows with at least one reason, each carrying the list of reasons."""
    return with_reasons(events).where(F.size("reasons") > 0)


def loadable(events: DataFrame) -> DataFrame:
    return with_reasons(events).where(F.size("reasons") == 0).drop("reasons")


def quarantine_report(events: DataFrame) -> DataFrame:
    """One row per quarantined event_id with its reasons; identical copies count once."""
    return quarantined(events).select("event_id", "reasons").dropDuplicates(["event_id"])


# audits of stored layers ---------------------------------------------------------------


def repeated_grains(refined: DataFrame, window: DateWindow | None = None) -> DataFrame:
    rows = refined if window is None else refined.where(window.contains())
    return duplicate_keys(rows, EVENT_GRAIN)


def repeated_customer_days(customer_daily: DataFrame, window: DateWindow | None = None) -> DataFrame:
    rows = customer_daily if window is None else customer_daily.where(window.contains())
    return duplicate_keys(rows, CUSTOMER_DAY_KEY)


def repeated_days(summary: DataFrame, window: DateWindow | None = None) -> DataFrame:
    rows = summary if window is None else summary.where(window.contains())
    return duplicate_keys(rows, ["business_date"])


def missing_stamps(refined: DataFrame, customer_daily: DataFrame, summary: DataFrame) -> DataFrame:
    """One row: NULL ``processing_ts`` counts in the three layers."""

    def nulls(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count_if(F.col("processing_ts").isNull()).cast("bigint").alias(name))

    return nulls(refined, "refined_nulls").crossJoin(nulls(customer_daily, "customer_daily_nulls")).crossJoin(
        nulls(summary, "summary_nulls")
    )


def differences(
    stored: DataFrame, recomputed: DataFrame, key: Sequence[str], compared: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Keys where two versions of a table disagree.

    ``difference`` is ``missing_in_stored``, ``missing_in_recomputed`` or
    ``values_differ`` (some compared column unequal, NULLs equal to NULLs). The ``carried``
    ones of the compared columns come along, as stored or else as recomputed.
    """
    s = stored.select(*key, *[F.col(c).alias(f"_s_{c}") for c in compared]).withColumn("_s", F.lit(True))
    r = recomputed.select(*key, *[F.col(c).alias(f"_r_{c}") for c in compared]).withColumn("_r", F.lit(True))
    joined = s.join(r, list(key), "full_outer")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"_s_{c}").eqNullSafe(F.col(f"_r_{c}"))
    diff = (
        F.when(F.col("_s").isNull(), F.lit("missing_in_stored"))
        .when(F.col("_r").isNull(), F.lit("missing_in_recomputed"))
        .when(~same, F.lit("values_differ"))
    )
    along = [F.coalesce(f"_s_{c}", f"_r_{c}").alias(c) for c in carried]
    return joined.select(*key, *along, diff.alias("difference")).where(F.col("difference").isNotNull())

