"""Reading a window of a database table and appending rows to one, through Spark's JDBC source.

The window predicate is applied to the JDBC relation, which Spark pushes into the
database's ``WHERE``; reads are split by ``business_date`` into one range per day so
several connections read in parallel. Connection settings (URL, user, password,
driver) come from the caller and are never stored here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.window import DateWindow


def window_scan(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    window: DateWindow,
    connection: Mapping[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Named columns of ``table`` for the window's business dates, read in parallel by date."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("preferTimestampNTZ", "true")
        .options(**dict(connection or {}))
    )
    if not window.is_empty:
        reader = (
            reader.option("partitionColumn", "business_date")
            .option("lowerBound", window.start.isoformat())
            .option("upperBound", window.end.isoformat())
            .option("numPartitions", str(partitions or len(window.dates())))
        )
    return reader.load().where(window.contains()).select(*columns)


def append(
    rows: DataFrame,
    url: str,
    table: str,
    connection: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    column_types: str | None = None,
) -> None:
    """Appends ``rows`` to an existing table; each task writes in one transaction.

    ``column_types`` is Spark's ``createTableColumnTypes`` (for example
    ``"status VARCHAR(20), source_file VARCHAR(50)"``), used only when Spark creates the table.
    """
    writer = (
        rows.write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**dict(connection or {}))
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()
