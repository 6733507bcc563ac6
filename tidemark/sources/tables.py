"""Typed readers for the Parquet tables of the order-event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.schemas import CUSTOMER_DAILY, DAILY_SUMMARY, LANDED_LINES, RAW_EVENTS, REFINED_EVENTS, REFRESH_RUNS

# Declared layouts of the tables a job reads; reading with them skips schema inference
# and fails early when a delivery changes type.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "order_events": RAW_EVENTS,
    "refined_events": REFINED_EVENTS,
    "customer_daily": CUSTOMER_DAILY,
    "daily_summary": DAILY_SUMMARY,
    "landed_events": LANDED_LINES,
    "refresh_runs": REFRESH_RUNS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads ``<tables_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_events")


def refined_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "refined_events")


def landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_events")


def refresh_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "refresh_runs")
