"""Named jobs over a folder of the feed's Parquet tables.

Each job takes ``(spark, tables_dir)`` plus keyword parameters with the defaults a
daily run uses, reads ``<tables_dir>/<table>.parquet`` and returns a DataFrame. Jobs
that keep tables write them under a fresh folder of the cluster's shared
``spark.checkpoint.dir`` and return what reads back from there.

Modules: ``layers`` (builds, refreshes, replays), ``checks`` (quality checks, audits,
reports), ``history`` (order histories), ``trends`` (daily trends and estimates),
``loads`` (delivered text batches), ``streams`` (streaming versions of the layers).
An ``<job>.sql`` file beside a module states the job's result in plain SQL over
the same tables, for testing.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import SparkSession

from tidemark.functions.window import DateWindow
from tidemark.plans.store import LayerStore
from tidemark.session import new_work_folder

REFERENCE_DATE = "2025-11-30"
LOOKBACK_DAYS = 7


def window(reference_date: str, lookback_days: int) -> DateWindow:
    return DateWindow.lookback(reference_date, lookback_days)


def new_store(spark: SparkSession, purpose: str, **kwargs) -> LayerStore:
    return LayerStore(spark, new_work_folder(spark, purpose), **kwargs)


def statement(job: str) -> str:
    """The plain-SQL statement of a job's result, from ``<job>.sql`` beside the job modules."""
    return resources.files(__package__).joinpath(f"{job}.sql").read_text()


def statements() -> dict[str, str]:
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in resources.files(__package__).iterdir()
        if entry.name.endswith(".sql")
    }
