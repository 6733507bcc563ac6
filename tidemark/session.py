"""Session settings and the shared folder where jobs keep the tables they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; a cluster sizes the partition counts itself.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables: ``spark.checkpoint.dir``.

    Every executor must see this folder, so it is read from the session (the setting,
    or a directory given to ``SparkContext.setCheckpointDir``) and never chosen here.
    A session without either gets an error that says what to set.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor "
            "can read and write before running jobs that keep tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/tidemark-{purpose}-{uuid.uuid4().hex}"
