"""Numbering rows 1, 2, 3... in the order of a unique column, without a single global task.

The ordering column is cut into buckets of a fixed width, and these into blocks of as many
buckets. Rows are counted per bucket, the counts added up per block, and running sums over
blocks, then over the buckets of a block, give each bucket's first number; ``row_number``
within a bucket finishes the job. However sparse the values are, no task orders more than
one bucket's rows or one block's buckets, and only the few blocks are ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 1 << 20


def _before(rows: str, within: list[str], order: str) -> Column:
    """The sum of ``rows`` over everything earlier in ``order``."""
    earlier = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(rows).over(earlier), F.lit(0))


def number_in_order(
    df: DataFrame, order_column: str, first: int | DataFrame = 1, name: str = "seq", bucket_width: int = BUCKET_WIDTH
) -> DataFrame:
    """Adds ``name`` = first, first+1, ... following ``order_column`` (unique, not NULL).

    ``first`` is a number or a one-row DataFrame with a column ``first``.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_column) / F.lit(bucket_width)))
    buckets = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    buckets = buckets.withColumn("_block", F.floor(F.col("_bucket") / F.lit(bucket_width)))
    blocks = buckets.groupBy("_block").agg(F.sum("_rows").alias("_block_rows"))
    blocks = blocks.select("_block", _before("_block_rows", [], "_block").alias("_block_before"))
    if isinstance(first, DataFrame):
        blocks = blocks.crossJoin(first.select(F.col("first").cast("bigint").alias("_first")))
    else:
        blocks = blocks.withColumn("_first", F.lit(int(first)).cast("bigint"))
    offsets = buckets.join(blocks, "_block").select(
        "_bucket", (F.col("_first") + F.col("_block_before") + _before("_rows", ["_block"], "_bucket")).alias("_offset")
    )
    within = Window.partitionBy("_bucket").orderBy(order_column)
    # Spark broadcasts the offsets if they are few; else the join's exchange also serves the window.
    numbered = bucketed.join(offsets, "_bucket").withColumn(name, F.col("_offset") + F.row_number().over(within) - F.lit(1))
    return numbered.drop("_bucket", "_offset")
