"""Where a stored layer departs from what the raw log gives, key by key.

Stored and right rows go into one table that is shuffled once, by date and key. Equal rows
of both sides fall together there; a key is sound if it has exactly one such pair and its
stored row carries a write stamp. Everything else is a fault with a name.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.rollups import customer_day_totals, day_totals
from tidemark.operators.versions import dedup_events, latest_states
from tidemark.schemas import EVENTS, MEASURES, columns

KEY = ["business_date", "id"]


@dataclass(frozen=True)
class LayerShape:
    """A layer's name, the column that identifies a row within its date (None: one row a date) and the compared ones."""

    name: str
    id_column: str | None
    compared: tuple[str, ...]


SHAPES = (
    LayerShape("refined", "event_id", tuple(c for c in columns(EVENTS) if c not in ("event_id", "business_date"))),
    LayerShape("customer_daily", "customer_id", MEASURES),
    LayerShape("summary", None, ("total_customers", *MEASURES)),
)


def right_layers(events: DataFrame) -> dict[str, DataFrame]:
    """The three layers as a rebuild of every date from the raw log gives them."""
    refined = dedup_events(events)
    customer_daily = customer_day_totals(latest_states(refined))
    return {"refined": refined, "customer_daily": customer_daily, "summary": day_totals(customer_daily)}


def _sides(stored: DataFrame, right: DataFrame, shape: LayerShape) -> DataFrame:
    """Rows of both sides as date, id and values, with how many are stored, right and without a stamp."""
    key = F.col(shape.id_column) if shape.id_column else F.lit(None)

    def side(rows: DataFrame, is_stored: bool) -> DataFrame:
        unstamped = F.col("processing_ts").isNull().cast("int") if is_stored else F.lit(0)
        return rows.select(
            "business_date",
            key.cast("bigint").alias("id"),
            F.struct(*shape.compared).alias("row"),
            F.lit(int(is_stored)).alias("stored"),
            F.lit(int(not is_stored)).alias("right"),
            unstamped.alias("unstamped"),
        )

    return side(stored, True).unionByName(side(right, False))


def layer_faults(stored: DataFrame, right: DataFrame, shape: LayerShape) -> DataFrame:
    """One row for each faulty key: ``layer``, ``business_date``, ``id``, ``difference``, ``changed_columns``.

    ``difference`` is ``missing`` (not stored), ``unexpected`` (not right), ``repeated`` (right,
    but stored several times) or ``changed``, for which the unequal columns are named, and
    ``processing_ts`` if it is missing.
    """
    together = _sides(stored, right, shape).repartition(*KEY).groupBy(*KEY, "row")
    alike = together.agg(*(F.sum(c).alias(c) for c in ("stored", "right", "unstamped")))
    of_key = Window.partitionBy(*KEY)
    counted = alike.withColumns({"all_stored": F.sum("stored").over(of_key), "all_right": F.sum("right").over(of_key)})
    sound = "all_stored = 1 and all_right = 1 and stored = 1 and right = 1 and unstamped = 0"
    faulty = counted.where(f"not ({sound})").groupBy(*KEY).agg(
        F.max("all_stored").alias("n_stored"),
        F.max("all_right").alias("n_right"),
        F.max("unstamped").alias("unstamped"),
        F.max(F.when(F.col("stored") > 0, F.col("row"))).alias("was"),
        F.max(F.when(F.col("right") > 0, F.col("row"))).alias("wanted"),
    )
    difference = (
        F.when(F.col("n_stored") == 0, "missing")
        .when(F.col("n_right") == 0, "unexpected")
        .when(F.col("n_stored") > 1, "repeated")
        .otherwise("changed")
    )
    unequal = [F.when(~F.col(f"was.{c}").eqNullSafe(F.col(f"wanted.{c}")), F.lit(c)) for c in shape.compared]
    unequal.append(F.when(F.col("unstamped") > 0, F.lit("processing_ts")))
    named = F.array_sort(F.filter(F.array(*unequal), lambda c: c.isNotNull()))
    changed = F.when(F.col("difference") == "changed", named).otherwise(F.array().cast("array<string>"))
    return faulty.withColumn("difference", difference).select(
        F.lit(shape.name).alias("layer"), *KEY, "difference", changed.alias("changed_columns")
    )


def differing_keys(stored: DataFrame, right: DataFrame, shape: LayerShape) -> DataFrame:
    """``business_date`` and ``id`` of keys that a side lacks or that have a stored row unlike the right one.

    Repeated rows are no difference here, and stamps don't count.
    """
    alike = _sides(stored, right, shape).groupBy(*KEY, "row").agg(F.sum("stored").alias("stored"), F.sum("right").alias("right"))
    return alike.where("stored = 0 or right = 0").select(*KEY).distinct()


def all_faults(stored: dict[str, DataFrame], events: DataFrame) -> DataFrame:
    """The faults of all three stored layers, over every date."""
    right = right_layers(events)
    return reduce(DataFrame.unionByName, (layer_faults(stored[s.name], right[s.name], s) for s in SHAPES))
