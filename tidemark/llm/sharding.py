"""Shards of nearly equal bytes, cut from ranges between sampled splitters.

Records are ordered by a hash of their key, so records with equal keys lie together.
A sample drawn in proportion to size gives the splitters, quantiles that cut the order
into many small ranges; exact sizes of the ranges then decide which shard takes each,
the largest first. A key heavier than a whole shard is cut by id. A range that turns out
to hold many more rows or bytes than others is subdivided by a hash of the id, so that no
task ranks it alone; its pieces stay in one shard, as equal keys do. What passes through the driver is one number for each range, never a record.

A null key is a key like any other, and a null size counts as 0. Rows that repeat a key
and id get places of their own. An empty table gives an empty result. Other columns are
carried along, whatever they are called.
"""

from __future__ import annotations

from collections import Counter
from heapq import heapify, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 20
RANGE_ROWS = 1_000_000
# A range is subdivided if it exceeds the mean so many times and has at least so many rows.
OVERFULL, LEAST_ROWS = 4, 1000

_LAST = np.iinfo(np.int64).max
_WORKING = ("_shard_at", "_shard_tie", "_shard_range")


def splitters(sample: list[tuple[int, int, float]], ranges: int, shards: int) -> np.ndarray:
    """Weighted quantiles of a sorted sample of (key hash, id hash, weight), as the last place of each range but one.

    A range ends with its last key, so that equal keys stay together. Only a key that
    alone holds more than a shard's fair share is cut between ids.
    """
    if not sample:
        return np.zeros((0, 2), np.int64)
    held: Counter[int] = Counter()
    for at, _, weight in sample:
        held[at] += weight
    reached = np.cumsum([weight for _, _, weight in sample])
    heavy = {at for at, weight in held.items() if shards * weight > reached[-1]}
    cuts = {(at, _LAST) for at in heavy}
    for k in np.searchsorted(reached, reached[-1] * np.arange(1, ranges) / ranges):
        at, tie, _ = sample[k]
        cuts.add((at, tie if at in heavy else _LAST))
    return np.array(sorted(cuts), np.int64).reshape(-1, 2)


def range_of(at: np.ndarray, tie: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The number of the range that holds each place."""
    low, high = np.searchsorted(cuts[:, 0], at, "left"), np.searchsorted(cuts[:, 0], at, "right")
    found = low.copy()
    for start in np.unique(low[high > low + 1]):
        rows = np.flatnonzero((low == start) & (high > start + 1))
        found[rows] += np.searchsorted(cuts[start : high[rows[0]], 1], tie[rows], "left")
    return found


def deal(weights: list[float], shards: int) -> list[int]:
    """A shard for each range: the heaviest first, always to the lightest shard so far."""
    held = [(0.0, shard) for shard in range(shards)]
    heapify(held)
    taken = [0] * len(weights)
    for k in sorted(range(len(weights)), key=lambda k: (-weights[k], k)):
        weight, shard = held[0]
        heapreplace(held, (weight + weights[k], shard))
        taken[k] = shard
    return taken


def pieces_of(weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Into how many pieces each range is cut, so that none is overfull in rows or bytes."""
    rows = counts / max(OVERFULL * counts.mean(), LEAST_ROWS)
    size = weights / max(OVERFULL * weights.mean(), 1)
    return np.where(counts > LEAST_ROWS, np.ceil(np.maximum(rows, size)), 1).clip(1).astype(np.int64)


def assign_shards(
    records: DataFrame, shards: int, key: str, size: str, id_col: str, ranges_per_shard: int = RANGES_PER_SHARD
) -> DataFrame:
    """The records with ``shard`` (from 0) and ``slot``, their gapless place in the shard from 0.

    Records of equal ``key`` share a shard, unless the key alone holds more than a shard's
    fair share of the total ``size``.
    """
    at, tie, number = _WORKING
    placed = records.withColumns({at: F.xxhash64(key), tie: F.xxhash64(id_col)})
    weight = F.coalesce(F.col(size).cast("double"), F.lit(0.0))
    total, count = placed.agg(F.sum(weight), F.count(F.lit(1))).first()
    ranges = max(shards * ranges_per_shard, -(-count // RANGE_ROWS))
    # How often a row is expected to be drawn; one that is drawn for certain stands for all of them.
    times = weight * F.lit(ranges * SAMPLES_PER_RANGE / (total or 1.0))
    drawn = placed.where(F.rand(1) < times).select(at, tie, F.greatest(times, F.lit(1.0)))
    sample = sorted(tuple(row) for row in drawn.collect())
    cuts = splitters(sample, ranges, shards)

    def numbered(pieces: np.ndarray) -> DataFrame:
        first = np.cumsum(pieces) - pieces

        @F.pandas_udf("int")
        def find_piece(at: pd.Series, tie: pd.Series) -> pd.Series:
            found = range_of(at.to_numpy(), tie.to_numpy(), cuts)
            return pd.Series((first[found] + tie.to_numpy() % pieces[found]).astype(np.int32))

        return placed.withColumn(number, find_piece(at, tie))

    def measured(ranged: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
        held = {row[0]: row[1:] for row in ranged.groupBy(number).agg(F.sum(weight), F.count(F.lit(1))).collect()}
        weights, counts = zip(*(held.get(k, (0.0, 0)) for k in range(n)))
        return np.array(weights, float), np.array(counts, np.int64)

    pieces = np.ones(len(cuts) + 1, np.int64)
    ranged = numbered(pieces)
    weights, counts = measured(ranged, len(pieces))
    taken = deal(weights.tolist(), shards)
    pieces = pieces_of(weights, counts)
    if pieces.max() > 1:
        ranged = numbered(pieces)
        _, counts = measured(ranged, int(pieces.sum()))
        taken = np.repeat(taken, pieces).tolist()
    before, filled = [0] * len(taken), [0] * shards
    for k, shard in enumerate(taken):
        before[k] = filled[shard]
        filled[shard] += int(counts[k])
    places = records.sparkSession.createDataFrame(list(zip(range(len(taken)), taken, before)), f"{number} int, shard int, slot bigint")
    own = [c for c in records.columns if c not in {"shard", "slot"}]
    order = Window.partitionBy(number).orderBy(at, tie, F.col(id_col))
    ranked = ranged.select(*own, number, (F.row_number().over(order) - 1).alias("_shard_rank"))
    slot = F.col("slot") + F.col("_shard_rank")
    return ranked.join(F.broadcast(places), number).select(*own, "shard", slot.alias("slot"))
