"""Vectors compressed to short codes: each part of a vector is named by its nearest codebook entry.

Components are scaled to integers and vectors cut into equal parts; every part position
has a codebook of its own, improved by Lloyd's rounds. A round builds two trees for each
position, one over a batch's parts and one over the entries, and walks them together.
Boxes around two nodes bound all distances between them, so entries that cannot be nearest
to any part of a node are dropped for the whole node. A node left with one entry is
assigned at once, by its cached sum; what stays uncertain down to the leaves is compared
with exact integers. Spark adds up the sums of all batches; only codebooks reach the driver.

Rows are left out if their vector is null, holds a null or a component that is not finite
or beyond 2**21 in size, or has another length than the vector of the smallest id. Repeated
rows count each time. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
# Integers up to this size have squared distances that fit 64 bits.
LARGEST = 1 << 29
LEAF_PARTS = 16
BATCH_ROWS = 1 << 13


class Tree:
    """Points halved again and again along their widest side; nodes of a level are consecutive ranges of ``order``."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.order = np.arange(len(points))
        depth = max(0, int(np.log2(max(1, len(points) // leaf))))
        self.levels = []
        for level in range(depth + 1):
            bounds = (np.arange((1 << level) + 1) * len(points)) >> level
            inside = points[self.order]
            low, high = np.minimum.reduceat(inside, bounds[:-1]), np.maximum.reduceat(inside, bounds[:-1])
            self.levels.append((bounds, low, high))
            if level < depth:
                node = np.repeat(np.arange(1 << level), np.diff(bounds))
                widest = (high - low).argmax(axis=1)[node]
                self.order = self.order[np.lexsort((inside[np.arange(len(inside)), widest], node))]


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range its number and its members, ranges laid end to end."""
    sizes = ends - starts
    row = np.repeat(np.arange(len(sizes)), sizes)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[row]


def _first_of_each(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


@dataclass
class Assigned:
    """The nearest entry of every point, and what each entry gained: number and sum of its points."""

    codes: np.ndarray
    counts: np.ndarray
    sums: np.ndarray


def assign(points: np.ndarray, entries: np.ndarray) -> Assigned:
    """The entry nearest to each integer point by squared distance, of equally near ones the first."""
    found = Assigned(np.zeros(len(points), np.int64), np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64))
    if not len(points):
        return found
    tree, other = Tree(points, LEAF_PARTS), Tree(entries, 1)
    inside = points[tree.order]
    cached = np.concatenate([np.zeros((1, points.shape[1]), np.int64), inside.cumsum(axis=0)])
    codes = np.zeros(len(points), np.int64)
    alone = (np.arange(len(entries) + 1), entries[other.order], entries[other.order])
    steps = [*other.levels, alone]
    node, entry = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for step in range(max(len(tree.levels), len(steps))):
        bounds, low, high = tree.levels[min(step, len(tree.levels) - 1)]
        entry_bounds, entry_low, entry_high = steps[min(step, len(steps) - 1)]
        below, above = entry_low[entry] - high[node], low[node] - entry_high[entry]
        least = (np.maximum(0, np.maximum(below, above)) ** 2).sum(axis=1)
        most = (np.maximum(entry_high[entry] - low[node], high[node] - entry_low[entry]) ** 2).sum(axis=1)
        first = _first_of_each(node)
        reach = np.repeat(np.minimum.reduceat(most, first), np.diff([*first, len(node)]))
        node, entry = node[least <= reach], entry[least <= reach]
        if step >= len(steps) - 1:
            first = _first_of_each(node)
            single = np.diff([*first, len(node)]) == 1
            whole, nearest = node[first[single]], other.order[entry[first[single]]]
            np.add.at(found.counts, nearest, bounds[whole + 1] - bounds[whole])
            np.add.at(found.sums, nearest, cached[bounds[whole + 1]] - cached[bounds[whole]])
            row, place = _spread(bounds[whole], bounds[whole + 1])
            codes[place] = nearest[row]
            left = ~np.isin(node, whole)
            node, entry = node[left], entry[left]
            if not len(node):
                break
        if step < len(steps) - 1:
            starts, ends = (entry_bounds[entry], entry_bounds[entry + 1]) if step == len(steps) - 2 else (2 * entry, 2 * entry + 2)
            row, entry = _spread(starts, ends)
            node = node[row]
        if step < len(tree.levels) - 1:
            node, entry = np.concatenate([2 * node, 2 * node + 1]), np.concatenate([entry, entry])
            order = np.argsort(node, kind="stable")
            node, entry = node[order], entry[order]
    if len(node):
        bounds = tree.levels[-1][0]
        row, place = _spread(bounds[node], bounds[node + 1])
        candidate = other.order[entry[row]]
        distance = ((inside[place] - entries[candidate]) ** 2).sum(axis=1)
        best = np.lexsort((candidate, distance, place))
        best = best[_first_of_each(place[best])]
        codes[place[best]] = candidate[best]
        np.add.at(found.counts, candidate[best], 1)
        np.add.at(found.sums, candidate[best], inside[place[best]])
    found.codes[tree.order] = codes
    return found


def whole_components(vectors: DataFrame, vector_col: str, scale: int = SCALE) -> DataFrame:
    """The rows whose vector can be compressed, each component x replaced by the integer floor(scale * x)."""
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    sound = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False)) & ~F.isnan(x))
    return vectors.where(F.col(vector_col).isNotNull() & sound).withColumn(
        vector_col, F.transform(scaled, lambda x: F.floor(x).cast("int"))
    )


def _cut(column: pa.Array, parts: int) -> np.ndarray:
    """A batch's vectors as an array of (row, part, component)."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(len(column), parts, -1)


def first_codebooks(rows: DataFrame, id_col: str, vector_col: str, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as an array of (part, entry, component)."""
    ordered = rows.orderBy(id_col, vector_col).select(vector_col)
    smallest = ordered.first()
    if smallest is None:
        return np.zeros((parts, 0, 0), np.int64)
    length = len(smallest[0])
    if length % parts or not length:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    first = [row[0] for row in ordered.where(F.size(vector_col) == length).limit(entries).collect()]
    return np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)


def improved(rows: DataFrame, vector_col: str, codebooks: np.ndarray) -> np.ndarray:
    """One round: each entry moves to the mean of its parts, rounded down; unused ones stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                cut = _cut(batch.column(0).slice(start, BATCH_ROWS), parts)
                for part in range(parts):
                    found = assign(cut[:, part], codebooks[part])
                    counts[part] += found.counts
                    sums[part] += found.sums
        used = np.flatnonzero(counts.ravel())
        totals = np.concatenate([counts.reshape(-1, 1), sums.reshape(-1, width)], axis=1)[used]
        place = (used[:, None] * (width + 1) + np.arange(width + 1)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel())], names=["place", "total"])

    added = rows.select(vector_col).mapInArrow(add_up, "place bigint, total bigint").groupBy("place").agg(F.sum("total"))
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for place, total in added.collect():
        totals[place] = total
    counts, sums = np.split(totals.reshape(parts, entries, width + 1), [1], axis=2)
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def compress(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``id``, ``code`` (one byte for each part) and squared ``error``, and the final codebooks.

    Codebooks start as the parts of the ``entries`` (at most 256) vectors with the smallest
    ids and are an array of (part, entry, component), in integers.
    """
    scaled = whole_components(vectors, vector_col, scale)
    codebooks = first_codebooks(scaled, id_col, vector_col, parts, entries)
    rows = scaled.where(F.size(vector_col) == codebooks.shape[0] * codebooks.shape[2])
    if codebooks.shape[1]:
        for _ in range(rounds):
            codebooks = improved(rows, vector_col, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                piece = batch.slice(start, BATCH_ROWS)
                cut = _cut(piece.column(1), parts)
                codes = np.stack([assign(cut[:, part], codebooks[part]).codes for part in range(parts)], axis=1)
                nearest = np.stack([codebooks[part][codes[:, part]] for part in range(parts)], axis=1)
                errors = ((cut - nearest) ** 2).sum(axis=(1, 2))
                named = pa.array([bytes(row) for row in codes.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([piece.column(0), named, pa.array(errors)], names=["id", "code", "error"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return rows.select(id_col, vector_col).mapInArrow(encode, f"id {kind}, code binary, error bigint"), codebooks


def decompress(codes: DataFrame, codebooks: np.ndarray, scale: int = SCALE) -> DataFrame:
    """The approximate ``vector`` behind each ``code``: the middle of its entries' integer cells."""
    parts = codebooks.shape[0]

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, parts)
            near = np.concatenate([codebooks[part][read[:, part]] for part in range(parts)], axis=1)
            restored = pa.array(list(((near + 0.5) / scale).astype(np.float32)), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), restored], names=["id", "vector"])

    return codes.select("id", "code").mapInArrow(restore, f"id {codes.schema['id'].dataType.simpleString()}, vector array<float>")
