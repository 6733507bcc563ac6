"""Groups of nearly equal documents by the distance of their fingerprints.

A fingerprint has 64 bits. Each overlapping run of words (a shingle) is hashed, and a
bit is 1 if it is 1 in more than half of the hashes. Two documents are linked if their
fingerprints differ in few bits; groups are what links connect.

Links are found with the codewords of a covering code as anchors. The binary Golay code
puts every 23-bit block within 3 bits of exactly one codeword, so a pair of codewords
lies within 6 bits of any 46-bit half-fingerprint. If x and y differ in d bits, the
anchor nearest to x is within 6 + d of y. So each fingerprint is sent home to its nearest
anchor, copied to every anchor within 6 + d, and compared with those at home there.

A null or empty text has the fingerprint 0, linked like any other. Equal fingerprints
are compared once, however many documents share them. Rows with a null id take part, but
never name a group. Columns other than the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import shared_root

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

GOLAY_BITS = 23
GOLAY_CHECK_BITS = 11
GOLAY_POLYNOMIAL = 0b110001110101
GOLAY_RADIUS = 3

_BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The fingerprint of a UTF-8 text, A to Z taken as lower case."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _BLOCK):
        part = hashes[start : start + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, seed: int = SEED
) -> DataFrame:
    """Columns ``id`` and ``fingerprint`` (its 64 bits as a signed number), a row for each document."""
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle_words, seed) for text in batch.column(1)]
            signed = np.array(bits, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], names=["id", "fingerprint"])

    return read.mapInArrow(compute, f"id {read.schema['id'].dataType.simpleString()}, fingerprint bigint")


def _check_bits(blocks: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit block by the code's polynomial: 0 for codewords alone."""
    left = blocks.copy()
    for bit in range(GOLAY_BITS - 1, GOLAY_CHECK_BITS - 1, -1):
        left ^= ((left >> bit) & 1) * (GOLAY_POLYNOMIAL << (bit - GOLAY_CHECK_BITS))
    return left


@lru_cache(maxsize=2)
def _steps(max_weight: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ways from a block to its codewords: bit patterns sorted by check bits, then by weight.

    Returned are the patterns, their weights, and for each value of the check bits where
    its patterns of at most 0, 1, ... ``max_weight`` bits end (first column: where they start).
    """
    levels = [np.zeros(1, np.int64)]
    for _ in range(max_weight):
        levels.append(np.concatenate([levels[-1][levels[-1] < 1 << bit] | 1 << bit for bit in range(GOLAY_BITS)]))
    patterns = np.concatenate(levels)
    weights = np.repeat(np.arange(max_weight + 1), [len(level) for level in levels])
    checks = _check_bits(patterns)
    order = np.lexsort((weights, checks))
    keys = checks[order] * (max_weight + 1) + weights[order]
    every = np.arange(1 << GOLAY_CHECK_BITS)[:, None] * (max_weight + 1)
    ends = np.searchsorted(keys, every + np.arange(-1, max_weight + 1)[None, :], side="right")
    return patterns[order], weights[order], ends


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range its row number and its members, ranges laid end to end."""
    sizes = ends - starts
    row = np.repeat(np.arange(len(sizes)), sizes)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[row]


def anchors(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of ``prints`` with the number of each anchor within the covering radius and ``max_bits``."""
    reach = 2 * GOLAY_RADIUS + max_bits
    patterns, weights, ends = _steps(reach)
    mask = (1 << GOLAY_BITS) - 1
    first, second = prints & mask, (prints >> GOLAY_BITS) & mask
    first_checks, second_checks = _check_bits(first), _check_bits(second)
    nearest = weights[ends[second_checks, 0]]
    row, step = _spread(ends[first_checks, 0], ends[first_checks, reach - nearest + 1])
    rest = reach - weights[step]
    inner, second_step = _spread(ends[second_checks[row], 0], ends[second_checks[row], rest + 1])
    row, step = row[inner], step[inner]
    one = (first[row] ^ patterns[step]) >> GOLAY_CHECK_BITS
    two = (second[row] ^ patterns[second_step]) >> GOLAY_CHECK_BITS
    return row, (one << (GOLAY_BITS - GOLAY_CHECK_BITS)) | two


def nearest_anchors(prints: np.ndarray) -> np.ndarray:
    """The number of the anchor nearest to each of ``prints``."""
    patterns, _, ends = _steps(2 * GOLAY_RADIUS)
    number = np.zeros(len(prints), np.int64)
    for shift in (0, GOLAY_BITS):
        block = (prints >> shift) & ((1 << GOLAY_BITS) - 1)
        codeword = block ^ patterns[ends[_check_bits(block), 0]]
        number = (number << (GOLAY_BITS - GOLAY_CHECK_BITS)) | (codeword >> GOLAY_CHECK_BITS)
    return number


def _at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        home = pa.array(nearest_anchors(prints).astype(np.int32))
        yield pa.RecordBatch.from_arrays([home, batch.column(0)], names=["anchor", "a"])


def _copied(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            prints = batch.column(0).slice(start, 4096).to_numpy(zero_copy_only=False)
            row, anchor = anchors(prints, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.astype(np.int32)), pa.array(prints[row])], names=["anchor", "b"])


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one row for each distinct ``fingerprint``. An anchor around which many
    fingerprints lie is split over tasks by Spark's handling of skewed joins. Both sides are
    shuffled: Spark takes the copies, dozens of each fingerprint, for as few as the
    fingerprints, and would otherwise gather and broadcast them.
    """
    home = prints.mapInArrow(_at_home, "anchor int, a bigint")
    copies = prints.mapInArrow(partial(_copied, max_bits=max_bits), "anchor int, b bigint")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return home.join(copies.hint("merge"), "anchor").where(near & (F.col("a") < F.col("b"))).select("a", "b")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """Columns ``id``, ``fingerprint``, ``group`` (one of its fingerprints) and ``component``, its smallest id."""
    shared_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    groups = connected_components(links(distinct.select("fingerprint"), max_bits))
    linked = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group")
    )
    named = linked.groupBy("group").agg(F.min("least").alias("component"))
    return prints.join(linked.join(named, "group").select("fingerprint", "group", "component"), "fingerprint").select(
        "id", "fingerprint", "group", "component"
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Columns ``id``, ``fingerprint`` and ``component``, the smallest id of the document's group."""
    return _grouped(docs, id_col, text_col, shingle_words, max_bits).drop("group")


def keep_one_of_each(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The document with the smallest id of each group, its columns as they were.

    Groups are worked out among ``docs`` alone. Different texts under one id are different
    documents: each is judged by its own group. Rows with a null id cannot be told apart
    and all stay.
    """
    found = _grouped(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words, max_bits)
    if found.groupBy("id").count().where("count > 1").isEmpty():
        return docs.join(found.where("id <> component").select(F.col("id").alias(id_col)), id_col, "left_anti").select(*docs.columns)
    own = "_simhash_fingerprint"

    @F.pandas_udf("bigint")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, shingle_words) for text in texts], np.uint64).view(np.int64))

    chosen = found.groupBy("group").agg(F.min(F.struct("id", "fingerprint")).alias("one"))
    chosen = chosen.select(F.col("one.id").alias(id_col), F.col("one.fingerprint").alias(own))
    printed = docs.where(F.col(id_col).isNotNull()).withColumn(own, signed(F.col(text_col).cast("binary")))
    kept = printed.join(chosen, [id_col, own], "left_semi").dropDuplicates([id_col, own]).select(*docs.columns)
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
