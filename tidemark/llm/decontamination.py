"""Benchmark passages in training documents, found word by word and cut out.

Words are runs of letters, digits and non-ASCII characters, A to Z taken as lower case.
Each benchmark item gives every window of ten consecutive words; an item of fewer words
gives one window of all of them. Documents are scanned against a hash set of the windows
that every task holds; a hash that matches is verified word for word.

The set is broadcast in packed blocks of bounded size, of which a task unpacks one at a
time. Each batch of documents is searched for all blocks in turn, so a row keeps its own
findings whatever its id is.

A null or empty text has no words: as a document it holds nothing, as an item it is never
found. Items may repeat; those with a null id count as found words but are never named.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 10
BLOCK_BYTES = 4 << 20

_WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_SPLITTER = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in _WORD_BYTES else 0x20 for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

FINDINGS = "id {id}, n_words bigint, n_hit bigint, items array<string>"


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in lower case."""
    return (text or b"").translate(_SPLITTER).split()


class Windows:
    """The windows of some benchmark items, ready to be looked up in documents."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], length: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
        self.items = [item for item, _ in items]
        for number, (_, text) in enumerate(items):
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)], np.int64)
            if len(ids):
                size = min(length, len(ids))
                by_length.setdefault(size, []).append((np.lib.stride_tricks.sliding_window_view(ids, size), number))
        self.tables = {}
        for size, parts in by_length.items():
            rows = np.concatenate([part for part, _ in parts])
            owners = np.concatenate([np.full(len(part), number) for part, number in parts])
            hashes = self._hash(rows)
            order = np.argsort(hashes, kind="stable")
            self.tables[size] = (hashes[order], rows[order], owners[order])

    @staticmethod
    def _hash(rows: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(rows), np.uint64)
        for column in range(rows.shape[1]):
            hashes = hashes * _FACTOR + rows[:, column].astype(np.uint64)
        return hashes

    def find(self, text_words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Ranges of word numbers inside an occurring window, in order and apart, and the items found."""
        known = np.fromiter(map(self.vocabulary.get, text_words, repeat(0)), np.int64, len(text_words))
        unknown = np.concatenate([[0], np.cumsum(known == 0)])
        starts, ends, found = [], [], set()
        for size, (hashes, rows, owners) in self.tables.items():
            at = np.flatnonzero(unknown[size:] == unknown[:-size]) if len(known) >= size else np.empty(0, np.int64)
            if not len(at):
                continue
            seen = known[at[:, None] + np.arange(size)]
            keys = self._hash(seen)
            low, high = np.searchsorted(hashes, keys, "left"), np.searchsorted(hashes, keys, "right")
            for k in np.flatnonzero(high > low):
                same = (rows[low[k] : high[k]] == seen[k]).all(axis=1)
                if same.any():
                    starts.append(int(at[k]))
                    ends.append(int(at[k]) + size)
                    found.update(owners[low[k] : high[k]][same].tolist())
        return joined(zip(starts, ends)), found


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges in order, those that overlap or touch made one."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, length: int, block_bytes: int) -> Iterator[Windows]:
    """The benchmark's windows in blocks of about ``block_bytes`` of text, one at a time."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // block_bytes) or 1
    for block in range(count):
        part = items if count == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block)
        yield Windows([tuple(row) for row in part.distinct().collect()], length)


def _sent(spark: SparkSession, blocks: Iterable[Windows]) -> list[Broadcast]:
    """Each block packed and broadcast, ready for ``_search``."""
    return [spark.sparkContext.broadcast(zlib.compress(pickle.dumps(windows, pickle.HIGHEST_PROTOCOL), 1)) for windows in blocks]


@lru_cache(maxsize=1)
def _unpacked(block: Broadcast) -> Windows:
    """A block that was sent; a worker keeps the last one it unpacked."""
    return pickle.loads(zlib.decompress(block.value))


def _search(texts: list[bytes | None], blocks: list[Broadcast]) -> tuple[list[list[tuple[int, int]]], list[set[str | None]]]:
    """For each text the ranges of word numbers inside a window of any block, and the items found."""
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[str | None]] = [set() for _ in texts]
    for block in blocks:
        windows = _unpacked(block)
        for k, text in enumerate(texts):
            hit, found = windows.find(words(text))
            spans[k] += hit
            items[k].update(windows.items[number] for number in found)
    return [joined(hit) for hit in spans], items


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    length: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """For each row of ``docs`` its ``id``, ``n_words``, ``n_hit`` (words inside an occurring window) and ``items`` (sorted)."""
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    blocks = _sent(docs.sparkSession, _blocks(benchmark, item_col, text_col, length, block_bytes))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            spans, items = _search(texts, blocks)
            counts = pa.array([len(words(text)) for text in texts], pa.int64())
            hits = pa.array([sum(end - start for start, end in hit) for hit in spans], pa.int64())
            named = pa.array([sorted(found - {None}) for found in items], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, hits, named], names=["id", "n_words", "n_hit", "items"])

    return read.mapInArrow(scan, FINDINGS.format(id=read.schema["id"].dataType.simpleString()))


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words in these ranges and what stands between them."""
    places = [match.span() for match in _WORD.finditer(text)]
    pieces, last = [], 0
    for start, end in spans:
        pieces.append(text[last : places[start][0]])
        last = places[end - 1][1]
    return b"".join([*pieces, text[last:]])


def without_passages(texts: list[bytes | None], blocks: list[Broadcast]) -> list[bytes | None]:
    """The texts with every word inside an occurring window cut out.

    All blocks are searched before anything is cut, so windows that overlap go together
    whatever blocks they are in. Shortened texts are searched again until none is left.
    """
    texts, changed = list(texts), [k for k, text in enumerate(texts) if text]
    while changed:
        spans, _ = _search([texts[k] for k in changed], blocks)
        hits = [(k, hit) for k, hit in zip(changed, spans) if hit]
        for k, hit in hits:
            texts[k] = _without(texts[k], hit)
        changed = [k for k, _ in hits if texts[k]]
    return texts


def cut_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    length: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The documents without benchmark passages; a document left with no word goes.

    Untouched documents stay as they were, those without a word included. All columns
    but the text keep their values.
    """
    place = docs.columns.index(text_col)
    blocks = _sent(docs.sparkSession, _blocks(benchmark, item_col, text_col, length, block_bytes))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch.column(place).cast(pa.binary()).to_pylist()
            after = without_passages(before, blocks)
            if before != after:
                texts = pa.array(after, pa.binary()).cast(batch.schema.field(place).type)
                batch = batch.set_column(place, batch.schema.field(place), texts)
                batch = batch.filter(pa.array([a == b or bool(words(b)) for a, b in zip(before, after)]))
            yield batch

    return docs.mapInArrow(cut, docs.schema)
