"""Spelling variants of a corpus's words, grouped around their most frequent form.

Two words are near if one insertion, deletion or replacement of a code point turns one
into the other. That holds if what they share at the beginning and at the end together
reaches the longer one's length less one, so one of the two must cover half of it. Words
that share half of their code points at either end therefore meet in a tile, where matrices
of padded code points are compared row by row. A half that very many words share is cut
into blocks, and each pair of blocks is a tile of its own, so no task holds all of them.

A null text has no words. Repeated rows count each time. An empty table gives an empty
result. Among equally frequent near words the first in code-point order is the form. Only
the named columns are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_root

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 6, 5
# A form is at least so many times as frequent as its variant.
FORM_RATIO = 5
# Code points in a block of words, and rows that one task compares at a time.
BLOCK_CODE_POINTS = 1 << 15
BIN_ROWS = 1 << 15

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TILE = ["at_end", "longer", "half", "tile"]


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every word of every text as ``id`` and ``word``, A to Z in lower case."""
    lowered = F.translate(F.col(text_col), _CAPITALS, _CAPITALS.lower())
    return docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Each distinct ``word`` that is long and frequent enough, with its number of occurrences ``n``."""
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count)


def _tiles(words: DataFrame) -> DataFrame:
    """The words once for each tile they are in, with their ``block`` (-1 in a tile of one block).

    A tile is for pairs whose longer word has ``longer`` code points, so a word also
    joins the words that are one longer than itself.
    """
    length = F.char_length("word")
    halves = []
    for longer in (length, length + 1):
        half = F.floor(longer / 2).cast("int")
        halves += [
            F.struct(F.lit(False).alias("at_end"), longer.alias("longer"), F.xxhash64(F.left("word", half)).alias("half")),
            F.struct(F.lit(True).alias("at_end"), longer.alias("longer"), F.xxhash64(F.right("word", half)).alias("half")),
        ]
    placed = words.select("word", "n", F.inline(F.array(*halves)))
    group = ["at_end", "longer", "half"]
    size = F.count(F.lit(1)) * F.col("longer")
    crowded = placed.groupBy(*group).agg(F.ceil(size / BLOCK_CODE_POINTS).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    own = placed.join(crowded, group, "left").select("word", "n", *group, blocks.alias("blocks"), F.pmod(F.xxhash64("word"), blocks).alias("own"))
    paired = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")
    block = F.when(F.col("own") != F.col("other"), F.col("own").cast("int")).otherwise(-1)
    return paired.select("word", "n", *group, tile.cast("bigint").alias("tile"), block.alias("block"))


def near_pairs(words: np.ndarray, longer: int, at_end: np.ndarray, tile: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of near words, the longer of ``longer`` code points, in equal tiles.

    Rows are sorted by tile. Each row is compared with the next, then the one after, as
    far as tiles reach. Words of one tile in different blocks meet only there; words of
    one block meet in the block's own tile, where ``block`` is -1. A pair that shares half
    at both ends is left to the tile of beginnings.
    """
    lengths = np.char.str_len(words)
    left = words.astype(f"U{longer}").view(np.uint32).reshape(-1, longer)
    right = np.zeros_like(left)
    for short in (0, 1):
        rows = lengths == longer - short
        right[rows, short:] = left[rows, : longer - short]
    found_a, found_b = [], []
    first = np.arange(len(words))
    step = 0
    while len(first):
        step += 1
        first = first[first < len(words) - step]
        first = first[tile[first] == tile[first + step]]
        second = first + step
        apart = (block[first] < 0) | (block[first] != block[second])
        a, b = first[apart], second[apart]
        longest = np.maximum(lengths[a], lengths[b]) == longer
        a, b = a[longest], b[longest]
        start = (left[a] != left[b]).argmax(axis=1)
        end = (right[a] != right[b])[:, ::-1].argmax(axis=1)
        near = (start + end >= longer - 1) & (at_end[a] != (start >= longer // 2))
        found_a.append(a[near])
        found_b.append(b[near])
    return (np.concatenate(found_a), np.concatenate(found_b)) if found_a else (first, first)


def _compare(table: pa.Table) -> pa.Table:
    """For each word of some tiles how many near words they hold, and the best of them."""
    columns = {name: table.column(name).to_numpy() for name in ("n", "at_end", "longer", "half", "tile", "block")}
    words = table.column("word").to_numpy()
    found: dict[str, list] = {"word": [], "n_near": [], "near_word": [], "near_n": []}
    for longer in np.unique(columns["longer"]):
        rows = np.flatnonzero(columns["longer"] == longer)
        rows = rows[np.lexsort([columns[name][rows] for name in ("tile", "half", "at_end")])]
        at = {name: values[rows] for name, values in columns.items()}
        new = np.ones(len(rows), bool)
        new[1:] = np.any([at[name][1:] != at[name][:-1] for name in ("tile", "half", "at_end")], axis=0)
        tile = np.cumsum(new)
        own = np.array(words[rows], dtype=str)
        a, b = near_pairs(own, int(longer), at["at_end"], tile, at["block"])
        one, other = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.lexsort((own[other], -at["n"][other], one))
        one, other = one[order], other[order]
        which, best, count = np.unique(one, return_index=True, return_counts=True)
        found["word"] += own[which].tolist()
        found["n_near"] += count.tolist()
        found["near_word"] += own[other[best]].tolist()
        found["near_n"] += at["n"][other[best]].tolist()
    return pa.table(found, pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_word", pa.string()), ("near_n", pa.int64())]))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word with its count, for words that have one."""
    tiles = _tiles(words)
    bins = max(1, 4 * words.count() // BIN_ROWS)
    dealt = tiles.withColumn("bin", F.pmod(F.xxhash64(*_TILE), F.lit(bins)))
    compared = dealt.groupBy("bin").applyInArrow(_compare, "word string, n_near bigint, near_word string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("word")))
    merged = compared.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n_near", F.col("best.word").alias("near_word"), (-F.col("best.less")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends.

    Forms grow in frequency, so there are no loops. Each round doubles how far a root
    lies from its word and is written to the checkpoint folder.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(after, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further").checkpoint()
        roots = moved.drop("further")
        if moved.where("further is not null").isEmpty():
            return roots


def variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """For each ``word`` (with its count ``n``) its ``form``, the ``root`` that forms lead to, and ``n_near``.

    The form is the most frequent near word, if that is at least ``ratio`` times as frequent.
    """
    shared_root(words.sparkSession)
    known = words.checkpoint()
    frequent = F.col("near_n") >= F.lit(ratio) * F.col("n")
    joined = known.join(near_words(known), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(frequent, F.col("near_word")).alias("form"),
        F.when(frequent, F.col("near_n")).alias("form_n"),
    ).checkpoint()
    roots = last_forms(joined.where("form is not null"))
    return joined.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
