"""Exact token totals for every context limit, from a histogram of document lengths.

Documents are counted by encoded length. Suffix sums over those counts then answer, for
any limit, how many documents are longer, how many tokens all documents have together
and how many remain if each is cut at the limit; quantiles come from the same counts.

A null text counts as an empty one, of length 0. Repeated rows count each time. An empty
table gives an empty histogram. Only the text column is read.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_LONG_SPACE = regex.compile(r"\p{White_Space}{1000,}")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    merged = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=merged, special_tokens={})


def count_tokens(own: tiktoken.Encoding, text: str) -> int:
    """The number of tokens of a text.

    The word pattern cannot take a very long run of white space at once. Such a run is a
    piece of its own, but for its last character, which may begin the next word.
    """
    total = start = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        total += len(own.encode_ordinary(text[start : run.start()]))
        total += len(own._encode_single_piece(text[run.start() : end]))
        start = end
    return total + len(own.encode_ordinary(text[start:]))


def token_lengths(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Column ``length``: each document's number of tokens under a tiktoken rank file."""
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _encoding(shared.value)
        for batch in batches:
            lengths = [count_tokens(own, text.as_py() or "") for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], names=["length"])

    return docs.select(text_col).mapInArrow(count, "length bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each ``length`` that occurs, with what a context limit of that length means.

    ``n_docs`` have the length itself, ``n_longer`` and ``longer_tokens`` count what lies
    above, ``share_within`` is the part of documents that fit whole (the quantile at which
    the length lies), and ``truncated_tokens`` remain of ``total_tokens`` if every document
    is cut at the limit. The sums run over lengths, at most as many as the longest document
    has tokens, so they fit one task however many documents there are.
    """
    counts = lengths.groupBy("length").agg(F.count(F.lit(1)).alias("n_docs"))
    above = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    tokens = F.col("length") * F.col("n_docs")
    summed = counts.select(
        "length",
        "n_docs",
        F.coalesce(F.sum("n_docs").over(above), F.lit(0)).alias("n_longer"),
        F.coalesce(F.sum(tokens).over(above), F.lit(0)).alias("longer_tokens"),
        F.sum("n_docs").over(every).alias("all_docs"),
        F.sum(tokens).over(every).alias("total_tokens"),
    )
    return summed.select(
        "length",
        "n_docs",
        "n_longer",
        "longer_tokens",
        (1 - F.col("n_longer") / F.col("all_docs")).alias("share_within"),
        (F.col("total_tokens") - F.col("longer_tokens") + F.col("length") * F.col("n_longer")).alias("truncated_tokens"),
        "total_tokens",
    )


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``n_longer`` and ``truncated_tokens`` for any context ``limits``, whether a document has that length or not."""
    spark: SparkSession = histogram.sparkSession
    asked = spark.createDataFrame([(limit,) for limit in limits], "context_limit bigint")
    longer = F.col("length") > F.col("context_limit")
    cut = F.least("length", "context_limit") * F.col("n_docs")
    return (
        histogram.select("length", "n_docs")
        .join(F.broadcast(asked))
        .groupBy("context_limit")
        .agg(F.sum(F.when(longer, F.col("n_docs")).otherwise(0)).alias("n_longer"), F.sum(cut).alias("truncated_tokens"))
    )


def quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length within which at least ``share`` of all documents lie."""
    return histogram.where(F.col("share_within") >= share).agg(F.min("length")).first()[0]
