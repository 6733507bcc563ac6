"""Small documents made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

LAYOUT = "doc_id bigint, text string, lang string, shard int, n_words string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents numbered from 0, with columns whose names operators also use for results."""
    return spark.createDataFrame([(k, text, None, 7, "own") for k, text in enumerate(texts)], LAYOUT)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one-word, repeated and very long texts."""
    return [None, "", " \n\t ", "word", "word", prose(1, 30), prose(1, 30), prose(2, 40_000), "é\x1cü 日本 ñ", "a" * 20_000]
