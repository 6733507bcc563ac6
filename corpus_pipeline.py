"""Documents made ready for training in five stages, each stored before the next reads it.

Junk goes first, as it is the cheapest to tell; then toxic documents; of near duplicates
one stays; benchmark passages are cut out; what remains is encoded. A stage takes
``(spark, docs, tables_dir)``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontamination, jobs, quality, simhash, toxicity
from tidemark.session import new_work_folder
from tidemark.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good(docs)


def civil_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxicity limit, by a model fitted on their labels."""
    return toxicity.keep_civil(docs, jobs.toxicity_model(spark, tables_dir, docs), jobs.TOXIC_SCORE)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def decontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the benchmark's passages; ``n_chars`` follows the shortened text."""
    cut = decontamination.cut_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return docs.withColumn("token_ids", bpe.encoder(spark, jobs.tokenizer("byte_bpe_50k.json"))("text"))


STAGES = [
    ("quality_rules", good_documents),
    ("toxicity", civil_documents),
    ("near_duplicates", distinct_documents),
    ("benchmark_passages", decontaminated_documents),
    ("token_ids", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written to the shared folder and read again."""
    folder = new_work_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
