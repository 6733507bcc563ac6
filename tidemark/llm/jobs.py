"""Each operator applied to a folder of tables, with the parameters a daily run uses.

Every job takes ``(spark, tables_dir)`` and reads ``<tables_dir>/<table>.parquet``. Long
results are returned as digests (counts, hashes) that two runs can compare row by row.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, chat, decontamination, personal_data, quality, sharding, simhash, token_counts, token_files, toxicity, vector_codes
from tidemark.session import new_work_folder, shared_root
from tidemark.sources.tables import read_table

SHARDS = 8
TOXIC_SCORE = 0.3
HELD_OUT_FOLD, FOLDS = 2, 4
END_ID = 2


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all documents that toxicity models never learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def toxicity_model(spark: SparkSession, tables_dir: str, documents: DataFrame) -> toxicity.Model:
    """Learns from the labels of ``documents`` that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return toxicity.fit(documents, labels)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    judged = quality.assess(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.drop("text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of how many items."""
    documents, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.find_passages(documents, benchmark)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and a place in it for every document, the shards nearly equal in bytes."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed = sharding.assign_shards(records, SHARDS, key="text_hash", size="size", id_col="doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, by a model that never saw the held-out ones."""
    documents = read_table(spark, tables_dir, "documents")
    scored = toxicity.score(documents, toxicity_model(spark, tables_dir, documents))
    return scored.select(
        F.col("id").alias("doc_id"),
        F.coalesce(held_out("id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "n_terms",
        "n_misspelled",
        "n_quoted",
    )


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    both = bpe.round_trip(spark, tokenizer("byte_bpe_50k.json"))
    encoded = read_table(spark, tables_dir, "documents").select("doc_id", both("text").alias("found"))
    return encoded.select(
        "doc_id",
        F.size("found.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("found.text", 256).alias("decoded_sha256"),
    )


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every document's token ids to files and returns what reads back, as digests."""
    folder = new_work_folder(spark, "token-files")
    documents = read_table(spark, tables_dir, "documents")
    files = token_files.write_token_files(documents, folder, tokenizer("word_bpe_49k.json"), END_ID)
    return token_files.read_documents(files, folder).select(
        F.col("id").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens within, above and cut at every context limit."""
    documents = read_table(spark, tables_dir, "documents")
    return token_counts.length_histogram(token_counts.token_lengths(documents, tokenizer("byte_bpe_50k.tiktoken")))


def training_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that begins no longer one, as one training text."""
    return chat.format_conversations(read_table(spark, tables_dir, "conversations"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's code and error, with the error of all vectors of its label and a digest of the codebooks."""
    shared_root(spark)
    vectors = read_table(spark, tables_dir, "embeddings")
    labelled = vectors.select(F.struct("vec_id", "label").alias("vec"), "embedding")
    found, codebooks = vector_codes.compress(labelled, id_col="vec")
    coded = found.select("id.vec_id", F.col("id.label").alias("label"), "code", "error").checkpoint()
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many identifiers of each kind every document holds, and where they and revealing terms stand."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != personal_data.TERM)
    numbers = map(number_of, personal_data.KINDS)
    return found.select(F.col("id").alias("doc_id"), *numbers, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
