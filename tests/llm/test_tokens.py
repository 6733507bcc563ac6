from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_texts, prose
from tidemark.llm import bpe, token_counts, token_files
from tidemark.session import new_work_folder


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    letters = "aab 's\n\t  ñé日本🙂.,!12½\x1c　\xa0\r'llDon't re"
    mixed = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    return odd_texts() + mixed + ["<|endoftext|>", "a <|endoftext|>  b\n", " <|endoftext|> a", "  a  b  ", " "]


def test_encoding_equals_the_tokenizers_library_and_decodes_back(spark):
    texts, library = made_up_texts(), Tokenizer.from_file(path("byte_bpe_50k.json"))
    encode, decode = bpe.encoder(spark, path("byte_bpe_50k.json")), bpe.decoder(spark, path("byte_bpe_50k.json"))
    found = documents(spark, texts).select("doc_id", encode("text").alias("ids")).select("*", decode("ids").alias("back"))
    both = bpe.round_trip(spark, path("byte_bpe_50k.json"))
    at_once = {row["doc_id"]: row["found"] for row in documents(spark, texts).select("doc_id", both("text").alias("found")).collect()}
    for row in found.collect():
        text = texts[row["doc_id"]] or ""
        assert at_once[row["doc_id"]].asDict() == {"ids": row["ids"], "text": row["back"]}
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids
        assert row["back"] == text


def test_words_that_fail_the_pair_check_are_merged_like_all_others():
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as file:
        codec = bpe.Codec(file.read())
    words = sorted({word for text in (prose(30, 400), "aaaaaaa " * 3, "the quick brown fox") for word in text.split()})
    tokens, owner = codec.merged([word.encode() for word in words])
    encoded = [np.frombuffer(ids, np.int32).tolist() for ids in codec.encode(words)]
    assert encoded == [tokens[owner == k].tolist() for k in range(len(words))]
    assert codec.decode([None, 10**9, -1, *encoded[0]]) == words[0]


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "a", "ab", "etaoinETAOIN", "éñ日本ab"])
def test_very_long_words_get_the_ids_of_the_library(letters):
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as file:
        codec = bpe.Codec(file.read())
    library, draw = Tokenizer.from_file(path("byte_bpe_50k.json")), random.Random(5)
    for size in (999, 1001, 4000, 60_001):
        word = "".join(draw.choices(letters, k=size))
        found = np.frombuffer(codec.encode([word])[0], np.int32).tolist()
        assert found == library.encode(word, add_special_tokens=False).ids


def test_words_and_the_marks_after_them_get_the_ids_of_the_library():
    with open(path("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.PieceEncoder(file.read())
    text = "Word WORD, word.,## Can't it's' ÉTÉ! Straße;&&& ΣΑΣ. İ. a1. 12. x<|endoftext|>. y<|endoftext|> \u0958. --- e\u0301. e\u0301 Ab-Cd/ (ok)"
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    expected = [library.encode(part, add_special_tokens=False).ids for part in [text, *text.split()]]
    found = encoder.encode([text, *text.split()], 2)
    assert [np.frombuffer(ids, encoder.kind).tolist() for ids in found] == [[*ids, 2] for ids in expected]


@pytest.mark.parametrize("file_bytes", [1500, 1 << 26])
def test_token_files_read_back_what_the_library_encodes(spark, file_bytes):
    texts, library = made_up_texts(), Tokenizer.from_file(path("word_bpe_49k.json"))
    folder = "file://" + new_work_folder(spark, "test-token-files").removeprefix("file:")
    docs = documents(spark, texts).orderBy(F.desc("doc_id"))
    files = token_files.write_token_files(docs, folder, path("word_bpe_49k.json"), 2, sequence_length=64, file_bytes=file_bytes)
    found = {row["id"]: row for row in token_files.read_documents(files, folder).collect()}
    start, every = 0, []
    for k, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[k]["start"], found[k]["n_ids"]) == (start, len(ids))
        assert np.frombuffer(found[k]["ids"], "<u4").tolist() == ids
        start += len(ids)
        every += ids
    ids, mask = token_files.sequence(folder, 0, 1)
    assert ids.tolist() == every[64:128] and mask.all()


def test_rows_that_share_an_id_are_cut_into_files_whole(spark):
    texts = [f"word {k % 7}" for k in range(400)] + [None] * 100
    docs = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, 8).when(F.col("doc_id") % 2 == 0, 1))
    folder = "file://" + new_work_folder(spark, "test-token-files").removeprefix("file:")
    files = token_files.write_token_files(docs, folder, path("word_bpe_49k.json"), 2, sequence_length=16, file_bytes=600)
    found = sorted(token_files.read_documents(files, folder).collect(), key=lambda row: row["start"])
    assert files.count() > 10
    assert [row["start"] for row in found] == np.cumsum([0, *(row["n_ids"] for row in found)])[:-1].tolist()
    assert [row["id"] or 0 for row in found] == sorted(row["doc_id"] or 0 for row in docs.collect())


def test_no_documents_make_no_token_files(spark):
    folder = "file://" + new_work_folder(spark, "test-token-files").removeprefix("file:")
    files = token_files.write_token_files(documents(spark, ["a"]).limit(0), folder, path("word_bpe_49k.json"), 2)
    assert token_files.read_documents(files, folder).count() == 0


def test_totals_at_any_limit_match_the_lengths(spark):
    docs = documents(spark, odd_texts() + [prose(k, 5 * k) for k in range(1, 9)])
    lengths = token_counts.token_lengths(docs, path("byte_bpe_50k.tiktoken"))
    known = [row[0] for row in lengths.collect()]
    histogram = token_counts.length_histogram(lengths)
    for row in histogram.collect():
        limit = row["length"]
        assert row["n_docs"] == known.count(limit)
        assert row["n_longer"] == sum(n > limit for n in known)
        assert row["longer_tokens"] == sum(n for n in known if n > limit)
        assert row["truncated_tokens"] == sum(min(n, limit) for n in known)
        assert row["total_tokens"] == sum(known)
    for row in token_counts.at_limits(histogram, [0, 7, 100, 10**6]).collect():
        assert row["truncated_tokens"] == sum(min(n, row["context_limit"]) for n in known)
    assert token_counts.quantile(histogram, 0.5) == sorted(known)[(len(known) - 1) // 2]
    assert token_counts.length_histogram(lengths.limit(0)).count() == 0


@pytest.mark.parametrize("space", [" ", "\n", " ", " \t"])
def test_very_long_white_space_is_counted(space):
    own = token_counts._encoding(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read())
    assert token_counts.count_tokens(own, f"a{space * 2_000_000}b") > 2
    for text in (f"one{space * 1500}two  three", space * 1500, f"{space * 1500}.", f"a {space * 999}b"):
        assert token_counts.count_tokens(own, text) == len(own.encode_ordinary(text))
