"""Every corpus job over the smallest tables, all its columns compared with plain versions."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import tables_dir
from tests.llm.test_decontamination import plain_find
from tests.llm.test_personal_data import plain_identifiers
from tests.llm.test_quality import MEASURES, plain_measures
from tests.llm.test_simhash import plain_fingerprint, plain_groups
from tests.llm.test_vector_codes import plain_codes
from tidemark.llm import chat, jobs, toxicity
from tidemark.sources.tables import read_table


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request) -> str:
    return tables_dir(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in read_table(spark, folder, "documents").select("doc_id", "text").collect()}


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_near_duplicate_groups(spark, folder, texts):
    prints = {k: plain_fingerprint(text) for k, text in texts.items()}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = plain_groups(near, list(prints))
    found = sorted(tuple(row) for row in jobs.near_duplicate_groups(spark, folder).collect())
    assert found == sorted((k, f"{prints[k]:016x}", groups[k]) for k in prints)


def test_encoded_and_decoded(spark, folder, texts):
    own = library("byte_bpe_50k.json")
    wanted = []
    for k, text in texts.items():
        ids = own.encode(text or "", add_special_tokens=False).ids
        wanted.append((k, len(ids), sha(",".join(map(str, ids))), sha(own.decode(ids, skip_special_tokens=False))))
    assert sorted(tuple(row) for row in jobs.encoded_and_decoded(spark, folder).collect()) == sorted(wanted)


def test_stored_token_ids(spark, folder, texts):
    own, start, wanted = library("word_bpe_49k.json"), 0, []
    for k in sorted(texts):
        ids = [*own.encode(texts[k] or "", add_special_tokens=False).ids, 2]
        wanted.append((k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(row) for row in jobs.stored_token_ids(spark, folder).collect()) == wanted


def test_quality_rules(spark, folder, texts):
    for row in jobs.quality_rules(spark, folder).collect():
        wanted = dict(zip(MEASURES, plain_measures(texts[row["doc_id"]])))
        assert {name: row[name] for name in MEASURES} == wanted
        failed = wanted["n_words"] < 20 or 100 * wanted["n_repeat_words"] > 30 * wanted["n_words"]
        assert row["base_failed"] == failed and not (failed and row["kept"])


def test_benchmark_passages(spark, folder, texts):
    items = [tuple(row) for row in read_table(spark, folder, "benchmark").select("item_id", "text").collect()]
    wanted = []
    for k, text in texts.items():
        n_words, n_hit, found = plain_find(text, items)
        wanted.append((k, n_words, n_hit, len(found), sha(",".join(found)), n_hit > 0))
    assert sorted(tuple(row) for row in jobs.benchmark_passages(spark, folder).collect()) == sorted(wanted)


def test_balanced_shards(spark, folder, texts):
    slots, sizes, shards = defaultdict(list), Counter(), defaultdict(set)
    found = jobs.balanced_shards(spark, folder).collect()
    assert sorted(row["doc_id"] for row in found) == sorted(texts)
    for row in found:
        text = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        slots[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
        shards[text].add(row["shard"])
    assert set(slots) <= set(range(8)) and all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(len(where) == 1 for where in shards.values())
    groups = Counter()
    for row in found:
        groups[texts[row["doc_id"]]] += row["size"]
    assert max(sizes.values()) <= sum(sizes.values()) / 8 + max(groups.values())


def test_personal_data_spans(spark, folder, texts):
    for row in jobs.personal_data_spans(spark, folder).collect():
        base = plain_identifiers(texts[row["doc_id"]] or "")
        kinds = Counter(kind for kind, _, _ in base)
        assert [row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [kinds[kind] for kind in ("email", "ip", "card", "phone")]
        listed = [":".join(map(str, span)) for span in base]
        assert row["base_sha256"] == sha(",".join(listed))
        assert [span for span in row["spans"].split(",") if span and not span.startswith("term:")] == listed


def test_compressed_vectors(spark, folder):
    rows = read_table(spark, folder, "embeddings").collect()
    wanted, books = plain_codes([(row["vec_id"], row["embedding"]) for row in rows], 16, 64, 2, 256)
    labels = {row["vec_id"]: row["label"] for row in rows}
    by_label = Counter()
    for k, (_, error) in wanted.items():
        by_label[labels[k]] += error
    digest = sha(",".join(map(str, books.ravel().tolist())))
    found = {row["vec_id"]: tuple(row)[1:] for row in jobs.compressed_vectors(spark, folder).collect()}
    assert found == {k: (code.hex(), error, by_label[labels[k]], digest) for k, (code, error) in wanted.items()}


def test_training_chats(spark, folder):
    logs = defaultdict(set)
    for row in read_table(spark, folder, "conversations").collect():
        logs[row["conv_id"]].add((row["turn"], row["role"], row["text"]))
    logs.pop(None, None)
    least = (float("-inf"), "", "")
    turns = {k: tuple((r or "unknown", t or "") for _, r, t in sorted(own, key=lambda turn: tuple(v if v is not None else e for v, e in zip(turn, least)))) for k, own in logs.items()}
    beginnings = {own[:n] for own in turns.values() for n in range(1, len(own))}
    copies = Counter(turns.values())
    wanted = {}
    for k in sorted(turns, reverse=True):
        if turns[k] not in beginnings:
            wanted[turns[k]] = (k, len(turns[k]), copies[turns[k]], "".join(f"{chat.TURN_START}{r}\n{t}{chat.TURN_END}\n" for r, t in turns[k]))
    assert sorted(tuple(row) for row in jobs.training_chats(spark, folder).collect()) == sorted(wanted.values())


def test_toxicity_scores_never_use_held_out_labels(spark):
    where = tables_dir("sf0.01")
    docs, labels = read_table(spark, where, "documents"), read_table(spark, where, "labels")
    flipped = labels.withColumn("toxic", F.when(jobs.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    scores = [
        sorted(tuple(row) for row in toxicity.score(docs, toxicity.fit(docs, known.where(~jobs.held_out()))).select("id", "score").collect())
        for known in (labels, flipped)
    ]
    assert scores[0] == scores[1] and len({score for _, score in scores[0]}) > 2
    held = {row["doc_id"]: row["held_out"] for row in jobs.toxicity_scores(spark, tables_dir("sf0.001")).collect()}
    assert held == {k: zlib.crc32(str(k).encode()) % 4 == 2 for k in held}
