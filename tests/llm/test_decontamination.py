from __future__ import annotations

import re

import pytest

from tests.llm.rows import documents, odd_texts, prose
from tidemark.llm import decontamination

ITEMS = "item_id bigint, text string"


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_find(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        size = min(10, len(own))
        windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if size else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in windows:
                hit.update(range(k, k + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found - {"None"})


def sample() -> tuple[list, list]:
    passage, short = prose(20, 25), "Überaus kurz: 3 words"
    items = [(1, passage), (10, passage), (2, short), (3, None), (4, "..."), (None, prose(21, 12)), (2, short)]
    cut = passage.split()
    texts = odd_texts() + [
        f"{prose(22, 30)} {passage.upper()}! {prose(23, 5)}",
        " ".join(cut[:9]),
        " ".join(cut[3:14]) + "\n" + prose(24, 4) + " überaus, kurz 3 WORDS.",
        " ".join(cut[:10] + ["other"] + cut[10:20]),
        prose(21, 12),
    ]
    return items, texts


def test_findings_match_a_plain_search_in_one_block_or_many(spark):
    items, texts = sample()
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, ITEMS)
    wanted = [plain_find(text, items) for text in texts]
    for block_bytes in (decontamination.BLOCK_BYTES, 100):
        found = decontamination.find_passages(docs, benchmark, block_bytes=block_bytes).orderBy("id").collect()
        assert [(row["n_words"], row["n_hit"], row["items"]) for row in found] == wanted


def test_cut_documents_hold_no_passage_and_others_are_untouched(spark):
    items, texts = sample()
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, ITEMS)
    cut = decontamination.cut_passages(docs, benchmark)
    left = {row["doc_id"]: row["text"] for row in cut.collect()}
    assert cut.columns == docs.columns
    for k, text in enumerate(texts):
        n_words, n_hit, _ = plain_find(text, items)
        assert (k in left) == (n_hit == 0 or n_hit < n_words)
        if n_hit == 0:
            assert left[k] == text
    assert all(plain_find(text, items)[1] == 0 for text in left.values())
    assert decontamination.cut_passages(docs, benchmark.limit(0)).count() == len(texts)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 100])
def test_items_in_different_blocks_are_cut_as_in_one(spark, block_bytes):
    # Made-up questions that begin alike, and one passage that only closes up when another is cut out of it.
    template, outer = prose(40, 12), prose(41, 20).split()
    questions = [f"{template} {prose(50 + k, 8)}" for k in range(12)]
    items = [*enumerate(questions), (90, " ".join(outer))]
    texts = [f"{prose(70 + k, 6)} {question} {prose(90 + k, 6)}" for k, question in enumerate(questions)]
    texts += [" ".join(["before", *outer[:5], question, *outer[5:10], "after"]) for question in questions]
    cut = decontamination.cut_passages(documents(spark, texts), spark.createDataFrame(items, ITEMS), block_bytes=block_bytes)
    left = {row["doc_id"]: plain_words(row["text"]) for row in cut.collect()}
    for k in range(12):
        assert left[k] == plain_words(f"{prose(70 + k, 6)} {prose(90 + k, 6)}")
        assert left[12 + k] == ["before", "after"]


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 100])
def test_rows_without_an_id_of_their_own_keep_their_findings(spark, block_bytes):
    items, texts = sample()
    rows = [(doc_id, text) for doc_id in (None, 1) for text in [*texts, texts[-1]]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame(items, ITEMS), block_bytes=block_bytes).collect()
    wanted = [(doc_id, *plain_find(text, items)) for doc_id, text in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))
