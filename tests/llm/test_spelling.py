from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm.rows import documents, odd_texts
from tidemark.llm import spelling


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    found = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best is not None and counts[best] >= 5 * n else None
        found[word] = (n, len(near), form, counts[form] if form else None)
    roots = {}
    for word in found:
        root = word
        while found[root][2]:
            root = found[root][2]
        roots[word] = root
    return {word: (*found[word], roots[word]) for word in found}


def made_up_words(seed: int, count: int) -> dict[str, int]:
    """Words of few letters, so that many are near each other, with counts that form chains."""
    draw = random.Random(seed)
    words = {"".join(draw.choices("abé", k=draw.randint(6, 9))): draw.choice([5, 6, 30, 160, 900]) for _ in range(count)}
    return words | {"x" * 400: 5, "x" * 401: 25, "x" * 200 + "y" + "x" * 200: 5}


@pytest.mark.parametrize("block", [spelling.BLOCK_CODE_POINTS, 60])
def test_variants_are_those_of_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_CODE_POINTS", block)
    monkeypatch.setattr(spelling, "BIN_ROWS", 200)
    counts = made_up_words(1, 300)
    found = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert len(found) == len(counts)
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found} == plain_variants(counts)


def test_words_and_counts_of_odd_texts(spark):
    texts = odd_texts() + ["Élan ÉLAN straße_Straße don't"] * 2
    docs = documents(spark, texts)
    found = {r["word"]: r["n"] for r in spelling.vocabulary(spelling.word_runs(docs), 1, 1).collect()}
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for text in texts)
    assert found == Counter(word for text in lowered for word in re.findall("[A-Za-zÀ-ÿ]+", text))


def test_no_words_give_no_variants(spark):
    docs = documents(spark, [None, "", "short words only"])
    for few in (docs, docs.limit(0)):
        assert spelling.variants(spelling.vocabulary(spelling.word_runs(few))).collect() == []
