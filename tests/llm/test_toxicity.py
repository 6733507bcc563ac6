from __future__ import annotations

import random

import pytest

from tests.llm.rows import documents, odd_texts, prose
from tidemark.llm import toxicity


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_accepts_exactly_what_is_one_edit_away():
    terms = ["abacus", "abaca", "cab", "bacca", "ñandú"]
    lexicon, draw = toxicity.Lexicon(terms), random.Random(4)
    words = ["", "cab", "cab", "abacuss", "ñandu", "xandú", "a" * 50]
    for term in terms * 60:
        letters = list(term)
        for _ in range(draw.randint(0, 2)):
            at = draw.randrange(len(letters) + 1)
            letters[at : at + draw.randint(0, 1)] = draw.choice(["", "a", "b", "c", "日"])
        words.append("".join(letters))
    wanted = []
    for word in words:
        near = any(len(term) >= 5 and edits(word, term) == 1 for term in terms)
        wanted.append(1 if word in terms else 2 if near else 0)
    assert lexicon.kinds(words).tolist() == wanted


def test_quotation_is_told_from_abuse():
    told = 'they wrote "you are a blockhead" on the wall'.split()
    assert toxicity.quoted(told, told.index('blockhead"'))
    assert not toxicity.quoted("you blockhead said nothing".split(), 1)
    after = 'the "old wall" is what a blockhead built'.split()
    assert not toxicity.quoted(after, after.index("blockhead"))


@pytest.fixture(scope="module")
def model(spark):
    # Labelled texts made up for the test: every fourth insults the reader.
    texts = [prose(k, 40) + (" you blockhead " + prose(k, 3) + " numbskull" if k % 4 == 0 else "") for k in range(200)]
    labels = [(k, int(k % 4 == 0)) for k in range(200)] + [(None, 1), (3, None), (999, 1)]
    return toxicity.fit(documents(spark, texts), spark.createDataFrame(labels, "doc_id bigint, toxic int"))


def test_scores_catch_misspellings_and_leave_clean_texts(spark, model):
    texts = [prose(500, 40), prose(501, 40) + " blockhead, numbskull!", prose(502, 40) + " bl0ckhead numbskul", *odd_texts()]
    found = {row["id"]: row for row in toxicity.score(documents(spark, texts), model).collect()}
    assert len(found) == len(texts)
    assert all(0 <= row["score"] <= 1 for row in found.values())
    assert found[1]["score"] > 0.5 and found[1]["n_terms"] == 2
    assert found[2]["n_misspelled"] == 2
    assert all(found[k]["score"] < 0.3 for k in found if k not in (1, 2))
    kept = toxicity.keep_civil(documents(spark, texts), model, 0.3)
    assert kept.columns == documents(spark, []).columns
    assert 1 not in {row["doc_id"] for row in kept.collect()}


def test_every_term_with_enough_evidence_is_learned(spark):
    # Made-up insults, each in six toxic texts and in no clean one.
    draw = random.Random(6)
    insults = sorted({"".join(draw.choices("mnopqrst", k=8)) for _ in range(360)})
    texts = [f"{prose(k, 5)} {' '.join(insults[k % 60 :: 60])}" for k in range(360)] + [prose(1000 + k, 12) for k in range(1440)]
    labels = spark.createDataFrame([(k, int(k < 360)) for k in range(len(texts))], "doc_id bigint, toxic int")
    learned = toxicity.fit(documents(spark, texts), labels)
    assert learned.lexicon.kinds(insults).tolist() == [1] * len(insults)


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, ["a", None])
    none = toxicity.fit(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert [row["score"] for row in toxicity.score(docs, none).collect()] == [0.0, 0.0]
