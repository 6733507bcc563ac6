from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.llm.rows import documents, odd_texts, prose
from tidemark.llm import quality
from tidemark.sources.tables import read_table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    symbols = sum(letter in "#*$%&|<>" for letter in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_match_a_plain_count(spark):
    passage = prose(3, 12)
    texts = odd_texts() + [f"{passage} x {passage}\n{passage}\n\n{passage} y", "a b " * 30, "one #two* | <b>\n" * 3]
    found = quality.assess(documents(spark, texts)).orderBy("doc_id").select(*MEASURES).collect()
    assert [tuple(row) for row in found] == [plain_measures(text) for text in texts]


def test_junk_goes_and_prose_stays_with_its_columns(spark):
    good = prose(4, 60) + ".\n" + prose(5, 60)
    junk = [None, "", "too short", "spam " * 50, " ".join(f"{w}***" for w in good.split()), good.upper() + "!!"]
    docs = documents(spark, [good, *junk, good])
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, len(junk) + 1]
    verdicts = quality.assess(docs).where("kept").select("doc_id").collect()
    assert sorted(row[0] for row in verdicts) == [0, len(junk) + 1]
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_later_rules_cost_nothing_for_rejected_documents(spark):
    docs = quality.prepared(documents(spark, ["a b", "c d"]))
    costly = quality.Rule("costly", F.raise_error(F.lit("a rule ran in vain")).cast("boolean"))
    first = quality.Rule("first", F.size("_quality_words") == 2)
    assert [row[0] for row in docs.select(quality.rejected_by([first, costly])).collect()] == ["first", "first"]


def test_each_kind_of_junk_is_caught_by_its_rule(spark):
    """The junk is made up for the test."""
    good = prose(6, 60)
    words = good.split()
    junk = {
        "stutter": " ".join(f"{w} {w} {w}" for w in words[:20]),
        "same_phrases": "one two three four five " * 20,
        "encoded_data": " ".join(f"a{k}f9c{k}e bcdfghjklm" for k in range(30)),
        "capitals": good.upper(),
        "symbols": " ".join(f"{w}#" for w in words),
        "repeated_lines": "\n".join(words[:9] + words[:9] + words[:9]),
    }
    m = quality.measures("text")
    by_name = {rule.name: rule for rule in quality.more_rules(m, "text")}
    docs = quality.prepared(documents(spark, [good, *junk.values()]))
    for at, name in enumerate(junk, 1):
        found = [row[0] for row in docs.where(by_name[name].rejects).select("doc_id").collect()]
        assert at in found and 0 not in found


def test_labelled_junk_is_caught_and_good_documents_stay(spark):
    docs, labels = (read_table(spark, tables_dir("sf0.01"), name) for name in ("documents", "labels"))
    judged = quality.assess(docs).join(labels, "doc_id").where("n_words >= 20")
    share = {row["quality"]: row["share"] for row in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[0] < 0.05 and share[1] > 0.98


def test_rules_run_by_rejections_per_second(spark):
    docs = documents(spark, ["a", "b", None])
    rules = [quality.Rule(name, F.col("doc_id") < below) for name, below in (("few", 1), ("many", 3), ("none", 0))]
    ticks = iter(range(100))
    ordered = quality.cheapest_first(docs, rules, clock=lambda: next(ticks))
    assert [rule.name for rule in ordered] == ["many", "few", "none"]
