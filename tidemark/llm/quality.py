"""Rules that reject junk documents, tried in the order that rejects most per unit of cost.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Everything is a Spark SQL expression, so a document is judged
inside the JVM in the scan's own tasks: no shuffle and no Python. A rule works out what it
needs by itself and only when it is reached, so a document that an earlier rule rejects
costs no more. A text may have up to 67 million words.

A null or empty text has no words and fails the first rule. Repeated rows are judged
one by one and get equal verdicts. An empty table gives an empty result. Other columns
of the documents pass through.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8
# The documents on which rules are compared, and the longest that may be among them.
SAMPLE_ROWS, SAMPLE_BYTES = 400, 1 << 16

# Low bits that hold a window's place in its text while windows are sorted by hash.
_PLACE = (1 << 26) - 1

# Working columns; the prefix keeps them apart from the documents' own columns.
_WORDS = "_quality_words"
_ROW = "_quality_row"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named there."""
    return F.get(F.transform(F.array(value), lambda named: use(named)), F.lit(0))


def words(text: Column) -> Column:
    """The text's words in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def word_lines(text: Column) -> Column:
    """The lines (between line feeds) that hold at least one word."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def window_hashes(word_hashes: Column, length: int = WINDOW_WORDS) -> Column:
    """A 64-bit hash for each window of ``length`` consecutive words, from the words' own hashes."""
    starts = F.sequence(F.lit(0), F.size(word_hashes) - length)
    hashes = F.transform(starts, lambda at: F.xxhash64(*(F.get(word_hashes, at + k) for k in range(length))))
    return F.when(F.size(word_hashes) >= length, hashes).otherwise(F.array().cast("array<bigint>"))


def repeated_words(hashes: Column, length: int = WINDOW_WORDS) -> Column:
    """How many words lie in a window that occurs at least twice, first occurrences included.

    Each window becomes one number: the high bits of its hash, then its place. Sorted,
    equal windows are neighbours (their full hashes are compared); the places of those
    are put back in text order and each adds the words up to the next, at most ``length``.
    """
    keyed = F.transform(hashes, lambda h, at: h.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(at.cast("bigint")))

    def place(key: Column) -> Column:
        return key.bitwiseAND(F.lit(_PLACE)).cast("int")

    def starts(keys: Column) -> Column:
        def same(key: Column, other: Column) -> Column:
            close = key.bitwiseXOR(other).between(0, _PLACE)
            return F.coalesce(close & (F.get(hashes, place(key)) == F.get(hashes, place(other))), F.lit(False))

        marked = F.filter(keys, lambda key, k: same(key, F.get(keys, k - 1)) | same(key, F.get(keys, k + 1)))
        return F.sort_array(F.transform(marked, place))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda a, k: F.least(F.coalesce(F.get(at, k + 1) - a, F.lit(length)), F.lit(length)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    # A one-element array binds an expression to a name, so it is computed once per text.
    bound = F.transform(F.transform(F.array(F.sort_array(keyed)), starts), covered)
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.get(bound, F.lit(0))).cast("bigint")


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document: ``rejects`` is true for a document that must go."""

    name: str
    rejects: Column


def measures(text: str) -> dict[str, Column]:
    """What is reported of every document, over the columns that ``prepared`` adds."""
    lines = bound(word_lines(F.col(text)), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
    hashed = F.transform(_WORDS, lambda word: F.xxhash64(word))
    found = {
        "n_words": F.size(_WORDS),
        "word_chars": F.char_length(F.array_join(_WORDS, "")),
        "n_symbols": F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": lines,
        "n_repeat_words": bound(bound(hashed, window_hashes), repeated_words),
    }
    return {name: value.cast("bigint") for name, value in found.items()}


def base_rules(m: dict[str, Column]) -> list[Rule]:
    """Too short to learn from, or mostly passages that the text itself repeats."""
    return [
        Rule("few_words", m["n_words"] < 20),
        Rule("repeats_itself", 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    ]


def more_rules(m: dict[str, Column], text: str) -> list[Rule]:
    """Marks of broken extraction and of text that no one wrote.

    Some compare measures, others read the text again: capitals, words said twice in a row,
    phrases of three words that hardly ever change, and runs of letters that cannot be
    spoken or mix with digits, as in encoded data.
    """
    plain = F.coalesce(F.col(text), F.lit(""))
    capitals = F.regexp_count(plain, F.lit(r"\p{Lu}"))
    said_twice = F.size(F.filter(_WORDS, lambda word, at: word == F.get(_WORDS, at - 1)))
    phrases = F.transform(_WORDS, lambda word, at: F.xxhash64(word, F.get(_WORDS, at + 1), F.get(_WORDS, at + 2)))
    unspoken = F.regexp_count(plain, F.lit(r"(?i)[b-df-hj-np-tv-xz]{7,}|[a-z][0-9]+[a-z]"))
    return [
        Rule("symbols", 10 * m["n_symbols"] > 3 * m["n_words"]),
        Rule("repeated_lines", 10 * m["n_dup_lines"] > 3 * F.size(word_lines(F.col(text)))),
        Rule("capitals", 2 * capitals > m["word_chars"]),
        Rule("word_length", (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 25 * m["n_words"])),
        Rule("stutter", 10 * said_twice > 3 * m["n_words"]),
        Rule("same_phrases", 4 * F.size(F.array_distinct(phrases)) < m["n_words"]),
        Rule("encoded_data", 2 * unspoken > m["n_words"]),
    ]


def prepared(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with their words.

    The row number is not used as such: a column that differs from run to run keeps
    Spark from moving a later filter below this step, where it would split each text
    once more for every rule.
    """
    return docs.withColumns({_WORDS: words(F.col(text)), _ROW: F.monotonically_increasing_id()})


def cheapest_first(sample: DataFrame, rules: list[Rule], clock=time.perf_counter) -> list[Rule]:
    """The rules by rejections per second on ``sample``, highest first.

    Each rule runs alone over the sample, after one unmeasured run that compiles it.
    The order changes only how much work a verdict takes, never the verdict.
    """
    worth = []
    for rule in rules:
        rejected = sample.select(F.count_if(F.coalesce(rule.rejects, F.lit(False))))
        rejected.collect()
        began = clock()
        found = rejected.collect()[0][0]
        worth.append((-(found / max(clock() - began, 1e-6)), rule.name, rule))
    return [rule for _, _, rule in sorted(worth, key=lambda w: w[:2])]


def sample_of(docs: DataFrame, text: str = "text", rows: int = SAMPLE_ROWS) -> DataFrame:
    """Up to ``rows`` texts from as few partitions as hold them, on which rules are compared."""
    short = docs.where(F.coalesce(F.octet_length(text), F.lit(0)) <= SAMPLE_BYTES).select(text)
    return docs.sparkSession.createDataFrame(short.head(rows), short.schema)


def rejected_by(rules: list[Rule]) -> Column:
    """The first rule that rejects the document, null for a good one; later rules are not run."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule.rejects, F.lit(rule.name))
    return verdict.otherwise(F.lit(None).cast("string"))


def assess(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every measure, ``base_failed`` and ``kept``; columns of these names are replaced."""
    columns = {f"_quality_{name}": value for name, value in measures(text).items()}
    plain = {name: F.col(f"_quality_{name}") for name in measures(text)}
    # Measures are reported anyway, so the comparison charges rules only for what they add.
    sample = prepared(sample_of(docs, text), text).withColumns(columns).persist()
    try:
        rules = cheapest_first(sample, more_rules(plain, text))
    finally:
        sample.unpersist()
    failed = F.lit(False)
    for rule in base_rules(plain):
        failed = failed | rule.rejects
    kept = F.when(failed, False).otherwise(rejected_by(rules).isNull())
    own = [c for c in docs.columns if c not in {*plain, "base_failed", "kept"}]
    measured = prepared(docs, text).withColumns(columns)
    return measured.select(*own, *(plain[n].alias(n) for n in plain), failed.alias("base_failed"), kept.alias("kept"))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """Only the documents that no rule rejects, with their columns as they were."""
    m = measures(text)
    sample = prepared(sample_of(docs, text), text).persist()
    try:
        rules = cheapest_first(sample, base_rules(m) + more_rules(m, text))
    finally:
        sample.unpersist()
    good = rejected_by(rules).isNull() & (F.col(_ROW) >= 0)
    return prepared(docs, text).where(good).select(*docs.columns)
