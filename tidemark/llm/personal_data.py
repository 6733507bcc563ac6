"""Personal data in texts: direct identifiers, and the words that give them away.

E-mail addresses, IP addresses, card and phone numbers are found by their form. Replacing
them is not enough if a word beside them, such as a rare name, stands almost nowhere else:
whoever reads the word knows whose address was there. How much a word reveals is estimated
from the whole corpus. Seeing an identifier nearby carries log(1 / its share of all words)
bits; a word gives away the part of them that is left if it is known. Words that give away
more than a limit, in several different contexts, are found too, and are generalised (numbers
and names become a mark) or removed.

Words are compared in lower case. Identifiers are passed on as hashes only. A null or empty
text holds nothing. Repeated rows each get their findings and count each time, but equal
contexts are one. An empty table gives an empty result. Other columns are carried along by
``sanitised`` and not read by the others.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import parts
from tidemark.session import shared_root

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# Code points before and after an identifier that are its context.
CONTEXT = 200
# A word must stand beside an identifier in so many different contexts to be judged at all.
LEAST_CONTEXTS = 3
# The part of an identifier's information that a word may give away.
DISCLOSURE = 0.95

SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DOTTED = re.compile(r"[0-9][0-9.]*")
_FOUR_PARTS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W_]+")

Span = tuple[str, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each '@' is looked at once, however long the run before it is."""
    last = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain:
            start = at
            while start > last and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < at:
                last = domain.end()
                yield start, last
        at = text.find("@", max(at + 1, last))


def ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        if run[0].count(".") < 3:
            continue
        at = run.start()
        while at < run.end():
            found = _FOUR_PARTS.match(text, at, run.end())
            if found:
                if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found[0].split(".")):
                    yield found.span()
                at = found.end()
            dot = text.find(".", at, run.end())
            at = dot + 1 if dot >= 0 else run.end()


def passes_luhn(digits: str) -> bool:
    """Whether a number's last digit fits the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for found in _CARD.finditer(text):
        if found.end() - found.start() <= 37:
            digits = found[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield found.span()


def phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    for found in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in found[0]) <= 15:
            yield found.span()


def identifiers(text: str | None) -> list[Span]:
    """The direct identifiers of a text as (kind, start, end) in code points, by kind and place."""
    finders = (emails, ip_addresses, card_numbers, phone_numbers)
    return [(kind, *span) for kind, find in zip(KINDS, finders) for span in find(text or "")]


def text_key(text: str | None) -> bytes:
    """A digest that equal texts share; a null text has that of an empty one."""
    return hashlib.blake2b((text or "").encode(), digest_size=16).digest()


def _free_words(text: str, start: int, end: int, taken: list[tuple[int, int]]) -> Iterator[tuple[str, int, int]]:
    """The whole words of a stretch that touch none of the ``taken`` spans."""
    for found in _WORD.finditer(text, start, end):
        cut = (found.start() == start > 0 and _WORD.match(text[start - 1])) or (found.end() == end < len(text) and _WORD.match(text[end]))
        if not cut and all(found.end() <= a or b <= found.start() for a, b in taken):
            yield found[0].lower(), found.start(), found.end()


def context_words(text: str | None) -> Iterator[tuple[int, str, int, int, int]]:
    """For each identifier's hash every word beside it once, with its place and a hash of the context."""
    spans = identifiers(text)
    seen = set()
    for _, start, end in spans:
        low, high = max(0, start - CONTEXT), min(len(text), end + CONTEXT)
        near = [(a, b) for _, a, b in spans if a < high and low < b]
        entity = xxhash.xxh3_64_intdigest(text[start:end].lower()) >> 1
        words = [*_free_words(text, low, start, near), *_free_words(text, end, high, near)]
        context = xxhash.xxh3_64_intdigest(" ".join(word for word, _, _ in words)) >> 1
        for word, at, after in words:
            if (entity, at) not in seen:
                seen.add((entity, at))
                yield entity, word, at, after, context


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    layout = pa.schema(
        [("text_key", pa.binary()), ("entity", pa.int64()), ("term", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("context", pa.int64())]
    )
    for batch in batches:
        for texts in parts(batch.column(0).to_pylist()):
            rows = [(key, *row) for text in texts for key in [text_key(text)] for row in context_words(text)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), layout)], schema=layout)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held: Counter[str] = Counter()
        for texts in parts(batch.column(0).to_pylist()):
            for text in texts:
                held.update(_WORD.findall((text or "").lower()))
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["term", "n"])


def disclosures(contexts: DataFrame, counts: DataFrame, least_contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """How much each ``term`` reveals of each ``entity`` it stands beside in enough contexts.

    With p the share of all words that stand beside the entity and q that share among the
    term's own occurrences, ``disclosure`` is log(q / p) / log(1 / p): 0 if the term tells
    nothing, 1 if it stands nowhere else.
    """
    beside = contexts.groupBy("entity", "term", "context").agg(F.count(F.lit(1)).alias("n"))
    pairs = beside.groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count(F.lit(1)).alias("contexts"))
    near = contexts.groupBy("entity").agg(F.count(F.lit(1)).alias("near"))
    total = counts.agg(F.sum("n").alias("total"))
    judged = pairs.where(F.col("contexts") >= least_contexts).join(near, "entity").join(counts, "term").crossJoin(total)
    p, q = F.col("near") / F.col("total"), F.col("together") / F.col("n")
    return judged.select("entity", "term", "contexts", F.when(p < 1, 1 - F.log(q) / F.log(p)).otherwise(0.0).alias("disclosure"))


def revealing_terms(
    docs: DataFrame, text_col: str = "text", least_contexts: int = LEAST_CONTEXTS, limit: float = DISCLOSURE
) -> DataFrame:
    """For each text with words that reveal more than ``limit`` its ``text_key`` and their places, ``terms``."""
    shared_root(docs.sparkSession)
    texts = docs.select(text_col)
    layout = "text_key binary, entity bigint, term string, start int, end int, context bigint"
    contexts = texts.mapInArrow(_contexts, layout).checkpoint()
    counts = texts.mapInArrow(_counts, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n")).checkpoint()
    revealing = disclosures(contexts, counts, least_contexts).where(F.col("disclosure") > limit).select("entity", "term")
    found = contexts.join(revealing, ["entity", "term"], "left_semi")
    return found.groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("terms"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """Each document's ``id`` and its ``spans``: identifiers by kind and place, then revealing terms."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            texts = batch.column(1)
            keys = pa.array([text_key(text.as_py()) for text in texts], pa.binary())
            spans = [[dict(zip(("kind", "start", "end"), span)) for span in identifiers(text.as_py())] for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), keys, pa.array(spans, kind)], names=["id", "text_key", "base"])

    read = docs.select(F.col(id_col).alias("id"), text_col)
    based = read.mapInArrow(find, f"id {read.schema['id'].dataType.simpleString()}, text_key binary, base {SPANS}")
    terms = F.transform("terms", lambda t: F.struct(F.lit(TERM).alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
    joined = based.join(revealing_terms(docs, text_col, **limits), "text_key", "left")
    return joined.select("id", F.concat("base", F.coalesce(terms, F.array().cast(SPANS))).alias("spans"))


def general_form(kind: str, found: str) -> str:
    """What stands for a finding: the name of its kind; for a term only whether it was a number or a name."""
    if kind != TERM:
        return f"<{kind}>"
    return "<number>" if found.isdigit() else "<name>" if found[:1].isupper() else ""


def without_spans(text: str, spans: Iterable[Span]) -> str:
    """The text with each span in its general form; of overlapping spans the first, then the longest, counts."""
    pieces, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            pieces += [text[last:start], general_form(kind, text[start:end])]
        last = max(last, end)
    return "".join([*pieces, text[last:]])


def sanitised(docs: DataFrame, text_col: str = "text", **limits) -> DataFrame:
    """The documents without personal data in their text, all other columns as they were."""
    key, terms = "_personal_data_key", "_personal_data_terms"
    key_of = F.udf(text_key, "binary", useArrow=True)
    found = revealing_terms(docs, text_col, **limits).select(F.col("text_key").alias(key), F.col("terms").alias(terms))
    joined = docs.withColumn(key, key_of(text_col)).join(found, key, "left").select(*docs.columns, terms)
    names, place = docs.columns, docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, own in zip(batch.column(place).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                spans = [*identifiers(text), *((TERM, term["start"], term["end"]) for term in own or [])]
                texts.append(without_spans(text, spans) if spans else text)
            field = batch.schema.field(place)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, field.type) if k == place else batch.column(k) for k in range(batch.num_columns - 1)],
                names=names,
            )

    return joined.mapInArrow(clean, docs.schema)
