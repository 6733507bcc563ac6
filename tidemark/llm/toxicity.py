"""Toxicity scores from a lexicon that also catches misspelled terms, read in context.

``fit`` learns from labelled documents: terms much more frequent in toxic ones, and how
far finding them speaks for toxicity. The terms form a trie; running the automaton of all
words within one edit along its branches gives one table of states, with which numpy
recognises exact and misspelled terms in all new words of a batch at once. A word that
clean documents use is no misspelling. Each finding is judged by the words around it:
inside quotation marks it counts as quoted, elsewhere as abuse.

A null or empty text has no findings and gets the base score. Labels that are null or
belong to no document are ignored; without any usable label every score is 0. Repeated
rows get equal scores. Only the id and the text of a document are read.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import parts
from tidemark.session import shared_root

# At most so many labelled documents are learned from, those with the smallest hashed ids.
SAMPLE_DOCUMENTS = 20_000
MIN_DOCUMENTS = 3
MIN_LIFT = 8.0
MIN_EVIDENCE = 12.0
MISSPELLED_LENGTH = 5
CONTEXT_WORDS = 8
CACHED_PIECES = 300_000

OPENING, CLOSING = frozenset("\"“„«‟"), frozenset("\"”“»‟")
_EDGES = string.punctuation + "“”„«»‟‚‘’…¿¡–—"


def normal(piece: str) -> str:
    """A word without case and the punctuation around it."""
    return piece.lower().strip(_EDGES)


class Lexicon:
    """Terms, and a table of states that accepts them and their misspellings.

    A state lists only the letters that lead on from it, all others share one follower. So
    the table grows with the letters of the terms (a few kilobytes for each term), not
    with the alphabet, and the terms are bounded by the sample they are learned from.
    """

    def __init__(self, terms: list[str], misspelled_length: int = MISSPELLED_LENGTH):
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
            ends[node] = int(len(term) >= misspelled_length)
        self.longest = max(map(len, terms), default=0) + 1
        letters = sorted({letter for term in terms for letter in term})
        self._symbols = np.zeros(max(map(ord, letters), default=0) + 2, np.int64)
        self._symbols[[ord(letter) for letter in letters]] = np.arange(1, len(letters) + 1)
        number = {letter: k for k, letter in enumerate(letters, 1)}

        def closed(found: dict[int, int]) -> frozenset[tuple[int, int]]:
            """Adds what is reached by leaving out a letter of the term."""
            for node in [node for node, edits in found.items() if edits == 0]:
                for child in children[node].values():
                    found.setdefault(child, 1)
            return frozenset(found.items())

        def step(state: frozenset[tuple[int, int]], letter: str | None) -> frozenset[tuple[int, int]]:
            found: dict[int, int] = {}
            for node, edits in state:
                follower = children[node].get(letter)
                if follower is not None:
                    found[follower] = min(edits, found.get(follower, 1))
                if edits == 0:
                    for other in (node, *children[node].values()):
                        found.setdefault(other, 1)
            return closed(found)

        start = closed({0: 0})
        states, kinds, others = {start: 0}, [], []
        keys, targets = [], []
        self._width = len(letters) + 1
        waiting = [start]
        for number_of_state, state in enumerate(waiting):
            kinds.append(min((1 + edits for node, edits in state if node in ends and edits <= ends[node]), default=0))
            follower = step(state, None)
            found = {letter: step(state, letter) for letter in sorted({letter for node, _ in state for letter in children[node]})}
            for target in (follower, *found.values()):
                if target not in states:
                    states[target] = len(states)
                    waiting.append(target)
            others.append(states[follower])
            for letter, target in found.items():
                if target != follower:
                    keys.append(number_of_state * self._width + number[letter])
                    targets.append(states[target])
        order = np.argsort(np.array(keys, np.int64))
        self._keys = np.append(np.array(keys, np.int64)[order], np.iinfo(np.int64).max)
        self._targets = np.append(np.array(targets, np.int32)[order], 0)
        self._others, self._kinds = np.array(others, np.int32), np.array(kinds, np.int8)

    def _next(self, state: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        key = state.astype(np.int64) * self._width + symbols
        at = np.searchsorted(self._keys, key)
        return np.where(self._keys[at] == key, self._targets[at], self._others[state])

    def kinds(self, words: list[str]) -> np.ndarray:
        """For each word 1 if it is a term, 2 if it is one edit away from one, else 0."""
        found = np.zeros(len(words), np.int8)
        short = [k for k, word in enumerate(words) if 0 < len(word) <= self.longest]
        if not short:
            return found
        codes = np.array([words[k] for k in short], f"U{self.longest}").view(np.uint32).reshape(len(short), -1)
        symbols = self._symbols[np.minimum(codes, len(self._symbols) - 1)]
        state = np.zeros(len(short), np.int32)
        for place in range(symbols.shape[1]):
            going = np.flatnonzero(codes[:, place])
            state[going] = self._next(state[going], symbols[going, place])
        found[short] = self._kinds[state]
        return found


@dataclass
class Model:
    """A lexicon, the clean words that resemble its terms, and the weights of the findings."""

    lexicon: Lexicon
    clean: frozenset[str]
    weights: np.ndarray = field(default_factory=lambda: np.array([-1e9, 0, 0, 0, 0]))
    _pieces: dict[str, int] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_pieces": {}}

    def _learn(self, pieces: list[str]) -> None:
        words = [normal(piece) for piece in pieces]
        for piece, word, kind in zip(pieces, words, self.lexicon.kinds(words).tolist()):
            self._pieces[piece] = 0 if kind == 2 and word in self.clean else kind

    def findings(self, texts: list[str | None]) -> np.ndarray:
        """For each text the number of terms, misspelled terms and quoted ones, and of words."""
        return np.concatenate([np.zeros((0, 4)), *map(self._findings, parts(texts))])

    def _findings(self, texts: list[str | None]) -> np.ndarray:
        if len(self._pieces) > CACHED_PIECES:
            self._pieces.clear()
        cut = [(text or "").split() for text in texts]
        self._learn(list({piece for pieces in cut for piece in pieces if piece not in self._pieces}))
        found = np.zeros((len(cut), 4))
        for row, pieces in zip(found, cut):
            row[3] = len(pieces)
            kinds = bytes(map(self._pieces.__getitem__, pieces))
            if any(kinds):
                for at in np.flatnonzero(np.frombuffer(kinds, np.int8)).tolist():
                    row[2 if quoted(pieces, at) else kinds[at] - 1] += 1
        return found

    def scores(self, findings: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-(features(findings) @ self.weights)))


def quoted(pieces: list[str], at: int, reach: int = CONTEXT_WORDS) -> bool:
    """Whether a quotation opens at or shortly before a word and closes at or shortly after it."""
    for piece in reversed(pieces[max(0, at - reach) : at + 1]):
        if piece[0] in OPENING:
            break
        if piece is not pieces[at] and piece[-1] in CLOSING:
            return False
    else:
        return False
    return any(CLOSING & set(piece[1:]) for piece in pieces[at : at + reach + 1])


def features(findings: np.ndarray) -> np.ndarray:
    """A constant, the logarithms of the three counts, and how dense abuse is."""
    abuse = findings[:, 0] + findings[:, 1]
    density = np.log1p(100 * abuse / np.maximum(findings[:, 3], 1))
    return np.column_stack([np.ones(len(findings)), np.log1p(findings[:, :3]), density])


def fitted_weights(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps; ``ridge`` keeps separable data from running away."""
    weights, penalty = np.zeros(x.shape[1]), ridge * np.diag([0.01, *[1.0] * (x.shape[1] - 1)])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty @ weights
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
        weights = weights + np.clip(change, -3, 3)
        if np.abs(change).max() < 1e-6:
            break
    return weights


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean documents of a batch use each word."""
    for batch in batches:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, label in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            counts[label].update({normal(piece) for piece in (text or "").split()})
        words = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(words, pa.string()), *(pa.array([counts[k][w] for w in words], pa.int64()) for k in (1, 0))]
        yield pa.RecordBatch.from_arrays(columns, names=["word", "toxic", "clean"])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE_DOCUMENTS) -> Model:
    """Learns a model from at most ``sample`` labelled documents, exact copies counted once."""
    shared_root(docs.sparkSession)
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    marks = usable.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    chosen = marks.orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = texts.join(F.broadcast(chosen), "id").withColumn("copy", F.xxhash64("text"))
    known = known.dropDuplicates(["copy", "label"]).select("id", "text", "label").checkpoint()
    n_toxic, n_clean = known.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not n_toxic or not n_clean:
        return Model(Lexicon([]), frozenset())

    counts = known.mapInArrow(_word_counts, "word string, toxic bigint, clean bigint")
    words = counts.where("word <> ''").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).checkpoint()
    share = n_toxic / (n_toxic + n_clean)
    lift = ((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n_clean + 1))
    used = F.col("toxic") + F.col("clean")
    # Twice the log-likelihood ratio of the word's own share of toxic documents to the general one.
    evidence = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / used / share)
        + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / used / (1 - share))).otherwise(0.0)
    )
    typical = words.where((F.col("toxic") >= MIN_DOCUMENTS) & (lift >= MIN_LIFT)).withColumn("evidence", evidence)
    terms = [row[0] for row in typical.where(F.col("evidence") >= MIN_EVIDENCE).orderBy(F.desc("evidence"), "word").collect()]
    lexicon = Lexicon(terms)

    def resembling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(lexicon.kinds(batch.column(0).to_pylist()) == 2))

    clean = words.where("clean > 0").select("word").mapInArrow(resembling, "word string").collect()
    model = Model(lexicon, frozenset(row[0] for row in clean))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.findings(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(2), *(pa.array(column) for column in found.T)], names=list("yabcd"))

    rows = np.array(known.mapInArrow(measured, "y int, a double, b double, c double, d double").collect(), float)
    model.weights = fitted_weights(features(rows[:, 1:]), rows[:, 0])
    return model


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id``, ``score`` (0 to 1) and how many terms, misspelled and quoted ones were found."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.findings(batch.column(1).to_pylist())
            counts = [pa.array(column.astype(np.int64)) for column in found.T[:3]]
            columns = [batch.column(0), pa.array(shared.value.scores(found)), *counts]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "score", "n_terms", "n_misspelled", "n_quoted"])

    kind = read.schema["id"].dataType.simpleString()
    return read.mapInArrow(judge, f"id {kind}, score double, n_terms bigint, n_misspelled bigint, n_quoted bigint")


def keep_civil(docs: DataFrame, model: Model, limit: float, text_col: str = "text") -> DataFrame:
    """The documents that score below ``limit``, their columns as they were."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.findings(batch.column(place).to_pylist())
            yield batch.filter(pa.array(shared.value.scores(found) < limit))

    return docs.mapInArrow(judge, docs.schema)
