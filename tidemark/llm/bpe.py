"""Byte-pair encoding: greedy proposals, checked pair by pair, merged exactly only on failure.

Byte-pair encoding merges the neighbours that come first in the vocabulary's list of
merges until none is left. A sequence of tokens is what that gives exactly if every two
neighbours, taken alone, would stay apart. So words new to a batch are first cut into
the longest tokens that fit, numpy then tests all neighbouring tokens at once, and only
words with a pair that fails are merged step by step; of a very long one, such as data
embedded in a page, only the stretches around these pairs.

The vocabulary is a file of the tokenizers library for a byte-level model without a
normaliser: ids equal that library's ``encode(text, add_special_tokens=False)``, and
decoding its ``decode(ids, skip_special_tokens=False)``. Strings of special tokens in a
text become those tokens.

A null or empty text gives no ids; null or unknown ids decode to nothing. Each row is
encoded alone, so repeated rows and other columns make no difference.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import parts

CACHED_PIECES = 400_000
LONG_WORD = 1000  # bytes

_SPACE = r"\t-\r \x85\xa0  -     　"
_WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_NEVER = np.iinfo(np.int64).max
_BORDER = "\u0100"  # between words, where letters stand for bytes


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


def token_bytes(described: dict) -> list[bytes]:
    """The bytes that each id of a vocabulary stands for."""
    letters, named = byte_letters(), described["model"]["vocab"]
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    found = [b""] * (1 + max([*named.values(), *special.values()]))
    for token, number in named.items():
        if token not in special:
            found[number] = bytes(letters[letter] for letter in token)
    for token, number in special.items():
        found[number] = token.encode()
    return found


def _blank_edge(piece: str) -> bool:
    """Whether white space around a piece would reach over the space it was cut at."""
    return not piece or piece[0].isspace() or piece[-1].isspace()


class Codec:
    """Encodes and decodes with one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        described = json.loads(vocabulary)
        named = described["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.bytes_of = token_bytes(described)
        self.size = len(self.bytes_of)
        ordinary = set(range(self.size)) - set(self.special.values())
        self.id_of = {self.bytes_of[k]: k for k in ordinary if self.bytes_of[k]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        # For each token the merge that made it: when (-1 for single bytes), and of what.
        self.made = np.full(self.size, -1, np.int64)
        self.left, self.right = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in described["model"]["merges"]]
        one, two, self._whole = np.array([(named[a], named[b], named[a + b]) for a, b in merges], np.int64).reshape(-1, 3).T
        self.made[self._whole], self.left[self._whole], self.right[self._whole] = np.arange(len(merges)), one, two
        keys = one * self.size + two
        self._order = np.argsort(keys)
        self._pairs = np.append(keys[self._order], _NEVER)
        every = np.arange(self.size)
        # Tokens that their own bytes would not be merged into can't be proposed.
        whole = (self.made < 0) | ~self._joined(self.left, self.right, made_at=self.made)
        for token in every[np.argsort(self.made)]:
            if self.made[token] >= 0:
                whole[token] &= whole[self.left[token]] & whole[self.right[token]]
        self._byte_ids = np.array([self.id_of[bytes([byte])] for byte in range(256)], np.int64)
        self._matcher = ahocorasick.Automaton()
        for token, number in self.id_of.items():
            if whole[number]:
                self._matcher.add_word(token.decode("latin-1"), number)
        self._matcher.make_automaton()
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes | None] = {}

    def _rank(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        keys = one * self.size + two
        at = np.searchsorted(self._pairs, keys)
        found = self._pairs[at] == keys
        return np.where(found, self._order[np.where(found, at, 0)], _NEVER)

    def _joined(self, one: np.ndarray, two: np.ndarray, made_at: np.ndarray | None = None) -> np.ndarray:
        """Whether merging would cross the border between each pair of tokens.

        The pieces at both sides of the border are followed back in time, the later made
        first. They would have merged if their own merge comes before the ones that took
        them into larger pieces; of equal merges the one further left comes first.
        ``made_at`` leaves out the merge that makes a token of the pair.
        """
        crossed = np.zeros(len(one), bool)
        one, two = one.copy(), two.copy()
        one_taken, two_taken = np.full(len(one), _NEVER), np.full(len(one), _NEVER)
        if made_at is not None:
            one_taken, two_taken = made_at.copy(), made_at - 1
        live = np.arange(len(one))
        while len(live):
            a, b = one[live], two[live]
            rank = self._rank(a, b)
            hit = (rank < one_taken[live]) & (rank <= two_taken[live]) & (rank < _NEVER)
            crossed[live[hit]] = True
            go = ~hit & ((self.made[a] >= 0) | (self.made[b] >= 0))
            live, a, b = live[go], a[go], b[go]
            back = self.made[a] > self.made[b]
            firsts, seconds = live[back], live[~back]
            one_taken[firsts], one[firsts] = self.made[a[back]], self.right[a[back]]
            two_taken[seconds], two[seconds] = self.made[b[~back]], self.left[b[~back]]
        return crossed

    def _proposed(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The longest token that fits, again and again: all tokens, and the number of the word of each."""
        text = _BORDER.join(word.decode("latin-1") for word in words)
        found = np.array(list(self._matcher.iter_long(text)), np.int64).reshape(-1, 2)
        ends = np.cumsum([len(word) + 1 for word in words])
        return found[:, 1], np.searchsorted(ends, found[:, 0], side="right")

    def _ranks_at(self, tokens: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the merge of each token ``at`` a place with the next one of its word."""
        following = np.minimum(at + 1, len(tokens) - 1)
        inside = (owner[at] == owner[following]) & (following > at)
        return np.where(inside, self._rank(tokens[at], tokens[following]), _NEVER)

    def merged(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens by merging step by step, and the number of the word of each.

        All words take their next merge at the same time, each the first of the list
        that it still has, wherever it occurs.
        """
        tokens = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
        rank = self._ranks_at(tokens, owner, np.arange(len(tokens)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(tokens):
            starts = np.append(True, owner[1:] != owner[:-1])
            least = np.minimum.reduceat(rank, np.flatnonzero(starts))[np.cumsum(starts) - 1]
            going = least < _NEVER
            if not going.all():
                done.append((tokens[~going], owner[~going]))
                tokens, owner, rank, least = tokens[going], owner[going], rank[going], least[going]
                if not len(tokens):
                    break
            at = np.flatnonzero(rank == least)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
            at = at[(at - run) % 2 == 0]  # of equal pairs that overlap, the ones further left
            tokens[at] = self._whole[rank[at]]
            left = np.ones(len(tokens), bool)
            left[at + 1] = False
            at = (np.cumsum(left) - 1)[at]
            tokens, owner, rank = tokens[left], owner[left], rank[left]
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = self._ranks_at(tokens, owner, changed)
        if not done:
            return tokens, owner
        tokens, owner = (np.concatenate(column) for column in zip(*done))
        order = np.argsort(owner, kind="stable")
        return tokens[order], owner[order]

    def mended(self, word: bytes, tokens: np.ndarray) -> np.ndarray:
        """The tokens of a long word, from proposed ones.

        Stretches around pairs that fail are merged anew until no pair fails. Each time
        they reach twice as far, so that in the end one may be the whole word.
        """
        reach = 2
        while len(failed := 1 + np.flatnonzero(self._joined(tokens[:-1], tokens[1:]))):
            starts, ends = np.maximum(failed - reach, 0), np.minimum(failed + reach, len(tokens))
            apart = starts[1:] > ends[:-1]
            starts, ends = starts[np.append(True, apart)], ends[np.append(apart, True)]
            at = np.cumsum([0, *(len(self.bytes_of[token]) for token in tokens.tolist())])
            merged, owner = self.merged([word[a:b] for a, b in zip(at[starts].tolist(), at[ends].tolist())])
            change = np.zeros(len(tokens) + 1, np.int64)
            change[starts], change[ends] = 1, -1
            kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
            places = np.concatenate([kept, starts[owner]])
            tokens = np.concatenate([tokens[kept], merged])[np.argsort(places, kind="stable")]
            reach *= 2
        return tokens

    def _learn(self, words: Iterable[str]) -> None:
        """Adds the ids of new words to the cache."""
        new = [word for word in set(words) if word not in self._words]
        if not new:
            return
        encoded = [word.encode() for word in new]
        tokens, owner = self._proposed(encoded)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failed = np.unique(owner[inner[self._joined(tokens[inner], tokens[inner + 1])]])
        self._keep(new, tokens, owner)
        short = [k for k in failed.tolist() if len(encoded[k]) < LONG_WORD]
        if short:
            self._keep([new[k] for k in short], *self.merged([encoded[k] for k in short]))
        for k in failed.tolist():
            if len(encoded[k]) >= LONG_WORD:
                first, last = np.searchsorted(owner, [k, k + 1])
                self._words[new[k]] = self.mended(encoded[k], tokens[first:last]).astype(np.int32).tobytes()

    def _keep(self, words: list[str], tokens: np.ndarray, owner: np.ndarray) -> None:
        ids = tokens.astype(np.int32).tobytes()
        ends = (4 * np.searchsorted(owner, np.arange(len(words) + 1))).tolist()
        self._words.update((word, ids[ends[k] : ends[k + 1]]) for k, word in enumerate(words))

    def _split(self, text: str) -> list[str | int]:
        """The words of a text, and the ids of special tokens between them."""
        if self._special is None or not any(token in text for token in self.special):
            return _WORD.findall(text)
        found: list[str | int] = []
        for part in self._special.split(text):
            found.extend([self.special[part]] if part in self.special else _WORD.findall(part))
        return found

    def _joined_ids(self, words: list[str | int]) -> bytes:
        return b"".join(np.int32(w).tobytes() if isinstance(w, int) else self._words[w] for w in words)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        return [ids for part in parts(texts) for ids in self._encode(part)]

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        """Encodes texts that are few enough to be held word by word.

        No word reaches over a single space between two other characters, so texts are
        cut there and the ids of a piece looked up whole. A text with other white space
        around a cut is split into words as a whole.
        """
        if len(self._pieces) > CACHED_PIECES or len(self._words) > CACHED_PIECES:
            self._pieces.clear()
            self._words.clear()
        cut = [(text or "").split(" ") for text in texts]
        new = set().union(*(pieces[1:] for pieces in cut)).difference(self._pieces)
        split = {piece: [] if _blank_edge(piece) else self._split(" " + piece) for piece in new}
        firsts = [self._split(pieces[0]) for pieces in cut]
        self._learn(word for words in [*split.values(), *firsts] for word in words if isinstance(word, str))
        self._pieces.update((piece, self._joined_ids(words) if words else None) for piece, words in split.items())
        found = []
        for text, pieces, first in zip(texts, cut, firsts):
            ids = list(map(self._pieces.__getitem__, pieces[1:]))
            if None in ids or ids and _blank_edge(pieces[0]):
                words = self._split(text or "")
                self._learn(word for word in words if isinstance(word, str))
                found.append(self._joined_ids(words))
            else:
                found.append(self._joined_ids(first) + b"".join(ids))
        return found

    def decode(self, ids: list[int | None]) -> str:
        return decoded(self.bytes_of, ids)


def decoded(bytes_of: list[bytes], ids: list[int | None]) -> str:
    """The text of the ids; bytes that are no UTF-8 become replacement characters."""
    known = ids if ids and None not in ids and min(ids) >= 0 and max(ids) < len(bytes_of) else None
    if known is None:
        known = [k for k in ids if k is not None and 0 <= k < len(bytes_of)]
    return b"".join(map(bytes_of.__getitem__, known)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


@lru_cache(maxsize=2)
def _token_bytes(vocabulary: str) -> list[bytes]:
    return token_bytes(json.loads(vocabulary))


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Lists of 32-bit ids as an Arrow array, without a Python object for each id."""
    ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)]).astype(np.int32)
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(encoded))])
    return pa.ListArray.from_arrays(pa.array(ends), values)


def encoder(spark: SparkSession, vocabulary_path: str) -> Callable[[str | Column], Column]:
    """A column function from texts to arrays of ids. The vocabulary file is read here and sent to the tasks.

    It is declared non-deterministic, though it is not: Spark would else encode a text
    again for each use of its ids.
    """
    shared = _shared(spark, vocabulary_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return id_lists(codec(shared.value).encode(texts.to_pylist()))

    return encode.asNondeterministic()


def decoder(spark: SparkSession, vocabulary_path: str) -> Callable[[str | Column], Column]:
    """A column function from arrays of ids to texts."""
    shared = _shared(spark, vocabulary_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        own = _token_bytes(shared.value)
        return pa.array([decoded(own, row.values.to_pylist() if row.is_valid else []) for row in ids], pa.string())

    return decode


def round_trip(spark: SparkSession, vocabulary_path: str) -> Callable[[str | Column], Column]:
    """A column function from texts to structs of their ``ids`` and the ``text`` decoded from these.

    One Python process does both, so ids do not travel to a second one.
    """
    shared = _shared(spark, vocabulary_path)

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        own = codec(shared.value)
        encoded = own.encode(texts.to_pylist())
        back = pa.array((own.decode(np.frombuffer(ids, np.int32).tolist()) for ids in encoded), pa.string())
        return pa.StructArray.from_arrays([id_lists(encoded), back], names=["ids", "text"])

    return encode_and_decode.asNondeterministic()


def _shared(spark: SparkSession, path: str):
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
