"""Token ids in files that give any training sequence without reading the others.

Documents are laid end to end in the order of their ids and cut into sequences of equal
length. A file is an Arrow file (random-access format) of record batches with two
fixed-size lists for each sequence, ``ids`` and ``mask`` (false where the last sequence
of a file is filled up), so a reader that maps the file gets a sequence at its offset
without a copy. Beside it lies an index of the documents in the file.

Spark deals the documents out by ranges of ids and sorts each range. A task encodes its
range as it streams in and begins a new file whenever one has reached ``file_bytes``, so
memory does not grow with a range: not by long documents, and not by an id that many rows
repeat. A file is written under a name of its own and renamed when complete, so a task
that is lost or run twice leaves nothing half done.

Each document ends with ``end_id``; a null or empty text gives that id alone. Rows that
repeat an id follow one another, those without an id come first. An empty table gives no
files. Other columns are not read.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from tidemark.llm.batches import parts as in_parts

SEQUENCE_LENGTH = 2048
FILE_BYTES = 1 << 26
BATCH_SEQUENCES = 1024
INDEX_ROWS = 1000
CACHED_PIECES = 800_000

# Marks that may end a word. None of them belongs to a special token or a contraction.
_MARKS = ".,;:!?#$%&*()[]{}\"-/"
# Python also splits at these four, which tokenizers take as characters.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


def _stem(piece: str) -> tuple[str, str]:
    """A word and the marks after it, which are encoded apart: such tokenizers never join letters and marks.

    A few letters turn into one with a combining mark when made small (a dotted capital
    I) or normalised (only from U+0900 on); their words stay whole.
    """
    word = piece.rstrip(_MARKS)
    last = word[-1:]
    return (word, piece[len(word) :]) if last < "\u0900" and last.lower().isalpha() else (piece, "")


class PieceEncoder:
    """Encodes texts with a tokenizer for which white space only separates words.

    The library encodes each run of other characters once; its ids are then looked up.
    Words of plain letters go straight to its model if all that the tokenizer does to
    letters before is to make them small.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._small_letters = self._only_makes_small(ascii_letters)
        self._pieces: dict[str, bytes] = {}

    def _only_makes_small(self, letters: str) -> bool:
        before, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if before is None or cut is None or before.normalize_str(letters) != letters.lower():
            return False
        return [word for word, _ in cut.pre_tokenize_str(letters.lower())] == [letters.lower()]

    def encode(self, texts: list[str | None], end_id: int) -> list[bytes]:
        """The ids of each text and ``end_id``, as numbers of the encoder's ``kind``."""
        return [ids for part in in_parts(texts) for ids in self._encode(part, end_id)]

    def _encode(self, texts: list[str | None], end_id: int) -> list[bytes]:
        if len(self._pieces) > CACHED_PIECES:
            self._pieces.clear()
        cut = [self._cut(text or "") for text in texts]
        self._learn(set().union(*cut).difference(self._pieces))
        end = self.kind(end_id).tobytes()
        return [b"".join(map(self._pieces.__getitem__, pieces)) + end for pieces in cut]

    def _learn(self, pieces: set[str]) -> None:
        """Adds the ids of new pieces to the cache."""
        known, tokenize, code = self._pieces, self.model.tokenize, np.dtype(self.kind).char
        stems = {piece: _stem(piece) for piece in pieces}
        others = []
        for part in {part for stem in stems.values() for part in stem if part and part not in known}:
            if self._small_letters and part.isascii() and part.isalpha():
                known[part] = array(code, [token.id for token in tokenize(part.lower())]).tobytes()
            else:
                others.append(part)
        if others:
            encoded = self.tokenizer.encode(others, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded.ids, self.kind).tobytes()
            ends = np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(len(others) + 1)) * np.dtype(self.kind).itemsize
            known.update(zip(others, map(ids.__getitem__, map(slice, ends[:-1].tolist(), ends[1:].tolist()))))
        known.update((piece, known[word] + known[marks]) for piece, (word, marks) in stems.items() if marks)

    @staticmethod
    def _cut(text: str) -> list[str]:
        if any(separator in text for separator in _SEPARATORS):
            return [piece for piece in _WHITE_SPACE.split(text) if piece]
        return text.split()


@lru_cache(maxsize=2)
def _piece_encoder(vocabulary: str) -> PieceEncoder:
    return PieceEncoder(vocabulary)


class _ArrowFile:
    """An Arrow file in any file system that Arrow knows; it gets its name when complete."""

    def __init__(self, folder: str, name: str, schema: pa.Schema):
        self._system, path = fs.FileSystem.from_uri(folder)
        self._part, self._path = posixpath.join(path, f".{name}-{uuid.uuid4().hex}"), posixpath.join(path, name)
        self._sink = self._system.open_output_stream(self._part)
        self._writer = pa.ipc.new_file(self._sink, schema)
        self.write = self._writer.write_batch

    def close(self) -> None:
        self._writer.close()
        self._sink.close()
        self._system.move(self._part, self._path)


class TokenFile:
    """A file of sequences and its index, written document by document."""

    index_schema = pa.schema({"id": pa.int64(), "start": pa.int64(), "n_ids": pa.int64()})

    def __init__(self, folder: str, part: int, kind: type, length: int):
        self.part, self.n_ids, self.n_bytes = part, 0, 0
        self._kind, self._length = np.dtype(kind), length
        lists = {"ids": pa.list_(pa.from_numpy_dtype(kind), length), "mask": pa.list_(pa.bool_(), length)}
        self._schema = pa.schema(lists)
        self._sequences = _ArrowFile(folder, _file_name(part), self._schema)
        self._index = _ArrowFile(folder, _index_name(part), self.index_schema)
        self._waiting, self._entries = bytearray(), []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        size = len(ids) // self._kind.itemsize
        self._entries.append((doc_id, self.n_ids, size))
        self._waiting += ids
        self.n_ids += size
        self.n_bytes += len(ids) + 24  # an entry of the index is three numbers
        if len(self._entries) == INDEX_ROWS:
            self._write_entries()
        batch = BATCH_SEQUENCES * self._length * self._kind.itemsize
        if len(self._waiting) >= batch:
            whole = len(self._waiting) // batch * batch
            for at in range(0, whole, batch):
                self._write_sequences(bytes(self._waiting[at : at + batch]))
            del self._waiting[:whole]

    def _write_entries(self) -> None:
        columns = [pa.array(column, pa.int64()) for column in zip(*self._entries)]
        self._index.write(pa.RecordBatch.from_arrays(columns, schema=self.index_schema))
        self._entries = []

    def _write_sequences(self, encoded: bytes) -> None:
        ids = np.frombuffer(encoded, self._kind)
        filled = np.zeros(-(-len(ids) // self._length) * self._length, self._kind)
        filled[: len(ids)] = ids
        columns = [pa.array(filled), pa.array(np.arange(len(filled)) < len(ids))]
        lists = [pa.FixedSizeListArray.from_arrays(values, self._length) for values in columns]
        self._sequences.write(pa.RecordBatch.from_arrays(lists, schema=self._schema))

    def close(self) -> tuple[int, int]:
        """Completes both files and returns the number of the file and of its ids."""
        if self._entries:
            self._write_entries()
        if self._waiting:
            self._write_sequences(bytes(self._waiting))
        self._index.close()
        self._sequences.close()
        return self.part, self.n_ids


def _file_name(part: int) -> str:
    return f"{part:016x}.arrow"


def _index_name(part: int) -> str:
    return f"{part:016x}.index.arrow"


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_length: int = SEQUENCE_LENGTH,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Writes the files below ``folder`` (a URI) and returns a row for each: ``part``, ``start`` and ``n_ids``.

    ``part`` numbers files in the order of their documents, with gaps; ``start`` is the
    number of ids in all files before. Ids of documents are numbers. A file ends with the
    document that brings it to ``file_bytes``.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, current = _piece_encoder(shared.value), None
        following, done = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), own.encode(batch.column(1).to_pylist(), end_id)):
                if current is None:
                    current, following = TokenFile(folder, following, own.kind, sequence_length), following + 1
                current.add(doc_id, ids)
                if current.n_bytes >= file_bytes:
                    done.append(current.close())
                    current = None
        if current is not None:
            done.append(current.close())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*done)], names=["part", "n_ids"])

    read = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    # The text's hash lets Spark cut between different texts of one id.
    order = [F.col("id"), F.xxhash64("text")]
    ranged = read.repartitionByRange(*order).sortWithinPartitions(*order)
    written = ranged.mapInArrow(store, "part bigint, n_ids bigint").checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids")


def sequence(folder: str, part: int, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the mask of one sequence of a file; from a local file only its pages are read."""
    with _opened(folder, _file_name(part)) as source:
        reader = pa.ipc.open_file(source)
        batch = reader.get_batch(number // BATCH_SEQUENCES)
        row = number % BATCH_SEQUENCES
        return batch["ids"][row].values.to_numpy(), batch["mask"][row].values.to_numpy(zero_copy_only=False)


def _opened(folder: str, name: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(folder)
    whole = posixpath.join(path, name)
    return pa.memory_map(whole) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(whole)


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the written ``files``: ``id``, ``start``, ``n_ids`` and ``ids``.

    ``start`` counts the ids of all documents before. ``ids`` are little-endian unsigned
    32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, first, size in zip(*(column.to_pylist() for column in batch.columns)):
                with _opened(folder, _index_name(part)) as source:
                    index = pa.ipc.open_file(source).read_all().combine_chunks()
                with _opened(folder, _file_name(part)) as source:
                    stored = pa.ipc.open_file(source).read_all()
                    ids = np.concatenate([chunk.flatten().to_numpy() for chunk in stored["ids"].chunks])[:size]
                starts, sizes = index["start"].to_numpy(), index["n_ids"].to_numpy()
                for at in range(0, len(starts), INDEX_ROWS):
                    some = slice(at, at + INDEX_ROWS)
                    found = [ids[a : a + n].astype("<u4").tobytes() for a, n in zip(starts[some], sizes[some])]
                    columns = [index["id"].slice(at, INDEX_ROWS).combine_chunks(), pa.array(starts[some] + first), pa.array(sizes[some]), pa.array(found, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "n_ids", "ids"])

    # Dealt out in turn over a stated number of partitions, which Spark does not join into fewer: a file for each task.
    spread = files.select("part", "start", "n_ids").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "id bigint, start bigint, n_ids bigint, ids binary")
