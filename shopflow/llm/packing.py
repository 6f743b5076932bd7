"""Packing documents into training windows of one length, with little padding."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm.batches import chunks, split_texts
from shopflow.sources.tables import read_table

#: Tokens in a window.
WINDOW = 2048
#: The token after each document.
END_ID = 1
#: Memory for words whose tokens a task remembers; beyond, it forgets them all and starts again.
KEPT_BYTES = 200 << 20
#: Words that the tokenizer gets in one text.
CALL_WORDS = 500
#: Partly filled windows that a task holds; beyond, it fills them up with parts of one another.
OPEN_WINDOWS = 4096

_ID = np.dtype("<u4")
_PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """Consecutive tokens of a document, as little-endian 32-bit integers."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // _ID.itemsize

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` tokens and the rest."""
        at = length * _ID.itemsize
        return self._replace(ids=self.ids[:at]), self._replace(ids=self.ids[at:], start=self.start + length)


class WordEncoder:
    """Encodes texts word by word, for a tokenizer that drops white space and never joins words across it."""

    def __init__(self, tokenizer: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.known: dict[bytes, bytes] = {}
        self.kept = 0

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The tokens of each binary text as little-endian 32-bit integers; none for null."""
        numbers, lengths, words = split_texts(texts)
        if self.kept > KEPT_BYTES:
            self.known.clear()
            self.kept = 0
        new = [word for word in words if word not in self.known]
        self.known.update(zip(new, self._encode_words(new)))
        self.kept += sum(map(len, new)) * 2 + len(new) * 150  # with what Python needs besides for an entry
        tokens = pa.array(map(self.known.__getitem__, words), pa.large_binary()).take(pa.array(numbers))
        _, offsets, data = tokens.buffers()
        ends = np.frombuffer(offsets, np.int64)[np.cumsum([0, *lengths])].tolist()
        for start, end in zip(ends, ends[1:]):
            yield data[start:end].to_pybytes()

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """The tokens of each word. Many words share a call, as one word wouldn't be worth it; a token's offset tells its word."""
        texts = [b" ".join(words[i : i + CALL_WORDS]).decode("utf-8", "replace") for i in range(0, len(words), CALL_WORDS)]
        for text, found in zip(texts, self.tokenizer.encode_batch(texts, add_special_tokens=False)):
            starts = np.cumsum([0, *(len(word) + 1 for word in text.split(" "))])
            offsets = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
            ends = (np.searchsorted(offsets, starts) * _ID.itemsize).tolist()
            ids = np.array(found.ids, _ID).tobytes()
            for start, end in zip(ends, ends[1:]):
                yield ids[start:end]


@lru_cache(maxsize=1)
def _word_encoder(tokenizer: bytes) -> WordEncoder:
    return WordEncoder(tokenizer)


class WindowPacker:
    """Sum-of-squares packing: a piece goes where the squared counts of open windows per fill level grow least.

    ``arriving[x]`` is what the sum of squares gains when one more window has
    ``x`` tokens, ``leaving[x]`` what it loses when one fewer has. Empty and
    full windows don't count, and no window can leave a level that has none.
    """

    def __init__(self, size: int, numbers: Iterator[int]):
        self.size, self.numbers = size, numbers
        self.levels: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.arriving = np.ones(size + 1)
        self.leaving = np.full(size, -np.inf)
        self.arriving[size] = self.leaving[0] = self.open = 0

    def add(self, piece: Piece) -> Iterator[tuple]:
        """Place a piece; the rows of windows that are now full."""
        while piece.length >= self.size:
            full, piece = piece.cut(self.size)
            yield from self._rows([full])
        if not piece.length:
            return
        growth = self.arriving[piece.length :] - self.leaving[: self.size - piece.length + 1]
        level = len(growth) - 1 - int(np.argmin(growth[::-1]))  # of equals the fullest
        window = self.levels[level].pop() if level else []
        window.append(piece)
        self.open += not level
        self._recount(level)
        if level + piece.length == self.size:
            self.open -= 1
            yield from self._rows(window)
        else:
            self.levels[level + piece.length].append(window)
            self._recount(level + piece.length)
        if self.open > OPEN_WINDOWS:
            yield from self.top_up()

    def top_up(self) -> Iterator[tuple]:
        """Fill the fullest open windows with parts of the emptiest, until at most one is left open."""
        windows = [(level, window) for level, held in enumerate(self.levels) for window in held]
        spare: list[Piece] = []
        for level in range(1, self.size):
            self.levels[level] = []
            self._recount(level)
        self.open, first = 0, 0
        while first < len(windows):
            level, window = windows.pop()
            while level < self.size and (spare or first < len(windows)):
                if not spare:
                    spare = windows[first][1]
                    first += 1
                part, rest = spare.pop().cut(self.size - level)
                window.append(part)
                level += part.length
                if rest.length:
                    spare.append(rest)
            if level == self.size:
                yield from self._rows(window)
            else:
                spare = window
        for piece in spare:
            yield from self.add(piece)

    def finish(self) -> Iterator[tuple]:
        """Close all windows. What doesn't fill one is cut to lengths that are powers of two and need no padding."""
        yield from self.top_up()
        left = [piece for held in self.levels for window in held for piece in window]
        total = sum(piece.length for piece in left)
        while total:
            room = length = 1 << (total.bit_length() - 1)
            window = []
            while room:
                part, rest = left.pop().cut(room)
                window.append(part)
                room -= part.length
                if rest.length:
                    left.append(rest)
            yield from self._rows(window)
            total -= length

    def _recount(self, level: int) -> None:
        if level:
            windows = len(self.levels[level])
            self.arriving[level] = 2 * windows + 1
            self.leaving[level] = 2 * windows - 1 if windows else -np.inf

    def _rows(self, window: list[Piece]) -> Iterator[tuple]:
        number, offset = next(self.numbers), 0
        for piece in window:
            yield (*piece, number, offset)
            offset += piece.length


def pack_documents(documents: DataFrame, tokenizer_file: str, size: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Encode documents and pack them into windows of ``size`` tokens.

    ``documents`` has ``doc_id`` and ``text``; ``tokenizer_file`` must drop
    white space and encode the words between it apart. Each document is its
    tokens and then ``end_id``, so a null or empty text is that one token.
    Longer documents than a window fill whole windows first. Every task packs
    its own rows: pieces go to open windows by the sum-of-squares rule, and in
    the end the windows that are still open fill each other up. The rest, less
    than one window per task, becomes sequences whose lengths are powers of
    two. So no sequence needs padding.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``ids`` (its tokens as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (tokens before it there).
    Rows that repeat a doc_id are documents of their own.
    """
    with open(tokenizer_file, "rb") as file:
        tokenizer = file.read()
    end = np.array([end_id], _ID).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_encoder(tokenizer)
        packer = WindowPacker(size, count(TaskContext.get().partitionId() << 33))
        for batch in batches:
            for part in chunks(batch, "text"):
                rows: list[tuple] = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"])):
                    ids += end
                    rows.extend(packer.add(Piece(doc_id, 0, ids, len(ids) // _ID.itemsize)))
                yield _batch(rows)
        yield _batch(list(packer.finish()))

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(pack, _PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names)


def word_tokenizer() -> str:
    """The word-based BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed windows, with a checksum of its tokens."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), word_tokenizer())
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / _ID.itemsize).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )
