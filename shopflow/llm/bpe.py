"""Byte-level BPE encoding and decoding of whole documents."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType
from tokenizers.pre_tokenizers import ByteLevel

from shopflow.llm.batches import CHUNK_BYTES, chunks
from shopflow.sources.tables import read_table

#: Where byte-level BPE vocabularies of this kind cut a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LIBRARY_SPLIT = ByteLevel(add_prefix_space=False)
#: Where a space stands between other white space.
BETWEEN_BLANKS = re.compile(r"\s \s")
#: Encoded units that a Python process keeps; when so many are new, those not used since the last time are forgotten.
KEPT_UNITS = 300_000
#: Pairs of tokens whose merging a Python process remembers, per unit that it keeps.
PAIRS_PER_UNIT = 3
IDS = "token_ids"


def split_words(text: str) -> list[str]:
    """Words of a text. Beyond Latin letters the tokenizers library splits, as the Unicode tables of the two libraries differ."""
    if text.isascii() or max(text) < "\u0300":
        return WORDS.findall(text)
    return [text[start:end] for _, (start, end) in _LIBRARY_SPLIT.pre_tokenize_str(text)]


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE tokenizer, from its file's content."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        if spec["model"]["type"] != "BPE" or spec["decoder"]["type"] != "ByteLevel":
            raise ValueError("not a byte-level BPE tokenizer")
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[x] for x in token)
        self.ids = {as_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.texts = {i: token for token, i in self.ids.items()} | {i: x.encode() for x, i in self.special.items()}
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = map(as_bytes, pair if isinstance(pair, list) else pair.split(" "))
            self.merges[self.ids[left], self.ids[right]] = rank, self.ids[left + right]

    def merged(self, data: bytes) -> list[int]:
        """Tokens of a short byte string by applying the merges in rank order."""
        tokens = [self.ids[data[i : i + 1]] for i in range(len(data))]
        while len(tokens) > 1:
            rank, place = min((self.merges.get(pair, (1 << 40,))[0], i) for i, pair in enumerate(zip(tokens, tokens[1:])))
            if rank == 1 << 40:
                break
            tokens[place : place + 2] = [self.merges[tokens[place], tokens[place + 1]][1]]
        return tokens


def _byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable ones are themselves, others follow from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(others)}


class TrieEncoder:
    """Encodes many distinct words at once by walking the trie that they form.

    A prefix's encoding is its last token and the encoding of what comes
    before that token, so the last token is all the state a trie node needs.
    It is the one token that ends the prefix and stays apart from the token
    before it when the two are merged on their own. In sorted order the words
    are the trie's leaves in depth-first order: each word takes over the states
    of the prefix that it shares with the word before, so every node is
    computed once and only the current path is held.
    """

    def __init__(self, vocabulary: Vocabulary, kept_pairs: int = KEPT_UNITS * PAIRS_PER_UNIT):
        self.vocabulary, self.kept_pairs = vocabulary, kept_pairs
        self.apart: dict[int, bool] = {}
        sizes: dict[bytes, set[int]] = {}
        for token in vocabulary.ids:
            sizes.setdefault(token[-3:], {1, 2}).add(len(token))
        self.sizes = {ending: sorted(x, reverse=True) for ending, x in sizes.items()}

    def encode(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each distinct word with its tokens, in sorted order. The path holds token ids plus one, and 0 for the start."""
        ids, texts, apart, sizes = self.vocabulary.ids, self.vocabulary.texts, self.apart, self.sizes
        if len(apart) > self.kept_pairs:
            apart.clear()
        before, path = b"", [0]
        for word in sorted(words):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del path[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for size in sizes.get(word[max(end - 3, 0) : end], (2, 1)):
                    if size <= end and (token := ids.get(word[end - size : end])) is not None:
                        pair = path[end - size] << 32 | token
                        if (fits := apart.get(pair)) is None:
                            fits = apart[pair] = self._stay_apart(path[end - size] - 1, token)
                        if fits:
                            path.append(token + 1)
                            break
            tokens, end = [], len(word)
            while end:
                tokens.append(path[end] - 1)
                end -= len(texts[path[end] - 1])
            yield word, tokens[::-1]
            before = word

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' bytes gives just these tokens; left is -1 at a word's start."""
        tokens = [right] if left < 0 else [left, right]
        return self.vocabulary.merged(b"".join(self.vocabulary.texts[x] for x in tokens)) == tokens


class TextEncoder:
    """Encodes texts unit by unit and remembers a bounded number of units.

    A unit starts at a space. No word of the vocabulary's split crosses such a
    place, except where a space stands between other white space; texts that
    have one are split into words as a whole.
    """

    def __init__(self, vocabulary: Vocabulary, kept_units: int = KEPT_UNITS):
        self.words, self.kept_units = TrieEncoder(vocabulary, kept_units * PAIRS_PER_UNIT), kept_units
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in vocabulary.special.items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.forget()

    def forget(self) -> None:
        """Drop all remembered units."""
        self.known: dict[str, bytes] = dict(self.special)
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        lists = [self._units(text) if text else [] for text in texts]
        new = set(chain.from_iterable(lists)).difference(self.known)
        if len(self.known) + len(new) > self.kept_units:
            self.known, self.older = dict(self.special), self.known
            new = set(chain.from_iterable(lists)).difference(self.known)
        again = new.intersection(self.older)
        self.known.update((unit, self.older[unit]) for unit in again)
        new -= again
        split = {unit: split_words(unit) for unit in new}
        encoded = {
            word.decode(): np.array(tokens, "<u4").tobytes()
            for word, tokens in self.words.encode({x.encode() for x in chain.from_iterable(split.values())})
        }
        for unit, words in split.items():
            self.known[unit] = encoded[unit] if len(words) == 1 else b"".join(map(encoded.__getitem__, words))
        return [b"".join(map(self.known.__getitem__, units)) for units in lists]

    def _units(self, text: str) -> list[str]:
        if self.special and any(x in text for x in self.special):
            return [
                unit for part in self.marks.split(text) if part
                for unit in ([part] if part in self.special else self._units(part))
            ]
        if "\0" in text or BETWEEN_BLANKS.search(text):
            return split_words(text)
        return text.replace(" ", "\0 ").split("\0")


#: The encoder of this process by its tokenizer file's digest, kept from task to task.
_ENCODERS: dict[bytes, TextEncoder] = {}


def read_tokenizer(path: str) -> bytes:
    """Content of a tokenizer file, which travels to the tasks; each process builds its vocabulary from it once."""
    with open(path, "rb") as file:
        content = file.read()
    Vocabulary(content)
    return content


def _encoder(tokenizer: bytes, kept_units: int = KEPT_UNITS) -> TextEncoder:
    digest = hashlib.sha256(tokenizer).digest()
    if digest not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[digest] = TextEncoder(Vocabulary(tokenizer), kept_units)
    return _ENCODERS[digest]


def encode_texts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids`` to ``documents``: the ids of the whole ``text`` as little-endian unsigned 32-bit integers.

    Strings of special tokens in a text become those tokens. A null text is
    encoded as an empty one, which has no tokens. Other columns pass through;
    a column that is already called ``token_ids`` is replaced.
    """
    tokenizer = read_tokenizer(tokenizer_file)
    documents = documents.drop(IDS)
    schema = StructType([*documents.schema.fields]).add(IDS, BinaryType())
    return documents.mapInArrow(lambda batches: _encode(batches, tokenizer), schema)


def _encode(
    batches: Iterator[pa.RecordBatch], tokenizer: bytes, kept_units: int = KEPT_UNITS, keep: bool = True
) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer, kept_units)
    for batch in batches:
        for part in chunks(batch, "text", CHUNK_BYTES * kept_units // KEPT_UNITS):
            ids = pa.array(encoder.encode(part.column("text").to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*part.schema.names, IDS])
    if not keep:
        encoder.forget()


def decode_ids(encoded: DataFrame, tokenizer_file: str, column: str = "decoded") -> DataFrame:
    """Add the text that ``token_ids`` stand for, special tokens included, as ``column`` (replacing one of that name).

    Bytes that are no valid UTF-8 become replacement characters; null ids give
    null. Other columns pass through.
    """
    tokenizer = read_tokenizer(tokenizer_file)
    encoded = encoded.drop(column)
    schema = StructType([*encoded.schema.fields]).add(column, StringType())
    return encoded.mapInArrow(lambda batches: _decode(batches, tokenizer, column), schema)


def _decode(batches: Iterator[pa.RecordBatch], tokenizer: bytes, column: str) -> Iterator[pa.RecordBatch]:
    texts = _encoder(tokenizer).words.vocabulary.texts
    for batch in batches:
        for part in chunks(batch, IDS):
            decoded = [
                None if ids is None else b"".join(map(texts.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
                for ids in part.column(IDS).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.string())], names=[*part.schema.names, column])


def encode_and_decode(
    documents: DataFrame, tokenizer_file: str, column: str = "decoded", kept_units: int = KEPT_UNITS, keep: bool = True
) -> DataFrame:
    """``encode_texts`` and then ``decode_ids``, in one Python process per task instead of two.

    ``kept_units`` trades memory for speed: how many encoded words each process remembers, and in proportion how
    much text it encodes at once. Without ``keep`` it forgets them after each task, for other work that follows.
    """
    tokenizer = read_tokenizer(tokenizer_file)
    documents = documents.drop(IDS, column)
    schema = StructType([*documents.schema.fields]).add(IDS, BinaryType()).add(column, StringType())
    return documents.mapInArrow(lambda batches: _decode(_encode(batches, tokenizer, kept_units, keep), tokenizer, column), schema)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and again decoded text of every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(documents, default_tokenizer()).select(
        "doc_id",
        F.floor(F.octet_length(IDS) / 4).alias("n_tokens"),
        F.sha2(IDS, 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
