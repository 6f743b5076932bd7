"""Helpers for code that works on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of ``column``, or one longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, stop in zip(edges, edges[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def lower_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased; none for null."""
    return text.lower().split() if text else []


def split_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Number the distinct words between ASCII white space: all numbers in order, each text's words, the words by number.

    ``texts`` is binary; a null has no words. An empty word may stand among those by number, but no text has it.
    """
    lists = pc.ascii_split_whitespace(texts.view(pa.string()))
    words = lists.flatten().dictionary_encode()
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    numbers = words.indices.to_numpy().astype(np.int64)
    distinct = words.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    if b"" in distinct:  # what stands before leading and after trailing white space
        blank = numbers == distinct.index(b"")
        lengths -= list_sums(blank, lengths).astype(np.int64)
        numbers = numbers[~blank]
    return numbers, lengths, distinct


def list_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the consecutive runs of ``values`` that ``lengths`` describes; 0 for an empty run."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]
