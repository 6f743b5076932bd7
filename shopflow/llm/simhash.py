"""Near-duplicate documents by SimHash fingerprints that meet at shared anchor points."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.batches import chunks, lower_words
from shopflow.llm.components import connected_components
from shopflow.session import checkpoint_root
from shopflow.sources.tables import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 3
#: A run of fingerprints longer than this is searched outwards from its members instead of pair by pair.
SMALL_RUN = 32


def fingerprints(documents: DataFrame) -> DataFrame:
    """The 64-bit SimHash of every document: ``doc_id`` and ``fingerprint`` (BIGINT bit pattern).

    A-Z is lower-cased, words are what ASCII white space separates, and every
    run of three words counts, repeats included (a shorter text is one run).
    A bit is set if it is set in over half of the runs' XXH64 hashes. Null and
    blank texts get fingerprint zero.
    """
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _fingerprint, "doc_id long, fingerprint long"
    )


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            prints = np.array([simhash(lower_words(text)) for text in part.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"]
            )


def simhash(words: list[bytes]) -> int:
    """SimHash of one word sequence."""
    runs = zip(*(words[i:] for i in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else [words] if words else []
    n = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(np.uint64)[0]) if n else 0


def group_near_documents(documents: DataFrame) -> DataFrame:
    """Group documents whose fingerprints differ in at most three bits, directly or through others.

    ``documents`` has ``doc_id`` BIGINT and ``text``; further columns are
    ignored. Returns one row per input row: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest doc_id reachable.
    Rows without an id link with nothing and have no component; repeated rows
    are in the same one.

    Two fingerprints that differ in three bits differ in at most one bit in one
    of their halves. For each half the anchors are the words of a perfect code
    (31 bits, every pattern within one bit of a codeword) with the last bit
    free. Each distinct fingerprint goes to every anchor within the covering
    radius plus that one bit, about 17 of 134 million, so near fingerprints
    meet at the anchor nearest to either of them and are compared only there.
    """
    checkpoint_root(documents.sparkSession)
    prints = fingerprints(documents).checkpoint()
    distinct = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    anchored = distinct.mapInArrow(_to_anchors, "anchor long, fingerprint long, id long")
    links = (
        anchored.repartition("anchor").sortWithinPartitions("anchor", "fingerprint").mapInArrow(_compare, "a long, b long")
    )
    groups = connected_components(links)
    labels = distinct.join(groups, "id", "left").select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id")
    )
    return prints.join(labels, "fingerprint", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def _syndromes(halves: np.ndarray) -> np.ndarray:
    """Exclusive or of the positions (1 to 31) of the set bits; zero for codewords. Bit 0 is free."""
    bits = np.unpackbits(halves.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.bitwise_xor.reduce(bits * np.arange(32, dtype=np.uint8), axis=1)


def _anchor_changes() -> list[np.ndarray]:
    """By syndrome, the bit changes of at most two bits that lead to an anchor."""
    patterns = [0] + [1 << i for i in range(32)] + [1 << i | 1 << j for i in range(32) for j in range(i)]
    patterns = np.array(patterns, np.uint32)
    syndromes = _syndromes(patterns)
    return [patterns[syndromes == s] for s in range(32)]


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    changes = _anchor_changes()
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        ids = batch.column(1).to_numpy()
        for half in (0, 1):
            halves = (prints >> np.uint64(32 * half)).astype(np.uint32)
            syndromes = _syndromes(halves)
            for s in range(32):
                rows = np.flatnonzero(syndromes == s)
                anchors = (halves[rows, None] ^ changes[s]).astype(np.int64) | half << 32
                n = len(changes[s])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchors.ravel(), prints[rows].view(np.int64).repeat(n), ids[rows].repeat(n))],
                    names=["anchor", "fingerprint", "id"],
                )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal anchors; a run may go on in the next batch."""
    held = [np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)]
    for batch in batches:
        anchors, prints, ids = (x.to_numpy() for x in batch.columns)
        rows = [np.concatenate(x) for x in zip(held, (anchors, prints.view(np.uint64), ids))]
        if not len(rows[0]):
            continue
        last = np.searchsorted(rows[0], rows[0][-1])
        yield _run_links(*(x[:last] for x in rows))
        held = [x[last:] for x in rows]
    yield _run_links(*held)


def _run_links(anchors: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    sizes = np.diff(starts, append=len(anchors))
    left, right = [], []
    small = np.repeat(sizes <= SMALL_RUN, sizes)
    places = np.flatnonzero(small)
    until = np.repeat(starts + sizes, sizes)
    for step in range(1, SMALL_RUN):
        places = places[places + step < until[places]]
        near = places[np.bitwise_count(prints[places] ^ prints[places + step]) <= MAX_BITS]
        left.append(ids[near])
        right.append(ids[near + step])
    for start, size in zip(starts[sizes > SMALL_RUN], sizes[sizes > SMALL_RUN]):
        group = slice(start, start + size)
        reached = _outwards(prints[group], ids[group])
        left.append(ids[group])
        right.append(reached)
    a, b = np.concatenate(left or [ids[:0]]), np.concatenate(right or [ids[:0]])
    return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])


def _outwards(prints: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each fingerprint an id of its connected group; a member is compared only with those not yet reached."""
    label = np.full(len(ids), -1, np.int64)
    rest = np.arange(len(ids))
    while len(rest):
        top, waiting, rest = ids[rest[0]], [rest[0]], rest[1:]
        label[waiting[0]] = top
        while waiting and len(rest):
            near = np.bitwise_count(prints[rest] ^ prints[waiting.pop()]) <= MAX_BITS
            waiting.extend(rest[near])
            label[rest[near]] = top
            rest = rest[~near]
    return label


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups of all documents."""
    return group_near_documents(read_table(spark, data_dir, "documents"))
