"""Scoring texts with a hashed maximum-entropy language model."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.batches import chunks, list_sums, lower_words, split_texts
from shopflow.session import checkpoint_root
from shopflow.sources.tables import read_table

CLASSES = 32
#: Places within a class. The most frequent words of a class have one each, the others share the rest.
SLOTS = 32
OWN_SLOTS = 24
#: The training documents are split over so many rounds; weights are merged after each.
ROUNDS = 2
RATE = 0.5
STEP_TOKENS = 1 << 13
#: Counts of at most so many of the most frequent tokens travel to the tasks; the others are joined.
HEAD_TOKENS = 1 << 20
PARTS = 64
HELD_WORDS = 500_000
#: Stands for a text's end, and for what comes before its start; no word is empty.
END = b""
_MIX = np.uint64(0x9E3779B97F4A7C15)


def token_hash(token: bytes) -> int:
    """A token's 64-bit id; two tokens of one corpus share it with a chance of about n * n / 4e19."""
    return xxhash.xxh64_intdigest(token)


def token_places(tokens: Collection[bytes]) -> np.ndarray:
    """Shared places of tokens, ``class * SLOTS + slot``: by their last and first letters, which also places words never seen."""
    lasts = np.fromiter((zlib.crc32(x[-2:]) for x in tokens), np.int64, len(tokens))
    firsts = np.fromiter((zlib.crc32(x[:2]) for x in tokens), np.int64, len(tokens))
    groups = np.where(np.fromiter(map(bool, tokens), bool, len(tokens)), 1 + lasts % (CLASSES - 1), 0)
    return groups * SLOTS + OWN_SLOTS + firsts % (SLOTS - OWN_SLOTS)


def token_place(token: bytes) -> int:
    """Shared place of one token."""
    return int(token_places([token])[0])


def count_tokens(texts: DataFrame) -> DataFrame:
    """``token`` (hash), ``place`` and ``n`` for every token of ``text``: words with A-Z lower-cased, and one end per text."""
    return texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(
        _count, "token long, place int, n long"
    ).groupBy("token", "place").agg(F.sum("n").alias("n"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        columns = (np.fromiter(map(token_hash, counts), np.uint64, len(counts)).view(np.int64),
                   token_places(counts).astype(np.int32),
                   np.fromiter(counts.values(), np.int64, len(counts)))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["token", "place", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for part in chunks(batch, "text"):
            for text in part.column(0).to_pylist():
                counts.update(lower_words(text))
                counts[END] += 1
            if len(counts) > HELD_WORDS:
                yield rows()
                counts.clear()
    if counts:
        yield rows()


class Vocabulary(NamedTuple):
    """How the tokens are laid out in classes and slots."""

    #: Hashes of the tokens with a slot of their own, in order, and their places.
    own: np.ndarray
    places: np.ndarray
    #: By place: counts plus one of its tokens, and one for words never seen in shared places.
    totals: np.ndarray

    def base(self) -> np.ndarray:
        """Logarithm of each class's share (first row), and of each slot's share of its class."""
        slots = np.maximum(self.totals.reshape(CLASSES, SLOTS), 1e-9)
        classes = slots.sum(axis=1)
        return np.log(np.vstack([classes / classes.sum(), slots / classes[:, None]])).astype(np.float32)


def lay_out(counts: DataFrame) -> Vocabulary:
    """Give the most frequent tokens of each class slots of their own; only these and one row per place are collected."""
    group = F.floor(F.col("place") / SLOTS).cast("int")
    first = Window.partitionBy("group").orderBy(F.desc("n"), "token")
    ranked = counts.withColumn("group", group).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= OWN_SLOTS).collect()
    totals = np.zeros((CLASSES, SLOTS))
    totals[:, OWN_SLOTS:] = 1
    totals = totals.ravel()
    for row in counts.groupBy("place").agg((F.sum("n") + F.count("*")).alias("total")).collect():
        totals[row.place] += row.total
    for row in ranked:
        totals[row.place] -= row.n + 1
        totals[row.group * SLOTS + row["rank"] - 1] = row.n + 1
    own = np.array([x.token for x in ranked], np.int64).view(np.uint64)
    order = np.argsort(own)
    return Vocabulary(own[order], np.array([x.group * SLOTS + x["rank"] - 1 for x in ranked], np.int64)[order], totals)


def _found(sorted_hashes: np.ndarray, values: np.ndarray, hashes: np.ndarray, otherwise: np.ndarray | int) -> np.ndarray:
    if not len(sorted_hashes):
        return np.broadcast_to(np.int64(otherwise), len(hashes)) if np.isscalar(otherwise) else otherwise
    at = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
    return np.where(sorted_hashes[at] == hashes, values[at], otherwise)


class _Contexts:
    """Tokens of a batch of texts as arrays: place of each token, and each text's number of tokens."""

    def __init__(self, texts: pa.Array, words: Vocabulary):
        numbers, lengths, distinct = split_texts(pc.ascii_lower(texts.view(pa.string())).view(pa.binary()))
        if END not in distinct:
            distinct.append(END)
        self.numbers, self.lengths = np.insert(numbers, np.cumsum(lengths), distinct.index(END)), lengths + 1
        self.hashes = np.fromiter(map(token_hash, distinct), np.uint64, len(distinct))
        self.places = _found(words.own, words.places, self.hashes, token_places(distinct))[self.numbers]
        self.since = np.arange(len(self.numbers)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)

    def decisions(self, start: int, stop: int, n_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Two choices for each token from ``start`` to ``stop``: first all classes, then all slots within them.

        Returns the rows of weights that bear on each choice (by the place of
        the word before, of the one before that, and of both), the node where
        it is made, and what was chosen.
        """
        at = np.arange(start, stop)
        before, skipped = (np.where(self.since[start:stop] < d, 0, self.places[at - d]) for d in (1, 2))
        size = CLASSES * SLOTS
        contexts = np.stack([before, size + skipped, (2 + before) * size + skipped])
        classes, slots = np.divmod(self.places[start:stop], SLOTS)
        nodes = np.concatenate([np.zeros(stop - start, np.int64), 1 + classes])
        keys = (np.tile(contexts, 2) * (CLASSES + 1) + nodes).astype(np.uint64) * _MIX
        return (keys >> np.uint64(65 - n_features.bit_length())).astype(np.int64), nodes, np.concatenate([classes, slots])


def _chances(weights: np.ndarray, base: np.ndarray, features: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Softmax over the classes or slots of each choice."""
    scores = base.take(nodes, axis=0)
    for row in features:
        scores += weights.take(row, axis=0)
    np.minimum(scores, 60, out=scores)
    np.exp(scores, out=scores)
    scores /= (scores @ np.ones(scores.shape[1], np.float32))[:, None]
    return scores


def _learn(batches: Iterator[pa.RecordBatch], before: np.ndarray, words: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Gradient steps over this task's texts; gives the changes of the weights, times how often each feature was seen."""
    weights, seen, base = before.copy(), np.zeros(len(before), np.float32), words.base()
    place = np.zeros(len(before), np.int64)
    for batch in batches:
        for part in chunks(batch, "text"):
            texts = _Contexts(part.column(0), words)
            for start in range(0, len(texts.numbers), STEP_TOKENS):
                features, nodes, chosen = texts.decisions(start, min(start + STEP_TOKENS, len(texts.numbers)), len(weights))
                gradient = -_chances(weights, base, features, nodes)
                gradient[np.arange(len(chosen)), chosen] += 1
                columns = gradient.T.astype(np.float64, order="C")  # bincount sums in double precision
                order = np.arange(len(chosen))
                for row in features:
                    place[row] = order
                    rows = row[place[row] == order]  # each feature once
                    place[rows] = order[: len(rows)]
                    index = place[row]
                    seen[rows] += np.bincount(index)
                    moves = np.array([np.bincount(index, x) for x in columns], np.float32)
                    moves *= RATE / np.sqrt(1 + seen[rows])
                    weights[rows] += moves.T
    if seen.any():
        for i, rows in enumerate(np.array_split(np.arange(len(weights)), PARTS)):
            sums = np.column_stack([(weights[rows] - before[rows]) * seen[rows, None], seen[rows]])
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([sums.astype(np.float32).tobytes()])], names=["part", "sums"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = np.frombuffer(sums.as_buffer(), np.float32).astype(np.float64)
            totals[part] = totals[part] + values if part in totals else values
    for part, values in totals.items():
        values = values.reshape(-1, SLOTS + 1)
        moves = values[:, :-1] / np.maximum(values[:, -1:], 1)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([moves.astype(np.float32).tobytes()])], names=["part", "moves"])


def feature_rows(n_tokens: int) -> int:
    """Rows of the hashed feature table: about eight times the square root of the corpus size, as vocabularies grow.

    A power of two from 2^14 up to 2^20 (128 MB), which every task can hold.
    """
    return 1 << min(max(round(np.log2(n_tokens + 1) / 2) + 3, 14), 20)


def learn_weights(texts: DataFrame, words: Vocabulary, n_features: int) -> np.ndarray:
    """Fit the weights of the features to all of ``text`` by distributed gradient updates.

    Without any weights every class and slot has its share of the counts. In
    each round every task starts from the shared weights, takes gradient
    steps over its own share of the texts, and the changes are averaged by how
    often each feature was seen.
    """
    texts = texts.select(F.col("text").cast("binary").alias("text"))
    weights = np.zeros((n_features, SLOTS), np.float32)
    for turn in range(ROUNDS):
        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        learned = share.mapInArrow(lambda batches, w=weights: _learn(batches, w, words), "part int, sums binary")
        moves = {x.part: x.moves for x in learned.repartition(PARTS, "part").mapInArrow(_average, "part int, moves binary").collect()}
        weights = weights.copy()
        for i, rows in enumerate(np.array_split(np.arange(n_features), PARTS)):
            if i in moves:
                weights[rows] += np.frombuffer(moves[i], np.float32).reshape(len(rows), -1)
    return weights


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under a model learned from the texts in ``training``.

    A token's probability is that of its class times that of its slot within
    the class, both given hashed features of the two words before it. Frequent
    words have a slot each; the others share slots by their first letters, and
    have their share (count plus one) of it.
    Returns per row of ``documents``: ``doc_id``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (by token counts alone) and ``score``. Null texts are empty
    ones, which have just an end; with no training rows every token is unknown.

    Counts of the most frequent tokens, a bounded number, travel to the tasks;
    each text's other tokens are looked up by a join on the token.
    """
    checkpoint_root(documents.sparkSession)
    counts = count_tokens(training).checkpoint()
    bits = F.floor(F.log2("n")).cast("int").alias("bits")
    sizes = {x.bits: x.tokens for x in counts.groupBy(bits).agg(F.count("*").alias("tokens")).collect()}
    least = next((b for b in range(64) if sum(n for x, n in sizes.items() if x >= b) <= HEAD_TOKENS))
    n, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = counts.where(F.col("n") >= 1 << least).select("token", "n").toArrow()
    tokens = head["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    head = tokens[order], head["n"].to_numpy()[order]
    words = lay_out(counts)
    weights = learn_weights(training, words, feature_rows(n))

    scored = documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        lambda batches: _score(batches, weights, words, head),
        "doc_id long, n_tokens long, n_known long, log_counts double, log_places double, others array<struct<token: long, times: long>>",
    ).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    found = (
        scored.select("row", F.inline("others")).join(counts.where(F.col("n") < 1 << least), "token")
        .groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"))
    )
    log_counts = F.col("log_counts") + F.coalesce("logs", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(n + distinct + 1))).alias("base_score"),
        (log_counts + F.col("log_places")).alias("score"),
    )


def _score(batches, weights, words, head) -> Iterator[pa.RecordBatch]:
    base, log_totals = words.base(), np.log10(np.maximum(words.totals, 1e-9))
    for batch in batches:
        for part in chunks(batch, "text"):
            texts = _Contexts(part.column(1), words)
            logs = np.empty(len(texts.numbers))
            for start in range(0, len(logs), STEP_TOKENS):
                stop = min(start + STEP_TOKENS, len(logs))
                features, nodes, chosen = texts.decisions(start, stop, len(weights))
                chances = _chances(weights, base, features, nodes)[np.arange(len(chosen)), chosen]
                logs[start:stop] = np.log10(np.maximum(chances, 1e-30)).reshape(2, -1).sum(axis=0)
            counts = _found(*head, texts.hashes, 0)
            known = (counts > 0)[texts.numbers]
            sums = list_sums(np.column_stack([known, np.log10(counts + 1.0)[texts.numbers], logs - log_totals[texts.places]]), texts.lengths)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(texts.lengths), pa.array(np.rint(sums[:, 0]).astype(np.int64)),
                 pa.array(sums[:, 1]), pa.array(sums[:, 2]), _others(texts, known)],
                names=["doc_id", "n_tokens", "n_known", "log_counts", "log_places", "others"],
            )


def _others(texts: _Contexts, known: np.ndarray) -> pa.Array:
    """By text, its tokens without a known count and how often each occurs."""
    owner = np.repeat(np.arange(len(texts.lengths)), texts.lengths)[~known]
    pairs, times = np.unique(owner * len(texts.hashes) + texts.numbers[~known], return_counts=True)
    owner, number = np.divmod(pairs, max(len(texts.hashes), 1))
    offsets = np.searchsorted(owner, np.arange(len(texts.lengths) + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(
        [pa.array(texts.hashes[number].view(np.int64)), pa.array(times.astype(np.int64))], names=["token", "times"]
    )
    return pa.ListArray.from_arrays(pa.array(offsets), structs)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents under a model learned from six sevenths of them; the others are held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(documents, documents.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
