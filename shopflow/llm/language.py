"""Language identification with Kneser-Ney character models."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.batches import chunks, list_sums
from shopflow.sources.tables import read_table

ORDER = 4
DISCOUNT = 0.75
#: About so many labelled documents of each language are learned from.
SAMPLE_DOCUMENTS = 2000
#: Every so many-th sampled document calibrates the rejection instead.
CALIBRATION = 8
#: Documents are rejected beyond this many times the calibrated cross-entropy.
TOLERANCE = 2.0
#: Scored words that a task keeps; the store starts anew when it is full.
KEPT_WORDS = 200_000
#: Words that are scored at once; each takes about 2 KB for as long as that lasts.
BLOCK_WORDS = 4096
UNKNOWN = "und"
START, END = "\x02", "\x03"
LETTERS = re.compile(r"[^\W\d_]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


class CharacterModels:
    """Interpolated Kneser-Ney probabilities of characters in words, for several languages.

    ``grams`` and ``contexts`` hold a sorted hash array for each order. Beside
    each hash of a seen character run stands its interpolated log probability
    by language (not a number where a language lacks the run), beside that of
    a seen context the log weight that the next lower order gets.
    """

    def __init__(self, counts: list[dict[str, int]]):
        self.size = len(counts)
        alphabet = len({x for grams in counts for x in "".join(grams)}) + 1
        self.floor = -np.log(alphabet)
        fitted = [_interpolated(x, alphabet) for x in counts]
        self.grams = [_hash_array([x[0][order] for x in fitted], np.nan) for order in range(ORDER)]
        self.contexts = [_hash_array([x[1][order] for x in fitted], 0.0) for order in range(ORDER)]

    def log_probabilities(self, hashes: list[np.ndarray], places: np.ndarray) -> np.ndarray:
        """Natural log probability of each character by language, given the hashes of the runs of 1 to ORDER characters ending there."""
        found = np.full((len(places), self.size), self.floor)
        for order in range(ORDER):
            fits = np.flatnonzero(places >= max(order, 1))
            context = hashes[order - 1][fits - 1] if order else np.zeros(len(fits), np.uint64)
            seen = _lookup(self.grams[order], hashes[order][fits], np.nan)
            backed_off = found[fits] + _lookup(self.contexts[order], context, 0.0)
            found[fits] = np.where(np.isnan(seen), backed_off, seen)
        return found


def _interpolated(counts: dict[str, int], alphabet: int) -> tuple[list[dict[str, float]], list[dict[str, float]]]:
    """By order, the log probability of each seen run and the log weight of the lower order after each context."""
    probabilities, weights = [], []
    lower: dict[str, float] = {}
    for grams in _adjusted_counts(counts):
        total, kinds = defaultdict(float), defaultdict(int)
        for gram, n in grams.items():
            total[gram[:-1]] += n
            kinds[gram[:-1]] += 1
        weight = {x: DISCOUNT * kinds[x] / total[x] for x in total}
        lower = {x: (n - DISCOUNT) / total[x[:-1]] + weight[x[:-1]] * lower.get(x[1:], 1 / alphabet) for x, n in grams.items()}
        probabilities.append({x: float(np.log(p)) for x, p in lower.items()})
        weights.append({x: float(np.log(p)) for x, p in weight.items()})
    return probabilities, weights


def _adjusted_counts(counts: dict[str, int]) -> list[dict[str, int]]:
    """Counts by order: as seen for the longest runs and those at a word's start, else the number of different characters before."""
    orders: list[dict[str, int]] = [{} for _ in range(ORDER)]
    for gram, n in counts.items():
        orders[len(gram) - 1][gram] = n
    for order in range(ORDER - 1, 0, -1):
        for gram in orders[order]:
            shorter = gram[1:]
            orders[order - 1][shorter] = orders[order - 1].get(shorter, 0) + 1
    return orders


def _hash_array(by_language: list[dict[str, float]], missing: float) -> tuple[np.ndarray, np.ndarray]:
    grams = list(set().union(*by_language))
    keys = np.fromiter(map(_hash, grams), np.uint64, len(grams))
    order = np.argsort(keys)
    values = np.array([[x.get(gram, missing) for x in by_language] for gram in grams])
    return keys[order], values.reshape(len(grams), -1)[order]


def _hash(gram: str) -> int:
    value = 0
    for letter in gram:
        value = (value * int(_BASE) + ord(letter)) % (1 << 64)
    return value


def _lookup(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return np.where((table[0][at] == keys)[:, None], table[1][at], missing)


def word_scores(words: list[str], models: CharacterModels) -> np.ndarray:
    """Log probability of each word in each language, and in the last column its number of characters and end."""
    padded = [f"{START}{x}{END}" for x in words]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    places = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes = [codes]
    for order in range(1, ORDER):
        power = np.uint64(pow(int(_BASE), order, 1 << 64))
        longer = hashes[-1].copy()
        longer[order:] += codes[:-order] * power
        hashes.append(longer)
    scores = models.log_probabilities(hashes, places)
    scores[places == 0] = 0
    scores = np.column_stack([list_sums(scores, sizes), sizes - 1.0])
    scores[[not any(map(str.isalpha, x)) for x in words]] = 0
    return scores


class WordScorer:
    """Scores texts word by word and remembers a bounded number of words."""

    def __init__(self, models: CharacterModels):
        self.models = models
        self._forget()

    def _forget(self) -> None:
        self.index: defaultdict = defaultdict(count().__next__)
        self.scores = np.zeros((0, self.models.size + 1))

    def sums(self, lists: list[list[str]]) -> np.ndarray:
        """Sum of the word scores of each list."""
        if len(self.index) > KEPT_WORDS:
            self._forget()
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        numbers = np.fromiter(map(self.index.__getitem__, chain.from_iterable(lists)), np.int64, int(lengths.sum()))
        if new := list(islice(self.index, len(self.scores), None)):
            blocks = (new[start : start + BLOCK_WORDS] for start in range(0, len(new), BLOCK_WORDS))
            self.scores = np.concatenate([self.scores, *(word_scores(words, self.models) for words in blocks)])
        return list_sums(self.scores[numbers], lengths)


class LanguageModels:
    """Character models of ``languages``, and the cross-entropy up to which a text counts as in one of them."""

    def __init__(self, languages: list[str], counts: list[dict[str, int]], limit: float = float("inf")):
        self.languages, self.limit = languages, limit
        self.models = CharacterModels(counts) if languages else None


def learn_languages(labelled: DataFrame) -> LanguageModels:
    """Learn from ``text`` and ``lang`` of labelled documents (``doc_id`` only spreads the sample).

    A bounded hash-chosen sample of each language is used. Character runs are
    counted in Spark; only their counts reach the driver. Rows without a
    language or text teach nothing; without any labelled row the models are
    empty and every document is of unknown language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    known = {row.lang: row.n for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not known:
        return LanguageModels([], [])
    share = F.create_map(*(F.lit(x) for lang, n in known.items() for x in (lang, SAMPLE_DOCUMENTS / n)))
    sample = labelled.where(draw < F.element_at(share, F.col("lang")))
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CALIBRATION)) == 0
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    words = sample.where(~calibrates).select("lang", word.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    padded = words.select("lang", "n", F.concat(F.lit(START), "word", F.lit(END)).alias("word"))
    grams = (
        padded.select("lang", "n", "word", F.explode(F.expr("sequence(2, length(word))")).alias("end"))
        .select("lang", "n", F.expr(f"substring(word, greatest(1, end - {ORDER - 1}), least(end, {ORDER}))").alias("gram"))
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ).toPandas()
    languages = sorted(set(grams["lang"]))
    if not languages:
        return LanguageModels([], [])
    counts = {lang: dict(zip(x["gram"], x["n"].tolist())) for lang, x in grams.groupby("lang")}
    found = LanguageModels(languages, [counts[lang] for lang in languages])
    usual = identify_languages(sample.where(calibrates), found).agg(F.percentile_approx("cross_entropy", 0.99, 1000)).first()[0]
    if usual is not None:
        found.limit = TOLERANCE * usual
    return found


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """The language of each whole text, by the lowest cross-entropy per character.

    Returns per row of ``documents``: ``doc_id``, ``language`` (``und`` for a
    null text or one without letters), ``confidence`` (the language's posterior
    probability, 0 for ``und``), ``cross_entropy`` (bits per character, null
    for ``und``) and ``accepted`` (false for ``und`` and for texts that fit no
    known language). Equal entropies go to the first language by code point.
    """
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: _identify(batches, models),
        "doc_id long, language string, confidence double, cross_entropy double, accepted boolean",
    )


def keep_known_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """The rows of ``documents``, with all columns, whose text ``identify_languages`` accepts."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(models)
        for batch in batches:
            for part in chunks(batch, "text"):
                yield part.filter(judge(part.column("text"))[-1])

    return documents.mapInArrow(keep, documents.schema)


class _Judge:
    """Gives language, confidence, cross-entropy and acceptance of each text in an array."""

    def __init__(self, models: LanguageModels):
        self.limit, self.names = models.limit, np.array([*models.languages, UNKNOWN], object)
        self.scorer = WordScorer(models.models) if models.languages else None

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        lists = [LETTERS.findall(text.lower()) if text else [] for text in texts.to_pylist()]
        sums = self.scorer.sums(lists) if self.scorer else np.zeros((len(lists), 2))
        fits, size = sums[:, :-1], sums[:, -1]
        known = size > 0
        top = fits.max(axis=1)
        entropy = -top / np.maximum(size, 1) / np.log(2)
        confidence = 1 / np.exp(fits - top[:, None]).sum(axis=1)
        return [
            pa.array(self.names[np.where(known, fits.argmax(axis=1), -1)], pa.string()),
            pa.array(np.where(known, confidence, 0)), pa.array(entropy, mask=~known), pa.array(known & (entropy <= self.limit)),
        ]


def _identify(batches: Iterator[pa.RecordBatch], models: LanguageModels) -> Iterator[pa.RecordBatch]:
    judge = _Judge(models)
    for batch in batches:
        for part in chunks(batch, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *judge(part.column(1))], names=["doc_id", "language", "confidence", "cross_entropy", "accepted"]
            )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the others are held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = learn_languages(documents.where(~held_out))
    return identify_languages(documents, models).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score"),
        "cross_entropy", "accepted",
    )
