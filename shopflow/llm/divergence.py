"""How the words of each source differ from those of its language and of the language's other sources."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.batches import chunks
from shopflow.session import new_workspace
from shopflow.sources.tables import read_table

#: Documents of a language that a term must occur in.
MIN_DOCUMENTS = 3
#: Terms reported per source.
TOP_TERMS = 200
#: Terms and counts that a task folds together before it hands them on.
KEPT_ENTRIES = 500_000
#: Terms whose probabilities are laid out for all sources at once, times the sources.
BLOCK_CELLS = 1 << 20

#: Letters A-Z in lower case, a-z and all bytes beyond ASCII as they are, everything else a blank.
_FOLD = bytes(x + 32 if 65 <= x <= 90 else x if 97 <= x <= 122 or x > 127 else 32 for x in range(256))
_STRIPES = "lang string, term binary, documents long, sources array<string>, counts array<long>"


def term_stripes(documents: DataFrame) -> DataFrame:
    """One row per language and term: the documents that hold it, and how often it occurs in each source.

    Each task folds whole documents into one stripe per term and hands the
    stripes on when it holds too many. They are then sorted by term, and the
    stripes of a term are added up as they pass by, so a frequent term costs
    one row per task. ``documents`` has ``lang``, ``source`` and ``text``;
    nulls count as empty.
    """
    columns = [F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source")]
    stripes = documents.select(*columns, F.col("text").cast("binary").alias("text")).mapInArrow(_fold_documents, _STRIPES)
    by_term = stripes.repartition("lang", "term").sortWithinPartitions("lang", "term")
    return by_term.mapInArrow(_merge_stripes, _STRIPES)


def _fold_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    holding: defaultdict[str, Counter] = defaultdict(Counter)  # language: documents per term
    occurring: defaultdict[str, defaultdict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))
    for batch in batches:
        for part in chunks(batch, "text"):
            for lang, source, text in zip(*(part[x].to_pylist() for x in ("lang", "source", "text"))):
                terms = text.translate(_FOLD).split() if text else []
                occurring[lang][source].update(terms)
                holding[lang].update(set(terms))
            if sum(len(x) for by_source in occurring.values() for x in by_source.values()) > KEPT_ENTRIES:
                yield from _stripes(holding, occurring)
                holding.clear()
                occurring.clear()
    yield from _stripes(holding, occurring)


def _stripes(holding: dict[str, Counter], occurring: dict[str, dict[str, Counter]]) -> Iterator[pa.RecordBatch]:
    for lang, documents in holding.items():
        if not documents:
            continue
        rows = {term: row for row, term in enumerate(documents)}
        by_source = list(occurring[lang].values())
        lengths = [len(x) for x in by_source]
        row = np.fromiter((rows[term] for x in by_source for term in x), np.int64, sum(lengths))
        counts = np.fromiter((n for x in by_source for n in x.values()), np.int64, sum(lengths))
        source = np.repeat(np.arange(len(lengths)), lengths)
        yield _stripe_batch(
            pa.array([lang] * len(rows), pa.string()), pa.array(list(rows), pa.binary()),
            np.fromiter(documents.values(), np.int64, len(rows)), pa.array(list(occurring[lang]), pa.string()), row, source, counts,
        )


def _stripe_batch(lang, term, documents, names: pa.Array, row: np.ndarray, source: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Stripes from single counts: ``counts[i]`` belongs to the term at ``row[i]`` and the source ``names[source[i]]``."""
    order = np.lexsort((source, row))
    first = np.flatnonzero(np.diff(row[order] * len(names) + source[order], prepend=-1))
    counts = np.add.reduceat(counts[order], first) if len(first) else counts
    row, source = row[order][first], source[order][first]
    offsets = pa.array(np.searchsorted(row, np.arange(len(term) + 1)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, x) for x in (names.take(pa.array(source)), pa.array(counts, pa.int64()))]
    return pa.RecordBatch.from_arrays([lang, term, pa.array(documents, pa.int64()), *lists], ["lang", "term", "documents", "sources", "counts"])


def _merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the stripes of each term, which follow one another. The last term of a batch may go on in the next one."""
    held = None
    for batch in batches:
        if batch.num_rows:
            merged = _merged(pa.concat_batches([held, batch]) if held else batch)
            yield merged.slice(0, merged.num_rows - 1)
            held = merged.slice(merged.num_rows - 1)
    if held:
        yield held


def _merged(batch: pa.RecordBatch) -> pa.RecordBatch:
    lang, term = batch["lang"], batch["term"]
    new = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1])).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate([[True], new]))
    sources = batch["sources"].flatten().dictionary_encode()
    row = np.repeat(np.cumsum(np.concatenate([[0], new])), batch["sources"].value_lengths().to_numpy())
    return _stripe_batch(
        lang.take(pa.array(first)), term.take(pa.array(first)), np.add.reduceat(batch["documents"].to_numpy(), first),
        sources.dictionary, row.astype(np.int64), sources.indices.to_numpy().astype(np.int64), batch["counts"].flatten().to_numpy(),
    )


def _probability(counts: np.ndarray, total, terms):
    """1 + floor(10^9 * (count + 1) / (total + terms)) in whole numbers; exact for up to 2 * 10^14 occurrences."""
    whole, rest = np.divmod((counts + 1) * 31_250, total + terms)
    return 1 + whole * 32_000 + rest * 32_000 // (total + terms)


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class _Language:
    """The sources of a language by number, with their occurrences of kept terms, and the number of these terms."""

    def __init__(self, rows: list):
        self.sources = pa.array([x.source for x in rows], pa.string())
        self.totals = np.array([x.total for x in rows], np.int64)
        self.terms = rows[0].terms
        self.absent = _probability(np.zeros(len(rows), np.int64), self.totals, self.terms) if self.terms else None

    def entries(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, source number and count of every count in a batch of stripes."""
        row = np.repeat(np.arange(batch.num_rows), batch["sources"].value_lengths().to_numpy())
        source = pc.index_in(batch["sources"].flatten(), self.sources).to_numpy()
        return row, source, batch["counts"].flatten().to_numpy()


def _by_language(batch: pa.RecordBatch, languages: dict[str, _Language], cells: int = BLOCK_CELLS) -> Iterator[tuple[str, _Language, pa.RecordBatch]]:
    """Cut a batch where its language changes, and so that terms times sources stay below ``cells``."""
    runs = pc.run_end_encode(batch["lang"])
    start = 0
    for end, lang in zip(runs.run_ends.to_pylist(), runs.values.to_pylist()):
        language = languages[lang]
        step = max(1, cells // len(language.totals))
        for at in range(start, end, step):
            yield lang, language, batch.slice(at, min(step, end - at))
        start = end


def compare_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source is from the others of its language, and by which terms it stands out.

    A term is a run of letters A-Z (in any case) and characters beyond ASCII.
    A language keeps the terms that ``min_documents`` of its documents hold. A
    source's probability of a kept term is its share of the source's kept
    terms, with one occurrence added for each, in thousand millionths. Two
    probabilities p and q differ by (p - q)^2 / q, in whole numbers.

    Rows: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has a row for every other source of the language: the sum of
    the differences over all its terms, 0 if it keeps none. Part ``term`` has
    the ``top_terms`` terms that the source uses most beyond its language.
    ``documents`` has ``lang``, ``source`` and ``text``; nulls count as empty.

    The sources of each language go to every task. They are few: the result
    itself has a row for each pair of them.
    """
    spark = documents.sparkSession
    path = f"{new_workspace(spark, 'divergence')}/stripes"
    term_stripes(documents).where(F.col("documents") >= min_documents).write.parquet(path)
    stripes = spark.read.parquet(path)

    counts = stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("x"))
    totals = counts.groupBy("lang", F.col("x.sources").alias("source")).agg(F.sum("x.counts").alias("total"))
    terms = stripes.groupBy("lang").agg(F.count("*").alias("terms"))
    sources = documents.select(*(F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source"))).distinct()
    sources = sources.join(totals, ["lang", "source"], "left").join(terms, "lang", "left").fillna(0, ["total", "terms"])
    by_language = defaultdict(list)
    for row in sources.collect():
        by_language[row.lang].append(row)
    languages = {lang: _Language(rows) for lang, rows in by_language.items()}

    def term_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, language, part in _by_language(batch, languages):
                row, source, counts = language.entries(part)
                everywhere = np.zeros(part.num_rows, np.int64)
                np.add.at(everywhere, row, counts)
                p = _probability(counts, language.totals[source], language.terms)
                q = _probability(everywhere, language.totals.sum(), language.terms)[row]
                more = np.flatnonzero(p > q)
                columns = [language.sources.take(pa.array(source[more])), part["term"].take(pa.array(row[more])), pa.array(_difference(p, q)[more])]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(more), pa.string()), *columns], ["lang", "source", "item", "value"])

    def pair_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(x.totals),) * 2, np.int64) for lang, x in languages.items() if x.terms}
        for batch in batches:
            for lang, language, part in _by_language(batch, languages):
                sums[lang] += _pair_differences(language, *language.entries(part), part.num_rows)
        for lang, values in sums.items():
            names, n = languages[lang].sources, len(values)
            source, other = np.divmod(np.flatnonzero(~np.eye(n, dtype=bool)), n)
            columns = [pa.array([lang] * len(source), pa.string()), names.take(pa.array(source)), names.take(pa.array(other))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(values[source, other])], ["lang", "source", "item", "value"])

    found = stripes.select("lang", "term", "sources", "counts").mapInArrow(term_values, "lang string, source string, item binary, value long")
    found = found.withColumn("item", F.col("item").cast("string")).select("lang", "source", F.lit("term").alias("part"), "item", "value")
    partial = stripes.select("lang", "sources", "counts").mapInArrow(pair_values, "lang string, source string, item string, value long")
    known = sources.select("lang", "source")
    pairs = (
        known.join(known.withColumnRenamed("source", "item"), "lang").where("source <> item")
        .join(partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(found.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def _pair_differences(language: _Language, row: np.ndarray, source: np.ndarray, counts: np.ndarray, terms: int) -> np.ndarray:
    """Differences between all pairs of sources, summed over ``terms`` terms.

    Where neither source has a term, their difference is always the same. It
    is counted for all terms at first, and put right where one has the term.
    """
    p = _probability(counts, language.totals[source], language.terms)
    absent = language.absent
    constant = _difference(absent[:, None], absent)
    sums = constant * terms
    present = np.zeros((terms, len(absent)), bool)
    of_term = np.tile(absent, (terms, 1))
    present[row, source], of_term[row, source] = True, p
    for x in np.unique(source):
        mine = source == x
        others = of_term[row[mine]]
        sums[x] += (_difference(p[mine, None], others) - constant[x]).sum(axis=0)
        as_other = np.where(present[row[mine]], 0, _difference(absent, p[mine, None]) - constant[:, x])
        sums[:, x] += as_other.sum(axis=0)
    return sums


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison of all sources in the documents of a data folder."""
    return compare_sources(read_table(spark, data_dir, "documents"))
