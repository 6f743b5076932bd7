"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root
from shopflow.sources.tables import read_table

#: Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words in the mix, as a share of all words.
TOTAL = 1.5
#: No source, and so no document, is repeated more often than this.
MOST_REPEATS = 2
#: Seeds tried per source; the one whose words come nearest to the target is taken.
SEEDS = 16
#: Up to so many sources, their rates are sent to every task; beyond, they are joined.
SENT_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, r"[ \x09-\x0D]+"))).otherwise(0).cast("long")


def source_rates(sizes: DataFrame) -> DataFrame:
    """Target words and repetition rate of each source: ``source``, ``source_size``, ``target``, ``rate`` and ``seed``.

    ``sizes`` has ``doc_id``, ``source`` and ``size``. The sources share
    ``TOTAL`` times all words by weight; where a target would exceed
    ``MOST_REPEATS`` times the source's words it stops there, and the excess
    is shared among the others again until none is above. A null source is a
    source of its own and the last in order; a source without words gets none.
    """
    ordered = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(ordered) - 1) % len(WEIGHTS) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    # Sources reach their limit in the order of limit by weight. The first that stays below it sets the level for the rest.
    limit = MOST_REPEATS * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    left = TOTAL * F.sum("source_size").over(everything) - (F.sum(limit).over(filling) - limit)
    open_weight = F.sum("weight").over(everything) - (F.sum("weight").over(filling) - F.col("weight"))
    level = F.col("left") / F.col("open_weight")
    targets = (
        sources.withColumns({"left": left, "open_weight": open_weight})
        .withColumn("level", F.when(level < limit / F.col("weight"), level))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit).cast("double"))
        .select("source", "source_size", "target", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate"))
    ).checkpoint()
    taken = [F.sum(F.col("size") * copies(F.col("rate"), F.lit(seed))) for seed in range(SEEDS)]
    distance = [F.struct(F.abs(x - F.first("target")), F.lit(seed).alias("seed")) for seed, x in enumerate(taken)]
    seeds = _with_rates(sizes, targets).groupBy("source").agg(F.least(*distance)["seed"].alias("seed"))
    return targets.join(seeds, targets["source"].eqNullSafe(seeds["source"])).drop(seeds["source"]).checkpoint()


def copies(rate: Column, seed: Column) -> Column:
    """How often a document is taken: the whole part of the rate, and once more with the chance of the rest."""
    draw = F.pmod(F.xxhash64("doc_id", seed), F.lit(1 << 40)) / (1 << 40)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    rates = rates.withColumnRenamed("source", "_rated_source")
    if rates.count() <= SENT_SOURCES:
        rates = F.broadcast(rates)
    return rows.join(rates, rows["source"].eqNullSafe(rates["_rated_source"])).drop("_rated_source")


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words of every document."""
    checkpoint_root(documents.sparkSession)
    return documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()


def plan_mix(documents: DataFrame) -> DataFrame:
    """What the mix takes of each document.

    Per row of ``documents`` (``doc_id``, ``source``, ``text``): ``doc_id``,
    ``size``, ``source_size``, ``target`` and ``taken`` (words, repeats
    counted). Draws depend on the doc_id alone, so reruns agree and rows that
    repeat an id share its draw.
    """
    sizes = document_sizes(documents)
    return _with_rates(sizes, source_rates(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("rate"), F.col("seed"))).alias("taken")
    )


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus: each document with all its columns, as often as the mix takes it."""
    rates = source_rates(document_sizes(documents)).select(F.col("source"), F.struct("rate", "seed").alias("_mix"))
    repeats = F.explode(F.array_repeat(F.lit(1), copies(F.col("_mix.rate"), F.col("_mix.seed")))).alias("_copy")
    rows = documents.select("doc_id", "source", F.struct("*").alias("_row"))  # keeps the columns' names apart from those used here
    return _with_rates(rows, rates).select("_row", repeats).select("_row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of every document in a mix of all sources."""
    return plan_mix(read_table(spark, data_dir, "documents"))
