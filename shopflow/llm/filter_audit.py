"""What each quality filter removes, for every order in which the filters could run."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.sources.tables import read_table

#: The filters by letter: too few words, repetitive, many capitals, odd symbols, copies.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"

_MEASURES = ("removed", "good_lost", "toxic_lost")


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as bits from 1; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # An empty text gives one empty word here, which fails the same filters as no word.
    words = F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), r"[ \x09-\x0D]+")
    fails = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.length(text),
        text.rlike(SYMBOLS),
    ]
    return sum((x.cast("int") * (1 << i) for i, x in enumerate(fails)), F.lit(0))


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (source, null as empty) and ``mask`` of failed filters, with the good and the toxic among them.

    Filter E fails copies: documents with the text of one with a smaller id. A
    row without an id is the last of its copies. Copies are counted per text
    and part first, so a text that most documents share is one row per task.
    """
    marks = labels.groupBy("doc_id").agg(*(F.max(F.col(x) == 1).cast("int").alias(y) for x, y in (("quality", "good"), ("toxic", "toxic"))))
    texts = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text_failures(F.col("text")).alias("mask"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"),
    )
    sums = [F.count("*").alias("removed"), *(F.coalesce(F.sum(x), F.lit(0)).alias(f"{x}_lost") for x in ("good", "toxic"))]
    rows = texts.join(marks, "doc_id", "left").groupBy("doc_id", "part", "mask", "digest").agg(*sums)
    oldest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *_MEASURES))
    groups = rows.groupBy("digest", "part", "mask").agg(*(F.sum(x).alias(x) for x in _MEASURES), oldest.alias("oldest"))
    first = F.min("oldest.doc_id").over(Window.partitionBy("digest"))
    kept = F.when(F.col("oldest.doc_id").eqNullSafe(F.col("first")), F.lit(1)).otherwise(0)
    copy = 1 << FILTERS.index("E")
    split = F.explode(F.array(
        F.struct("mask", *((F.col(f"oldest.{x}") * kept).alias(x) for x in _MEASURES)),
        F.struct((F.col("mask") + copy).alias("mask"), *((F.col(x) - F.col(f"oldest.{x}") * kept).alias(x) for x in _MEASURES)),
    ))
    return (
        groups.withColumn("first", first).select("part", split.alias("x")).groupBy("part", "x.mask")
        .agg(*(F.sum(f"x.{x}").alias(x) for x in _MEASURES))
    )


def removal_intervals(filters: int) -> Iterator[tuple[int, int, int, int]]:
    """Where documents are removed, as ``mask``, ``step``, ``start`` and ``end``.

    Orders are numbered lexicographically, so those that begin alike follow
    one another. A document goes at the step of the first filter in the order
    that is in its mask: for each beginning that ends in such a filter, in all
    orders from ``start`` to before ``end``.
    """
    for step in range(1, filters + 1):
        for beginning in permutations(range(filters), step):
            smaller_left = [x - sum(y < x for y in beginning[:i]) for i, x in enumerate(beginning)]
            start = sum(x * factorial(filters - 1 - i) for i, x in enumerate(smaller_left))
            earlier = sum(1 << x for x in beginning[:-1])
            for mask in range(1 << filters):
                if mask >> beginning[-1] & 1 and not mask & earlier:
                    yield mask, step, start, start + factorial(filters - step)


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter removes at every step of every order, from the documents per ``part`` and ``mask``.

    The removals of a mask are added where an interval of orders starts and
    taken off where it ends; running sums over the orders give the totals.
    Returns per ``part``, ``filter_order`` and ``step``: ``kept`` after it,
    ``removed`` by it, ``redundant`` (failing it, but removed before),
    ``unique_fails`` (failing no other), ``good_lost``, ``toxic_lost`` and
    ``shapley`` (what the filter removes in all orders together).
    """
    spark, orders = counts.sparkSession, ["".join(x) for x in permutations(filters)]
    intervals = spark.createDataFrame(list(removal_intervals(len(filters))), "mask int, step int, start int, end int")
    names = [(rank, step + 1, order, order[step]) for rank, order in enumerate(orders) for step in range(len(filters))]
    steps = spark.createDataFrame(names, "rank int, step int, filter_order string, filter string")
    counts = counts.select("part", F.col("mask").cast("int"), *_MEASURES)

    ends = F.explode(F.array(*(F.struct(F.col(at).alias("rank"), *((sign * F.col(x)).alias(x) for x in _MEASURES)) for at, sign in (("start", 1), ("end", -1)))))
    changes = counts.join(F.broadcast(intervals), "mask").select("part", "step", ends.alias("x")).select("part", "step", "x.*")
    parts = counts.select("part").distinct().withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    ranks = F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank")
    nothing = parts.select("part", "step", ranks, *(F.lit(0).cast("long").alias(x) for x in _MEASURES))
    over_orders = Window.partitionBy("part", "step").orderBy("rank")
    totals = changes.unionByName(nothing).groupBy("part", "step", "rank").agg(*(F.sum(x).alias(x) for x in _MEASURES))
    removed = totals.select("part", "step", "rank", *(F.sum(x).over(over_orders).alias(x) for x in _MEASURES)).join(F.broadcast(steps), ["rank", "step"])

    failing = [F.struct(
        F.lit(x).alias("filter"), F.sum(F.when(F.col("mask").bitwiseAND(1 << i) > 0, F.col("removed")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("mask") == 1 << i, F.col("removed")).otherwise(0)).alias("unique_fails"),
    ) for i, x in enumerate(filters)]
    per_filter = counts.groupBy("part").agg(F.sum("removed").alias("documents"), F.array(*failing).alias("x")).select("part", "documents", F.inline("x"))
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return (
        removed.join(per_filter, ["part", "filter"])
        .withColumn("kept", F.col("documents") - F.sum("removed").over(so_far))
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
        .select(
            "part", "filter_order", "step", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"),
            "unique_fails", "good_lost", "toxic_lost", "shapley",
        )
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all filter orders over the documents of a data folder, per source."""
    documents, labels = (read_table(spark, data_dir, x) for x in ("documents", "labels"))
    return audit_orders(failure_counts(documents, labels))
