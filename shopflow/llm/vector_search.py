"""Exact nearest neighbours by inner product with vector-approximation files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root
from shopflow.sources.tables import read_table

QUERY_ROWS = 2048
CELLS = 256
_CELLS = "length int, ids array<long>, low array<long>, width array<long>, cells binary"


def usable_vector(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and holds only finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def nearest_by_inner_product(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates with the highest integer inner product for each query.

    Both tables have ``vec_id`` BIGINT and ``vector`` ARRAY<BIGINT>; further
    columns are ignored. A query never finds its own id. Ties go to the smaller
    id; fewer candidates give fewer rows; rows without an id and vectors that are
    null, empty or hold a null take no part, and vectors of unlike length are never compared. Repeated candidate rows
    count as separate rows, identical repeated queries as one.

    The candidates are quantised once, to a file with one byte for each
    component. The query blocks, which are much smaller, travel to its blocks,
    where the cells bound every inner product from both sides. Exact vectors
    are read only for candidates that can still be among the best: first the
    ``k`` with the best bounds, then those whose bound reaches the kth score.
    """
    checkpoint_root(candidates.sparkSession)
    whole = "vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    candidates = candidates.select("vec_id", "vector").where(whole)
    queries = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).where(
        whole.replace("vec_id", "query_id").replace("vector", "query")
    ).distinct()
    waiting = _bounded(queries, candidates, k).checkpoint()
    best = Window.partitionBy("query_id").orderBy(F.desc("upper"), "vec_id")
    waiting = waiting.withColumn("place", F.row_number().over(best))
    first = _exact_scores(waiting.where(F.col("place") <= k), queries, candidates).checkpoint()
    reached = first.groupBy("query_id").agg(F.min("score").alias("reached"))
    rest = waiting.where(F.col("place") > k).join(reached, "query_id").where("upper >= reached")
    scores = first.unionByName(_exact_scores(rest, queries, candidates))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _bounded(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Candidates that can be among the ``k`` best by their cells: ``query_id``, ``vec_id`` and ``upper``, the highest possible score."""
    cells = candidates.mapInArrow(_quantise, _CELLS).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    n_blocks = max(1, cells.count())
    n_query_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    query_blocks = (
        queries.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(n_query_blocks)), F.size("query").alias("length"))
        .agg(F.collect_list(F.struct("query_id", "query")).alias("queries"))
        .select("length", "queries", F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)")).alias("block"))
    )
    bounds = (
        cells.withColumn("block", F.col("number") % n_blocks).join(query_blocks, ["block", "length"])
        .select("queries", "ids", "low", "width", "cells")
        .mapInArrow(lambda batches: _scan(batches, k), "query_id long, vec_id long, lower double, upper double")
    )
    query = Window.partitionBy("query_id")
    place = F.row_number().over(query.orderBy(F.desc("lower")))
    certain = F.max(F.when(F.col("place") == k, F.col("lower"))).over(query)
    return (
        bounds.withColumn("place", place).withColumn("certain", certain).where("certain is null or upper >= certain")
        .groupBy("query_id", "vec_id").agg(F.max("upper").alias("upper"))
    )


def _exact_scores(pairs: DataFrame, queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """The inner products of ``pairs`` (``query_id``, ``vec_id``) from their exact vectors."""
    score = F.aggregate(F.zip_with("query", "vector", lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)
    found = pairs.select("query_id", "vec_id").join(candidates, "vec_id").join(queries, "query_id")
    return found.where(F.size("query") == F.size("vector")).select("query_id", "vec_id", score.alias("score"))


def _quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the vectors of one length in each batch: their ids and cells, and each component's lowest value and cell width."""
    for batch in batches:
        lengths = np.diff(batch.column(1).offsets.to_numpy())
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            vectors = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
            low = vectors.min(axis=0)
            width = (vectors.max(axis=0) - low) // CELLS + 1
            cells = ((vectors - low) // width).astype(np.uint8)
            row = [length, part.column(0).to_pylist(), low.tolist(), width.tolist(), cells.tobytes()]
            types = (pa.int32(), *[pa.list_(pa.int64())] * 3, pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names=["length", "ids", "low", "width", "cells"])


def _scan(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for queries, *block in zip(*batch.columns):
            query_ids, vectors = (queries.values.field(i) for i in (0, 1))
            ids, low, width = (x.values.to_numpy() for x in block[:3])
            cells = np.frombuffer(block[3].as_py(), np.uint8).reshape(len(ids), -1)
            vectors = vectors.flatten().to_numpy().reshape(len(query_ids), -1)
            for found in _block_bounds(query_ids.to_numpy(), vectors, ids, low, width, cells, k):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "vec_id", "lower", "upper"])


def _block_bounds(query_ids, queries, ids, low, width, cells, k):
    """Per 256 queries, the candidates whose upper bound reaches the kth lower bound of the block."""
    steps = cells.T.astype(np.float64)
    largest = np.maximum(np.abs(low), np.abs(low + width * float(CELLS)))
    for start in range(0, len(queries), 256):
        part = queries[start : start + 256].astype(np.float64)
        # A component lies between its cell's first value and that plus width - 1.
        first = (part @ low)[:, None] + (part * width) @ steps
        rounding = np.abs(part) @ largest * 1e-12
        upper = first + (np.maximum(part, 0) @ (width - 1.0) + rounding)[:, None]
        lower = first + (np.minimum(part, 0) @ (width - 1.0) - rounding)[:, None]
        own = query_ids[start : start + 256, None] == ids
        upper[own] = lower[own] = -np.inf
        certain = np.partition(lower, -k, axis=1)[:, -k, None] if len(ids) > k else -np.inf
        i, j = np.nonzero((upper >= certain) & ~own)
        yield query_ids[start + i], ids[j], lower[i, j], upper[i, j]


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding, over components scaled to integers."""
    embeddings = read_table(spark, data_dir, "embeddings").where(usable_vector(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector")
    )
    return nearest_by_inner_product(embeddings.where("vec_id % 100 = 0"), embeddings)
