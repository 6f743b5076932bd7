"""Near-duplicate vectors by an exact metric range join around pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components, lowest_reachable
from shopflow.llm.vector_search import usable_vector
from shopflow.session import checkpoint_root
from shopflow.sources.tables import read_table

PIVOTS = 16
PIVOT_SAMPLE = 2048
#: Vectors travel in blocks of so many rows; the larger they are, the fewer times each is sent.
BLOCK_ROWS = 16384
#: Blocks are compared in parts of so many rows, which bounds the memory for their cosines.
PART_ROWS = 2048
#: Inner products of single-precision unit vectors are this close to the double-precision value.
SLACK = 1e-5


def link_near_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and label the connected groups.

    ``vectors`` has ``vec_id`` BIGINT (unique) and ``embedding``, an array of
    numbers; further columns are ignored. Returns one row per input row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable by links) and ``kept`` (whether the row stands for
    its component). Vectors that are null, empty, zero or hold null or
    non-finite numbers link with nothing, nor do vectors of unlike length.
    Rows without an id link with nothing either; they are kept and have no
    component. Repeated rows count as separate vectors.

    Equal vectors are first collapsed to one weighted row. Pivots, spread out
    over a bounded sample, partition the vectors; by the triangle inequality a
    vector can only have a near neighbour in another pivot's cell if it lies
    close enough to the boundary, and only then is it replicated there. Cells
    are joined independently, in blocks of bounded size, so a crowded cell is
    spread over many tasks. Blocks report link counts and one link per row
    that keeps each local group connected, never all pairs.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.select("vec_id", "embedding")
    usable = usable_vector(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    copies = (
        vectors.where(usable & F.col("vec_id").isNotNull()).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")).checkpoint()
    )
    found = _links_between(copies, threshold).checkpoint()
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    labelled = copies.join(links, "id", "left").join(groups, "id", "left").select(
        "embedding",
        (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    return vectors.join(labelled, "embedding", "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull() | F.col("n_links").isNull(), 0).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
    ).withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id")))


def _links_between(copies: DataFrame, threshold: float) -> DataFrame:
    """Per distinct vector and block pair with links: ``id``, ``links`` and ``low``, an id of its local group."""
    sample = copies.orderBy(F.xxhash64("id")).limit(PIVOT_SAMPLE).select("embedding").collect()
    pivots = _spread_pivots([np.array(row[0], np.float64) for row in sample])
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + SLACK
    placed = copies.select("id", "n", "embedding").mapInArrow(
        lambda batches: _place(batches, pivots, reach),
        f"cell string, guest boolean, id long, n long, embedding {copies.schema['embedding'].dataType.simpleString()}",
    )
    placed = placed.checkpoint()
    sizes = placed.groupBy("cell", "guest").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    rows = F.collect_list(F.struct("id", "n", "embedding")).alias("rows")
    blocks = (
        placed.join(F.broadcast(sizes), ["cell", "guest"])
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .groupBy("cell", "guest", "block").agg(rows)
    )
    home_blocks = sizes.where("not guest").select("cell", F.col("blocks").alias("homes"))
    homes = blocks.where("not guest").select("cell", F.col("block").alias("home"), F.col("rows").alias("left"))
    others = (
        blocks.join(F.broadcast(home_blocks), "cell")
        .withColumn("home", F.explode(F.sequence(F.lit(0).cast("long"), F.col("homes") - 1)))
        .where("guest or block >= home")
        .select("cell", "home", (~F.col("guest") & (F.col("block") == F.col("home"))).alias("same"), "rows")
    )
    return homes.join(others, ["cell", "home"]).select("left", "rows", "same").mapInArrow(
        lambda batches: _compare(batches, threshold), "id long, links long, low long"
    )


def _spread_pivots(sample: list[np.ndarray]) -> dict[int, np.ndarray]:
    """Per vector length, up to PIVOTS unit vectors, each the farthest from those before it."""
    pivots = {}
    for length in sorted({len(x) for x in sample}):
        units = _units(np.array([x for x in sample if len(x) == length]))
        chosen, nearest = [0], units @ units[0]
        while len(chosen) < min(PIVOTS, len(units)) and nearest.min() < 1 - SLACK:
            chosen.append(int(nearest.argmin()))
            nearest = np.maximum(nearest, units @ units[chosen[-1]])
        pivots[length] = units[chosen]
    return pivots


def _units(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def _place(batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray], reach: float) -> Iterator[pa.RecordBatch]:
    """Put each vector in its nearest pivot's cell, and as a guest in each later cell it may have neighbours in."""
    for batch in batches:
        lengths = np.diff(batch.column(2).offsets.to_numpy())
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            ids, n = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            vectors = part.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
            units = _units(vectors.astype(np.float64))
            centres = pivots.get(int(length), np.eye(1, length))
            squares = 2 - 2 * units @ centres.T
            home = squares.argmin(axis=1)
            between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
            # Distance to the plane midway between two pivots; a neighbour beyond it is at least as far away.
            beyond = squares - squares.min(axis=1, keepdims=True) <= 2 * (reach + SLACK) * between[home]
            for cell in range(len(centres)):
                for guest, rows in ((False, home == cell), (True, beyond[:, cell] & (home < cell))):
                    if rows.any():
                        yield _block(f"{length}:{cell}", guest, ids[rows], n[rows], vectors[rows])


def _block(cell: str, guest: bool, ids: np.ndarray, n: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(0, vectors.size + 1, vectors.shape[1], dtype=np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(vectors.ravel()))
    return pa.RecordBatch.from_arrays(
        [pa.array([cell] * len(ids)), pa.array([guest] * len(ids)), pa.array(ids), pa.array(n), lists],
        names=["cell", "guest", "id", "n", "embedding"],
    )


def _compare(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right, same in zip(*batch.columns):
            lefts, rights = _parts(left.values), _parts(right.values)
            for at, part in enumerate(lefts):
                for to, other in enumerate(rights):
                    # A block meets itself once: each part with itself and the later ones.
                    if not same.as_py() or to >= at:
                        yield from _part_links(part, other, same.as_py() and to == at, threshold)


def _part_links(part: tuple, other: tuple, same: bool, threshold: float) -> Iterator[pa.RecordBatch]:
    (ids, n, a), (other_ids, other_n, b) = part, other
    close = a.astype(np.float32) @ b.astype(np.float32).T
    near = close >= threshold
    i, j = np.nonzero(np.abs(close - threshold) < SLACK)
    near[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    if same:
        np.fill_diagonal(near, False)
    i, j = np.nonzero(near)
    if not len(i):
        return
    links = np.bincount(i, other_n[j], len(ids))
    if same:
        low = lowest_reachable(ids, i, j)
    else:
        low = lowest_reachable(np.concatenate([ids, other_ids]), i, j + len(ids))
        links = np.concatenate([links, np.bincount(j, n[i], len(other_ids))])
        ids = np.concatenate([ids, other_ids])
    linked = links > 0
    yield pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (ids, links.astype(np.int64), low)], names=["id", "links", "low"])


def _parts(rows: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, numbers of copies and unit vectors of a block, in parts of bounded size."""
    ids, n = (rows.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    units = _units(rows.field(2).flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1).astype(np.float64))
    return [tuple(x[start : start + PART_ROWS] for x in (ids, n, units)) for start in range(0, len(ids), PART_ROWS)]


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more."""
    return link_near_vectors(read_table(spark, data_dir, "embeddings"))
