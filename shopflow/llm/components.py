"""Connected components of links that are spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every id in ``links`` (columns ``a`` and ``b``, both BIGINT).

    Returns ``id`` and ``component_id`` for each id that has a link to another
    one. Alternates two steps until nothing changes: hang every larger
    neighbour of a node on the node's smallest neighbour, then do so with the
    smaller neighbours. The number of steps grows with the logarithm of the
    longest chain. Neighbourhoods are only ever reduced to their minimum, so a
    node with very many links is no burden for one task. Links from a row to
    itself, repeated links and nulls are ignored; no links give no rows.
    """
    checkpoint_root(links.sparkSession)
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = links.where("a <> b").select(larger, smaller).distinct().checkpoint()
    seen = None
    while (state := _state(edges)) != seen:
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = _with_lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        ends = F.explode(F.array("a", "b")).alias("a")
        edges = _with_lowest(hung).select(ends, F.col("low").alias("b")).where("a <> b").distinct().checkpoint()
    tops = edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(tops)


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Add to each link (a, b) the smallest id among ``a`` and its neighbours."""
    lowest = edges.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    return edges.join(lowest, "a")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def lowest_reachable(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For positions linked by (left, right), the smallest of ``ids`` in each position's component."""
    low = ids.copy()
    while len(left):
        shared = np.minimum(low[left], low[right])
        before = low.copy()
        np.minimum.at(low, left, shared)
        np.minimum.at(low, right, shared)
        if (low == before).all():
            break
    return low
