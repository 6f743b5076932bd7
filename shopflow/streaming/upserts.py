"""Streaming upserts of silver entities from bronze record streams.

Each micro-batch stores its cleaned versions, invalid ones included as marks
of removal. The current silver table is the latest version per key by
(ingestion time, batch, record position), without the removed ones. That
equals the batch cleaning of all rows consumed, whatever order the batches
arrived in, and an older version that arrives late cannot bring a removed row
back. Merging the stored versions keeps reading fast (``ChangeStore``).

The stream's checkpoint records which source files were consumed, so a stop
and restart resumes without loss or repeats.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import cleaning
from shopflow.streaming.changes import EPOCH, ChangeStore
from shopflow.streaming.sources import stream_table

VALID = "_valid"


@dataclass(frozen=True)
class UpsertSpec:
    """How one entity is cleaned incrementally."""

    key: str
    derive: Callable[[DataFrame], DataFrame]
    is_valid: Callable[[], Column]


UPSERT_SPECS = {
    "order": UpsertSpec("order_id", cleaning.derive_orders, cleaning.order_is_valid),
    "event": UpsertSpec("event_id", cleaning.derive_events, lambda: F.lit(True)),
}


def silver_store(root: str, entity: str) -> ChangeStore:
    """The stored versions of an entity."""
    key = UPSERT_SPECS[entity].key
    return ChangeStore(f"{root}/changes/{entity}", lambda rows: cleaning.keep_latest(rows, key))


def write_changes(batch: DataFrame, epoch_id: int, entity: str, root: str) -> None:
    """Clean one micro-batch and store its latest version of each key."""
    spec = UPSERT_SPECS[entity]
    latest = cleaning.keep_latest(batch, spec.key).withColumn(VALID, spec.is_valid())
    silver_store(root, entity).add(spec.derive(latest), epoch_id)


def resolve_changes(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The current silver rows: latest version per key across all micro-batches, valid only."""
    return silver_store(root, entity).read(spark).where(F.col(VALID)).drop(VALID, EPOCH)


def compact_silver(spark: SparkSession, root: str) -> DataFrame:
    """Merge the stored versions of all entities. Per entity: rows stored after it, and rows that a reader gets."""
    counts = []
    for entity in UPSERT_SPECS:
        store = silver_store(root, entity)
        store.merge(spark)
        counts.append(store.read(spark).agg(
            F.lit(entity).alias("entity"), F.count(F.lit(1)).alias("stored_rows"), F.count_if(VALID).alias("current_rows")
        ))
    return reduce(DataFrame.unionByName, counts)


def run_upsert_stream(
    spark: SparkSession,
    source: str,
    entity: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume everything available in ``source`` into the change table, then stop.

    ``trigger(availableNow=True)`` processes the backlog in micro-batches and
    ends; scheduling the same call again continues from the checkpoint.
    """

    def process(batch: DataFrame, epoch_id: int) -> None:
        write_changes(batch, epoch_id, entity, root)

    query = (
        stream_table(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
