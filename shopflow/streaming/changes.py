"""Rows that a stream stores batch by batch, of which the last (or first) version per key counts.

Parquet has no MERGE, and a folder cannot be overwritten safely while it is
read. So every micro-batch adds a folder of its own, and readers pick one row
per key from all of them. Merging writes that pick as one table and publishes
it with the number of the last batch in it; from then on readers take this
table and later batches only. Nothing is taken away from under a reader, an
interrupted merge leaves all as it was, and the stream is not involved.

A store belongs to one stream checkpoint, whose batch numbers it uses.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.published import create_mark, file_names, publish, published_folder

EPOCH = "_epoch"


@dataclass(frozen=True)
class ChangeStore:
    """Stored batches under ``path``; ``pick`` reduces rows to one per key, also where some were picked before."""

    path: str
    pick: Callable[[DataFrame], DataFrame]

    def add(self, rows: DataFrame, epoch: int) -> None:
        """Store a batch. A repeated batch, which has the same rows, is only written if it was not finished."""
        spark = rows.sparkSession
        if str(epoch) in file_names(spark, f"{self.path}/_finished"):
            return
        rows.withColumn(EPOCH, F.lit(epoch).cast("bigint")).write.mode("overwrite").parquet(f"{self.path}/batches/{epoch}")
        create_mark(spark, f"{self.path}/_finished/{epoch}")

    def _merged(self, spark: SparkSession) -> tuple[str | None, int]:
        """The merged table's folder, if any, and the last batch in it."""
        folder = published_folder(spark, f"{self.path}/merged")
        return folder, spark.read.parquet(f"{folder}/last_batch").first()[0] if folder else -1

    def _waiting(self, spark: SparkSession, last: int) -> list[int]:
        return sorted(x for x in map(int, file_names(spark, f"{self.path}/_finished")) if x > last)

    def _rows(self, spark: SparkSession, folder: str | None, batches: list[int]) -> DataFrame:
        tables = [spark.read.parquet(f"{folder}/rows")] if folder else []
        if batches:
            tables.append(spark.read.parquet(*(f"{self.path}/batches/{x}" for x in batches)))
        if not tables:
            raise FileNotFoundError(f"no batch was stored under {self.path}")
        return reduce(DataFrame.unionByName, tables)

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key."""
        folder, last = self._merged(spark)
        batches = self._waiting(spark, last)
        rows = self._rows(spark, folder, batches)
        return self.pick(rows) if batches else rows

    def merge(self, spark: SparkSession) -> None:
        """Merge all finished batches into the table that readers start from."""
        folder, last = self._merged(spark)
        batches = self._waiting(spark, last)
        if not batches:
            return

        def write(target: str) -> None:
            self.pick(self._rows(spark, folder, batches)).write.parquet(f"{target}/rows")
            spark.createDataFrame([(batches[-1],)], "last_batch long").write.parquet(f"{target}/last_batch")

        publish(spark, f"{self.path}/merged", write)
