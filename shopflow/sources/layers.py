"""Readers and writers of the lakehouse layers (bronze, silver, gold) and exports.

Layout under a root folder::

    bronze/<entity folder>/year=/month=/day=      raw records by arrival date
    silver/<entity folder>_clean/<version>/year=/month=/day= cleaned snapshots by run date
    gold/<version>/<mart>/year=/month=            marts (daily sales by order month)

All layers are Snappy Parquet. Bronze writers use dynamic partition overwrite,
so a rerun replaces exactly the partitions it writes. Silver snapshots and the
gold tables are published as a whole: a reader during a rebuild gets the old
version or the new one. So every job is safe to repeat after a failure.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.published import publish, published_folder
from shopflow.sources.tables import ENTITY_FOLDERS, path_exists, read_layer

GOLD_TABLES = ("daily_sales_summary", "customer_lifetime_value", "product_performance", "conversion_funnel")


def bronze_path(root: str, entity: str) -> str:
    return f"{root}/bronze/{ENTITY_FOLDERS.get(entity, entity)}"


def silver_path(root: str, entity: str) -> str:
    return f"{root}/silver/{ENTITY_FOLDERS.get(entity, entity)}_clean"


def _partitioned_writer(df: DataFrame, partitions: Sequence[str], mode: str):
    return (
        df.write.mode(mode)
        .option("compression", "snappy")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
    )


# Target rows per written file when many output partitions are written at once.
ROWS_PER_FILE = 2_000_000


def spread_over_partitions(
    df: DataFrame, partitions: Sequence[str], rows_per_file: int = ROWS_PER_FILE, salt_columns: Sequence[str] = ()
) -> DataFrame:
    """Hash-distribute rows so many output partitions are written in parallel, with
    big partitions split into files of about ``rows_per_file`` rows.

    A first, cheap aggregate counts rows per output partition (one row per
    partition value, e.g. per arrival day, so it is safe to broadcast) and
    derives how many files each needs; rows are then hashed on the partition
    columns plus a deterministic salt below that count. The salt hashes
    ``salt_columns`` (or every column), so a retried task routes each row the
    same way.
    """
    sizes = df.groupBy(*partitions).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(float(rows_per_file)))).cast("int").alias("_files")
    )
    cond = None
    for p in partitions:
        term = df[p].eqNullSafe(sizes[p])
        cond = term if cond is None else cond & term
    joined = df.join(F.broadcast(sizes), cond, "left").select(df["*"], sizes["_files"])
    salt_on = [F.col(c) for c in (salt_columns or df.columns)]
    salt = F.pmod(F.xxhash64(*salt_on), F.col("_files").cast("long"))
    parallelism = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return joined.repartition(parallelism, *[F.col(p) for p in partitions], salt).drop("_files")


def write_partitioned(
    df: DataFrame, path: str, partitions: Sequence[str], mode: str = "overwrite", spread: bool = False
) -> None:
    """Write Snappy Parquet partitioned by ``partitions``; overwrite replaces only the
    partitions present in ``df``.

    With ``spread``, rows are first distributed by ``spread_over_partitions``,
    so a table with many output partitions (one per arrival day, say) is
    written by all tasks at once instead of one task writing every folder.
    """
    if spread:
        lineage = [c for c in ("_batch_id", "_record_index") if c in df.columns]
        df = spread_over_partitions(df, partitions, salt_columns=lineage)
    _partitioned_writer(df, partitions, mode).parquet(path)


def write_bronze(df: DataFrame, root: str, entity: str) -> None:
    """Append records to the entity's bronze folder, partitioned by arrival year/month/day.

    ``df`` must already carry integer ``year``, ``month`` and ``day`` columns.
    """
    write_partitioned(df, bronze_path(root, entity), ["year", "month", "day"], mode="append", spread=True)


def with_run_partitions(df: DataFrame, run_date: _dt.date, granularity: Sequence[str] = ("year", "month", "day")) -> DataFrame:
    """Add integer run-date partition columns (replacing any of the same name)."""
    values = {"year": run_date.year, "month": run_date.month, "day": run_date.day}
    return df.withColumns({g: F.lit(values[g]).cast("int") for g in granularity})


def write_silver(df: DataFrame, root: str, entity: str, run_date: _dt.date) -> int:
    """Publish a silver snapshot of the run date and return its rows; a rerun for that date replaces it.

    The entity's own arrival columns are kept as ``_arrival_year`` and so on,
    because the snapshot is partitioned by the run date. Readers see it only
    once it is complete.
    """
    renamed = df.withColumnsRenamed({"year": "_arrival_year", "month": "_arrival_month", "day": "_arrival_day"})
    count = Observation()

    def write(folder: str) -> None:
        counted = renamed.observe(count, F.count(F.lit(1)).alias("rows"))
        write_partitioned(with_run_partitions(counted, run_date), folder, ["year", "month", "day"])
        if not count.get["rows"]:
            # A partitioned write without rows leaves no file, so an empty one keeps the columns.
            day = f"{folder}/year={run_date.year}/month={run_date.month}/day={run_date.day}"
            df.sparkSession.createDataFrame([], renamed.schema).write.parquet(day)

    publish(df.sparkSession, silver_path(root, entity), write, run_date)
    return count.get["rows"]


def silver_folder(spark: SparkSession, root: str, entity: str) -> str | None:
    """Where the snapshot of the latest run date lies, if there is one."""
    return published_folder(spark, silver_path(root, entity))


def read_silver(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The latest silver snapshot of an entity, with its original columns restored; older ones are not read."""
    snapshot = spark.read.parquet(silver_folder(spark, root, entity)).drop("year", "month", "day")
    return snapshot.withColumnsRenamed({"_arrival_year": "year", "_arrival_month": "month", "_arrival_day": "day"})


def write_gold(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, int]:
    """Publish gold tables, which replace the earlier ones together; the rows of each.

    The tables have ``year`` and ``month``, by which they are partitioned.
    """
    counts = {table: Observation() for table in tables}

    def write(folder: str) -> None:
        for table, df in tables.items():
            write_partitioned(df.observe(counts[table], F.count(F.lit(1)).alias("rows")), f"{folder}/{table}", ["year", "month"])

    publish(spark, f"{root}/gold", write)
    return {table: count.get["rows"] for table, count in counts.items()}


def gold_path(spark: SparkSession, root: str, table: str) -> str | None:
    """Where the current version of a gold table lies, if there is one."""
    folder = published_folder(spark, f"{root}/gold")
    return f"{folder}/{table}" if folder and path_exists(spark, f"{folder}/{table}") else None


def read_gold(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_layer(spark, gold_path(spark, root, table))


def latest_batch(records: DataFrame) -> DataFrame:
    """Rows of the most recently ingested batch: the greatest ``_ingestion_timestamp``,
    then the greatest ``_batch_id``. A one-row aggregate picks the batch and a
    broadcast semi-join keeps its rows, exact repeats included."""
    pick = records.agg(F.max(F.struct("_ingestion_timestamp", "_batch_id")).alias("_b")).select(
        F.col("_b._batch_id").alias("_batch_id")
    ).where(F.col("_batch_id").isNotNull())
    return records.join(F.broadcast(pick), "_batch_id", "left_semi").select(*records.columns)


def scan_partition(
    df: DataFrame,
    year: int,
    month: int,
    day: int | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of one arrival partition, projected to ``columns``.

    On a partitioned folder the predicates prune directories; on a flat file
    they are pushed to the Parquet reader as row-group filters.
    """
    cond = (F.col("year") == year) & (F.col("month") == month)
    if day is not None:
        cond = cond & (F.col("day") == day)
    out = df.where(cond)
    return out.select(*columns) if columns else out


def export_csv(df: DataFrame, path: str) -> None:
    """Write a result as CSV with a header, every field quoted, quotes doubled, null empty.

    The output is a folder of part files, written in parallel.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
