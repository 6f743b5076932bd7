"""Readers for the raw tables of a data folder and for the lakehouse layers.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
the landing zone listing (``landing_files``) and the bronze record tables of
the four entities as ingestion appended them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw bronze record table of each entity, in the folder given to the readers.
RECORD_TABLES = {
    "customer": "customer_records",
    "product": "product_records",
    "order": "order_records",
    "event": "clickstream",
}

# Folder name of each entity in the bronze and silver layers.
ENTITY_FOLDERS = {
    "customer": "customers",
    "product": "products",
    "order": "orders",
    "event": "events",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_records(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """The raw bronze record table of ``entity`` (customer, product, order, event)."""
    return read_table(spark, data_dir, RECORD_TABLES[entity])


def read_layer(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Scan a Hive-partitioned Parquet folder, discovering partitions; on request, file schemas are merged."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, as Hadoop objects."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    hpath, fs = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    hpath, fs = hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the folders directly under ``path`` (empty when it does not exist)."""
    hpath, fs = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(hpath) if st.isDirectory())
