"""Streaming readers over Parquet tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopflow.sources.tables import is_directory


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table: a folder of files, or one ``.parquet`` file.

    New files that appear in the folder become new micro-batches. A single
    file is streamed by listing its folder with a glob on the file name. The
    schema is taken from the data once, since streams need it up front.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not is_directory(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
