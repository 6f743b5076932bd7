"""Streaming jobs run over a data folder's tables until the available input is consumed.

Each entry point streams one raw table into a fresh folder under the session's
checkpoint root, with its own stream checkpoint, and returns the result the
stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans.ingestion import written_counts
from shopflow.session import new_workspace
from shopflow.sources.published import published_folder
from shopflow.sources.tables import RECORD_TABLES
from shopflow.streaming import ingest, live, upserts


def _source(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def stream_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders kept current by a checkpointed upsert stream over bronze orders."""
    root = new_workspace(spark, "stream_upsert_orders")
    upserts.run_upsert_stream(spark, _source(data_dir, RECORD_TABLES["order"]), "order", root, f"{root}/_checkpoint")
    return upserts.resolve_changes(spark, root, "order")


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events kept current by a checkpointed upsert stream over the clickstream."""
    root = new_workspace(spark, "stream_clean_events")
    upserts.run_upsert_stream(spark, _source(data_dir, RECORD_TABLES["event"]), "event", root, f"{root}/_checkpoint")
    return upserts.resolve_changes(spark, root, "event")


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live daily orders, revenue and units from the order stream (3-day lateness)."""
    root = new_workspace(spark, "stream_daily_sales")
    live.run_live_daily_sales(spark, _source(data_dir, RECORD_TABLES["order"]), root, f"{root}/_checkpoint")
    return live.resolve_daily_sales(spark, root)


def stream_live_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live events and approximate sessions per day and event type from the clickstream."""
    root = new_workspace(spark, "stream_live_funnel")
    out = f"{root}/live_funnel"
    live.run_live_funnel(spark, _source(data_dir, RECORD_TABLES["event"]), out, f"{root}/_checkpoint")
    return spark.read.parquet(out)


def stream_ingest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files ingested by a checkpointed stream; records per (entity, outcome)."""
    root = new_workspace(spark, "stream_ingest_landing")
    ingest.run_ingest_stream(spark, _source(data_dir, "landing_files"), root, f"{root}/_checkpoint")
    return written_counts(spark, root)


def stream_ingest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of failed landing files per arrival hour, watched by a checkpointed stream."""
    root = new_workspace(spark, "stream_ingest_alerts")
    ingest.run_ingest_alerts(spark, _source(data_dir, "landing_files"), f"{root}/alerts", f"{root}/_checkpoint")
    return spark.read.parquet(published_folder(spark, f"{root}/alerts"))


def compact_silver_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order and event streams, then merge the versions they stored; rows per entity."""
    root = new_workspace(spark, "compact_silver_changes")
    for entity in upserts.UPSERT_SPECS:
        upserts.run_upsert_stream(spark, _source(data_dir, RECORD_TABLES[entity]), entity, root, f"{root}/_checkpoint_{entity}")
    return upserts.compact_silver(spark, root)
