"""Streaming jobs against their batch counterparts, across stops and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopflow.functions import parse_time
from shopflow.operators import cleaning
from shopflow.streaming import live, upserts


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _split_by_batch(spark, table_path: str, out_dir: str, parts: int) -> list:
    """Write a raw table as ``parts`` frames cut by batch id, newest first (a late batch comes last)."""
    df = spark.read.parquet(table_path)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col("_batch_id").desc())))
    return [ranked.where(F.col("_part") == i + 1).drop("_part") for i in range(parts)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_orders_survives_restart_and_out_of_order_batches(spark, small_dir, scratch):
    source = os.path.join(scratch, "source")
    parts = _split_by_batch(spark, os.path.join(small_dir, "order_records.parquet"), source, 3)
    root, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(source)
        # Each run stops when the backlog is consumed; the next run restarts from the checkpoint.
        upserts.run_upsert_stream(spark, source, "order", root, checkpoint, max_files_per_trigger=1)
        if i == 0:
            upserts.run_upsert_stream(spark, source, "order", root, checkpoint, max_files_per_trigger=1)
    expected = cleaning.clean_orders(spark.read.parquet(os.path.join(small_dir, "order_records.parquet")))
    got = upserts.resolve_changes(spark, root, "order")
    assert got.columns == expected.columns
    assert _rows(got) == _rows(expected)


def test_clean_events_stream_matches_batch(spark, small_dir, scratch):
    path = os.path.join(small_dir, "clickstream.parquet")
    root, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    upserts.run_upsert_stream(spark, path, "event", root, checkpoint)
    upserts.run_upsert_stream(spark, path, "event", root, checkpoint)
    expected = cleaning.clean_events(spark.read.parquet(path))
    assert _rows(upserts.resolve_changes(spark, root, "event")) == _rows(expected)


def _first_version_daily(orders):
    """Brute-force daily totals over the first valid version of every order."""
    valid = (
        orders.where(F.col("order_id").isNotNull() & cleaning.order_is_valid())
        .withColumn("ts", parse_time("order_date"))
        .where(F.col("ts").isNotNull())
    )
    w = Window.partitionBy("order_id").orderBy("_ingestion_timestamp", "_batch_id", "_record_index")
    first = valid.withColumn("r", F.row_number().over(w)).where("r = 1")
    return {
        r["d"]: (r["n"], round(r["rev"], 6), r["u"])
        for r in first.groupBy(F.to_date("ts").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev"), F.sum("quantity").alias("u"))
        .collect()
    }


def test_daily_sales_stream(spark, small_dir, scratch):
    path = os.path.join(small_dir, "order_records.parquet")
    exact = _first_version_daily(spark.read.parquet(path))
    root, checkpoint = os.path.join(scratch, "one"), os.path.join(scratch, "one_ck")
    live.run_live_daily_sales(spark, path, root, checkpoint)
    live.run_live_daily_sales(spark, path, root, checkpoint)
    got = {r["order_date"]: (r["total_orders"], round(r["total_revenue"], 6), r["total_units_sold"])
           for r in live.resolve_daily_sales(spark, root).collect()}
    assert got == exact


def test_live_funnel_stream(spark, small_dir, scratch):
    path = os.path.join(small_dir, "clickstream.parquet")
    out, checkpoint = os.path.join(scratch, "funnel"), os.path.join(scratch, "ck")
    live.run_live_funnel(spark, path, out, checkpoint)
    live.run_live_funnel(spark, path, out, checkpoint)
    got = {(r["event_date"], r["event_type"]): r for r in spark.read.parquet(out).collect()}
    events = cleaning.clean_events(spark.read.parquet(path)).where(
        F.col("event_timestamp").isNotNull() & F.col("dq_valid_event_type")
    )
    exact = events.groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("sessions")
    )
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        g = got[(r["event_date"], r["event_type"])]
        assert g["events"] == r["events"]
        assert abs(g["approx_sessions"] - r["sessions"]) <= 0.05 * max(r["sessions"], 1)


def test_daily_sales_drop_late_orders_but_no_future_date_drops_others(spark, scratch):
    def batch(*orders):
        rows = [(f"O{day}", day, 10.0, 1, "2025-06-10T00:00:00", 1, i) for i, day in enumerate(orders)]
        return spark.createDataFrame(
            rows, "order_id string, order_date string, total_amount double, quantity long, "
            "_ingestion_timestamp string, _batch_id long, _record_index int",
        )

    live.write_first_versions(batch("2025-06-09", "2026-03-01"), 0, scratch)
    live.write_first_versions(batch("2025-06-08", "2025-06-05"), 1, scratch)
    days = {str(r["order_date"]) for r in live.resolve_daily_sales(spark, scratch).collect()}
    assert days == {"2025-06-08", "2025-06-09", "2026-03-01"}


def _order_batch(spark, *orders):
    """Order versions made up for the test: (order id, order date, amount, position)."""
    rows = [(i, day, amount, 1, "2025-06-10T00:00:00", 1, at) for i, day, amount, at in orders]
    return spark.createDataFrame(
        rows, "order_id string, order_date string, total_amount double, quantity long, "
        "_ingestion_timestamp string, _batch_id long, _record_index int",
    )


@pytest.mark.parametrize("merged_after", [(), (1,), (0, 1, 2)])
def test_an_order_dropped_as_late_never_returns(spark, scratch, merged_after):
    batches = [
        [("A", "2025-06-09", 10.0, 1)],
        [("B", "2025-06-01", 99.0, 2), ("C", "2025-06-08", 5.0, 5)],  # B comes late
        [("B", "2025-06-09", 99.0, 3), ("A", "2025-06-01", 7.0, 4), ("C", "2025-06-07", 6.0, 4)],
    ]
    for number, orders in enumerate(batches):
        live.write_first_versions(_order_batch(spark, *orders), number, scratch)
        if number in merged_after:
            live.first_versions(scratch).merge(spark)
    days = {str(x.order_date): x.total_revenue for x in live.resolve_daily_sales(spark, scratch).collect()}
    # Of C an earlier version came in after a later one, and takes its place.
    assert days == {"2025-06-09": 10.0, "2025-06-07": 6.0}


def test_merged_versions_give_the_same_orders_and_the_stream_goes_on(spark, small_dir, scratch, monkeypatch):
    path = os.path.join(small_dir, "order_records.parquet")
    source, root, checkpoint = (os.path.join(scratch, x) for x in ("source", "out", "checkpoint"))
    expected = cleaning.clean_orders(spark.read.parquet(path))
    store = upserts.silver_store(root, "order")
    for number, part in enumerate(_split_by_batch(spark, path, source, 3)):
        part.write.mode("append").parquet(source)
        upserts.run_upsert_stream(spark, source, "order", root, checkpoint)
        before = _rows(upserts.resolve_changes(spark, root, "order"))
        with monkeypatch.context() as patch:  # a merge that is cut off before it is published
            patch.setattr("shopflow.streaming.changes.publish", lambda spark, store, write: write(f"{store}/cut-off-{number}"))
            store.merge(spark)
        assert _rows(upserts.resolve_changes(spark, root, "order")) == before
        store.merge(spark)
        assert _rows(upserts.resolve_changes(spark, root, "order")) == before
    assert before == _rows(expected)
    keys = spark.read.parquet(path).select("order_id").distinct().count()
    merged = store._merged(spark)
    store.merge(spark)
    assert store._merged(spark) == merged and spark.read.parquet(f"{merged[0]}/rows").count() == keys
