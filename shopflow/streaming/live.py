"""Live aggregates for dashboards, kept current from bronze record streams.

``live_funnel`` is a plain Structured Streaming aggregation: drop repeated
event ids, filter, then count events and estimate distinct sessions per (day,
event type) with HyperLogLog (``approx_count_distinct``), whose state is a
fixed-size sketch per group. All days stay open, so the aggregate runs in
complete mode and each micro-batch replaces the small result table.

``live_daily_sales`` counts each order once, with its first valid version.
A streaming deduplication keeps whichever copy it meets first, which inside a
micro-batch is not the earliest version, so ``foreachBatch`` picks the earliest
per micro-batch and stores it, and readers pick the earliest of these.
Lateness follows an event-time watermark of three days: a first version is
late if its order time is more than three days older than the latest order
time of the earlier micro-batches. Late versions are stored too, marked as
such: an order that was late when it first came never counts, whatever
version of it follows. An order dated after its own ingestion moves the
watermark with its ingestion time, so a date in the future cuts nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import money_sum, parse_time
from shopflow.operators import cleaning
from shopflow.sources.published import file_names
from shopflow.streaming.changes import EPOCH, ChangeStore
from shopflow.streaming.sources import stream_table

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
VERSION = ["_ingestion_timestamp", "_batch_id", "_record_index"]


# ---------------------------------------------------------------------------
# Live funnel


def live_funnel_frame(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The funnel aggregate over an event stream (or a batch frame of events)."""
    ts = parse_time(F.col("event_timestamp"))
    counted = (
        events.dropDuplicates(["event_id"])
        .select("event_id", "session_id", "event_type", ts.alias("_ts"))
        .where(F.col("_ts").isNotNull() & F.col("event_type").isin(*cleaning.EVENT_TYPES))
    )
    return counted.groupBy(F.to_date("_ts").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("session_id", rsd).alias("approx_sessions"),
    )


def run_live_funnel(spark: SparkSession, source: str, out_path: str, checkpoint: str) -> None:
    """Consume the clickstream available in ``source`` and keep ``out_path`` current.

    The event ids seen so far are kept on disk (RocksDB), not in executor memory.
    """

    def publish(result: DataFrame, epoch_id: int) -> None:
        result.write.mode("overwrite").parquet(out_path)

    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (
            live_funnel_frame(stream_table(spark, source))
            .writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(_STATE_STORE, before)
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Live daily sales


def _valid_orders(batch: DataFrame) -> DataFrame:
    """Order versions with an id, positive amounts and a parseable order time."""
    return batch.where(F.col("order_id").isNotNull() & cleaning.order_is_valid()).withColumn(
        "order_ts", parse_time(F.col("order_date"))
    ).where(F.col("order_ts").isNotNull())


def _pick_first(stored: DataFrame) -> DataFrame:
    """One row per order: its earliest version that was not late, and whether it was late when it first came."""
    values = [*VERSION, "order_ts", "total_amount", "quantity"]
    return (
        stored.groupBy("order_id")
        .agg(F.min(F.struct(EPOCH, "late")).alias("came"), F.min(F.when(~F.col("late"), F.struct(*values))).alias("first"))
        .select("order_id", "first.*", "came.late", f"came.{EPOCH}")
    )


def first_versions(root: str) -> ChangeStore:
    """The stored first versions of all orders, late ones included."""
    return ChangeStore(f"{root}/first_versions", _pick_first)


def write_first_versions(
    batch: DataFrame, epoch_id: int, root: str, lateness: _dt.timedelta = _dt.timedelta(days=3)
) -> None:
    """Store one micro-batch of the live daily sales: the first version of each order, marked if it is late."""
    spark, marks = batch.sparkSession, f"{root}/event_time_marks"
    valid = _valid_orders(batch)
    # Each mark holds the latest order time of its batch and all before it, so one is enough.
    earlier = max((x for x in map(int, file_names(spark, marks)) if x < epoch_id), default=None)
    reached = spark.read.parquet(f"{marks}/{earlier}").first()[0] if earlier is not None else None
    late = F.lit(False) if reached is None else F.col("order_ts") < F.lit(reached - lateness)
    versions = valid.withColumns({"late": F.lit(False), EPOCH: F.lit(epoch_id).cast("bigint")})
    first_versions(root).add(_pick_first(versions).withColumn("late", late), epoch_id)
    newest = F.max(F.least("order_ts", parse_time(F.col("_ingestion_timestamp"))))
    before = F.lit(reached).cast("timestamp_ntz")
    valid.agg(F.greatest(newest, before).alias("reached")).write.mode("overwrite").parquet(f"{marks}/{epoch_id}")


def resolve_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders, revenue and units over the first version of each order that did not come late."""
    first = first_versions(root).read(spark).where(~F.col("late"))
    return first.groupBy(F.to_date("order_ts").alias("order_date")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("total_amount").alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
    )


def run_live_daily_sales(
    spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Consume the order records available in ``source`` and store their first versions."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            write_first_versions(batch, epoch_id, root)
        finally:
            batch.unpersist()

    query = (
        stream_table(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
