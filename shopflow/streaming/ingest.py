"""Continuous ingest of landing files with the batch ingest's validation and lineage.

Each micro-batch of newly arrived landing-file rows runs the batch ingest
(``shopflow.plans.ingestion.ingest_files``). Outputs are keyed by landing file
id, so a retried micro-batch writes nothing twice, and the stream checkpoint
records consumed source files, so a restart neither loses nor repeats a file.
Lineage stamps (ingestion time, batch ids) are per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans.ingestion import ingest_files
from shopflow.plans.landing import failures_per_hour
from shopflow.sources.published import publish
from shopflow.streaming.sources import stream_table


def run_ingest_stream(
    spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Ingest every landing file available in ``source``, then stop."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        ingest_files(spark, batch, root)

    query = (
        stream_table(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_ingest_alerts(
    spark: SparkSession, source: str, store: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Keep the failure rate per arrival hour current in ``store``, for every landing file available in ``source``.

    The stream's state is one row per hour. All hours stay open, so a late
    file still counts, and readers always see the result of a whole batch.
    """

    def show(result: DataFrame, epoch_id: int) -> None:
        publish(spark, store, lambda folder: result.write.parquet(folder))

    query = (
        failures_per_hour(stream_table(spark, source, max_files_per_trigger))
        .writeStream.outputMode("complete")
        .foreachBatch(show)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
