"""Ranks must not depend on whether Spark computes a shared exchange once or twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopflow.operators.ranking import with_average_rank


def test_ranks_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        values = spark.range(100_000).select((F.col("id") * 7919 % 100_000).alias("value"))
        ranked = with_average_rank(values, "value", "rank", descending=False)
        assert ranked.where(F.col("rank") != F.col("value") + 1).count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
