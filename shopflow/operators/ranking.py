"""Distributed order statistics: average ranks and exact quantiles without a global window.

An unpartitioned window (``Window.orderBy(...)`` with no partition) moves every
row into one task. These helpers instead count rows per distinct value,
range-partition the distinct values, compute running counts inside each range
and add each range's offset, taken from a table with one row per range.
Only that per-range table (bounded by the number of ranges) is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root

_RANGES_CONF = "spark.sql.shuffle.partitions"


def _num_ranges(df: DataFrame, ranges: int | None) -> int:
    if ranges:
        return ranges
    return max(1, int(df.sparkSession.conf.get(_RANGES_CONF, "200")))


def value_positions(
    df: DataFrame,
    value: str,
    descending: bool = False,
    ranges: int | None = None,
    group: str | None = None,
) -> DataFrame:
    """One row per distinct non-null ``value`` (per ``group`` when given): ``cnt`` rows
    holding it and ``before``, the number of non-null rows of its group that
    sort strictly ahead of it.

    Output columns: ``group`` (when given), ``value``, ``cnt``, ``before``.
    """
    keys = [group] if group else []
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    order = F.col("value").desc() if descending else F.col("value").asc()
    ranged = counts.repartitionByRange(_num_ranges(df, ranges), *[F.col(k) for k in keys], order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Read twice below. Both reads must see the same ranges, whose bounds are sampled anew each time they are computed.
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint()
    in_range = Window.partitionBy("_range", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_before", F.coalesce(F.sum("cnt").over(in_range), F.lit(0)))
    # One row per (range, group): bounded by the number of ranges times groups.
    range_totals = ranged.groupBy("_range", *keys).agg(
        F.sum("cnt").alias("_range_cnt"),
        (F.max("value") if descending else F.min("value")).alias("_range_first"),
    )
    first_order = F.col("_range_first").desc() if descending else F.col("_range_first").asc()
    offsets = range_totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_range_cnt").over(
                Window.partitionBy(*keys).orderBy(first_order).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_range", *keys, "_offset")
    return local.join(F.broadcast(offsets), ["_range", *keys]).select(
        *keys,
        "value",
        "cnt",
        (F.col("_offset") + F.col("_local_before")).cast("bigint").alias("before"),
    )


def with_average_rank(
    df: DataFrame,
    value: str,
    out: str,
    descending: bool = True,
    ranges: int | None = None,
    materialize: bool = False,
) -> DataFrame:
    """Add ``out``: the 1-based rank of ``value``, ties sharing the mean of their positions.

    Values 30, 20, 20, 10 ranked descending give 1.0, 2.5, 2.5, 4.0. A null
    value gets a null rank. The input is read twice (positions, then the join
    back); with ``materialize`` it is first checkpointed to the session's
    checkpoint folder, so an expensive upstream plan runs once.
    """
    if materialize:
        checkpoint_root(df.sparkSession)  # make sure the session names a checkpoint folder
        df = df.checkpoint(eager=True)
    pos = value_positions(df, value, descending=descending, ranges=ranges).select(
        F.col("value").alias("_rank_value"),
        (F.col("before") + (F.col("cnt") + F.lit(1)) / F.lit(2.0)).alias(out),
    )
    return df.join(pos, F.col(value).eqNullSafe(F.col("_rank_value")), "left").drop("_rank_value")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probabilities: list[float],
    ranges: int | None = None,
    group: str | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Exact quantiles of the non-null ``value`` (per ``group`` when given) with linear
    interpolation between the closest ranks (numpy's default).

    One row per (group,) probability: ``p``, ``q``. A group without values
    has no rows. Without a group, the target ranks (one row per probability)
    are broadcast; with one they grow with the groups, so the join is keyed on
    the group and Spark broadcasts them only when its size check allows,
    unless the caller knows that there are ``few_groups``.
    """
    keys = [group] if group else []
    n = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    pos = value_positions(df, value, descending=False, ranges=ranges, group=group)
    spark = df.sparkSession
    probs = spark.createDataFrame([(float(p),) for p in probabilities], "p double")
    targets = (
        n.where("n > 0")
        .crossJoin(probs)
        .withColumn("_h", F.col("p") * (F.col("n") - F.lit(1)))
        .withColumn("_lo", F.floor("_h").cast("bigint"))
        .withColumn("_hi", F.least(F.col("_lo") + F.lit(1), F.col("n") - F.lit(1)))
        .withColumn("_frac", F.col("_h") - F.col("_lo"))
    )

    def value_at(rank_col: str, alias: str) -> DataFrame:
        # The distinct value whose run of sorted positions covers the rank.
        t = targets.select(*[F.col(k).alias(f"_t_{k}") for k in keys], "p", rank_col)
        cond = (F.col(rank_col) >= F.col("before")) & (F.col(rank_col) < F.col("before") + F.col("cnt"))
        for k in keys:
            cond = cond & (F.col(k) == F.col(f"_t_{k}"))
        if few_groups or not keys:
            t = F.broadcast(t)
        return pos.join(t, cond).select(*keys, "p", F.col("value").cast("double").alias(alias))

    lo = value_at("_lo", "_v_lo")
    hi = value_at("_hi", "_v_hi")
    return (
        targets.join(lo, [*keys, "p"])
        .join(hi, [*keys, "p"])
        .select(*keys, "p", (F.col("_v_lo") + F.col("_frac") * (F.col("_v_hi") - F.col("_v_lo"))).alias("q"))
    )
