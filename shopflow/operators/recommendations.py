"""Product recommendations from what the same customers bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def also_bought(orders: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """For each product, the ``n`` active products whose buyers overlap most with its own.

    ``orders`` and ``products`` are silver. A product's buyers are the distinct
    customers with a delivered order for it; ``overlap`` is the share of both
    products' buyers who bought both. Two products need at least two common
    buyers. Ties go to more common buyers, then to the lower product id.

    Pairs are counted by joining the purchases to themselves on the customer.
    The customer with the most products, a reseller perhaps, is left out of
    that join and added to the counts afterwards: no pair qualifies by one
    customer alone, so pairs that only this one bought are never built.
    """
    delivered = orders.where((F.col("status") == "delivered") & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    purchases = delivered.select("customer_id", "product_id").distinct()
    widest = (
        purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.max_by("customer_id", F.struct("n", "customer_id")).alias("customer_id")).withColumn("_widest", F.lit(True))
    )
    marked = purchases.join(F.broadcast(widest), "customer_id", "left").withColumn("_widest", F.col("_widest").isNotNull())
    active = products.where(F.col("is_active") & F.col("product_id").isNotNull()).select("product_id", F.lit(True).alias("_active"))
    facts = (
        marked.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"), F.max("_widest").alias("by_widest"))
        .where("buyers > 1").join(active, "product_id", "left")
        .select("product_id", F.struct("product_id", "buyers", "by_widest", F.col("_active").isNotNull().alias("active")).alias("product"))
    )
    bought = marked.where(~F.col("_widest")).join(facts, "product_id").select("customer_id", "product")
    left, right = (bought.withColumnRenamed("product", x) for x in ("left", "right"))
    in_both = F.count(F.lit(1)) + F.when(F.col("left.by_widest") & F.col("right.by_widest"), 1).otherwise(0)
    pairs = (
        left.join(right, "customer_id")
        .where((F.col("left.product_id") < F.col("right.product_id")) & (F.col("left.active") | F.col("right.active")))
        .groupBy("left", "right").agg(in_both.alias("common_buyers")).where("common_buyers > 1")
    )
    sides = F.array(F.struct(F.col("left").alias("a"), F.col("right").alias("b")), F.struct(F.col("right").alias("a"), F.col("left").alias("b")))
    either = F.col("a.buyers") + F.col("b.buyers") - F.col("common_buyers")
    best = Window.partitionBy("product_id").orderBy(F.desc("overlap"), F.desc("common_buyers"), "other_product_id")
    return (
        pairs.select(F.inline(sides), "common_buyers").where("b.active")
        .select(
            F.col("a.product_id").alias("product_id"), F.col("b.product_id").alias("other_product_id"),
            "common_buyers", (F.col("common_buyers") / either).alias("overlap"),
        )
        .withColumn("position", F.row_number().over(best)).where(F.col("position") <= n)
        .select("product_id", "position", "other_product_id", "common_buyers", "overlap")
    )
