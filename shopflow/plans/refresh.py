"""Order marts that are brought up to date from newly arrived rows instead of rebuilt.

A published version holds the marts and the order versions behind them. A
refresh finds the orders that new rows touch, and recomputes only the dates,
customers and products that these orders had before or have now; all other
rows are taken over. Orders that new rows remove, correct or move to another
date, customer or product are thereby right on both sides. What is read in
full, the latest version of each order, is scanned but not shuffled.

All tables of a version appear together. Rows that were applied before change
nothing when they are applied again, so a retried refresh counts nothing twice.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import AS_OF, parse_time
from shopflow.operators import cleaning, marts
from shopflow.plans.silver import CLEAN_ORDERS_SQL
from shopflow.session import new_workspace
from shopflow.sources.published import publish, published_folder
from shopflow.sources.tables import read_records

VALID = "_valid"


@dataclass(frozen=True)
class Mart:
    """A mart with one row per ``key``, which each order has through ``key_of``."""

    key: str
    key_of: Callable[[], Column]
    build: Callable[[DataFrame, _dt.datetime], DataFrame]
    orders: str
    revenue: str


MARTS = {
    "daily_sales_summary": Mart(
        "order_date", lambda: F.to_date("order_date"), lambda orders, _: marts.daily_sales_summary(orders), "total_orders", "total_revenue"
    ),
    "customer_lifetime_value": Mart(
        "customer_id", lambda: F.col("customer_id"), marts.customer_lifetime_value, "total_orders", "lifetime_value"
    ),
    "product_sales": Mart(
        "product_id", lambda: F.col("product_id"), lambda orders, _: marts.product_sales(orders), "times_ordered", "total_revenue"
    ),
}


def _versions(records: DataFrame) -> DataFrame:
    """Latest version of each order, invalid ones too, with the columns that marts need."""
    columns = ["order_id", "customer_id", "product_id", "order_date", "quantity", "total_amount", *cleaning.VERSION_ORDER]
    latest = cleaning.keep_latest(records.select(*columns), "order_id")
    return latest.withColumns({"order_date": parse_time(F.col("order_date")), VALID: cleaning.order_is_valid()})


def refresh_marts(
    spark: SparkSession, store: str, arrived: DataFrame, products: DataFrame, as_of: _dt.datetime = AS_OF
) -> str:
    """Apply newly arrived order records to the marts in ``store`` and return the folder of the new version.

    ``products`` are the current silver products. The first refresh of a store builds it.
    """
    before = published_folder(spark, store)

    def write(folder: str) -> None:
        def kept(name: str, rows: DataFrame) -> DataFrame:
            rows.write.parquet(f"{folder}/{name}")
            return spark.read.parquet(f"{folder}/{name}")

        new = kept("arrived", _versions(arrived))
        if before:
            old = spark.read.parquet(f"{before}/orders")
            same = old["order_id"].eqNullSafe(new["order_id"])
            # Both what the orders were and what they are now.
            touched = kept("touched", old.join(new, same, "left_semi").unionByName(new))
            orders = kept("orders", old.join(new, same, "left_anti").unionByName(cleaning.keep_latest(touched, "order_id")))
        else:
            orders = kept("orders", new)
        current = orders.where(VALID)
        for name, mart in MARTS.items():
            if before:
                keys = touched.select(mart.key_of().alias("_touched")).where("_touched is not null").distinct()
                again = current.join(keys, mart.key_of() == keys["_touched"], "left_semi")
                earlier = spark.read.parquet(f"{before}/{name}")
                untouched = earlier.join(keys, earlier[mart.key] == keys["_touched"], "left_anti")
                kept(name, untouched.unionByName(mart.build(again, as_of)))
            else:
                kept(name, mart.build(current, as_of))
        # Catalog data and ranks may change for every product. This table has one row per product.
        kept("product_performance", marts.describe_products(spark.read.parquet(f"{folder}/product_sales"), products))

    return publish(spark, store, write)


def changed_figures(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Marts' rows whose orders or revenue (in whole cents) differ between two versions."""
    changes = []
    for name, mart in MARTS.items():
        sides = [
            spark.read.parquet(f"{folder}/{name}").select(
                F.col(mart.key).cast("string").alias("mart_key"), F.col(mart.orders).alias(f"orders_{side}"),
                F.col(mart.revenue).alias(f"revenue_{side}"),
            )
            for side, folder in (("before", before), ("after", after))
        ]
        cents = [F.round(F.col(f"revenue_{side}") * 100).cast("long") for side in ("before", "after")]
        same = F.col("orders_before").eqNullSafe(F.col("orders_after")) & cents[0].eqNullSafe(cents[1])
        table = "product_performance" if name == "product_sales" else name
        changes.append(sides[0].join(sides[1], "mart_key", "full").where(~same).select(
            F.lit(table).alias("table_name"), "mart_key", "orders_before", "orders_after", "revenue_before", "revenue_after"
        ))
    return reduce(DataFrame.unionByName, changes)


def update_gold_marts(spark: SparkSession, data_dir: str, since: str = "2025-12-01") -> DataFrame:
    """Build the order marts from the records ingested before ``since``, then apply the later ones; every figure that changed."""
    store = f"{new_workspace(spark, 'update_gold_marts')}/marts"
    orders, products = (read_records(spark, data_dir, x) for x in ("order", "product"))
    early = F.col("_ingestion_timestamp") < since
    before = refresh_marts(spark, store, orders.where(early), cleaning.clean_products(products.where(early)))
    after = refresh_marts(spark, store, orders.where(~early), cleaning.clean_products(products))
    return changed_figures(spark, before, after)


# Equivalent SQL (DuckDB dialect) over the raw tables, for the default date.

_EARLY_ORDERS_SQL = CLEAN_ORDERS_SQL.replace("FROM order_records", "FROM order_records WHERE _ingestion_timestamp < '2025-12-01'")
_KEYS = {"daily_sales_summary": "CAST(CAST(order_date AS DATE) AS VARCHAR)", "customer_lifetime_value": "customer_id", "product_performance": "product_id"}


def _figures_sql(orders: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, {key} AS mart_key, count(order_id) AS orders, "
        f"CAST(sum(CAST(total_amount AS DECIMAL(29,9))) AS DOUBLE) AS revenue FROM {orders} WHERE {key} IS NOT NULL GROUP BY ALL"
        for table, key in _KEYS.items()
    )


UPDATE_GOLD_MARTS_SQL = f"""
WITH early AS ({_EARLY_ORDERS_SQL}), whole AS ({CLEAN_ORDERS_SQL}),
before AS ({_figures_sql("early")}), after AS ({_figures_sql("whole")})
SELECT table_name, mart_key, b.orders AS orders_before, a.orders AS orders_after, b.revenue AS revenue_before, a.revenue AS revenue_after
FROM before b FULL JOIN after a USING (table_name, mart_key)
WHERE b.orders IS DISTINCT FROM a.orders OR round(b.revenue * 100) IS DISTINCT FROM round(a.revenue * 100)
"""
