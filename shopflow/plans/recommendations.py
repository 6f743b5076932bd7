"""Queries that suggest products to customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import recommendations
from shopflow.plans import silver


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five active products that the same customers bought most often."""
    return recommendations.also_bought(silver.clean_orders(spark, data_dir), silver.clean_products(spark, data_dir))


# Equivalent SQL (DuckDB dialect) over the raw tables.

ALSO_BOUGHT_SQL = f"""
WITH orders AS ({silver.CLEAN_ORDERS_SQL}), products AS ({silver.CLEAN_PRODUCTS_SQL}),
bought AS (SELECT DISTINCT customer_id, product_id FROM orders
           WHERE status = 'delivered' AND customer_id IS NOT NULL AND product_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY ALL),
pairs AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS common_buyers
          FROM bought x JOIN bought y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
          GROUP BY ALL HAVING count(*) > 1),
rated AS (SELECT p.*, common_buyers / (a.n + b.n - common_buyers) AS overlap
          FROM pairs p JOIN buyers a ON a.product_id = p.product_id JOIN buyers b ON b.product_id = p.other_product_id
          WHERE other_product_id IN (SELECT product_id FROM products WHERE is_active))
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY overlap DESC, common_buyers DESC, other_product_id) AS INT) AS position,
       other_product_id, common_buyers, overlap
FROM rated QUALIFY position <= 5
"""
