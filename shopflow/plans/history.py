"""Queries on what held at the time of each order, and on how orders and carts went on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import history
from shopflow.plans import silver
from shopflow.plans.silver import duck_time
from shopflow.sources.tables import read_records


def profit_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly profit per category at the product cost in force when each order was placed."""
    return history.profit_at_order_time(silver.clean_orders(spark, data_dir), read_records(spark, data_dir, "product"))


def revenue_by_traffic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per traffic source that last led the customer to the shop."""
    return history.revenue_by_traffic_source(silver.clean_orders(spark, data_dir), silver.clean_events(spark, data_dir))


def sales_by_price_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each product sold at every price it has had."""
    return history.sales_by_price_period(silver.clean_orders(spark, data_dir), read_records(spark, data_dir, "product"))


def delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from creation to delivery per month, from all status updates of the orders."""
    return history.delivery_times(read_records(spark, data_dir, "order"))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts per product, and how many were left without buying."""
    return history.abandoned_carts(silver.clean_events(spark, data_dir), silver.clean_products(spark, data_dir))


# Equivalent SQL (DuckDB dialect) over the raw tables.

_MONEY = "CAST(sum(CAST({} AS DECIMAL(29,9))) AS DOUBLE)"

PROFIT_AT_ORDER_TIME_SQL = f"""
WITH orders AS ({silver.CLEAN_ORDERS_SQL}),
sold AS (SELECT row_number() OVER () AS n, * FROM orders
         WHERE status = 'delivered' AND order_date IS NOT NULL AND subtotal IS NOT NULL AND NOT isnan(subtotal)),
versions AS (SELECT DISTINCT product_id, _ingestion_timestamp, _batch_id, _record_index, cost, category
             FROM product_records WHERE cost IS NOT NULL AND NOT isnan(cost)),
matched AS (SELECT s.*, v.cost, v.category, row_number() OVER (PARTITION BY n ORDER BY
              CASE WHEN CAST(v._ingestion_timestamp AS TIMESTAMP) <= order_date THEN 0 ELSE 1 END,
              CASE WHEN CAST(v._ingestion_timestamp AS TIMESTAMP) <= order_date THEN v._ingestion_timestamp END DESC,
              CASE WHEN CAST(v._ingestion_timestamp AS TIMESTAMP) <= order_date THEN v._batch_id END DESC,
              CASE WHEN CAST(v._ingestion_timestamp AS TIMESTAMP) <= order_date THEN v._record_index END DESC,
              v._ingestion_timestamp, v._batch_id, v._record_index) AS place
            FROM sold s JOIN versions v ON s.product_id = v.product_id)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, category, count(order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units_sold, {_MONEY.format("subtotal")} AS sales,
       {_MONEY.format("(subtotal - cost * quantity)")} AS profit
FROM matched WHERE place = 1 GROUP BY ALL
"""

REVENUE_BY_TRAFFIC_SOURCE_SQL = f"""
WITH orders AS ({silver.CLEAN_ORDERS_SQL}), events AS ({silver.CLEAN_EVENTS_SQL}),
bought AS (SELECT row_number() OVER () AS n, * FROM orders
           WHERE status = 'delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
visits AS (SELECT * FROM events WHERE event_type = 'page_view' AND customer_id IS NOT NULL AND event_timestamp IS NOT NULL
           AND referrer_url IS NOT NULL),
credited AS (SELECT b.n, any_value(b.customer_id) AS customer_id, any_value(b.order_date) AS order_date,
               any_value(b.total_amount) AS total_amount,
               arg_max(v.referrer_url, (v.event_timestamp, coalesce(v.event_id, ''))) AS referrer
             FROM bought b LEFT JOIN visits v ON b.customer_id = v.customer_id AND v.event_timestamp <= b.order_date GROUP BY b.n)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CASE WHEN referrer IS NULL THEN 'Direct' WHEN contains(referrer, 'google') THEN 'Google'
            WHEN contains(referrer, 'facebook') THEN 'Facebook' ELSE 'Other' END AS traffic_source,
       count(*) AS orders, count(DISTINCT customer_id) AS customers, {_MONEY.format("total_amount")} AS revenue
FROM credited GROUP BY ALL
"""

SALES_BY_PRICE_PERIOD_SQL = f"""
WITH orders AS ({silver.CLEAN_ORDERS_SQL}),
last AS (SELECT product_id, CAST(_ingestion_timestamp AS TIMESTAMP) AS since, arg_max(current_price, (_batch_id, _record_index)) AS price
         FROM product_records WHERE product_id IS NOT NULL AND current_price > 0 AND NOT isnan(current_price)
         AND _ingestion_timestamp < '2026-01-01' GROUP BY ALL),
marked AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY since) IS DISTINCT FROM price AS starts FROM last),
periods AS (SELECT product_id, since AS valid_from, price AS current_price,
              coalesce(lead(since) OVER (PARTITION BY product_id ORDER BY since), TIMESTAMP '2026-01-01') AS valid_to
            FROM marked WHERE starts)
SELECT p.product_id, valid_from, valid_to, p.current_price, count(o.quantity) AS orders,
       CAST(coalesce(sum(o.quantity), 0) AS BIGINT) AS units_sold,
       coalesce(sum(o.quantity), 0) / (date_diff('microsecond', valid_from, valid_to) / 86400000000.0) AS units_per_day
FROM periods p LEFT JOIN orders o ON o.product_id = p.product_id AND o.status <> 'cancelled'
     AND o.order_date >= valid_from AND o.order_date < valid_to
GROUP BY p.product_id, valid_from, valid_to, p.current_price
"""

DELIVERY_TIMES_SQL = f"""
WITH orders AS ({silver.CLEAN_ORDERS_SQL}),
arrived AS (SELECT order_id, min({duck_time("updated_at")}) AS delivered_at FROM order_records WHERE status = 'delivered' GROUP BY ALL),
times AS (SELECT {duck_time("created_at")} AS created, delivered_at FROM orders JOIN arrived USING (order_id) WHERE status = 'delivered'),
spans AS (SELECT CAST(date_trunc('month', created) AS DATE) AS order_month,
                 date_diff('microsecond', created, delivered_at) / 86400000000.0 AS days FROM times)
SELECT order_month, count(*) AS delivered_orders, avg(days) AS avg_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM spans WHERE days IS NOT NULL GROUP BY ALL
"""

ABANDONED_CARTS_SQL = f"""
WITH events AS ({silver.CLEAN_EVENTS_SQL}), products AS ({silver.CLEAN_PRODUCTS_SQL}),
carts AS (SELECT DISTINCT session_id, product_id FROM events
          WHERE event_type = 'add_to_cart' AND session_id IS NOT NULL AND product_id IS NOT NULL),
buyers AS (SELECT DISTINCT session_id FROM events WHERE event_type = 'purchase' AND session_id IS NOT NULL),
counted AS (SELECT product_id, count(*) AS carts, count(*) FILTER (buyers.session_id IS NULL) AS abandoned_carts
            FROM carts LEFT JOIN buyers USING (session_id) GROUP BY ALL)
SELECT c.product_id, product_name, category, carts, abandoned_carts,
       floor(abandoned_carts * 100 / carts * 100 + 0.5) / 100 AS abandonment_rate, current_price * abandoned_carts AS abandoned_value
FROM counted c LEFT JOIN products p ON c.product_id = p.product_id
"""
