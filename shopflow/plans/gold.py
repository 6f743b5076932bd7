"""Gold marts and derived aggregate tables over a data folder's raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import marts
from shopflow.plans import silver


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order date: orders, customers, revenue, mean order value, units."""
    return marts.daily_sales_summary(silver.clean_orders(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, value, first and last order, tenure, recency, segment."""
    return marts.customer_lifetime_value(silver.clean_orders(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str, ranked: bool = True) -> DataFrame:
    """Per ordered product: orders, units, revenue, catalog data, profit and, if ``ranked``, rank."""
    return marts.product_performance(
        silver.clean_orders(spark, data_dir), silver.clean_products(spark, data_dir), ranked=ranked
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per funnel stage: events, sessions and the share of page-view sessions."""
    return marts.conversion_funnel(silver.clean_events(spark, data_dir))


def daily_sales_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per day, product category and customer state."""
    return marts.daily_sales_by_dimension(
        silver.clean_orders(spark, data_dir),
        silver.clean_products(spark, data_dir),
        silver.clean_customers(spark, data_dir),
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores from exact quintile cut points."""
    return marts.rfm_segments(customer_lifetime_value(spark, data_dir))


def rfm_segments_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores from approximate quintile cut points (mergeable sketch)."""
    return marts.rfm_segments(customer_lifetime_value(spark, data_dir), approximate=True)


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines priced from the catalog for active customers and products."""
    return marts.price_orders(
        silver.clean_orders(spark, data_dir),
        silver.clean_customers(spark, data_dir),
        silver.clean_products(spark, data_dir),
    )


# Equivalent SQL (DuckDB dialect) over the raw tables, used by the tests.


def duck_money(col: str) -> str:
    """Exact money sum in DuckDB, as a double."""
    return f"CAST(sum(CAST({col} AS DECIMAL(29,9))) AS DOUBLE)"


def duck_r2(expr: str) -> str:
    """Two-place rounding with halves to even on the scaled double."""
    return f"(round_even(({expr}) * 100, 0) / 100 + 0.0)"


SILVER_CTES = (
    f"clean_orders AS ({silver.CLEAN_ORDERS_SQL}), clean_products AS ({silver.CLEAN_PRODUCTS_SQL}), "
    f"clean_customers AS ({silver.CLEAN_CUSTOMERS_SQL}), clean_events AS ({silver.CLEAN_EVENTS_SQL})"
)

DAILY_SALES_SUMMARY_BODY = f"""
SELECT CAST(order_date AS DATE) AS order_date, count(order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, {duck_money("total_amount")} AS total_revenue,
       {duck_money("total_amount")} / count(total_amount) AS avg_order_value,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       {duck_r2("CAST(sum(quantity) AS DOUBLE) / nullif(count(order_id), 0)")} AS avg_units_per_order
FROM clean_orders WHERE order_date IS NOT NULL GROUP BY 1
"""

CUSTOMER_LIFETIME_VALUE_BODY = f"""
SELECT customer_id, total_orders, lifetime_value, first_order_date, last_order_date, avg_order_value,
       days_as_customer, days_since_last_order,
       CASE WHEN lifetime_value <= 0 THEN NULL WHEN lifetime_value <= 100 THEN 'Low'
            WHEN lifetime_value <= 500 THEN 'Medium' WHEN lifetime_value <= 1000 THEN 'High' ELSE 'VIP' END AS segment
FROM (
  SELECT customer_id, count(order_id) AS total_orders, {duck_money("total_amount")} AS lifetime_value,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date,
         {duck_r2(duck_money("total_amount") + " / count(total_amount)")} AS avg_order_value,
         CAST(floor(date_diff('microsecond', min(order_date), max(order_date)) / 86400000000.0) AS INTEGER) AS days_as_customer,
         CAST(floor(date_diff('microsecond', max(order_date), TIMESTAMP '2026-01-01 00:00:00') / 86400000000.0) AS INTEGER)
           AS days_since_last_order
  FROM clean_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""

PRODUCT_PERFORMANCE_BODY = f"""
SELECT product_id, times_ordered, units_sold, total_revenue, product_name, category, current_price, cost,
       {duck_r2("(current_price - cost) * units_sold")} AS total_profit,
       {duck_r2("(current_price - cost) / nullif(current_price, 0) * 100")} AS profit_margin,
       {duck_r2("total_revenue / nullif(times_ordered, 0)")} AS avg_revenue_per_order,
       CAST(rank() OVER (ORDER BY total_revenue DESC) AS DOUBLE)
         + (count(*) OVER (PARTITION BY total_revenue) - 1) / 2.0 AS revenue_rank
FROM (
  SELECT a.*, p.product_name, p.category, p.current_price, p.cost
  FROM (SELECT product_id, count(order_id) AS times_ordered, CAST(sum(quantity) AS BIGINT) AS units_sold,
               {duck_money("total_amount")} AS total_revenue
        FROM clean_orders WHERE product_id IS NOT NULL GROUP BY product_id) a
  LEFT JOIN clean_products p ON a.product_id = p.product_id)
"""

_STAGE = (
    "CAST(CASE event_type WHEN 'page_view' THEN 1 WHEN 'product_view' THEN 2 WHEN 'add_to_cart' THEN 3 "
    "WHEN 'checkout_start' THEN 4 WHEN 'purchase' THEN 5 END AS INTEGER)"
)

CONVERSION_FUNNEL_BODY = f"""
SELECT event_type, total_events, unique_sessions,
       round(CAST(unique_sessions AS DOUBLE) * 100
             / nullif(max(CASE WHEN event_type = 'page_view' THEN unique_sessions END) OVER (), 0), 2)
         AS session_conversion_rate,
       {_STAGE} AS stage_order
FROM (SELECT event_type, count(*) AS total_events, count(DISTINCT session_id) AS unique_sessions
      FROM clean_events
      WHERE event_type IN ('page_view', 'product_view', 'add_to_cart', 'checkout_start', 'purchase')
      GROUP BY event_type)
"""

GOLD_CTES = (
    f"{SILVER_CTES}, daily_sales_summary AS ({DAILY_SALES_SUMMARY_BODY}), "
    f"customer_lifetime_value AS ({CUSTOMER_LIFETIME_VALUE_BODY}), "
    f"product_performance AS ({PRODUCT_PERFORMANCE_BODY}), conversion_funnel AS ({CONVERSION_FUNNEL_BODY})"
)

DAILY_SALES_SUMMARY_SQL = f"WITH {SILVER_CTES} {DAILY_SALES_SUMMARY_BODY}"
CUSTOMER_LIFETIME_VALUE_SQL = f"WITH {SILVER_CTES} {CUSTOMER_LIFETIME_VALUE_BODY}"
PRODUCT_PERFORMANCE_SQL = f"WITH {SILVER_CTES} {PRODUCT_PERFORMANCE_BODY}"
CONVERSION_FUNNEL_SQL = f"WITH {SILVER_CTES} {CONVERSION_FUNNEL_BODY}"

DAILY_SALES_BY_DIMENSION_SQL = f"""
WITH {SILVER_CTES}
SELECT CAST(o.order_date AS DATE) AS order_date, p.category, c.state, count(o.order_id) AS orders,
       {duck_money("o.total_amount")} AS revenue,
       {duck_money("o.total_amount")} / nullif(count(o.order_id), 0) AS avg_order_value,
       count(DISTINCT o.customer_id) AS unique_customers
FROM clean_orders o
LEFT JOIN clean_products p ON o.product_id = p.product_id
LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2, 3
"""

PRICE_ORDERS_SQL = f"""
WITH {SILVER_CTES},
lines AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.quantity, p.current_price AS unit_price,
         {duck_r2("p.current_price * o.quantity")} AS subtotal, o.shipping_cost
  FROM clean_orders o
  JOIN clean_products p ON o.product_id = p.product_id AND p.is_active
  WHERE o.order_id IS NOT NULL
    AND o.customer_id IN (SELECT customer_id FROM clean_customers WHERE is_active AND customer_id IS NOT NULL))
SELECT order_id, customer_id, product_id, quantity, unit_price, subtotal, {duck_r2("subtotal * 0.08")} AS tax,
       CASE WHEN subtotal >= 50 THEN 0.0 ELSE shipping_cost END AS shipping,
       {duck_r2(f"subtotal + {duck_r2('subtotal * 0.08')} + CASE WHEN subtotal >= 50 THEN 0.0 ELSE shipping_cost END")} AS total
FROM lines
"""

_RFM_CUTS = ", ".join(f"quantile_cont({{m}}, {p})" for p in (0.2, 0.4, 0.6, 0.8))

RFM_SEGMENTS_SQL = f"""
WITH {GOLD_CTES},
base AS (SELECT customer_id, days_since_last_order AS recency, total_orders AS frequency,
                lifetime_value AS monetary FROM customer_lifetime_value),
cuts AS (SELECT [{_RFM_CUTS.format(m="recency")}] AS rc, [{_RFM_CUTS.format(m="frequency")}] AS fc,
                [{_RFM_CUTS.format(m="monetary")}] AS mc FROM base),
scored AS (
  SELECT b.*,
    CASE WHEN recency IS NOT NULL THEN CAST(1 + len(list_filter(rc, lambda x: x > recency)) AS INTEGER) END AS r_score,
    CASE WHEN frequency IS NOT NULL THEN CAST(1 + len(list_filter(fc, lambda x: x < frequency)) AS INTEGER) END AS f_score,
    CASE WHEN monetary IS NOT NULL THEN CAST(1 + len(list_filter(mc, lambda x: x < monetary)) AS INTEGER) END AS m_score
  FROM base b, cuts)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code FROM scored
"""
