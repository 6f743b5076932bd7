"""Business reports over a data folder's raw tables, through silver and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import entity_reports as er
from shopflow.operators import mart_reports as mr
from shopflow.plans import gold, silver


# Reports over the daily sales summary -------------------------------------------------


def revenue_trend_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue of the last 30 days with a 30-row rolling sum."""
    return mr.revenue_trend(gold.daily_sales_summary(spark, data_dir))


def rolling_revenue_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-row rolling revenue over the whole daily history."""
    return mr.rolling_revenue(gold.daily_sales_summary(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue growth."""
    return mr.monthly_growth(gold.daily_sales_summary(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row comparison of the last 30 days with the 30 before."""
    return mr.executive_summary(gold.daily_sales_summary(spark, data_dir))


def revenue_moving_average_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row moving average of daily revenue over the last 90 days."""
    return mr.revenue_moving_average(gold.daily_sales_summary(spark, data_dir))


def sales_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, date range, revenue and orders of the daily summary."""
    return mr.sales_coverage(gold.daily_sales_summary(spark, data_dir))


# Reports over the customer value mart -------------------------------------------------


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer counts and averages per value segment."""
    return mr.customer_segments(gold.customer_lifetime_value(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most valuable customers with an activity status."""
    return mr.top_customers(gold.customer_lifetime_value(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and mean value per recency bucket."""
    return mr.customer_retention(gold.customer_lifetime_value(spark, data_dir))


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """High and VIP customers active within 30 days."""
    return mr.high_value_customers(gold.customer_lifetime_value(spark, data_dir))


# Reports over the product mart and the funnel -----------------------------------------


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 products with the highest revenue."""
    return mr.top_products(gold.product_performance(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units, product count and mean margin per category."""
    return mr.category_performance(gold.product_performance(spark, data_dir, ranked=False))


def slow_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 50 slow-moving products."""
    return mr.slow_products(gold.product_performance(spark, data_dir, ranked=False))


def funnel_stage_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-to-stage conversion along the funnel."""
    return mr.funnel_stage_conversion(gold.conversion_funnel(spark, data_dir))


# Reports over silver entities ---------------------------------------------------------


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention cohorts."""
    return er.retention_cohorts(silver.clean_orders(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row session funnel."""
    return er.session_funnel(silver.clean_events(spark, data_dir))


def premium_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 states with the most active Premium customers."""
    return er.premium_customers_by_state(silver.clean_customers(spark, data_dir))


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active products with fewer than 50 units in stock."""
    return er.low_stock(silver.clean_products(spark, data_dir))


def daily_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest 30 order dates without cancelled orders."""
    return er.daily_net_sales(silver.clean_orders(spark, data_dir))


def revenue_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders per payment method."""
    return er.revenue_by_payment_method(silver.clean_orders(spark, data_dir))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of one-time, regular and loyal customers."""
    return er.repeat_purchase_rate(silver.clean_orders(spark, data_dir))


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's sessions per event type relative to the first stage present."""
    return er.daily_funnel(silver.clean_events(spark, data_dir))


def traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views by traffic source."""
    return er.traffic_sources(silver.clean_events(spark, data_dir))


def device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, sessions and purchase share per device type and browser."""
    return er.device_breakdown(silver.clean_events(spark, data_dir))


def category_revenue_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered sales of the last 30 days per category."""
    return er.category_revenue(silver.clean_orders(spark, data_dir), silver.clean_products(spark, data_dir))


def customer_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most valuable customers by delivered orders."""
    return er.customer_value_profile(silver.clean_customers(spark, data_dir), silver.clean_orders(spark, data_dir))


def best_and_worst_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best and 10 worst products by recent delivered revenue."""
    return er.best_and_worst_products(silver.clean_products(spark, data_dir), silver.clean_orders(spark, data_dir))


def session_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's session statistics."""
    return er.session_analysis(silver.clean_events(spark, data_dir))


def session_statistics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session statistics per event date over the whole clickstream history."""
    return er.session_statistics_daily(silver.clean_events(spark, data_dir))


def customer_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first event, first order and the days between them."""
    return er.customer_first_touch(silver.clean_events(spark, data_dir), silver.clean_orders(spark, data_dir))


def revenue_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue, order count and mean order value."""
    return er.revenue_overview(silver.clean_orders(spark, data_dir))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of order status, customer segment and product category."""
    return (
        er.value_distribution(silver.clean_orders(spark, data_dir), "status")
        .unionByName(er.value_distribution(silver.clean_customers(spark, data_dir), "customer_segment"))
        .unionByName(er.value_distribution(silver.clean_products(spark, data_dir), "category"))
    )


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five product ids with the highest summed order amount."""
    return er.top_products_by_revenue(silver.clean_orders(spark, data_dir))


# Equivalent SQL (DuckDB dialect) over the raw tables, used by the tests.

_G = gold.GOLD_CTES
_S = gold.SILVER_CTES
_money = gold.duck_money


def _R2(expr: str) -> str:
    """Two-place rounding with halves away from zero."""
    return f"(round(CAST({expr} AS DOUBLE), 2) + 0.0)"


REVENUE_TREND_30D_SQL = f"""
WITH {_G}
SELECT order_date, total_revenue, total_orders, avg_order_value,
       CAST(sum(CAST(total_revenue AS DECIMAL(29,9))) OVER (ORDER BY order_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
            AS DOUBLE) AS rolling_30day_revenue
FROM daily_sales_summary WHERE order_date >= DATE '2025-12-02'
"""

ROLLING_REVENUE_30D_SQL = f"""
WITH {_G}
SELECT order_date, total_revenue,
       CAST(sum(CAST(total_revenue AS DECIMAL(29,9))) OVER (ORDER BY order_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
            AS DOUBLE) AS rolling_30d
FROM daily_sales_summary
"""

MONTHLY_GROWTH_SQL = f"""
WITH {_G},
m AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
             {_money("total_revenue")} AS month_revenue
      FROM daily_sales_summary GROUP BY 1, 2),
l AS (SELECT *, lag(month_revenue) OVER (ORDER BY year, month) AS prev_month_revenue FROM m)
SELECT year, month, month_revenue, prev_month_revenue,
       {_R2("(month_revenue - prev_month_revenue) / nullif(prev_month_revenue, 0) * 100")} AS revenue_growth_pct
FROM l
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH {_G}
SELECT segment, count(*) AS customer_count, {_R2(_money("lifetime_value") + " / count(lifetime_value)")} AS avg_ltv,
       {_R2("avg(total_orders)")} AS avg_orders,
       CAST(round(avg(days_as_customer)) AS DOUBLE) AS avg_customer_age_days
FROM customer_lifetime_value GROUP BY segment
"""

TOP_PRODUCTS_SQL = f"""
WITH {_G}
SELECT product_id, product_name, category, total_revenue, units_sold, times_ordered, profit_margin, revenue_rank
FROM product_performance ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 20
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH {_G}
SELECT category, count(DISTINCT product_id) AS num_products, {_money("total_revenue")} AS category_revenue,
       CAST(sum(units_sold) AS BIGINT) AS category_units_sold, {_R2(_money("profit_margin") + " / count(profit_margin)")} AS avg_profit_margin
FROM product_performance GROUP BY category
"""

SLOW_PRODUCTS_SQL = f"""
WITH {_G}
SELECT product_id, product_name, category, times_ordered, total_revenue, profit_margin
FROM product_performance WHERE times_ordered < 5 AND total_revenue < 100
ORDER BY times_ordered, total_revenue, product_id NULLS LAST LIMIT 50
"""

FUNNEL_STAGE_CONVERSION_SQL = f"""
WITH {_G},
l AS (SELECT event_type, stage_order, session_conversion_rate,
             lag(session_conversion_rate) OVER (ORDER BY stage_order) AS prev_stage_rate FROM conversion_funnel)
SELECT *, {_R2("session_conversion_rate / nullif(prev_stage_rate, 0) * 100")} AS stage_conversion_rate FROM l
"""

EXECUTIVE_SUMMARY_SQL = f"""
WITH {_G},
a AS (SELECT
  CAST(sum(CASE WHEN order_date >= DATE '2025-12-02' THEN CAST(total_revenue AS DECIMAL(29,9)) END) AS DOUBLE) AS l,
  CAST(sum(CASE WHEN order_date >= DATE '2025-11-02' AND order_date < DATE '2025-12-02'
                THEN CAST(total_revenue AS DECIMAL(29,9)) END) AS DOUBLE) AS p,
  CAST(sum(CASE WHEN order_date >= DATE '2025-12-02' THEN total_orders END) AS BIGINT) AS o,
  CAST(sum(CASE WHEN order_date >= DATE '2025-12-02' THEN CAST(avg_order_value AS DECIMAL(29,9)) END) AS DOUBLE)
    / count(CASE WHEN order_date >= DATE '2025-12-02' THEN avg_order_value END) AS v,
  CAST(sum(CASE WHEN order_date >= DATE '2025-12-02' THEN unique_customers END) AS BIGINT) AS u
  FROM daily_sales_summary)
SELECT {_R2("l")} AS revenue_last_30_days, {_R2("p")} AS revenue_previous_30_days,
       {_R2("(l - p) / nullif(p, 0) * 100")} AS revenue_growth_pct, o AS orders_last_30_days,
       {_R2("v")} AS avg_order_value, u AS unique_customers
FROM a
"""

REVENUE_MOVING_AVERAGE_7D_SQL = f"""
WITH {_G}
SELECT order_date, total_revenue,
       avg(total_revenue) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7day_moving_avg
FROM daily_sales_summary WHERE order_date >= DATE '2025-10-03'
"""

HIGH_VALUE_CUSTOMERS_SQL = f"""
WITH {_G}
SELECT customer_id, segment, lifetime_value, days_since_last_order FROM customer_lifetime_value
WHERE segment IN ('High', 'VIP') AND days_since_last_order <= 30
"""

SALES_COVERAGE_SQL = f"""
WITH {_G}
SELECT count(*) AS total_days, min(order_date) AS earliest_date, max(order_date) AS latest_date,
       {_money("total_revenue")} AS total_revenue, CAST(sum(total_orders) AS BIGINT) AS total_orders
FROM daily_sales_summary
"""

RETENTION_COHORTS_SQL = f"""
WITH {_S},
m AS (SELECT DISTINCT customer_id, date_trunc('month', CAST(order_date AS DATE)) AS activity_month
      FROM clean_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT *, min(activity_month) OVER (PARTITION BY customer_id) AS cohort_month FROM m)
SELECT CAST(cohort_month AS DATE) AS cohort_month,
       CAST((year(activity_month) * 12 + month(activity_month)) - (year(cohort_month) * 12 + month(cohort_month))
            AS INTEGER) AS month_number,
       count(*) AS users
FROM c GROUP BY 1, 2
"""

PREMIUM_CUSTOMERS_BY_STATE_SQL = f"""
WITH {_S}
SELECT state, count(*) AS premium_customers, avg(2026 - year(date_of_birth)) AS avg_age
FROM clean_customers WHERE is_active AND customer_segment = 'Premium'
GROUP BY state ORDER BY premium_customers DESC, state ASC NULLS LAST LIMIT 10
"""

LOW_STOCK_SQL = f"""
WITH {_S}
SELECT product_id, category, product_name, inventory_quantity, current_price * inventory_quantity AS inventory_value
FROM clean_products WHERE is_active AND inventory_quantity < 50
"""

DAILY_NET_SALES_SQL = f"""
WITH {_S}
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       {_money("total_amount")} AS revenue, {_money("total_amount")} / count(total_amount) AS avg_order_value
FROM clean_orders WHERE status IS NOT NULL AND status <> 'cancelled' AND order_date IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC LIMIT 30
"""

REVENUE_BY_PAYMENT_METHOD_SQL = f"""
WITH {_S}
SELECT payment_method, count(*) AS num_orders, {_money("total_amount")} AS revenue,
       {_money("total_amount")} / count(total_amount) AS avg_order_value
FROM clean_orders WHERE status = 'delivered' GROUP BY payment_method
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {_S},
c AS (SELECT customer_id, count(*) AS n FROM clean_orders WHERE status = 'delivered' GROUP BY customer_id),
t AS (SELECT CASE WHEN n = 1 THEN 'One-time' WHEN n <= 5 THEN 'Regular' ELSE 'Loyal' END AS customer_type,
             count(*) AS num_customers FROM c GROUP BY 1)
SELECT customer_type, num_customers,
       {_R2("CAST(num_customers AS DOUBLE) * 100 / sum(num_customers) OVER ()")} AS percentage FROM t
"""

DAILY_FUNNEL_SQL = f"""
WITH {_S},
t AS (SELECT event_type, count(DISTINCT session_id) AS sessions FROM clean_events
      WHERE event_date = DATE '2025-12-31' GROUP BY event_type),
s AS (SELECT *, {gold._STAGE} AS stage FROM t),
b AS (SELECT sessions AS base FROM s WHERE stage IS NOT NULL ORDER BY stage LIMIT 1)
SELECT event_type, sessions,
       {_R2("CAST(sessions AS DOUBLE) * 100 / nullif((SELECT base FROM b), 0)")} AS conversion_rate
FROM s
"""

TRAFFIC_SOURCES_SQL = f"""
WITH {_S}
SELECT CASE WHEN referrer_url IS NULL THEN 'Direct' WHEN contains(referrer_url, 'google') THEN 'Google'
            WHEN contains(referrer_url, 'facebook') THEN 'Facebook' ELSE 'Other' END AS traffic_source,
       count(*) AS visits, count(DISTINCT session_id) AS unique_sessions
FROM clean_events WHERE event_type = 'page_view' GROUP BY 1
"""

DEVICE_BREAKDOWN_SQL = f"""
WITH {_S}
SELECT device_type, browser, count(*) AS events, count(DISTINCT session_id) AS sessions,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS DOUBLE) / count(*) * 100 AS conversion_rate
FROM clean_events GROUP BY 1, 2
"""

CATEGORY_REVENUE_30D_SQL = f"""
WITH {_S}
SELECT p.category, count(DISTINCT o.order_id) AS total_orders, CAST(sum(o.quantity) AS BIGINT) AS units_sold,
       {_money("o.total_amount")} AS revenue, {_money("o.total_amount")} / count(o.total_amount) AS avg_order_value
FROM clean_orders o JOIN clean_products p ON o.product_id = p.product_id
WHERE o.status = 'delivered' AND o.order_date >= TIMESTAMP '2025-12-02 00:00:00'
GROUP BY p.category
"""

CUSTOMER_VALUE_PROFILE_SQL = f"""
WITH {_S},
a AS (SELECT customer_id, count(order_id) AS total_orders, {_money("total_amount")} AS lifetime_value,
             {_money("total_amount")} / count(total_amount) AS avg_order_value,
             min(order_date) AS first_order, max(order_date) AS last_order
      FROM clean_orders WHERE status = 'delivered' GROUP BY customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.customer_segment, a.total_orders,
       a.lifetime_value, a.avg_order_value, a.first_order, a.last_order,
       CAST(trunc(date_diff('microsecond', a.last_order, TIMESTAMP '2026-01-01 00:00:00') / 86400000000.0) AS BIGINT)
         AS days_since_last_order
FROM clean_customers c JOIN a ON c.customer_id = a.customer_id
ORDER BY a.lifetime_value DESC, c.customer_id LIMIT 100
"""

BEST_AND_WORST_PRODUCTS_SQL = f"""
WITH {_S},
s AS (SELECT product_id, {_money("total_amount")} AS revenue, sum(quantity) AS units FROM clean_orders
      WHERE status = 'delivered' AND order_date >= TIMESTAMP '2025-12-02 00:00:00' AND product_id IS NOT NULL
      GROUP BY product_id),
j AS (SELECT p.product_id, p.product_name, s.revenue, (p.current_price - p.cost) * s.units AS profit
      FROM clean_products p LEFT JOIN s ON p.product_id = s.product_id),
top AS (SELECT 'Top 10' AS category, * FROM j ORDER BY revenue DESC NULLS LAST, product_id NULLS LAST LIMIT 10),
bottom AS (SELECT 'Bottom 10' AS category, * FROM j ORDER BY revenue ASC NULLS LAST, product_id NULLS LAST LIMIT 10)
SELECT category, product_id, product_name, revenue, profit FROM top
UNION ALL
SELECT category, product_id, product_name, revenue, profit FROM bottom
"""

SESSION_ANALYSIS_SQL = f"""
WITH {_S},
s AS (SELECT session_id, count(*) AS event_count,
             date_diff('microsecond', min(event_timestamp), max(event_timestamp)) / 1e6 AS duration_s,
             max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS converted
      FROM clean_events WHERE event_date = DATE '2025-12-31' GROUP BY session_id)
SELECT count(*) AS total_sessions, avg(event_count) AS avg_events_per_session, avg(duration_s) / 60 AS avg_session_minutes,
       CAST(sum(converted) AS BIGINT) AS conversions,
       {_R2("CAST(sum(converted) AS DOUBLE) * 100 / nullif(count(*), 0)")} AS conversion_rate
FROM s
"""

SESSION_STATISTICS_DAILY_SQL = f"""
WITH {_S},
s AS (SELECT event_date, session_id, count(*) AS event_count,
             date_diff('microsecond', min(event_timestamp), max(event_timestamp)) / 1e6 AS duration_s,
             max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS converted
      FROM clean_events GROUP BY event_date, session_id)
SELECT event_date, count(*) AS total_sessions, avg(event_count) AS avg_events_per_session,
       avg(duration_s) / 60 AS avg_session_minutes, CAST(sum(converted) AS BIGINT) AS conversions,
       {_R2("CAST(sum(converted) AS DOUBLE) * 100 / nullif(count(*), 0)")} AS conversion_rate
FROM s GROUP BY event_date
"""

CUSTOMER_FIRST_TOUCH_SQL = f"""
WITH {_S},
t AS (SELECT customer_id, event_timestamp AS touched_at, TRUE AS is_event
      FROM clean_events WHERE customer_id IS NOT NULL
      UNION ALL
      SELECT customer_id, order_date, FALSE
      FROM clean_orders WHERE customer_id IS NOT NULL),
a AS (SELECT customer_id, min(touched_at) FILTER (WHERE is_event) AS first_event_at,
             min(touched_at) FILTER (WHERE NOT is_event) AS first_order_at,
             count(*) FILTER (WHERE is_event) AS events, count(*) FILTER (WHERE NOT is_event) AS orders
      FROM t GROUP BY customer_id)
SELECT customer_id, first_event_at, first_order_at,
       CAST(floor(date_diff('microsecond', first_event_at, first_order_at) / 86400000000.0) AS INTEGER)
           AS days_to_first_order,
       events, orders
FROM a
"""

REVENUE_OVERVIEW_SQL = f"""
WITH {_S}
SELECT {_money("total_amount")} AS total_revenue, count(*) AS order_count,
       {_money("total_amount")} / nullif(count(*), 0) AS avg_order_value
FROM clean_orders
"""


def _duck_distribution(dimension: str, table: str, column: str) -> str:
    return (
        f"SELECT '{dimension}' AS dimension, CAST({column} AS VARCHAR) AS value, count(*) AS count, "
        f"round_even(count(*) * 100.0 / (SELECT count(*) FROM {table}) * 10, 0) / 10 AS percent "
        f"FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"
    )


VALUE_DISTRIBUTION_SQL = (
    f"WITH {_S} "
    + _duck_distribution("status", "clean_orders", "status")
    + " UNION ALL "
    + _duck_distribution("customer_segment", "clean_customers", "customer_segment")
    + " UNION ALL "
    + _duck_distribution("category", "clean_products", "category")
)

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {_S}
SELECT product_id, {_money("total_amount")} AS revenue FROM clean_orders WHERE product_id IS NOT NULL
GROUP BY product_id ORDER BY revenue DESC, product_id LIMIT 5
"""
