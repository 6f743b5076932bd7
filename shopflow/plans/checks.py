"""Data-quality checks over a data folder's raw tables and the layers built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import money_sum
from shopflow.operators import quality as q
from shopflow.plans import gold, silver
from shopflow.sources.tables import RECORD_TABLES, read_records, read_table

# Columns of the raw clickstream documented as nullable.
EVENT_NULLABLE = ("customer_id", "product_id", "referrer_url")

# Per raw table: required columns, the unique key and the columns allowed to be null.
DATASET_PRESETS = {
    "customer_records": (("customer_id", "email", "signup_date"), "customer_id", ()),
    "product_records": (("product_id", "product_name", "category", "base_price"), "product_id", ()),
    "order_records": (("order_id", "customer_id", "product_id", "order_date", "total_amount"), "order_id", ()),
    "clickstream": (("event_id", "event_type", "event_timestamp"), "event_id", EVENT_NULLABLE),
}

# Key column checked for repeats in each raw table; repeated emails only warn.
DUPLICATE_KEYS = {
    "customer_records": (("customer_id", "email"), ("email",)),
    "product_records": (("product_id",), ()),
    "order_records": (("order_id",), ()),
    "clickstream": (("event_id",), ()),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of each raw entity table."""
    frames = []
    for table in RECORD_TABLES.values():
        allow = EVENT_NULLABLE if table == "clickstream" else ()
        frames.append(q.null_counts(read_table(spark, data_dir, table), table, allow))
    return _union(frames)


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated key values in the raw entity tables."""
    frames = []
    for table, (cols, warn) in DUPLICATE_KEYS.items():
        frames.append(q.duplicate_counts(read_table(spark, data_dir, table), table, cols, warn))
    return _union(frames)


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per raw entity table from its preset."""
    frames = []
    for table, (required, unique, allow) in DATASET_PRESETS.items():
        frames.append(q.validate_dataset(read_table(spark, data_dir, table), table, required, unique, allow))
    return _union(frames)


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and event references to customers and products that do not exist."""
    orders, events = silver.clean_orders(spark, data_dir), silver.clean_events(spark, data_dir)
    customers, products = silver.clean_customers(spark, data_dir), silver.clean_products(spark, data_dir)
    parents = {"customer_id": customers, "product_id": products}
    frames = [
        q.orphan_counts(child, parents, nullable).select(F.lit(name).alias("child"), "column_name", "orphans")
        for name, child, nullable in (("orders", orders, False), ("events", events, True))
    ]
    parent = F.when(F.col("column_name") == "customer_id", "customers").otherwise("products")
    return _union(frames).select("child", "column_name", parent.alias("parent"), "orphans", (F.col("orphans") == 0).alias("passed"))


def profile_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, null cells and key business figures of the silver entities."""
    return _union(
        [
            q.profile_customers(silver.clean_customers(spark, data_dir)),
            q.profile_products(silver.clean_products(spark, data_dir)),
            q.profile_orders(silver.clean_orders(spark, data_dir)),
            q.profile_events(silver.clean_events(spark, data_dir)),
        ]
    )


def future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order, signup and event times after the as-of instant."""
    return _union(
        [
            q.future_dates(silver.clean_orders(spark, data_dir), "orders", "order_date"),
            q.future_dates(silver.clean_customers(spark, data_dir), "customers", "signup_date"),
            q.future_dates(silver.clean_events(spark, data_dir), "events", "event_timestamp"),
        ]
    )


def price_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders whose total differs from its parts in whole cents."""
    return q.price_consistency(silver.clean_orders(spark, data_dir))


def low_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent days with fewer than 100 orders."""
    return q.low_volume_days(silver.clean_orders(spark, data_dir))


def entity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of documented id, email, price, stock, rating and enumeration rules."""
    c, p = silver.clean_customers(spark, data_dir), silver.clean_products(spark, data_dir)
    o, e = silver.clean_orders(spark, data_dir), silver.clean_events(spark, data_dir)
    return _union(
        [
            q.count_rules(c, "customers", q.customer_rules(c)),
            q.count_rules(p, "products", q.product_rules(p)),
            q.count_rules(o, "orders", q.order_rules(o)),
            q.count_rules(e, "events", q.event_rules(e)),
        ]
    )


def rate_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed shares of active customers and anonymous or bare events against expectations."""
    customers, events = silver.clean_customers(spark, data_dir), silver.clean_events(spark, data_dir)
    return _union(
        [
            q.rate_expectations(customers, {"active_customers": (F.col("is_active") == F.lit(True), 75.0)}),
            q.rate_expectations(
                events,
                {
                    "anonymous_events": (F.col("customer_id").isNull(), 20.0),
                    "events_without_product": (F.col("product_id").isNull(), 30.0),
                    "events_without_referrer": (F.col("referrer_url").isNull(), 50.0),
                },
            ),
        ]
    )


def check_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality checks on the daily sales mart."""
    return q.check_daily_sales(gold.daily_sales_summary(spark, data_dir))


def check_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality checks on the customer value mart."""
    return q.check_customer_ltv(gold.customer_lifetime_value(spark, data_dir))


def check_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality checks on the product mart."""
    return q.check_products(gold.product_performance(spark, data_dir, ranked=False))


def gate_frame(daily: DataFrame, ltv: DataFrame, perf: DataFrame) -> DataFrame:
    """Gate rows for the three gold marts, without raising."""
    return _union(
        [
            q.gate_rows("daily_sales_summary", q.check_daily_sales(daily), daily),
            q.gate_rows("customer_lifetime_value", q.check_customer_ltv(ltv), ltv),
            q.gate_rows("product_performance", q.check_products(perf), perf),
        ]
    )


def gold_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate over the three gold marts; raises after producing its rows when one fails."""
    gate = gate_frame(
        gold.daily_sales_summary(spark, data_dir),
        gold.customer_lifetime_value(spark, data_dir),
        gold.product_performance(spark, data_dir, ranked=False),
    )
    return q.enforce_gate(gate)


def reconcile_frame(orders: DataFrame, daily: DataFrame, ltv: DataFrame, perf: DataFrame) -> DataFrame:
    """Gold totals against silver orders, allowing for rows with null keys or dates."""
    silver_agg = orders.agg(
        money_sum(F.when(F.col("order_date").isNotNull(), F.col("total_amount"))).alias("daily_revenue"),
        money_sum(F.when(F.col("customer_id").isNotNull(), F.col("total_amount"))).alias("customer_revenue"),
        money_sum(F.when(F.col("product_id").isNotNull(), F.col("total_amount"))).alias("product_revenue"),
        F.count(F.when(F.col("order_date").isNotNull(), F.col("order_id"))).cast("double").alias("daily_orders"),
    )
    gold_agg = (
        daily.agg(
            money_sum("total_revenue").alias("daily_revenue"),
            F.sum("total_orders").cast("double").alias("daily_orders"),
        )
        .crossJoin(ltv.agg(money_sum("lifetime_value").alias("customer_revenue")))
        .crossJoin(perf.agg(money_sum("total_revenue").alias("product_revenue")))
    )
    names = ["daily_revenue", "customer_revenue", "product_revenue", "daily_orders"]
    s = silver_agg.unpivot([], names, "check_name", "silver_value")
    g = gold_agg.unpivot([], names, "check_name", "gold_value")
    return s.join(g, "check_name").select(
        "check_name",
        F.coalesce(F.col("silver_value"), F.lit(0.0)).alias("silver_value"),
        F.coalesce(F.col("gold_value"), F.lit(0.0)).alias("gold_value"),
        (F.coalesce(F.col("gold_value"), F.lit(0.0)) - F.coalesce(F.col("silver_value"), F.lit(0.0))).alias("difference"),
    ).withColumn("passed", F.abs(F.col("difference")) < 0.005)


def reconcile_gold_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gold mart totals with silver orders."""
    orders = silver.clean_orders(spark, data_dir)
    return reconcile_frame(
        orders,
        gold.daily_sales_summary(spark, data_dir),
        gold.customer_lifetime_value(spark, data_dir),
        gold.product_performance(spark, data_dir, ranked=False),
    )


def latest_batch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw order row of the most recently ingested batch, unchanged."""
    from shopflow.sources.layers import latest_batch

    return latest_batch(read_records(spark, data_dir, "order"))


def arrival_partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clickstream rows that arrived on 2025-12-31, four columns."""
    from shopflow.sources.layers import scan_partition

    return scan_partition(
        read_records(spark, data_dir, "event"),
        year=2025,
        month=12,
        day=31,
        columns=["event_id", "session_id", "event_type", "event_timestamp"],
    )


# Equivalent SQL (DuckDB dialect) over the raw tables, used by the tests.

_S = gold.SILVER_CTES
_G = gold.GOLD_CTES

FUTURE_DATES_SQL = f"""
WITH {_S}
SELECT 'orders' AS table_name, 'order_date' AS column_name, count_if(order_date > TIMESTAMP '2026-01-01') AS violations
FROM clean_orders
UNION ALL SELECT 'customers', 'signup_date', count_if(signup_date > TIMESTAMP '2026-01-01') FROM clean_customers
UNION ALL SELECT 'events', 'event_timestamp', count_if(event_timestamp > TIMESTAMP '2026-01-01') FROM clean_events
"""
FUTURE_DATES_SQL = f"SELECT *, violations = 0 AS passed FROM ({FUTURE_DATES_SQL})"

PRICE_CONSISTENCY_SQL = f"""
WITH {_S},
c AS (SELECT (subtotal IS NOT NULL AND tax IS NOT NULL AND shipping_cost IS NOT NULL AND total_amount IS NOT NULL) AS checked,
             CAST(round(total_amount * 100) AS BIGINT) <> CAST(round(subtotal * 100) AS BIGINT)
               + CAST(round(tax * 100) AS BIGINT) + CAST(round(shipping_cost * 100) AS BIGINT) AS differs
      FROM clean_orders)
SELECT count_if(checked) AS checked, count_if(checked AND differs) AS violations,
       count_if(checked AND differs) = 0 AS passed FROM c
"""

LOW_VOLUME_DAYS_SQL = f"""
WITH {_S}
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS order_count FROM clean_orders
WHERE order_date >= TIMESTAMP '2025-12-25 00:00:00' GROUP BY 1 HAVING count(*) < 100
"""


def _duck_orphans(child: str, child_name: str, key: str, parent: str, parent_name: str, nullable: bool) -> str:
    null_rule = f"{child}.{key} IS NOT NULL AND " if nullable else ""
    return (
        f"SELECT '{child_name}' AS child, '{key}' AS column_name, '{parent_name}' AS parent, count(*) AS orphans "
        f"FROM {child} WHERE {null_rule}NOT EXISTS (SELECT 1 FROM {parent} WHERE {parent}.{key} = {child}.{key})"
    )


ORPHAN_COUNTS_SQL = (
    f"WITH {_S}, o AS ("
    + " UNION ALL ".join(
        [
            _duck_orphans("clean_orders", "orders", "customer_id", "clean_customers", "customers", False),
            _duck_orphans("clean_orders", "orders", "product_id", "clean_products", "products", False),
            _duck_orphans("clean_events", "events", "customer_id", "clean_customers", "customers", True),
            _duck_orphans("clean_events", "events", "product_id", "clean_products", "products", True),
        ]
    )
    + ") SELECT *, orphans = 0 AS passed FROM o"
)


def _duck_rules(entity: str, table: str, rules: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{entity}' AS entity, '{name}' AS check_name, count_if(coalesce({pred}, false)) AS violations FROM {table}"
        for name, pred in rules
    )


ENTITY_RULES_SQL = (
    f"WITH {_S}, r AS ("
    + " UNION ALL ".join(
        [
            _duck_rules(
                "customers",
                "clean_customers",
                [
                    ("id_format", "NOT regexp_full_match(customer_id, 'CUST-[0-9]{8}')"),
                    ("email_format", "NOT regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{2,}')"),
                    ("segment_valid", "customer_segment NOT IN ('Premium', 'Regular', 'New')"),
                ],
            ),
            _duck_rules(
                "products",
                "clean_products",
                [
                    ("id_format", "NOT regexp_full_match(product_id, 'PROD-[0-9]{6}')"),
                    ("price_above_cost", "current_price < cost"),
                    ("stock_nonnegative", "inventory_quantity < 0"),
                    ("rating_range", "rating < 3 OR rating > 5"),
                ],
            ),
            _duck_rules(
                "orders",
                "clean_orders",
                [
                    ("id_format", "NOT regexp_full_match(order_id, 'ORD-[0-9]{12}')"),
                    ("quantity_positive", "quantity <= 0"),
                    ("status_valid", "status NOT IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled')"),
                ],
            ),
            _duck_rules(
                "events",
                "clean_events",
                [
                    ("id_format", "NOT regexp_full_match(event_id, 'EVT-[0-9]{13}')"),
                    (
                        "event_type_valid",
                        "event_type NOT IN ('page_view', 'product_view', 'add_to_cart', 'remove_from_cart', "
                        "'checkout_start', 'purchase')",
                    ),
                    ("device_valid", "device_type NOT IN ('mobile', 'desktop', 'tablet')"),
                ],
            ),
        ]
    )
    + ") SELECT *, violations = 0 AS passed FROM r"
)

RATE_EXPECTATIONS_SQL = f"""
WITH {_S},
r AS (
  SELECT 'active_customers' AS check_name, 75.0 AS expected, avg(CASE WHEN is_active THEN 1.0 ELSE 0.0 END) * 100 AS observed
  FROM clean_customers
  UNION ALL SELECT 'anonymous_events', 20.0, avg(CASE WHEN customer_id IS NULL THEN 1.0 ELSE 0.0 END) * 100 FROM clean_events
  UNION ALL SELECT 'events_without_product', 30.0, avg(CASE WHEN product_id IS NULL THEN 1.0 ELSE 0.0 END) * 100 FROM clean_events
  UNION ALL SELECT 'events_without_referrer', 50.0, avg(CASE WHEN referrer_url IS NULL THEN 1.0 ELSE 0.0 END) * 100
  FROM clean_events)
SELECT check_name, expected, observed, coalesce(abs(observed - expected) <= 5, false) AS passed FROM r
"""

CHECK_DAILY_SALES_SQL = f"""
WITH {_G},
d AS (SELECT *, date_diff('day', lag(order_date) OVER (ORDER BY order_date), order_date) > 1 AS gap
      FROM daily_sales_summary),
c AS (SELECT 'revenue_present' AS check_name, count_if(total_revenue IS NULL) AS violations, 'error' AS severity FROM d
      UNION ALL SELECT 'revenue_positive', count_if(total_revenue <= 0), 'error' FROM d
      UNION ALL SELECT 'consecutive_dates', count_if(coalesce(gap, false)), 'warning' FROM d)
SELECT *, violations = 0 AS passed FROM c
"""

CHECK_CUSTOMER_LTV_SQL = f"""
WITH {_G},
c AS (SELECT 'id_present' AS check_name, count_if(customer_id IS NULL) AS violations, 'error' AS severity
      FROM customer_lifetime_value
      UNION ALL SELECT 'value_positive', count_if(lifetime_value IS NULL OR lifetime_value <= 0), 'error'
      FROM customer_lifetime_value)
SELECT *, violations = 0 AS passed FROM c
"""

CHECK_PRODUCTS_SQL = f"""
WITH {_G},
c AS (SELECT 'id_present' AS check_name, count_if(product_id IS NULL) AS violations, 'error' AS severity
      FROM product_performance
      UNION ALL SELECT 'revenue_not_negative', count_if(total_revenue < 0), 'error' FROM product_performance)
SELECT *, violations = 0 AS passed FROM c
"""

LATEST_BATCH_ORDERS_SQL = """
SELECT * FROM order_records
WHERE _batch_id = (SELECT _batch_id FROM order_records ORDER BY _ingestion_timestamp DESC, _batch_id DESC LIMIT 1)
"""

ARRIVAL_PARTITION_SCAN_SQL = """
SELECT event_id, session_id, event_type, event_timestamp FROM clickstream WHERE year = 2025 AND month = 12 AND day = 31
"""

DUPLICATE_COUNTS_SQL = """
SELECT 'customer_records' AS table_name, 'customer_id' AS column_name,
       count(*) - count(DISTINCT customer_id) - max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS violations
FROM customer_records
UNION ALL SELECT 'customer_records', 'email',
       count(*) - count(DISTINCT email) - max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) FROM customer_records
UNION ALL SELECT 'product_records', 'product_id',
       count(*) - count(DISTINCT product_id) - max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) FROM product_records
UNION ALL SELECT 'order_records', 'order_id',
       count(*) - count(DISTINCT order_id) - max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) FROM order_records
UNION ALL SELECT 'clickstream', 'event_id',
       count(*) - count(DISTINCT event_id) - max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) FROM clickstream
"""
DUPLICATE_COUNTS_SQL = f"""
SELECT table_name, column_name, CAST(violations AS BIGINT) AS violations,
       CASE WHEN column_name = 'email' THEN 'warning' ELSE 'error' END AS severity,
       violations = 0 OR column_name = 'email' AS passed
FROM ({DUPLICATE_COUNTS_SQL})
"""
