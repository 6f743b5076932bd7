"""Silver entities computed from a data folder's raw bronze record tables.

Each function takes a Spark session and the folder holding the raw tables and
returns the cleaned entity as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import cleaning
from shopflow.sources.tables import read_records


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid version of every order with calendar parts and quality flags."""
    return cleaning.clean_orders(read_records(spark, data_dir, "order"))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every customer with normalised contacts, age and flags."""
    return cleaning.clean_customers(read_records(spark, data_dir, "customer"))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest priced version of every product with discount and margin."""
    return cleaning.clean_products(read_records(spark, data_dir, "product"))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every clickstream event with parsed time and flags."""
    return cleaning.clean_events(read_records(spark, data_dir, "event"))


# Equivalent SQL (DuckDB dialect) stating the same results over the raw tables,
# used by the tests as an independent statement of each query.

_ISO = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?$"
_US = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})$"


def duck_time(col: str) -> str:
    """DuckDB expression parsing raw time text by the same rule as ``parse_time``."""
    s = f"regexp_replace(CAST({col} AS VARCHAR), '^\\s+|\\s+$', '', 'g')"
    iso = f"regexp_full_match({s}, '{_ISO}')"
    us = f"regexp_full_match({s}, '{_US}')"

    def g(pattern: str, i: int) -> str:
        return f"regexp_extract({s}, '{pattern}', {i})"

    frac = f"CAST(coalesce(nullif(rpad(left({g(_ISO, 7)}, 6), 6, '0'), ''), '0') AS INTEGER) / 1e6"
    zone = g(_ISO, 8)
    offset = (
        f"(CASE WHEN length({zone}) = 6 THEN (CASE WHEN left({zone}, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) ELSE 0 END)"
    )
    iso_ts = (
        f"try(make_timestamp(CAST({g(_ISO, 1)} AS BIGINT), CAST({g(_ISO, 2)} AS BIGINT), CAST({g(_ISO, 3)} AS BIGINT), "
        f"CAST(coalesce(nullif({g(_ISO, 4)}, ''), '0') AS BIGINT), CAST(coalesce(nullif({g(_ISO, 5)}, ''), '0') AS BIGINT), "
        f"CAST(coalesce(nullif({g(_ISO, 6)}, ''), '0') AS DOUBLE) + {frac}))"
    )
    us_ts = (
        f"try(make_timestamp(CAST({g(_US, 3)} AS BIGINT), CAST({g(_US, 1)} AS BIGINT), CAST({g(_US, 2)} AS BIGINT), "
        f"CAST({g(_US, 4)} AS BIGINT), CAST({g(_US, 5)} AS BIGINT), CAST({g(_US, 6)} AS DOUBLE)))"
    )
    return (
        f"(CASE WHEN {iso} THEN {iso_ts} - to_minutes({offset}) "
        f"WHEN {us} THEN {us_ts} END)"
    )


def _duck_latest(table: str, key: str) -> str:
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY "
        f"_ingestion_timestamp DESC, _batch_id DESC, _record_index DESC) AS _rn FROM {table}) WHERE _rn = 1"
    )


def _duck_positive(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan(CAST({col} AS DOUBLE)) AND {col} > 0)"


CLEAN_ORDERS_SQL = f"""
WITH latest AS ({_duck_latest("order_records", "order_id")}),
kept AS (SELECT * REPLACE ({duck_time("order_date")} AS order_date) FROM latest
         WHERE {_duck_positive("total_amount")} AND {_duck_positive("quantity")})
SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(day(order_date) AS INTEGER) AS order_day, CAST(isodow(order_date) - 1 AS INTEGER) AS order_dayofweek,
       CAST(hour(order_date) AS INTEGER) AS order_hour,
       customer_id IS NOT NULL AS dq_has_customer, product_id IS NOT NULL AS dq_has_product,
       coalesce(status IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled'), false) AS dq_valid_status
FROM kept
"""

CLEAN_CUSTOMERS_SQL = f"""
WITH latest AS ({_duck_latest("customer_records", "customer_id")}),
parsed AS (SELECT *, {duck_time("date_of_birth")} AS _birth FROM latest)
SELECT * EXCLUDE (_birth) REPLACE (
         lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email,
         coalesce(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
         CAST(_birth AS DATE) AS date_of_birth,
         {duck_time("signup_date")} AS signup_date),
       CAST(coalesce(floor(floor(date_diff('microsecond', _birth, TIMESTAMP '2026-01-01 00:00:00') / 86400000000.0) / 365), 0) AS INTEGER) AS age,
       coalesce(contains(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '@'), false) AS dq_email_valid,
       true AS dq_has_phone,
       coalesce(regexp_replace(phone, '[^0-9]', '', 'g'), '') <> '' AS dq_phone_has_digits
FROM parsed
"""

CLEAN_PRODUCTS_SQL = f"""
WITH latest AS ({_duck_latest("product_records", "product_id")})
SELECT * REPLACE ({duck_time("created_date")} AS created_date),
       round_even((base_price - current_price) / base_price * 100 * 100, 0) / 100 AS discount_pct,
       round_even((current_price - cost) / current_price * 100 * 100, 0) / 100 AS profit_margin,
       coalesce(inventory_quantity > 0, false) AS dq_has_inventory
FROM latest
WHERE {_duck_positive("base_price")} AND {_duck_positive("current_price")}
"""

CLEAN_EVENTS_SQL = f"""
WITH latest AS ({_duck_latest("clickstream", "event_id")}),
parsed AS (SELECT * REPLACE ({duck_time("event_timestamp")} AS event_timestamp) FROM latest)
SELECT *, CAST(event_timestamp AS DATE) AS event_date, CAST(hour(event_timestamp) AS INTEGER) AS event_hour,
       CAST(isodow(event_timestamp) - 1 AS INTEGER) AS event_dayofweek,
       customer_id IS NULL AS is_anonymous, session_id IS NOT NULL AS dq_has_session,
       coalesce(event_type IN ('page_view', 'product_view', 'add_to_cart', 'remove_from_cart', 'checkout_start',
                               'purchase'), false) AS dq_valid_event_type
FROM parsed
"""
