"""Bronze to silver cleaning: keep the latest version of each key, then filter and extend.

Every entity is deduplicated first and filtered second, so an invalid latest
version removes its key entirely instead of resurrecting an older valid one.
Quality flags (``dq_*``) never drop a row and are never null.

Scale notes: the only shuffle is the keep-latest window, hashed on the entity
key. Spark plans ``row_number() == 1`` with a partial ``WindowGroupLimit``
before the exchange, so each map task ships at most one row per key; a hot key
(for example the null key, which counts as one key) therefore costs one row
per task in the shuffle, not a third of the table in one reducer.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import (
    AS_OF,
    as_of_timestamp,
    elapsed_days_floor,
    parse_time,
    round_half_even,
)

# Columns that order the versions of one key: batch time, batch and position.
VERSION_ORDER = ("_ingestion_timestamp", "_batch_id", "_record_index")

# The order statuses and clickstream event types the business recognises,
# matched exactly (case and spaces count).
ORDER_STATUSES = ("pending", "confirmed", "shipped", "delivered", "cancelled")
EVENT_TYPES = (
    "page_view",
    "product_view",
    "add_to_cart",
    "remove_from_cart",
    "checkout_start",
    "purchase",
)


def keep_latest(df: DataFrame, key: str, order_by: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Keep the last version of each ``key`` by ``order_by``; null keys form one group.

    Exact repeats (same ordering values) are interchangeable, so any of them
    may survive.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order_by])
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop(
        "_version_rank"
    )


def is_positive(col: str) -> Column:
    """True when the value is present, not NaN and above zero."""
    c = F.col(col)
    cond = c.isNotNull() & (c > 0)
    return cond & ~F.isnan(c.cast("double"))


def filter_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose ``columns`` are all present, not NaN and above zero."""
    cond = F.lit(True)
    for c in columns:
        if c in df.columns:
            cond = cond & is_positive(c)
    return df.where(cond)


def _strip_ws(col: Column) -> Column:
    # Any Unicode white space, tabs and newlines at either end.
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _col_or_null(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None)


def clean_customers(df: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Latest version per customer with normalised contact data, age and flags.

    * email: lower-cased, white space stripped at both ends; null stays null
    * phone: digits only; null becomes ``''``
    * date_of_birth (DATE, the UTC date) and signup_date (TIMESTAMP_NTZ) parsed
    * age: whole 365-day spans between birth and ``as_of``; 0 when unknown
    * dq_email_valid, dq_has_phone, dq_phone_has_digits
    """
    latest = keep_latest(df, "customer_id")
    birth = parse_time(F.col("date_of_birth")) if "date_of_birth" in df.columns else F.lit(None).cast(
        "timestamp_ntz"
    )
    replaced: dict[str, Column] = {}
    if "email" in df.columns:
        replaced["email"] = F.lower(_strip_ws(F.col("email")))
    if "phone" in df.columns:
        replaced["phone"] = F.coalesce(
            F.regexp_replace(F.col("phone").cast("string"), r"[^0-9]", ""), F.lit("")
        )
    if "date_of_birth" in df.columns:
        replaced["date_of_birth"] = F.to_date(birth)
    if "signup_date" in df.columns:
        replaced["signup_date"] = parse_time(F.col("signup_date"))

    cols = [replaced.get(c, F.col(c)).alias(c) for c in df.columns]
    email = replaced.get("email", F.lit(None).cast("string"))
    phone = replaced.get("phone")
    age = F.coalesce(F.floor(elapsed_days_floor(birth, as_of_timestamp(as_of)) / F.lit(365)), F.lit(0))
    extra = [
        age.cast("int").alias("age"),
        _flag(email.contains("@")).alias("dq_email_valid"),
        F.lit(phone is not None).alias("dq_has_phone"),
        (_flag(phone != F.lit("")) if phone is not None else F.lit(False)).alias("dq_phone_has_digits"),
    ]
    return latest.select(*cols, *extra)


def clean_products(df: DataFrame) -> DataFrame:
    """Latest version per product, priced products only, with discount and margin.

    Rows whose base_price or current_price is null, NaN or not above zero are
    dropped after deduplication. discount_pct and profit_margin are rounded
    half-to-even to two places; the discount is negative when the price rose.
    """
    latest = filter_positive(keep_latest(df, "product_id"), ["base_price", "current_price"])
    base, cur = F.col("base_price"), F.col("current_price")
    cost = _col_or_null(df, "cost")
    replaced = {}
    if "created_date" in df.columns:
        replaced["created_date"] = parse_time(F.col("created_date"))
    cols = [replaced.get(c, F.col(c)).alias(c) for c in df.columns]
    extra = [
        round_half_even((base - cur) / base * F.lit(100.0)).alias("discount_pct"),
        round_half_even((cur - cost) / cur * F.lit(100.0)).cast("double").alias("profit_margin"),
        _flag(_col_or_null(df, "inventory_quantity") > 0).alias("dq_has_inventory"),
    ]
    return latest.select(*cols, *extra)


def order_is_valid() -> Column:
    """An order version is valid when total_amount and quantity are present, not NaN and above zero."""
    return is_positive("total_amount") & is_positive("quantity")


def derive_orders(df: DataFrame) -> DataFrame:
    """Row-wise part of order cleaning: parse order_date, add calendar parts and flags."""
    order_ts = parse_time(F.col("order_date"))
    if "unit_price" not in df.columns and "subtotal" in df.columns:
        unit_price = round_half_even(F.nanvl("subtotal", F.lit(None)) / F.col("quantity")).alias("unit_price")
        at = df.columns.index("subtotal")
        df = df.select(*df.columns[:at], unit_price, *df.columns[at:])
    staged = df.select(*[(order_ts if c == "order_date" else F.col(c)).alias(c) for c in df.columns])
    ts = F.col("order_date")
    return staged.select(
        "*",
        F.year(ts).alias("order_year"),
        F.month(ts).alias("order_month"),
        F.dayofmonth(ts).alias("order_day"),
        F.weekday(ts).alias("order_dayofweek"),
        F.hour(ts).alias("order_hour"),
        _flag(_col_or_null(df, "customer_id").isNotNull()).alias("dq_has_customer"),
        _flag(_col_or_null(df, "product_id").isNotNull()).alias("dq_has_product"),
        _flag(_col_or_null(df, "status").isin(*ORDER_STATUSES)).alias("dq_valid_status"),
    )


def clean_orders(df: DataFrame) -> DataFrame:
    """Latest version per order, valid amounts only, with calendar parts and flags.

    Rows whose total_amount or quantity is null, NaN or not above zero are
    dropped after deduplication. order_date is parsed; its year, month, day,
    hour and day of week (0 = Monday) are added, null when it does not parse.
    unit_price is carried as it is; a feed without that column gets it from
    subtotal and quantity, rounded to cents.
    """
    return derive_orders(keep_latest(df, "order_id").where(order_is_valid()))


def derive_events(df: DataFrame) -> DataFrame:
    """Row-wise part of event cleaning: parse the time, add calendar parts and flags."""
    event_ts = parse_time(F.col("event_timestamp"))
    staged = df.select(*[(event_ts if c == "event_timestamp" else F.col(c)).alias(c) for c in df.columns])
    ts = F.col("event_timestamp")
    return staged.select(
        "*",
        F.to_date(ts).alias("event_date"),
        F.hour(ts).alias("event_hour"),
        F.weekday(ts).alias("event_dayofweek"),
        _flag(_col_or_null(df, "customer_id").isNull()).alias("is_anonymous"),
        _flag(_col_or_null(df, "session_id").isNotNull()).alias("dq_has_session"),
        _flag(_col_or_null(df, "event_type").isin(*EVENT_TYPES)).alias("dq_valid_event_type"),
    )


def clean_events(df: DataFrame) -> DataFrame:
    """Latest version per event with parsed time, calendar parts and flags; nothing filtered."""
    return derive_events(keep_latest(df, "event_id"))


def cleaning_summary_columns() -> list[Column]:
    """Columns of a cleaning report over ``entity``, ``input_rows`` and ``output_rows``:
    removed rows and quality_score = output / input * 100, rounded half-to-even
    to one place."""
    i, o = F.col("input_rows"), F.col("output_rows")
    return [
        F.col("entity"),
        i.cast("bigint").alias("input_rows"),
        o.cast("bigint").alias("output_rows"),
        (i - o).cast("bigint").alias("removed_rows"),
        round_half_even(o / i * F.lit(100.0), 1).alias("quality_score"),
    ]
