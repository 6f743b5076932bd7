"""Business reports straight over the silver entities (orders, customers, products, events).

Each report filters first so the Parquet scan can skip data, aggregates before
any join, and limits only where the report is a top-k by definition.
Distinct counts of sessions are reduced to one row of flags per session before
the final global aggregate, so several distinct counts never multiply rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import (
    AS_OF,
    as_of_date,
    as_of_timestamp,
    elapsed_days_floor,
    elapsed_days_trunc,
    money_sum,
    round_half_away,
    round_half_even,
    safe_ratio,
)
from shopflow.operators.marts import FUNNEL_STAGES, money_mean, stage_number


def _status_is(status: str) -> Column:
    return F.col("status") == F.lit(status)


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """Customers per (first-order month, months since) over months with orders.

    Orders shrink to distinct (customer, month) pairs first, so a customer
    with many orders (a reseller) contributes at most one row per month.
    """
    months = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc(F.to_date("order_date"), "month").alias("activity_month"))
        .distinct()
    )
    cohort = F.min("activity_month").over(Window.partitionBy("customer_id"))
    with_cohort = months.withColumn("cohort_month", cohort)
    month_number = (F.year("activity_month") * 12 + F.month("activity_month")) - (
        F.year("cohort_month") * 12 + F.month("cohort_month")
    )
    return with_cohort.groupBy("cohort_month", month_number.cast("int").alias("month_number")).agg(
        F.count(F.lit(1)).alias("users")
    )


def session_funnel(events: DataFrame) -> DataFrame:
    """One row: sessions with a page view, cart add, checkout, purchase; overall conversion."""
    t = F.col("event_type")
    per_session = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.max((t == "page_view").cast("int")).alias("v"),
            F.max((t == "add_to_cart").cast("int")).alias("c"),
            F.max((t == "checkout_start").cast("int")).alias("k"),
            F.max((t == "purchase").cast("int")).alias("p"),
        )
    )
    agg = per_session.agg(
        F.count_if(F.col("v") == 1).alias("visitors"),
        F.count_if(F.col("c") == 1).alias("cart_adders"),
        F.count_if(F.col("k") == 1).alias("checkouts"),
        F.count_if(F.col("p") == 1).alias("purchasers"),
    )
    return agg.select(
        "visitors",
        "cart_adders",
        "checkouts",
        "purchasers",
        (safe_ratio("purchasers", "visitors") * F.lit(100.0)).alias("conversion_rate"),
    )


def premium_customers_by_state(customers: DataFrame, as_of: _dt.datetime = AS_OF, n: int = 10) -> DataFrame:
    """The ``n`` states with most active Premium customers, with mean age in calendar years."""
    premium = customers.where((F.col("is_active") == F.lit(True)) & (F.col("customer_segment") == "Premium"))
    return (
        premium.groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("premium_customers"),
            F.avg(F.lit(as_of.year) - F.year("date_of_birth")).alias("avg_age"),
        )
        .orderBy(F.col("premium_customers").desc(), F.col("state").asc_nulls_last())
        .limit(n)
    )


def low_stock(products: DataFrame, threshold: int = 50) -> DataFrame:
    """Active products with fewer than ``threshold`` units and their stock value, lowest first."""
    return (
        products.where((F.col("is_active") == F.lit(True)) & (F.col("inventory_quantity") < threshold))
        .select(
            "product_id",
            "category",
            "product_name",
            "inventory_quantity",
            (F.col("current_price") * F.col("inventory_quantity")).alias("inventory_value"),
        )
        .orderBy("inventory_quantity", "product_id")
    )


def daily_net_sales(orders: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` latest order dates without cancelled orders: orders, customers, revenue, mean."""
    kept = orders.where(
        F.col("status").isNotNull() & (F.col("status") != "cancelled") & F.col("order_date").isNotNull()
    )
    return (
        kept.groupBy(F.to_date("order_date").alias("order_day"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            money_sum("total_amount").alias("revenue"),
            money_mean("total_amount").alias("avg_order_value"),
        )
        .orderBy(F.col("order_day").desc())
        .limit(n)
    )


def revenue_by_payment_method(orders: DataFrame) -> DataFrame:
    """Delivered orders per payment method: count, revenue, mean order value."""
    return (
        orders.where(_status_is("delivered"))
        .groupBy("payment_method")
        .agg(
            F.count(F.lit(1)).alias("num_orders"),
            money_sum("total_amount").alias("revenue"),
            money_mean("total_amount").alias("avg_order_value"),
        )
        .orderBy(F.col("revenue").desc())
    )


def repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    """Customers by delivered order count: One-time (1), Regular (2-5), Loyal (more).

    A null customer id counts as one customer. The final window sees at most
    three rows.
    """
    per_customer = orders.where(_status_is("delivered")).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    kind = (
        F.when(F.col("n") == 1, F.lit("One-time"))
        .when(F.col("n") <= 5, F.lit("Regular"))
        .otherwise(F.lit("Loyal"))
    )
    counts = per_customer.groupBy(kind.alias("customer_type")).agg(F.count(F.lit(1)).alias("num_customers"))
    total = F.sum("num_customers").over(Window.partitionBy())
    return counts.select(
        "customer_type",
        "num_customers",
        round_half_away(F.col("num_customers") * F.lit(100.0) / total).alias("percentage"),
    )


def daily_funnel(events: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Distinct sessions per event type on the day before ``as_of``, as a percent of the
    sessions of the earliest funnel stage present; unranked types stay in."""
    day = events.where(F.col("event_date") == as_of_date(as_of, 1))
    per_type = day.groupBy("event_type").agg(F.count_distinct("session_id").alias("sessions"))
    stage = stage_number(F.col("event_type"))
    # One row per distinct event type of the day: a handful of rows.
    base = F.first("sessions").over(
        Window.orderBy(stage.asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    has_stage = F.max(stage).over(Window.partitionBy()).isNotNull()
    rate = F.when(has_stage, round_half_away(safe_ratio(F.col("sessions") * F.lit(100.0), base)))
    return per_type.select("event_type", "sessions", rate.alias("conversion_rate"))


def traffic_source(referrer: Column) -> Column:
    """Direct (no referrer), Google, Facebook (case-sensitive substrings, in that order), Other."""
    return (
        F.when(referrer.isNull(), F.lit("Direct"))
        .when(referrer.contains("google"), F.lit("Google"))
        .when(referrer.contains("facebook"), F.lit("Facebook"))
        .otherwise(F.lit("Other"))
    )


def traffic_sources(events: DataFrame) -> DataFrame:
    """Page views per traffic source: visits and distinct sessions."""
    return (
        events.where(F.col("event_type") == "page_view")
        .groupBy(traffic_source(F.col("referrer_url")).alias("traffic_source"))
        .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("session_id").alias("unique_sessions"))
        .orderBy(F.col("visits").desc())
    )


def device_breakdown(events: DataFrame) -> DataFrame:
    """Per device type and browser: events, sessions and purchases as a percent of events."""
    return events.groupBy("device_type", "browser").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        (F.count_if(F.col("event_type") == "purchase") / F.count(F.lit(1)) * F.lit(100.0)).alias(
            "conversion_rate"
        ),
    )


def _delivered_since(orders: DataFrame, as_of: _dt.datetime, days: int) -> DataFrame:
    start = as_of_timestamp(as_of - _dt.timedelta(days=days))
    return orders.where(_status_is("delivered") & (F.col("order_date") >= start))


def category_revenue(orders: DataFrame, products: DataFrame, as_of: _dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """Delivered sales of the last ``days`` days per product category."""
    recent = _delivered_since(orders, as_of, days).select("order_id", "product_id", "quantity", "total_amount")
    cat = products.where(F.col("product_id").isNotNull()).select("product_id", "category")
    return (
        recent.join(cat, "product_id", "inner")
        .groupBy("category")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            money_sum("total_amount").alias("revenue"),
            money_mean("total_amount").alias("avg_order_value"),
        )
        .orderBy(F.col("revenue").desc())
    )


def customer_value_profile(
    customers: DataFrame, orders: DataFrame, as_of: _dt.datetime = AS_OF, n: int = 100
) -> DataFrame:
    """The ``n`` customers with the highest delivered value, with name, segment and history.

    Delivered orders are aggregated per customer before the join, so the join
    sees one row per customer on each side.
    """
    per_customer = (
        orders.where(_status_is("delivered") & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("total_orders"),
            money_sum("total_amount").alias("lifetime_value"),
            money_mean("total_amount").alias("avg_order_value"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
    people = customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "customer_segment",
    )
    return (
        people.join(per_customer, "customer_id", "inner")
        .select(
            "customer_id",
            "customer_name",
            "customer_segment",
            "total_orders",
            "lifetime_value",
            "avg_order_value",
            "first_order",
            "last_order",
            elapsed_days_trunc("last_order", as_of_timestamp(as_of)).alias("days_since_last_order"),
        )
        .orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc())
        .limit(n)
    )


def best_and_worst_products(
    products: DataFrame, orders: DataFrame, as_of: _dt.datetime = AS_OF, n: int = 10, days: int = 30
) -> DataFrame:
    """The ``n`` best and ``n`` worst catalog products by delivered revenue of the last
    ``days`` days, labelled ``Top 10`` and ``Bottom 10``; unsold products have null
    revenue and sort last in both lists."""
    sold = (
        _delivered_since(orders, as_of, days)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(money_sum("total_amount").alias("revenue"), F.sum("quantity").alias("_units"))
    )
    catalog = products.select("product_id", "product_name", "current_price", "cost")
    joined = catalog.join(sold, "product_id", "left").select(
        "product_id",
        "product_name",
        "revenue",
        ((F.col("current_price") - F.col("cost")) * F.col("_units")).alias("profit"),
    )
    pid = F.col("product_id").asc_nulls_last()
    top = joined.orderBy(F.col("revenue").desc_nulls_last(), pid).limit(n).withColumn("category", F.lit(f"Top {n}"))
    bottom = (
        joined.orderBy(F.col("revenue").asc_nulls_last(), pid).limit(n).withColumn("category", F.lit(f"Bottom {n}"))
    )
    cols = ["category", "product_id", "product_name", "revenue", "profit"]
    return top.select(*cols).unionByName(bottom.select(*cols))


def _sessions(events: DataFrame, *keys: str) -> DataFrame:
    """One row per session within ``keys``: events, seconds from first to last event,
    and whether it has a purchase. A null session id is one session per key.

    Every aggregate here is partial, so a hot session (the null id) is combined
    in each map task before the shuffle.
    """
    return events.groupBy(*keys, "session_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        (F.timestamp_diff("MICROSECOND", F.min("event_timestamp"), F.max("event_timestamp")) / F.lit(1e6)).alias(
            "duration_s"
        ),
        F.max((F.col("event_type") == "purchase").cast("int")).alias("converted"),
    )


def _session_statistics(sessions: DataFrame, *keys: str) -> DataFrame:
    agg = sessions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.avg("event_count").alias("avg_events_per_session"),
        (F.avg("duration_s") / F.lit(60.0)).alias("avg_session_minutes"),
        F.sum(F.coalesce(F.col("converted"), F.lit(0))).cast("bigint").alias("conversions"),
    )
    return agg.select(
        *keys,
        "total_sessions",
        "avg_events_per_session",
        "avg_session_minutes",
        "conversions",
        round_half_away(safe_ratio(F.col("conversions") * F.lit(100.0), "total_sessions")).alias("conversion_rate"),
    )


def session_analysis(events: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Sessions of the day before ``as_of``: count, events per session, minutes, conversions.

    Events group by session (a null session id is one group); then one global
    aggregate gives a single row, with total_sessions 0 on a day without events.
    """
    day = events.where(F.col("event_date") == as_of_date(as_of, 1))
    return _session_statistics(_sessions(day))


def session_statistics_daily(events: DataFrame) -> DataFrame:
    """The session statistics of ``session_analysis`` for every event date in the history.

    A session is split at midnight, exactly as the one-day report sees it, so
    the row of any date equals that report run as of the next day. Events whose
    time could not be parsed form the row with a null date.
    """
    return _session_statistics(_sessions(events, "event_date"), "event_date")


def customer_first_touch(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per identified customer: first clickstream event, first order, the whole
    24-hour periods between them (negative when the order came first), and the
    numbers of events and orders.

    Events and orders are stacked into one narrow (customer, time, kind) stream
    and aggregated once, so no join is needed and a customer holding a large
    share of the rows is combined in every map task before the shuffle. A
    customer seen on one side only keeps nulls for the other; rows without a
    customer id belong to no customer and are left out.
    """
    is_event = F.col("_is_event")
    touches = (
        events.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.col("event_timestamp").alias("_at"), F.lit(True).alias("_is_event"))
        .unionByName(
            orders.where(F.col("customer_id").isNotNull()).select(
                "customer_id", F.col("order_date").alias("_at"), F.lit(False).alias("_is_event")
            )
        )
    )
    agg = touches.groupBy("customer_id").agg(
        F.min(F.when(is_event, F.col("_at"))).alias("first_event_at"),
        F.min(F.when(~is_event, F.col("_at"))).alias("first_order_at"),
        F.count_if(is_event).alias("events"),
        F.count_if(~is_event).alias("orders"),
    )
    return agg.select(
        "customer_id",
        "first_event_at",
        "first_order_at",
        elapsed_days_floor("first_event_at", "first_order_at").alias("days_to_first_order"),
        "events",
        "orders",
    )


def revenue_overview(orders: DataFrame) -> DataFrame:
    """One row: total revenue, order count and mean order value."""
    agg = orders.agg(money_sum("total_amount").alias("total_revenue"), F.count(F.lit(1)).alias("order_count"))
    return agg.select(
        "total_revenue", "order_count", safe_ratio("total_revenue", "order_count").alias("avg_order_value")
    )


def value_distribution(df: DataFrame, column: str, dimension: str | None = None) -> DataFrame:
    """Count per non-null value of ``column`` and its percent of all rows (nulls included),
    rounded half-to-even to one place. The row total comes from a one-row aggregate."""
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.crossJoin(F.broadcast(total)).select(
        F.lit(dimension or column).alias("dimension"),
        F.col("value").cast("string").alias("value"),
        "count",
        round_half_even(F.col("count") * F.lit(100.0) / F.col("_total"), 1).alias("percent"),
    )


def top_products_by_revenue(orders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product ids with the highest summed order amount (ties by id)."""
    return (
        orders.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(money_sum("total_amount").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("product_id").asc())
        .limit(n)
    )


__all__ = [
    "FUNNEL_STAGES",
    "best_and_worst_products",
    "category_revenue",
    "customer_first_touch",
    "customer_value_profile",
    "daily_funnel",
    "daily_net_sales",
    "device_breakdown",
    "low_stock",
    "premium_customers_by_state",
    "repeat_purchase_rate",
    "retention_cohorts",
    "revenue_by_payment_method",
    "revenue_overview",
    "session_analysis",
    "session_statistics_daily",
    "session_funnel",
    "top_products_by_revenue",
    "traffic_sources",
    "value_distribution",
]
