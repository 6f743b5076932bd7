"""Joins to what held at the time: costs, prices and visits as of each order.

``join_as_of`` stacks both sides and carries the latest earlier history row
forward in a window per key and month, so neither side is joined row by row
and a key that holds much of the data is spread over its months. What came
before a month is carried in from a table with one row per key and month.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import AS_OF, as_of_timestamp, money_sum, parse_time, round_half_away
from shopflow.operators.entity_reports import traffic_source
from shopflow.operators.ranking import exact_quantiles

_MICROS_PER_DAY = 86_400_000_000.0


def join_as_of(
    rows: DataFrame,
    history: DataFrame,
    key: str,
    at: str,
    since: str,
    ties: Sequence[str] = (),
    name: str = "found",
    or_first: bool = False,
    span: str = "month",
) -> DataFrame:
    """Add to ``rows`` the latest row of ``history`` with the same ``key`` whose ``since`` is not after ``at``.

    The row is a struct column ``name``; null if there is none, or with
    ``or_first`` the key's first history row. ``ties`` order history rows of
    the same instant. Rows without key or time are left out. The work is cut
    at every ``span`` (a unit of ``trunc``: week, month, quarter or year).
    """
    order = [since, *ties]
    entry = F.struct(*order, *(c for c in history.columns if c not in {key, *order}))
    known = history.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_at"), entry.alias("_entry")
    )
    asked = rows.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row")
    )
    stacked = asked.unionByName(known, allowMissingColumns=True).withColumn("_span", F.trunc(F.to_date("_at"), span))

    # A history row counts for rows of the same instant, so it comes before them.
    so_far = Window.partitionBy("_key", "_span").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = stacked.withColumn("_within", F.max("_entry").over(so_far)).where(F.col("_row").isNotNull())
    spans = stacked.groupBy("_key", "_span").agg(F.max("_entry").alias("_last"), F.min("_entry").alias("_first"))
    before = F.max("_last").over(Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1))
    if or_first:
        before = F.coalesce(before, F.min("_first").over(Window.partitionBy("_key")))
    carried = spans.select("_key", "_span", before.alias("_before"))
    return within.join(carried, ["_key", "_span"]).select("_row.*", F.coalesce("_within", "_before").alias(name))


def _delivered(orders: DataFrame) -> DataFrame:
    return orders.where((F.col("status") == "delivered") & F.col("order_date").isNotNull())


def _month(col: str) -> Column:
    return F.trunc(F.to_date(col), "month").alias("order_month")


def _arrived() -> Column:
    return parse_time(F.col("_ingestion_timestamp"))


def profit_at_order_time(orders: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Profit of delivered orders per month and category, at the cost in force when each order was placed.

    ``orders`` are silver orders, ``product_versions`` all raw product
    records. A version holds from its ingestion on; an order from before the
    first one takes that. Versions without a cost, and orders without a
    subtotal, a product or any version of it, are left out. Sales are
    subtotals, so neither tax nor shipping counts.
    """
    sold = _delivered(orders).where(F.nanvl("subtotal", F.lit(None)).isNotNull()).select(
        "order_id", "product_id", "order_date", "quantity", "subtotal"
    )
    costs = product_versions.where(F.nanvl("cost", F.lit(None)).isNotNull()).select(
        "product_id", _arrived().alias("since"), "_batch_id", "_record_index", "cost", "category"
    )
    priced = join_as_of(sold, costs, "product_id", "order_date", "since", ["_batch_id", "_record_index"], "version", or_first=True)
    return (
        priced.where(F.col("version").isNotNull())
        .select("*", "version.category", (F.col("subtotal") - F.col("version.cost") * F.col("quantity")).alias("_profit"))
        .groupBy(_month("order_date"), "category")
        .agg(
            F.count("order_id").alias("orders"), F.sum("quantity").cast("bigint").alias("units_sold"),
            money_sum("subtotal").alias("sales"), money_sum("_profit").alias("profit"),
        )
    )


def revenue_by_traffic_source(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Delivered revenue per month and traffic source, credited to the customer's last visit with a referrer.

    Orders without such a visit at or before them are Direct. Of visits at
    one instant, the one with the greatest event id counts.
    """
    bought = _delivered(orders).select("customer_id", "order_date", "total_amount")
    visits = events.where((F.col("event_type") == "page_view") & F.col("referrer_url").isNotNull()).select(
        "customer_id", "event_timestamp", "event_id", "referrer_url"
    )
    credited = join_as_of(bought, visits, "customer_id", "order_date", "event_timestamp", ["event_id"], "visit")
    return credited.groupBy(_month("order_date"), traffic_source(F.col("visit.referrer_url")).alias("traffic_source")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"), money_sum("total_amount").alias("revenue")
    )


def price_periods(product_versions: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Spans of time in which a product kept its price: ``product_id``, ``valid_from``, ``valid_to`` and ``current_price``.

    Versions without a positive price don't count, and of those ingested at
    one instant only the last does. The last period ends at ``as_of``.
    """
    since = _arrived().alias("valid_from")
    versions = (
        product_versions.where(F.col("product_id").isNotNull() & (F.nanvl("current_price", F.lit(None)) > 0))
        .select("product_id", since, "_batch_id", "_record_index", "current_price")
        .where(F.col("valid_from") < as_of_timestamp(as_of))
        .groupBy("product_id", "valid_from")
        .agg(F.max_by("current_price", F.struct("_batch_id", "_record_index")).alias("current_price"))
    )
    in_time = Window.partitionBy("product_id").orderBy("valid_from")
    changes = versions.withColumn("_earlier", F.lag("current_price").over(in_time)).where(
        F.col("_earlier").isNull() | (F.col("_earlier") != F.col("current_price"))
    )
    ends = F.coalesce(F.lead("valid_from").over(in_time), as_of_timestamp(as_of))
    return changes.select("product_id", "valid_from", ends.alias("valid_to"), "current_price")


def sales_by_price_period(orders: DataFrame, product_versions: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Orders, units and units per day of every period in which a product kept its price, also without sales.

    Cancelled orders and those without a status don't count.
    """
    periods = price_periods(product_versions, as_of)
    sold = orders.where((F.col("status") != "cancelled") & (F.col("order_date") < as_of_timestamp(as_of))).select(
        "product_id", "order_date", "quantity"
    )
    sales = (
        join_as_of(sold, periods, "product_id", "order_date", "valid_from", name="period")
        .groupBy("product_id", F.col("period.valid_from").alias("valid_from"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("bigint").alias("units_sold"))
    )
    days = F.timestamp_diff("MICROSECOND", F.col("valid_from"), F.col("valid_to")) / _MICROS_PER_DAY
    return periods.join(sales, ["product_id", "valid_from"], "left").fillna(0, ["orders", "units_sold"]).select(
        "product_id", "valid_from", "valid_to", "current_price", "orders", "units_sold", (F.col("units_sold") / days).alias("units_per_day")
    )


def delivery_times(order_versions: DataFrame) -> DataFrame:
    """Days from creation to delivery per month of creation: orders, mean, median and 90th percentile.

    ``order_versions`` are all raw order records. An order counts if its last
    version is valid and delivered; it was delivered at the earliest update
    of any version with that status. All versions of an order are folded into
    one row before the shuffle, so nothing is joined.
    """
    latest = F.struct("_ingestion_timestamp", "_batch_id", "_record_index", "status", "created_at", "total_amount", "quantity")
    delivered = F.when(F.col("status") == "delivered", parse_time(F.col("updated_at")))
    valid = [F.nanvl(F.col(f"latest.{x}").cast("double"), F.lit(None)) > 0 for x in ("total_amount", "quantity")]
    created_at = parse_time(F.col("latest.created_at"))
    days = (
        order_versions.where(F.col("order_id").isNotNull())
        .groupBy("order_id").agg(F.max(latest).alias("latest"), F.min(delivered).alias("delivered_at"))
        .where((F.col("latest.status") == "delivered") & valid[0] & valid[1])
        .select(created_at.alias("created_at"), "delivered_at")
        .select(_month("created_at"), (F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("delivered_at")) / _MICROS_PER_DAY).alias("days"))
        .where(F.col("days").isNotNull())
    )
    # Months are few, whatever the number of orders.
    quantiles = exact_quantiles(days, "days", [0.5, 0.9], group="order_month", few_groups=True)
    spread = quantiles.groupBy("order_month").agg(
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median_days"), F.max(F.when(F.col("p") == 0.9, F.col("q"))).alias("p90_days")
    )
    return days.groupBy("order_month").agg(F.count(F.lit(1)).alias("delivered_orders"), F.avg("days").alias("avg_days")).join(spread, "order_month")


def abandoned_carts(events: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: sessions that put it in the cart, and those of them that bought nothing.

    ``events`` and ``products`` are silver. Carts and purchases are first
    folded to one row per session and product, so a session with very many
    events is small before its rows meet. An abandoned cart is worth one unit
    at the current price; products missing from the catalog have no value.
    """
    added, bought = F.col("event_type") == "add_to_cart", F.col("event_type") == "purchase"
    # The product of a purchase doesn't matter, so all purchases of a session share one row.
    steps = events.where(F.col("session_id").isNotNull() & ((added & F.col("product_id").isNotNull()) | bought)).select(
        "session_id", F.when(added, F.col("product_id")).alias("product_id")
    ).distinct()
    in_session = F.max(F.col("product_id").isNull()).over(Window.partitionBy("session_id"))
    carts = steps.withColumn("_bought", in_session).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("carts"), F.count_if(~F.col("_bought")).alias("abandoned_carts")
    )
    catalog = products.where(F.col("product_id").isNotNull()).select("product_id", "product_name", "category", "current_price")
    return carts.join(catalog, "product_id", "left").select(
        "product_id", "product_name", "category", "carts", "abandoned_carts",
        round_half_away(F.col("abandoned_carts") * 100 / F.col("carts")).alias("abandonment_rate"),
        (F.col("current_price") * F.col("abandoned_carts")).alias("abandoned_value"),
    )
