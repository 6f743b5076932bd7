"""Gold marts and the other aggregate tables built from silver entities.

All marts aggregate with ``groupBy().agg()``, which Spark runs as a partial
aggregate in every map task followed by a final aggregate after a hash shuffle
on the grouping key, so a hot key (one reseller customer, one popular product)
arrives at its reducer already combined. Money sums go through decimals so
results do not depend on the order partial sums are combined.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from shopflow.functions import (
    AS_OF,
    as_of_timestamp,
    elapsed_days_floor,
    money_sum,
    round_half_away,
    round_half_even,
    safe_ratio,
)
from shopflow.operators.ranking import exact_quantiles, with_average_rank

# Funnel stages in their order; other event types are not stages.
FUNNEL_STAGES = ("page_view", "product_view", "add_to_cart", "checkout_start", "purchase")

# Lifetime-value segments: (upper bound inclusive, label); above the last bound is VIP.
VALUE_SEGMENTS = ((100.0, "Low"), (500.0, "Medium"), (1000.0, "High"))


def money_mean(col: str) -> Column:
    """Mean of a money column over its non-null values, from the exact sum."""
    return money_sum(col) / F.count(F.col(col))


def value_segment(col: Column) -> Column:
    """Segment label by value: (0, 100] Low, (100, 500] Medium, (500, 1000] High,
    above VIP; zero, negative or null gives null."""
    expr = F.when(col.isNull() | (col <= 0), F.lit(None).cast("string"))
    for upper, label in VALUE_SEGMENTS:
        expr = expr.when(col <= upper, F.lit(label))
    return expr.otherwise(F.lit("VIP"))


def stage_number(col: Column) -> Column:
    """Funnel stage number of an event type (1 to 5), null for other types."""
    expr = None
    for i, stage in enumerate(FUNNEL_STAGES, start=1):
        expr = F.when(col == stage, F.lit(i)) if expr is None else expr.when(col == stage, F.lit(i))
    return expr.cast("int")


def with_key_hash(df: DataFrame, key: str) -> DataFrame:
    """Add ``_key_hash``, to join on beside ``key`` where the key may be hot.

    A deduplicated table is already partitioned by its key, and Spark would
    join it as it is. Adaptive execution splits a hot key only between a
    shuffle and the join right after it, and the further column asks for one.
    """
    return df.withColumn("_key_hash", F.xxhash64(key))


def left_join_nullable(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` that spreads rows with a null key instead of piling them up.

    Null keys never match, yet a hash join would send all of them to one
    reducer. Here each null key is replaced, for the join only, by a value no
    real key can take (a NUL character and a hash of the row's own columns),
    so those rows hash across all reducers and get null right-side columns, in
    one pass. The hash is deterministic, so a task re-run after a lost
    executor routes every row exactly as before; only exact repeats of one
    row share a reducer.
    """
    join_key = "_join_key"
    hashable = [left[f.name] for f in left.schema.fields if not isinstance(f.dataType, MapType)]
    spread = F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.xxhash64(*hashable).cast("string")))
    lhs = left.withColumn(join_key, spread)
    rhs = right.where(F.col(key).isNotNull()).withColumnRenamed(key, join_key)
    joined = with_key_hash(lhs, join_key).join(with_key_hash(rhs, join_key), ["_key_hash", join_key], "left")
    return joined.drop("_key_hash", join_key)


def daily_sales_summary(orders: DataFrame) -> DataFrame:
    """Per calendar date of order_date: orders, distinct customers, revenue, mean order
    value (unrounded), units and units per order (rounded half-to-even).

    All statuses count; rows without an order date are left out; days without
    orders have no row.
    """
    dated = orders.where(F.col("order_date").isNotNull())
    agg = dated.groupBy(F.to_date("order_date").alias("order_date")).agg(
        F.count("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        money_sum("total_amount").alias("total_revenue"),
        money_mean("total_amount").alias("avg_order_value"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
    )
    return agg.select(
        "order_date",
        "total_orders",
        "unique_customers",
        "total_revenue",
        "avg_order_value",
        "total_units_sold",
        round_half_even(safe_ratio("total_units_sold", "total_orders")).alias("avg_units_per_order"),
    )


def customer_lifetime_value(orders: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Per customer: orders, lifetime value, first and last order, tenure, recency, segment.

    Tenure and recency count whole elapsed 24-hour periods; recency is
    negative for orders after ``as_of``.
    """
    agg = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("total_orders"),
            money_sum("total_amount").alias("lifetime_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            money_mean("total_amount").alias("_mean"),
        )
    )
    return agg.select(
        "customer_id",
        "total_orders",
        "lifetime_value",
        "first_order_date",
        "last_order_date",
        round_half_even("_mean").alias("avg_order_value"),
        elapsed_days_floor("first_order_date", "last_order_date").alias("days_as_customer"),
        elapsed_days_floor("last_order_date", as_of_timestamp(as_of)).alias("days_since_last_order"),
        value_segment(F.col("lifetime_value")).alias("segment"),
    )


def product_performance(
    orders: DataFrame, products: DataFrame | None = None, materialize: bool = True, ranked: bool = True
) -> DataFrame:
    """Per ordered product: orders, units, revenue, catalog attributes, profit, margin, rank.

    Orders are aggregated before the catalog join, so the join sees one row
    per product. Products missing from the catalog keep null catalog columns.
    revenue_rank ranks total_revenue descending with ties averaged; without
    ``ranked`` the column and its work are left out.
    """
    return describe_products(product_sales(orders), products, materialize, ranked)


def product_sales(orders: DataFrame) -> DataFrame:
    """Per ordered product: orders, units and revenue."""
    return (
        orders.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("order_id").alias("times_ordered"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            money_sum("total_amount").alias("total_revenue"),
        )
    )


def describe_products(
    sales: DataFrame, products: DataFrame | None = None, materialize: bool = True, ranked: bool = True
) -> DataFrame:
    """Add catalog attributes, profit, margin and revenue rank to ``product_sales``."""
    catalog_cols = ["product_name", "category", "current_price", "cost"]
    if products is not None:
        present = [c for c in catalog_cols if c in products.columns]
        catalog = products.where(F.col("product_id").isNotNull()).select("product_id", *present)
        joined = sales.join(catalog, "product_id", "left")
    else:
        joined, present = sales, []
    for c in catalog_cols:
        if c not in present:
            joined = joined.withColumn(c, F.lit(None).cast("double" if c in ("current_price", "cost") else "string"))
    price, cost = F.col("current_price"), F.col("cost")
    shaped = joined.select(
        "product_id",
        "times_ordered",
        "units_sold",
        "total_revenue",
        "product_name",
        "category",
        "current_price",
        "cost",
        round_half_even((price - cost) * F.col("units_sold")).alias("total_profit"),
        round_half_even(safe_ratio(price - cost, price) * F.lit(100.0)).alias("profit_margin"),
        round_half_even(safe_ratio("total_revenue", "times_ordered")).alias("avg_revenue_per_order"),
    )
    if not ranked:
        return shaped
    # The mart has one row per product; it is materialised once before ranking
    # so the orders aggregation is not recomputed for each side of the rank join.
    return with_average_rank(shaped, "total_revenue", "revenue_rank", descending=True, materialize=materialize)


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Per funnel stage present: events, distinct sessions, and sessions as a percent
    (rounded half away from zero) of page-view sessions; may exceed 100.

    Event types are matched exactly; remove_from_cart and unknown types are
    not stages. The final window sees at most five rows.
    """
    staged = events.where(F.col("event_type").isin(*FUNNEL_STAGES))
    agg = staged.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("session_id").alias("unique_sessions"),
    )
    base = F.max(F.when(F.col("event_type") == "page_view", F.col("unique_sessions"))).over(
        Window.partitionBy()
    )
    return agg.select(
        "event_type",
        "total_events",
        "unique_sessions",
        round_half_away(safe_ratio(F.col("unique_sessions") * F.lit(100.0), base)).alias(
            "session_conversion_rate"
        ),
        stage_number(F.col("event_type")).alias("stage_order"),
    )


def daily_sales_by_dimension(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Sales per (order date, product category, customer state), all statuses.

    Orders are left-joined to the catalog (category) and to customers (state);
    rows with a null key bypass the join, so anonymous or unknown keys never
    pile up on one reducer. Null category or state are their own groups.
    """
    dated = orders.where(F.col("order_date").isNotNull()).select(
        "order_id", "customer_id", "product_id", "order_date", "total_amount"
    )
    cat = products.where(F.col("product_id").isNotNull()).select("product_id", "category")
    st = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "state")
    joined = left_join_nullable(left_join_nullable(dated, cat, "product_id"), st, "customer_id")
    agg = joined.groupBy(F.to_date("order_date").alias("order_date"), "category", "state").agg(
        F.count("order_id").alias("orders"),
        money_sum("total_amount").alias("revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return agg.select(
        "order_date",
        "category",
        "state",
        "orders",
        "revenue",
        safe_ratio("revenue", "orders").alias("avg_order_value"),
        "unique_customers",
    )


QUINTILE_CUTS = [0.2, 0.4, 0.6, 0.8]


def _score(value: Column, cuts: list[Column], higher_is_better: bool) -> Column:
    """1 + number of cut points strictly below (or above) the value; null for null."""
    total = F.lit(1)
    for cut in cuts:
        hit = (cut < value) if higher_is_better else (cut > value)
        total = total + F.coalesce(hit.cast("int"), F.lit(0))
    return F.when(value.isNotNull(), total).cast("int")


def rfm_segments(ltv: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Recency, frequency and monetary scores of 1 to 5 by quintile cut points.

    recency = days_since_last_order (lower is better), frequency =
    total_orders, monetary = lifetime_value. Exact cut points interpolate
    linearly between ranks, computed with a distributed rank instead of
    collecting values; the approximate variant uses ``percentile_approx``, a
    mergeable sketch whose rank error is about n / accuracy.
    """
    measures = {
        "r": F.col("days_since_last_order"),
        "f": F.col("total_orders"),
        "m": F.col("lifetime_value"),
    }
    base = ltv.select(
        "customer_id",
        measures["r"].cast("int").alias("recency"),
        measures["f"].cast("bigint").alias("frequency"),
        measures["m"].cast("double").alias("monetary"),
    )
    names = {"r": "recency", "f": "frequency", "m": "monetary"}
    if approximate:
        cuts = base.agg(
            *[
                F.percentile_approx(F.col(name).cast("double"), QUINTILE_CUTS, accuracy).alias(prefix)
                for prefix, name in names.items()
            ]
        ).select(*[F.col(prefix)[i].alias(f"{prefix}{i + 1}") for prefix in names for i in range(4)])
    else:
        # All three measures in one distributed pass, keyed by measure name.
        long = base.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(prefix).alias("measure"), F.col(name).cast("double").alias("v"))
                        for prefix, name in names.items()
                    ]
                )
            ).alias("_m")
        ).select("_m.measure", "_m.v")
        quantiles = exact_quantiles(long, "v", QUINTILE_CUTS, group="measure", few_groups=True)
        cuts = quantiles.agg(
            *[
                F.max(F.when((F.col("measure") == prefix) & (F.abs(F.col("p") - F.lit(p)) < 1e-9), F.col("q"))).alias(
                    f"{prefix}{i}"
                )
                for prefix in names
                for i, p in enumerate(QUINTILE_CUTS, start=1)
            ]
        )
    # One row of twelve cut points, broadcast to every customer.
    scored = base.crossJoin(F.broadcast(cuts))

    def cut_cols(prefix: str) -> list[Column]:
        return [F.col(f"{prefix}{i}") for i in range(1, 5)]

    r = _score(F.col("recency"), cut_cols("r"), higher_is_better=False)
    f = _score(F.col("frequency"), cut_cols("f"), higher_is_better=True)
    m = _score(F.col("monetary"), cut_cols("m"), higher_is_better=True)
    out = scored.select("customer_id", "recency", "frequency", "monetary", r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    return out.withColumn(
        "rfm_code",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")),
    )


def price_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Price order lines from the catalog, for active customers and active products.

    unit_price = current_price; subtotal and tax (8%) are rounded to cents
    half-to-even; shipping is waived from a subtotal of 50, else the line's
    own shipping_cost; total is the rounded sum. Lines without an active
    customer and an active product are left out.
    """
    active_customers = customers.where(F.col("is_active") == F.lit(True)).select("customer_id")
    active_products = products.where(F.col("is_active") == F.lit(True)).select(
        "product_id", F.col("current_price").alias("unit_price")
    )
    lines = orders.where(
        F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    ).select("order_id", "customer_id", "product_id", "quantity", "shipping_cost")
    for known, key, how in ((active_customers, "customer_id", "left_semi"), (active_products, "product_id", "inner")):
        lines = with_key_hash(lines, key).join(with_key_hash(known, key), ["_key_hash", key], how).drop("_key_hash")
    subtotal = round_half_even(F.col("unit_price") * F.col("quantity"))
    priced = lines.withColumn("subtotal", subtotal).withColumn(
        "tax", round_half_even(F.col("subtotal") * F.lit(0.08))
    ).withColumn(
        "shipping",
        F.when(F.col("subtotal") >= 50, F.lit(0.0)).otherwise(F.col("shipping_cost")),
    )
    return priced.select(
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "subtotal",
        "tax",
        "shipping",
        round_half_even(F.col("subtotal") + F.col("tax") + F.col("shipping")).alias("total"),
    )
