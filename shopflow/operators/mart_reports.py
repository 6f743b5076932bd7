"""Business reports over the gold marts.

The marts are small relative to the raw data: the daily summary has one row
per calendar day, the product mart one row per product, the funnel five rows.
Windows over the daily summary are therefore unpartitioned on purpose (one row
per day, bounded by the calendar); reports over the customer mart, which grows
with the customer base, use only aggregates and top-k (``orderBy().limit()``,
planned as a per-task top-k followed by a merge).

Date windows follow the reports' original rules: "last N days" starts N days
before the as-of date with no upper bound, the filter applies before any
window, and rolling frames count rows, not calendar days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import AS_OF, MONEY_DECIMAL, as_of_date, round_half_away, safe_ratio
from shopflow.functions.numeric import money_sum


def _rolling_money(col: str, rows: int) -> Column:
    w = Window.orderBy("order_date").rowsBetween(-(rows - 1), 0)
    return F.sum(F.col(col).cast(MONEY_DECIMAL)).over(w).cast("double")


def revenue_trend(daily: DataFrame, as_of: _dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """Daily revenue from ``as_of`` minus ``days`` on, with a 30-row rolling sum; newest first."""
    recent = daily.where(F.col("order_date") >= as_of_date(as_of, days))
    return recent.select(
        "order_date",
        "total_revenue",
        "total_orders",
        "avg_order_value",
        _rolling_money("total_revenue", 30).alias("rolling_30day_revenue"),
    ).orderBy(F.col("order_date").desc())


def rolling_revenue(daily: DataFrame) -> DataFrame:
    """30-row rolling revenue over the whole daily history."""
    return daily.select(
        "order_date", "total_revenue", _rolling_money("total_revenue", 30).alias("rolling_30d")
    ).orderBy("order_date")


def monthly_growth(daily: DataFrame) -> DataFrame:
    """Revenue per (year, month) with the previous month that has data and the growth percent."""
    monthly = daily.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(money_sum("total_revenue").alias("month_revenue"))
    prev = F.lag("month_revenue").over(Window.orderBy("year", "month"))
    staged = monthly.withColumn("prev_month_revenue", prev)
    growth = safe_ratio(F.col("month_revenue") - F.col("prev_month_revenue"), "prev_month_revenue") * F.lit(100.0)
    return staged.select(
        "year", "month", "month_revenue", "prev_month_revenue", round_half_away(growth).alias("revenue_growth_pct")
    ).orderBy(F.col("year").desc(), F.col("month").desc())


def customer_segments(ltv: DataFrame) -> DataFrame:
    """Per value segment: customers, mean value and orders, mean tenure in whole days."""
    return (
        ltv.groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            round_half_away(money_sum("lifetime_value") / F.count("lifetime_value")).alias("avg_ltv"),
            round_half_away(F.avg("total_orders")).alias("avg_orders"),
            round_half_away(F.avg("days_as_customer"), 0).alias("avg_customer_age_days"),
        )
        .orderBy(F.col("avg_ltv").desc_nulls_last())
    )


def activity_status(days_since: Column) -> Column:
    """Active within 30 days of the last order, At Risk within 90, else Inactive."""
    return (
        F.when(days_since <= 30, F.lit("Active"))
        .when(days_since <= 90, F.lit("At Risk"))
        .otherwise(F.lit("Inactive"))
    )


def top_customers(ltv: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest lifetime values (ties by customer id) with an activity status."""
    return (
        ltv.orderBy(F.col("lifetime_value").desc_nulls_last(), F.col("customer_id").asc_nulls_last())
        .limit(n)
        .select(
            "customer_id",
            "lifetime_value",
            "total_orders",
            "avg_order_value",
            "days_since_last_order",
            "segment",
            activity_status(F.col("days_since_last_order")).alias("status"),
        )
    )


def recency_bucket(days_since: Column) -> Column:
    return (
        F.when(days_since <= 7, F.lit("0-7 days"))
        .when(days_since <= 30, F.lit("8-30 days"))
        .when(days_since <= 90, F.lit("31-90 days"))
        .otherwise(F.lit("90+ days"))
    )


def customer_retention(ltv: DataFrame) -> DataFrame:
    """Customers and mean lifetime value per recency bucket, sorted by label text."""
    return (
        ltv.groupBy(recency_bucket(F.col("days_since_last_order")).alias("recency_bucket"))
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            round_half_away(money_sum("lifetime_value") / F.count("lifetime_value")).alias("avg_ltv"),
        )
        .orderBy("recency_bucket")
    )


def top_products(perf: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the highest revenue (ties by product id)."""
    return (
        perf.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last())
        .limit(n)
        .select(
            "product_id",
            "product_name",
            "category",
            "total_revenue",
            "units_sold",
            "times_ordered",
            "profit_margin",
            "revenue_rank",
        )
    )


def category_performance(perf: DataFrame) -> DataFrame:
    """Per category as written: products, revenue, units and the unweighted mean margin."""
    return (
        perf.groupBy("category")
        .agg(
            F.count_distinct("product_id").alias("num_products"),
            money_sum("total_revenue").alias("category_revenue"),
            F.sum("units_sold").cast("bigint").alias("category_units_sold"),
            round_half_away(money_sum("profit_margin") / F.count("profit_margin")).alias("avg_profit_margin"),
        )
        .orderBy(F.col("category_revenue").desc_nulls_last())
    )


def slow_products(perf: DataFrame, n: int = 50, max_orders: int = 5, max_revenue: float = 100.0) -> DataFrame:
    """Up to ``n`` products with fewer than 5 orders and under 100 in revenue, slowest first."""
    return (
        perf.where((F.col("times_ordered") < max_orders) & (F.col("total_revenue") < max_revenue))
        .orderBy(
            F.col("times_ordered").asc(), F.col("total_revenue").asc(), F.col("product_id").asc_nulls_last()
        )
        .limit(n)
        .select("product_id", "product_name", "category", "times_ordered", "total_revenue", "profit_margin")
    )


def funnel_stage_conversion(funnel: DataFrame) -> DataFrame:
    """Each funnel stage's session rate relative to the previous stage (at most five rows)."""
    prev = F.lag("session_conversion_rate").over(Window.orderBy("stage_order"))
    staged = funnel.select("event_type", "stage_order", "session_conversion_rate").withColumn(
        "prev_stage_rate", prev
    )
    return staged.select(
        "event_type",
        "stage_order",
        "session_conversion_rate",
        "prev_stage_rate",
        round_half_away(safe_ratio("session_conversion_rate", "prev_stage_rate") * F.lit(100.0)).alias(
            "stage_conversion_rate"
        ),
    ).orderBy("stage_order")


def executive_summary(daily: DataFrame, as_of: _dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """One row comparing the last ``days`` days (no upper bound) with the ``days`` before.

    Daily distinct customers are summed, and the average order value is the
    mean of the daily means, as the original report defines them.
    """
    last_start, prev_start = as_of_date(as_of, days), as_of_date(as_of, 2 * days)
    d = F.col("order_date")
    last = d >= last_start
    prev = (d >= prev_start) & (d < last_start)

    def money_if(cond: Column, col: str = "total_revenue") -> Column:
        return F.sum(F.when(cond, F.col(col).cast(MONEY_DECIMAL))).cast("double")

    agg = daily.agg(
        money_if(last).alias("_last"),
        money_if(prev).alias("_prev"),
        F.sum(F.when(last, F.col("total_orders"))).cast("bigint").alias("orders_last_30_days"),
        (money_if(last & F.col("avg_order_value").isNotNull(), "avg_order_value") / F.count(F.when(last, F.col("avg_order_value")))).alias("_aov"),
        F.sum(F.when(last, F.col("unique_customers"))).cast("bigint").alias("unique_customers"),
    )
    growth = safe_ratio(F.col("_last") - F.col("_prev"), "_prev") * F.lit(100.0)
    return agg.select(
        round_half_away("_last").alias("revenue_last_30_days"),
        round_half_away("_prev").alias("revenue_previous_30_days"),
        round_half_away(growth).alias("revenue_growth_pct"),
        "orders_last_30_days",
        round_half_away("_aov").alias("avg_order_value"),
        "unique_customers",
    )


def revenue_moving_average(daily: DataFrame, as_of: _dt.datetime = AS_OF, days: int = 90) -> DataFrame:
    """Seven-row moving average of daily revenue from ``as_of`` minus ``days`` on; newest first."""
    recent = daily.where(F.col("order_date") >= as_of_date(as_of, days))
    w = Window.orderBy("order_date").rowsBetween(-6, 0)
    return recent.select(
        "order_date", "total_revenue", F.avg("total_revenue").over(w).alias("revenue_7day_moving_avg")
    ).orderBy(F.col("order_date").desc())


def high_value_customers(ltv: DataFrame, max_days: int = 30) -> DataFrame:
    """High and VIP customers whose last order is at most ``max_days`` old; by value."""
    return (
        ltv.where(F.col("segment").isin("High", "VIP") & (F.col("days_since_last_order") <= max_days))
        .select("customer_id", "segment", "lifetime_value", "days_since_last_order")
        .orderBy(F.col("lifetime_value").desc(), "customer_id")
    )


def sales_coverage(daily: DataFrame) -> DataFrame:
    """One row: days covered, first and last date, revenue and orders."""
    return daily.agg(
        F.count(F.lit(1)).alias("total_days"),
        F.min("order_date").alias("earliest_date"),
        F.max("order_date").alias("latest_date"),
        money_sum("total_revenue").alias("total_revenue"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
    )


def latest_days(daily: DataFrame, n: int = 60) -> DataFrame:
    """The ``n`` daily rows with the latest dates, all columns."""
    return daily.orderBy(F.col("order_date").desc()).limit(n)
