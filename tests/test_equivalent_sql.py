"""Each query against its equivalent SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from shopflow.plans import checks, gold, history, recommendations, refresh, reports, silver

CASES = {
    "clean_orders": (silver.clean_orders, silver.CLEAN_ORDERS_SQL),
    "clean_customers": (silver.clean_customers, silver.CLEAN_CUSTOMERS_SQL),
    "clean_products": (silver.clean_products, silver.CLEAN_PRODUCTS_SQL),
    "clean_events": (silver.clean_events, silver.CLEAN_EVENTS_SQL),
    "daily_sales_summary": (gold.daily_sales_summary, gold.DAILY_SALES_SUMMARY_SQL),
    "customer_lifetime_value": (gold.customer_lifetime_value, gold.CUSTOMER_LIFETIME_VALUE_SQL),
    "product_performance": (gold.product_performance, gold.PRODUCT_PERFORMANCE_SQL),
    "conversion_funnel": (gold.conversion_funnel, gold.CONVERSION_FUNNEL_SQL),
    "daily_sales_by_dimension": (gold.daily_sales_by_dimension, gold.DAILY_SALES_BY_DIMENSION_SQL),
    "price_orders": (gold.price_orders, gold.PRICE_ORDERS_SQL),
    "rfm_segments": (gold.rfm_segments, gold.RFM_SEGMENTS_SQL),
    "revenue_trend_30d": (reports.revenue_trend_30d, reports.REVENUE_TREND_30D_SQL),
    "rolling_revenue_30d": (reports.rolling_revenue_30d, reports.ROLLING_REVENUE_30D_SQL),
    "monthly_growth": (reports.monthly_growth, reports.MONTHLY_GROWTH_SQL),
    "customer_segments": (reports.customer_segments, reports.CUSTOMER_SEGMENTS_SQL),
    "top_products": (reports.top_products, reports.TOP_PRODUCTS_SQL),
    "category_performance": (reports.category_performance, reports.CATEGORY_PERFORMANCE_SQL),
    "slow_products": (reports.slow_products, reports.SLOW_PRODUCTS_SQL),
    "funnel_stage_conversion": (reports.funnel_stage_conversion, reports.FUNNEL_STAGE_CONVERSION_SQL),
    "executive_summary": (reports.executive_summary, reports.EXECUTIVE_SUMMARY_SQL),
    "revenue_moving_average_7d": (reports.revenue_moving_average_7d, reports.REVENUE_MOVING_AVERAGE_7D_SQL),
    "high_value_customers": (reports.high_value_customers, reports.HIGH_VALUE_CUSTOMERS_SQL),
    "sales_coverage": (reports.sales_coverage, reports.SALES_COVERAGE_SQL),
    "retention_cohorts": (reports.retention_cohorts, reports.RETENTION_COHORTS_SQL),
    "session_statistics_daily": (reports.session_statistics_daily, reports.SESSION_STATISTICS_DAILY_SQL),
    "premium_customers_by_state": (reports.premium_customers_by_state, reports.PREMIUM_CUSTOMERS_BY_STATE_SQL),
    "low_stock": (reports.low_stock, reports.LOW_STOCK_SQL),
    "daily_net_sales": (reports.daily_net_sales, reports.DAILY_NET_SALES_SQL),
    "revenue_by_payment_method": (reports.revenue_by_payment_method, reports.REVENUE_BY_PAYMENT_METHOD_SQL),
    "repeat_purchase_rate": (reports.repeat_purchase_rate, reports.REPEAT_PURCHASE_RATE_SQL),
    "daily_funnel": (reports.daily_funnel, reports.DAILY_FUNNEL_SQL),
    "traffic_sources": (reports.traffic_sources, reports.TRAFFIC_SOURCES_SQL),
    "device_breakdown": (reports.device_breakdown, reports.DEVICE_BREAKDOWN_SQL),
    "category_revenue_30d": (reports.category_revenue_30d, reports.CATEGORY_REVENUE_30D_SQL),
    "customer_value_profile": (reports.customer_value_profile, reports.CUSTOMER_VALUE_PROFILE_SQL),
    "customer_first_touch": (reports.customer_first_touch, reports.CUSTOMER_FIRST_TOUCH_SQL),
    "best_and_worst_products": (reports.best_and_worst_products, reports.BEST_AND_WORST_PRODUCTS_SQL),
    "session_analysis": (reports.session_analysis, reports.SESSION_ANALYSIS_SQL),
    "revenue_overview": (reports.revenue_overview, reports.REVENUE_OVERVIEW_SQL),
    "value_distribution": (reports.value_distribution, reports.VALUE_DISTRIBUTION_SQL),
    "top_products_by_revenue": (reports.top_products_by_revenue, reports.TOP_PRODUCTS_BY_REVENUE_SQL),
    "future_dates": (checks.future_dates, checks.FUTURE_DATES_SQL),
    "price_consistency": (checks.price_consistency, checks.PRICE_CONSISTENCY_SQL),
    "low_volume_days": (checks.low_volume_days, checks.LOW_VOLUME_DAYS_SQL),
    "orphan_counts": (checks.orphan_counts, checks.ORPHAN_COUNTS_SQL),
    "entity_rules": (checks.entity_rules, checks.ENTITY_RULES_SQL),
    "rate_expectations": (checks.rate_expectations, checks.RATE_EXPECTATIONS_SQL),
    "check_daily_sales": (checks.check_daily_sales, checks.CHECK_DAILY_SALES_SQL),
    "check_customer_ltv": (checks.check_customer_ltv, checks.CHECK_CUSTOMER_LTV_SQL),
    "check_products": (checks.check_products, checks.CHECK_PRODUCTS_SQL),
    "latest_batch_orders": (checks.latest_batch_orders, checks.LATEST_BATCH_ORDERS_SQL),
    "arrival_partition_scan": (checks.arrival_partition_scan, checks.ARRIVAL_PARTITION_SCAN_SQL),
    "duplicate_counts": (checks.duplicate_counts, checks.DUPLICATE_COUNTS_SQL),
    "profit_at_order_time": (history.profit_at_order_time, history.PROFIT_AT_ORDER_TIME_SQL),
    "revenue_by_traffic_source": (history.revenue_by_traffic_source, history.REVENUE_BY_TRAFFIC_SOURCE_SQL),
    "sales_by_price_period": (history.sales_by_price_period, history.SALES_BY_PRICE_PERIOD_SQL),
    "update_gold_marts": (refresh.update_gold_marts, refresh.UPDATE_GOLD_MARTS_SQL),
    "delivery_times": (history.delivery_times, history.DELIVERY_TIMES_SQL),
    "abandoned_carts": (history.abandoned_carts, history.ABANDONED_CARTS_SQL),
    "also_bought": (recommendations.also_bought, recommendations.ALSO_BOUGHT_SQL),
}

RAW_TABLES = ("landing_files", "customer_records", "product_records", "order_records", "clickstream")


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, list):
        return tuple(value)
    return value


def _rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} data not found")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, folder, name):
    query, sql = CASES[name]
    df = query(spark, folder)
    result = _duck(folder).execute(sql)
    expected_cols = [c[0] for c in result.description]
    assert df.columns == expected_cols
    assert _rows(df.collect()) == _rows(result.fetchall())
