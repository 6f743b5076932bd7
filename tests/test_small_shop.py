"""Checks, profiles, exports and the daily refresh over a tiny shop made up for the tests."""

from __future__ import annotations

import csv
import glob

import pytest
from pyspark.sql import functions as F

from shopflow.operators import marts, quality
from shopflow.plans import checks, gold, jobs, silver

PLAIN = {"string": "x", "double": 1.0, "bigint": 1, "int": 1, "boolean": True}
ARRIVAL = {"_ingestion_timestamp": "2025-12-31T23:00:00.000000"}
CUSTOMERS = [
    {"customer_id": "C1", "email": "a@example.com", "signup_date": "2025-01-01 00:00:00", "date_of_birth": "2000-01-01"},
    *[{"customer_id": "C2", "email": None, "signup_date": "2025-01-03", "date_of_birth": "2000-01-01", "is_active": False}] * 2,
]
PRODUCTS = [
    {"product_id": "P1", "category": "toys", "base_price": 100.0, "current_price": 90.0, "cost": 60.0},
    {"product_id": "P2", "category": "pets", "base_price": 50.0, "current_price": 50.0, "cost": 20.0, "weight_kg": float("nan")},
]
ORDERS = [
    *[{"order_id": "O1", "customer_id": "C1", "product_id": "P1", "order_date": "2025-12-30 10:00:00", "total_amount": 100.0, "status": "delivered"}] * 2,
    {"order_id": "O2", "customer_id": "C2", "product_id": "P1", "order_date": "2025-12-31", "total_amount": 50.0, "status": "pending"},
    {"order_id": "O3", "customer_id": None, "product_id": "P2", "order_date": "2025-12-31", "total_amount": 25.5, "status": "pending"},
    {"order_id": "O4", "customer_id": "C1", "product_id": None, "order_date": None, "total_amount": 10.0, "status": "shipped"},
]
EVENTS = [
    {"event_id": "E1", "customer_id": "C1", "product_id": "P1", "event_type": "page_view"},
    {"event_id": "E2", "customer_id": None, "product_id": "P9", "event_type": "purchase"},
    {"event_id": "E3", "customer_id": "C1", "product_id": "P1", "event_type": "page_view"},
]


@pytest.fixture(scope="module")
def shop(spark, data_root, tmp_path_factory):
    """A data folder with the four raw tables; columns that a row does not name hold a plain value."""
    folder = str(tmp_path_factory.mktemp("shop"))
    events = [{"event_timestamp": "2025-12-31T10:00:00+00:00"} | x for x in EVENTS]
    for name, rows in {"customer_records": CUSTOMERS, "product_records": PRODUCTS, "order_records": ORDERS, "clickstream": events}.items():
        schema = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").schema
        plain = {f.name: PLAIN[f.dataType.simpleString()] for f in schema} | ARRIVAL
        data = [tuple((plain | row)[f.name] for f in schema) for row in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_null_counts(spark, shop):
    rows = checks.null_counts(spark, shop).collect()
    assert len(rows) == sum(len(spark.read.parquet(f"{shop}/{t}.parquet").columns) for t in checks.DATASET_PRESETS)
    assert {(r["table_name"], r["column_name"]): (r["violations"], r["severity"], r["passed"]) for r in rows if r["violations"]} == {
        ("customer_records", "email"): (2, "error", False),
        ("product_records", "weight_kg"): (1, "error", False),
        ("order_records", "customer_id"): (1, "error", False),
        ("order_records", "product_id"): (1, "error", False),
        ("order_records", "order_date"): (1, "error", False),
        ("clickstream", "customer_id"): (1, "info", True),
    }
    allowed = {r["column_name"] for r in rows if r["severity"] == "info"}
    assert allowed == {"customer_id", "product_id", "referrer_url"} and all(r["passed"] for r in rows if not r["violations"])


def test_validate_dataset(spark, shop):
    assert {r["table_name"]: tuple(r)[1:] for r in checks.validate_dataset(spark, shop).collect()} == {
        "customer_records": ([], 2, 1, False),
        "product_records": ([], 1, 0, False),
        "order_records": ([], 3, 1, False),
        "clickstream": ([], 0, 0, True),
    }
    ids = spark.createDataFrame([("C1",)], "customer_id string")
    assert tuple(quality.validate_dataset(ids, "t", ["customer_id", "email"], "customer_id").first()) == ("t", ["email"], 0, 0, False)


def test_references_and_rates(spark, shop):
    orphans = {tuple(r)[:3]: tuple(r)[3:] for r in checks.orphan_counts(spark, shop).collect()}
    assert orphans == {
        ("orders", "customer_id", "customers"): (1, False),
        ("orders", "product_id", "products"): (1, False),
        ("events", "customer_id", "customers"): (0, True),
        ("events", "product_id", "products"): (1, False),
    }
    rates = {r["check_name"]: (r["expected"], round(r["observed"], 2), r["passed"]) for r in checks.rate_expectations(spark, shop).collect()}
    assert rates == {
        "active_customers": (75.0, 50.0, False),
        "anonymous_events": (20.0, 33.33, False),
        "events_without_product": (30.0, 0.0, False),
        "events_without_referrer": (50.0, 0.0, False),
    }


def test_profile_entities(spark, shop):
    got = {(r["entity"], r["metric"]): r["value"] for r in checks.profile_entities(spark, shop).collect()}
    cleaned = {"customers": silver.clean_customers, "products": silver.clean_products, "orders": silver.clean_orders, "events": silver.clean_events}
    nulls = {(entity, "null_cells"): sum(x is None for row in clean(spark, shop).collect() for x in row) for entity, clean in cleaned.items()}
    day = 86400.0
    assert got == nulls | {
        ("customers", "rows"): 2, ("customers", "active"): 1,
        ("customers", "signup_min"): 20089 * day, ("customers", "signup_max"): 20091 * day,
        ("products", "rows"): 2, ("products", "categories"): 2, ("products", "price_min"): 50, ("products", "price_max"): 90,
        ("orders", "rows"): 4, ("orders", "revenue"): 185.5, ("orders", "mean_order_value"): 46.375,
        ("orders", "date_min"): 20452 * day + 36000, ("orders", "date_max"): 20453 * day,
        ("orders", "status_delivered"): 1, ("orders", "status_pending"): 2, ("orders", "status_shipped"): 1,
        ("events", "rows"): 3, ("events", "anonymous"): 1, ("events", "type_page_view"): 2, ("events", "type_purchase"): 1,
    }


def test_gold_totals_reconcile_with_silver(spark, shop):
    assert {r["check_name"]: tuple(r)[1:] for r in checks.reconcile_gold_to_silver(spark, shop).collect()} == {
        "daily_revenue": (175.5, 175.5, 0.0, True),
        "customer_revenue": (160.0, 160.0, 0.0, True),
        "product_revenue": (175.5, 175.5, 0.0, True),
        "daily_orders": (3.0, 3.0, 0.0, True),
    }
    orders, daily = silver.clean_orders(spark, shop), gold.daily_sales_summary(spark, shop)
    others = gold.customer_lifetime_value(spark, shop), gold.product_performance(spark, shop)
    short = checks.reconcile_frame(orders, daily.where("order_date < '2025-12-31'"), *others)
    assert {r["check_name"]: r["difference"] for r in short.where("not passed").collect()} == {"daily_revenue": -75.5, "daily_orders": -2.0}


def test_daily_refresh_writes_registers_and_gates(spark, shop, scratch):
    gate = jobs.daily_refresh(spark, shop, scratch).collect()
    assert sorted(map(tuple, gate)) == [("customer_lifetime_value", True, 2), ("daily_sales_summary", True, 2), ("product_performance", True, 2)]
    assert spark.table("orders_silver").count() == 4
    assert spark.table("daily_sales_summary").agg(F.sum("total_revenue")).first()[0] == 175.5


def test_saved_report_views(spark, shop):
    rows = {r["view_name"]: r["rows"] for r in jobs.saved_report_views(spark, shop).collect()}
    assert rows == {"daily_revenue_30d": 2, "top_customers_report": 2, "top_products_report": 2}
    assert spark.table("daily_revenue_30d").columns == ["order_date", "total_revenue", "total_orders", "avg_order_value"]
    assert [r[0] for r in spark.sql("SELECT customer_id FROM top_customers_report ORDER BY lifetime_value DESC").collect()] == ["C1", "C2"]


def test_each_dashboard_dataset_is_one_csv(spark, shop, scratch):
    marts_of_shop = gold.daily_sales_summary(spark, shop), gold.customer_lifetime_value(spark, shop), gold.product_performance(spark, shop)
    counts = {r["dataset"]: r["rows"] for r in jobs.export_dashboards(spark, *marts_of_shop, scratch).collect()}
    assert counts == dict.fromkeys(["daily_sales", "customer_segments", "top_products", "category_performance"], 2)
    first = {"daily_sales": {"2025-12-30", "2025-12-31"}, "customer_segments": {"Medium", "Low"}, "top_products": {"P1", "P2"}, "category_performance": {"toys", "pets"}}
    for name, keys in first.items():
        (path,) = glob.glob(f"{scratch}/exports/{name}/part-*.csv")
        with open(path, newline="") as file:
            header, *rows = csv.reader(file)
        assert {row[0] for row in rows} == keys and all(len(row) == len(header) for row in rows)


def test_approximate_rfm_scores_stay_near_the_exact_cuts(spark):
    n = 2000
    ltv = spark.range(n).select(
        F.col("id").cast("string").alias("customer_id"), F.col("id").alias("days_since_last_order"),
        (F.col("id") % 10).alias("total_orders"), (F.col("id") * 1.5).alias("lifetime_value"),
    ).unionByName(spark.sql("SELECT 'none' customer_id, 5L days_since_last_order, 1L total_orders, CAST(null AS double) lifetime_value"))
    rows = {r["customer_id"]: r for r in marts.rfm_segments(ltv, approximate=True).collect()}
    cuts = [n * p for p in (0.2, 0.4, 0.6, 0.8)]
    for i in range(n):
        row = rows[str(i)]
        if min(abs(i - cut) for cut in cuts) > 0.01 * n:
            assert row["m_score"] == 1 + sum(cut < i for cut in cuts) and row["r_score"] == 1 + sum(cut > i for cut in cuts)
        assert row["f_score"] == rows[str(i % 10)]["f_score"]
        assert row["rfm_code"] == f"{row['r_score']}{row['f_score']}{row['m_score']}"
    assert rows["none"]["m_score"] is None and rows["none"]["rfm_code"] is None
