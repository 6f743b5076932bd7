"""Customer and session reports over rows made up for the tests, with the results worked out by hand."""

from __future__ import annotations

from shopflow.operators import entity_reports, mart_reports

LTV = "customer_id string, lifetime_value double, total_orders long, avg_order_value double, days_since_last_order int, segment string"


def _customers(spark):
    rows = [
        ("C1", 50.0, 1, 50.0, 7, "Low"), ("C2", 900.0, 3, 300.0, 8, "High"), ("C3", 900.0, 2, 450.0, 30, "High"),
        ("C4", 10.01, 1, 10.01, 31, "Low"), ("C5", 20.0, 1, 20.0, 90, "Low"), ("C6", 5.0, 1, 5.0, 91, "Low"),
        ("C7", None, 0, None, None, None), (None, 60.0, 2, 30.0, 0, "Low"),
    ]
    return spark.createDataFrame(rows, LTV)


def test_top_customers_by_value_then_id(spark):
    rows = mart_reports.top_customers(_customers(spark)).collect()
    assert [(r["customer_id"], r["status"]) for r in rows] == [
        ("C2", "Active"), ("C3", "Active"), (None, "Active"), ("C1", "Active"), ("C5", "At Risk"), ("C4", "At Risk"),
        ("C6", "Inactive"), ("C7", "Inactive"),
    ]
    assert tuple(rows[0]) == ("C2", 900.0, 3, 300.0, 8, "High", "Active")
    assert [r["customer_id"] for r in mart_reports.top_customers(_customers(spark), 1).collect()] == ["C2"]


def test_retention_buckets_include_their_last_day(spark):
    assert [tuple(r) for r in mart_reports.customer_retention(_customers(spark)).collect()] == [
        ("0-7 days", 2, 55.0), ("31-90 days", 2, 15.01), ("8-30 days", 2, 900.0), ("90+ days", 2, 5.0),
    ]


def test_session_funnel_counts_each_session_once(spark):
    steps = {
        "S1": ["page_view", "page_view", "add_to_cart", "checkout_start", "purchase", "purchase"],
        "S2": ["page_view", "add_to_cart", None], "S3": ["purchase"], "S4": ["page_view", "search"], "S5": ["page_view"],
        None: ["page_view", "purchase"],
    }
    events = spark.createDataFrame([(s, t) for s, types in steps.items() for t in types], "session_id string, event_type string")
    assert tuple(entity_reports.session_funnel(events).first()) == (4, 2, 1, 2, 50.0)
    assert tuple(entity_reports.session_funnel(events.limit(0)).first()) == (0, 0, 0, 0, None)
