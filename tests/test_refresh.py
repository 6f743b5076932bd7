"""Refreshed marts against full rebuilds, over orders made up for the test."""

from __future__ import annotations

import pytest

from shopflow.operators import cleaning, marts
from shopflow.plans import refresh
from shopflow.sources.published import published_folder, superseded

ORDER = (
    "order_id string, customer_id string, product_id string, order_date string, quantity long, unit_price double, subtotal double, "
    "total_amount double, status string, _ingestion_timestamp string, _batch_id long, _record_index int"
)


def _orders(spark, *rows):
    """Versions of orders: (order, customer, product, day, amount, ingestion day)."""
    values = [(o, c, p, f"2025-06-{d:02}", 1, a, a, a, "shipped", f"2025-07-{b:02}T00:00:00", b, i) for i, (o, c, p, d, a, b) in enumerate(rows)]
    return spark.createDataFrame(values, ORDER)


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def products(spark):
    rows = [(f"P{i}", f"name {i}", "toys", 5.0 + i, 2.0) for i in range(3)]
    return spark.createDataFrame(rows, "product_id string, product_name string, category string, current_price double, cost double")


def test_refreshes_equal_a_full_rebuild(spark, scratch, products):
    arrivals = [
        [("A", "C1", "P1", 1, 10.0, 1), ("B", "C1", "P2", 2, 20.0, 1), ("C", None, None, 3, 30.0, 1), (None, "C3", "P1", 4, 40.0, 1), ("D", "C4", "P0", 5, 1.0, 1)],
        # A moves to another date, customer and product; B is removed; the order without an id has a later version; E is new.
        [("A", "C2", "P2", 7, 11.0, 3), ("B", "C1", "P2", 2, 0.0, 3), (None, "C1", "P9", 1, 41.0, 3), ("E", "C1", "P1", 3, 5.0, 3)],
        [("B", "C1", "P2", 2, 99.0, 2), ("A", "C2", "P2", 7, 11.0, 3)],  # an older version comes late, and one comes again
        [],
    ]
    seen = []
    for rows in arrivals:
        seen += rows
        folder = refresh.refresh_marts(spark, scratch, _orders(spark, *rows), products)
        clean = cleaning.clean_orders(_orders(spark, *seen))
        for name, expected in {
            "daily_sales_summary": marts.daily_sales_summary(clean),
            "customer_lifetime_value": marts.customer_lifetime_value(clean),
            "product_performance": marts.product_performance(clean, products),
        }.items():
            assert _rows(spark.read.parquet(f"{folder}/{name}")) == _rows(expected), name
    assert len(superseded(spark, scratch)) == 3


def test_a_failed_refresh_changes_nothing_for_readers(spark, scratch, products):
    first = refresh.refresh_marts(spark, scratch, _orders(spark, ("A", "C1", "P1", 1, 10.0, 1)), products)
    with pytest.raises(Exception, match="product_id"):
        refresh.refresh_marts(spark, scratch, _orders(spark, ("B", "C1", "P1", 1, 10.0, 2)), products.drop("product_id"))
    assert published_folder(spark, scratch) == first
    later = refresh.refresh_marts(spark, scratch, _orders(spark, ("B", "C1", "P1", 1, 10.0, 2)), products)
    assert [tuple(x) for x in refresh.changed_figures(spark, first, later).where("mart_key = 'C1'").collect()] == [
        ("customer_lifetime_value", "C1", 1, 2, 10.0, 20.0)
    ]
