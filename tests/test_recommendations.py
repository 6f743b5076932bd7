"""Recommendations on purchases made up for the tests."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from shopflow.operators.recommendations import also_bought

ORDERS = "customer_id string, product_id string, status string"
PRODUCTS = "product_id string, is_active boolean"


def _expected(orders, active, n):
    buyers = {}
    for customer, product, status in orders:
        if customer and product and status == "delivered":
            buyers.setdefault(product, set()).add(customer)
    rows = set()
    for a in buyers:
        found = []
        for b in buyers.keys() & active - {a}:
            common = len(buyers[a] & buyers[b])
            if common > 1:
                found.append((-Fraction(common, len(buyers[a] | buyers[b])), -common, b))
        rows |= {(a, i, b, -common, float(-share)) for i, (share, common, b) in enumerate(sorted(found)[:n], 1)}
    return rows


@pytest.mark.parametrize("resellers", [0, 1, 2])
def test_recommends_what_a_plain_count_recommends(spark, resellers):
    draw = random.Random(resellers)
    names = [f"P{i}" for i in range(25)]
    orders = [(draw.choice([*"abcdefghij", None]), draw.choice([*names, None]), draw.choice(["delivered"] * 4 + ["shipped", "Delivered", None])) for _ in range(400)]
    orders += [(f"reseller {i}", x, "delivered") for i in range(resellers) for x in names * 5]
    catalog = [(x, draw.choice([True, True, False, None])) for x in names[3:]] + [("unsold", True), (None, True)]
    found = also_bought(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(catalog, PRODUCTS), 4)
    rows = [tuple(x) for x in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == _expected(orders, {x for x, on in catalog if on and x}, 4)


def test_one_common_buyer_is_not_enough(spark):
    orders = [("a", "P1", "delivered"), ("a", "P2", "delivered"), ("b", "P1", "delivered")]
    catalog = spark.createDataFrame([("P1", True), ("P2", True)], PRODUCTS)
    assert also_bought(spark.createDataFrame(orders, ORDERS), catalog).count() == 0
    assert also_bought(spark.createDataFrame([], ORDERS), catalog).count() == 0
