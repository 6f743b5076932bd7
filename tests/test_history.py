"""As-of joins, checked references and ingest alerts on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from shopflow.operators import history, quality
from shopflow.plans import checks, jobs
from shopflow.streaming.ingest import run_ingest_alerts


@pytest.mark.parametrize("or_first", [False, True])
def test_join_as_of_finds_what_a_loop_finds(spark, or_first):
    draw, start = random.Random(4), dt.datetime(2025, 1, 1)

    def times(n):
        return [start + dt.timedelta(days=draw.randint(0, 400)) for _ in range(n)]

    # Most rows share one key; one key has no history, and some rows lack a key or a time.
    rows = [(i, draw.choice(["hot"] * 8 + ["a", "b", "none", None]), t) for i, t in enumerate(times(400))] + [(900, "hot", None)]
    known = [(draw.choice(["hot", "hot", "a", "b"]), t, draw.randint(1, 3), float(i)) for i, t in enumerate(times(40))]
    known = [x for i, x in enumerate(known) if x[:3] not in {y[:3] for y in known[:i]}]
    table = spark.createDataFrame(rows, "id int, key string, at timestamp_ntz")
    found = history.join_as_of(
        table, spark.createDataFrame(known + known[:5], "key string, since timestamp_ntz, tie int, value double"),
        "key", "at", "since", ["tie"], or_first=or_first,
    )
    expected = {}
    for i, key, at in rows:
        if key and at:
            own = sorted(x[1:] for x in known if x[0] == key)
            earlier = [x for x in own if x[0] <= at]
            expected[i] = earlier[-1] if earlier else own[0] if own and or_first else None
    assert {x.id: x.found and tuple(x.found) for x in found.collect()} == expected


def test_abandoned_carts_of_a_session_with_most_events(spark):
    events = [("busy", "add_to_cart", f"P{i % 3}") for i in range(3000)]
    events += [("s1", "add_to_cart", "P0"), ("s1", "purchase", None), ("s2", "add_to_cart", "P0"), ("s2", "Purchase", "P0"), (None, "add_to_cart", "P0")]
    products = spark.createDataFrame([("P0", "kite", "toys", 2.5)], "product_id string, product_name string, category string, current_price double")
    carts = history.abandoned_carts(spark.createDataFrame(events, "session_id string, event_type string, product_id string"), products)
    assert {x.product_id: tuple(x)[3:] for x in carts.collect()} == {
        "P0": (3, 2, 66.67, 5.0), "P1": (1, 1, 100.0, None), "P2": (1, 1, 100.0, None)
    }


def test_validated_orders_split_the_silver_orders(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    orders, customers, products = (jobs._CLEANERS[x](spark.read.parquet(f"{folder}/{x}_records.parquet")) for x in ("order", "customer", "product"))
    for _ in range(2):  # the second run replaces both tables
        jobs.publish_validated_orders(orders, customers, products, scratch)
    valid, aside = (jobs.read_validated_orders(spark, scratch, x) for x in (True, False))
    assert valid.schema.fieldNames() == orders.columns
    together = sorted(map(repr, valid.unionByName(aside.drop("missing")).collect()))
    assert together == sorted(map(repr, orders.collect()))
    orphans = {x.column_name: x.orphans for x in checks.orphan_counts(spark, folder).collect() if x.child == "orders"}
    missing = {x.missing: x["count"] for x in aside.select(F.explode("missing").alias("missing")).groupBy("missing").count().collect()}
    assert missing == {"customer": orphans["customer_id"], "product": orphans["product_id"]}


def test_references_match_exactly(spark):
    orders = spark.createDataFrame([(1, "C1", "P1"), (2, "c1", "P1"), (3, None, None), (4, "C1", "P1 ")], "n int, customer_id string, product_id string")
    customers, products = (spark.createDataFrame([(x,), (None,)], f"{y} string") for x, y in (("C1", "customer_id"), ("P1", "product_id")))
    found = {x.n: x.missing for x in quality.missing_references(orders, customers, products).collect()}
    assert found == {1: [], 2: ["customer"], 3: ["customer", "product"], 4: ["product"]}


EVENT = '{"event_id": "E1", "event_type": "page_view", "event_timestamp": "2025-01-01"}'
# Bodies by hour of arrival; some are damaged on purpose.
BODIES = [
    (9, "events/a.json", f"[{EVENT}, {{}}]", "ok"),
    (9, "events/b.json", f"[{EVENT}", "unreadable"),
    (9, "events/c.json", f'[{EVENT}],"more":[1]', "unreadable"),
    (9, "events/notes.txt", "not data", None),
    (10, "events/d.json", f"[{EVENT}]", "ok"),
    (10, "api/e.json", f'{{"data_type": "event", "records": [{EVENT}]}}', "ok"),
    (11, "api/f.json", f'{{"data_type": 5, "records": [{EVENT}]}}', "unreadable"),
    (12, "events/g.json", "[]", "no_records"),
    (12, "events/h.json", "[{}]", "rejected"),
]
