"""Cleaning and mart rules on small hand-built bronze rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopflow.operators import cleaning, marts
from shopflow.operators import entity_reports as er
from shopflow.operators import mart_reports as mr

LINEAGE = "_ingestion_timestamp string, _batch_id bigint, _record_index int"


def _orders(spark, rows):
    schema = (
        "order_id string, customer_id string, product_id string, order_date string, quantity bigint, "
        "total_amount double, status string, " + LINEAGE
    )
    return spark.createDataFrame(rows, schema)


def _stamp(i: int) -> tuple:
    return (f"2025-01-01T00:00:{i:02d}.000000", i, 0)


def test_dedup_keeps_last_version_then_filters(spark):
    rows = [
        ("A", "C1", "P1", "2025-01-15", 1, 10.0, "pending", *_stamp(1)),
        ("A", "C1", "P1", "2025-01-15", 1, 20.0, "shipped", *_stamp(2)),
        ("B", "C1", "P1", "2025-01-15", 1, 10.0, "pending", *_stamp(3)),
        ("B", "C1", "P1", "2025-01-15", 1, -5.0, "pending", *_stamp(4)),
    ]
    out = {r["order_id"]: r["total_amount"] for r in cleaning.clean_orders(_orders(spark, rows)).collect()}
    assert out == {"A": 20.0}


def test_order_filter_and_calendar(spark):
    rows = [
        ("O1", "C1", "P1", "2025-01-15 14:30:00", 1, 100.0, "pending", *_stamp(1)),
        ("O2", "C1", "P1", "2025-01-15", 2, -50.0, "pending", *_stamp(2)),
        ("O3", "C1", "P1", "2025-01-15", 0, 200.0, "pending", *_stamp(3)),
        ("O4", "C1", "P1", "not-a-date", 1, 10.0, None, *_stamp(4)),
        ("O5", "C1", "P1", "2025-01-15", 1, float("nan"), "pending", *_stamp(5)),
        (None, None, None, "2025-01-16", 1, 5.0, "Delivered", *_stamp(6)),
    ]
    got = {r["order_id"]: r for r in cleaning.clean_orders(_orders(spark, rows)).collect()}
    assert set(got) == {"O1", "O4", None}
    o1 = got["O1"]
    assert (o1["order_year"], o1["order_month"], o1["order_day"], o1["order_hour"]) == (2025, 1, 15, 14)
    assert o1["order_dayofweek"] == 2
    assert o1["order_date"] == dt.datetime(2025, 1, 15, 14, 30)
    o4 = got["O4"]
    assert o4["order_date"] is None and o4["order_dayofweek"] is None
    assert o4["dq_valid_status"] is False
    assert got[None]["dq_valid_status"] is False and got[None]["dq_has_customer"] is False


def test_customer_normalisation(spark):
    # Made-up contact data for the test.
    schema = "customer_id string, email string, phone string, date_of_birth string, " + LINEAGE
    rows = [
        ("C1", "  JOHN@EXAMPLE.COM ", "(555) 012-3456", "2000-01-01", *_stamp(1)),
        ("C1", " John@Example.com", "(555) 012-3456", "2000-01-01", *_stamp(0)),
        ("C2", "\tamy@example.org\n", None, "not-a-date", *_stamp(2)),
        ("C3", "no-at-sign", "unknown", None, *_stamp(3)),
    ]
    got = {r["customer_id"]: r for r in cleaning.clean_customers(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 3
    assert got["C1"]["email"] == "john@example.com" and got["C1"]["phone"] == "5550123456"
    assert got["C1"]["age"] == 26 and got["C1"]["date_of_birth"] == dt.date(2000, 1, 1)
    assert got["C2"]["email"] == "amy@example.org"
    assert got["C2"]["phone"] == "" and got["C2"]["dq_has_phone"] and not got["C2"]["dq_phone_has_digits"]
    assert got["C2"]["age"] == 0
    assert got["C3"]["dq_email_valid"] is False and got["C3"]["phone"] == ""


def test_product_price_filter_and_margins(spark):
    schema = "product_id string, product_name string, base_price double, current_price double, cost double, " \
             "inventory_quantity bigint, " + LINEAGE
    rows = [
        ("P1", "A", 100.0, 90.0, 60.0, 5, *_stamp(1)),
        ("P2", "B", -50.0, 40.0, 30.0, 0, *_stamp(2)),
        ("P3", "C", 200.0, 180.0, None, None, *_stamp(3)),
        ("P4", "D", 100.0, 120.0, 60.0, -1, *_stamp(4)),
    ]
    got = {r["product_id"]: r for r in cleaning.clean_products(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {"P1", "P3", "P4"}
    assert got["P1"]["discount_pct"] == 10.0 and got["P1"]["profit_margin"] == 33.33
    assert got["P3"]["profit_margin"] is None and got["P3"]["dq_has_inventory"] is False
    assert got["P4"]["discount_pct"] == -20.0 and got["P4"]["dq_has_inventory"] is False


def test_value_segments(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 100.0, 100.01, 500.0, 1000.0, 1000.01, None]], "v double")
    got = [r["s"] for r in df.select(marts.value_segment(df["v"]).alias("s")).collect()]
    assert got == [None, "Low", "Medium", "Medium", "High", "VIP", None]


def _clean(spark, rows):
    return cleaning.clean_orders(_orders(spark, rows))


def test_lifetime_value_elapsed_days_and_null_customer(spark):
    rows = [
        ("O1", "C1", "P1", "2025-03-01 23:00:00", 1, 10.0, "delivered", *_stamp(1)),
        ("O2", "C1", "P1", "2025-03-02 01:00:00", 1, 20.0, "delivered", *_stamp(2)),
        ("O3", None, "P1", "2025-03-02 01:00:00", 1, 30.0, "delivered", *_stamp(3)),
    ]
    orders = _clean(spark, rows)
    ltv = {r["customer_id"]: r for r in marts.customer_lifetime_value(orders).collect()}
    assert list(ltv) == ["C1"]
    assert ltv["C1"]["days_as_customer"] == 0 and ltv["C1"]["lifetime_value"] == 30.0
    daily = {r["order_date"]: r for r in marts.daily_sales_summary(orders).collect()}
    mar2 = daily[dt.date(2025, 3, 2)]
    assert mar2["total_orders"] == 2 and mar2["unique_customers"] == 1 and mar2["total_revenue"] == 50.0


def test_product_performance_ranks_and_missing_catalog(spark):
    rows = [
        ("O1", "C1", "P1", "2025-03-01", 1, 30.0, "delivered", *_stamp(1)),
        ("O2", "C1", "P2", "2025-03-01", 1, 20.0, "delivered", *_stamp(2)),
        ("O3", "C1", "P3", "2025-03-01", 1, 20.0, "delivered", *_stamp(3)),
        ("O4", "C1", "P4", "2025-03-01", 1, 10.0, "delivered", *_stamp(4)),
    ]
    catalog = spark.createDataFrame(
        [("P1", "Widget", "Tools", 12.0, 8.0)], "product_id string, product_name string, category string, "
        "current_price double, cost double"
    )
    perf = {r["product_id"]: r for r in marts.product_performance(_clean(spark, rows), catalog).collect()}
    assert [perf[p]["revenue_rank"] for p in ("P1", "P2", "P3", "P4")] == [1.0, 2.5, 2.5, 4.0]
    assert perf["P1"]["total_profit"] == 4.0 and perf["P1"]["profit_margin"] == 33.33
    assert perf["P2"]["product_name"] is None and perf["P2"]["total_profit"] is None


def test_revenue_trend_filter_precedes_window(spark):
    daily = spark.createDataFrame(
        [(dt.date(2025, 12, 1), 100.0, 1, 100.0), (dt.date(2025, 12, 2), 50.0, 1, 50.0)],
        "order_date date, total_revenue double, total_orders bigint, avg_order_value double",
    )
    rows = mr.revenue_trend(daily).collect()
    assert [(r["order_date"], r["rolling_30day_revenue"]) for r in rows] == [(dt.date(2025, 12, 2), 50.0)]


def test_daily_funnel_base_is_first_stage_present(spark):
    schema = "session_id string, event_type string, event_date date"
    day = dt.date(2025, 12, 31)
    rows = [("s1", "page_view", day), ("s2", "page_view", day), ("s1", "remove_from_cart", day),
            ("s3", "purchase", day), ("s9", "page_view", dt.date(2025, 12, 30))]
    got = {r["event_type"]: r["conversion_rate"] for r in er.daily_funnel(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"page_view": 100.0, "remove_from_cart": 50.0, "purchase": 50.0}


def test_funnel_rates_may_exceed_100(spark):
    schema = "session_id string, event_type string"
    rows = [("s1", "page_view"), ("s1", "purchase"), ("s2", "purchase"), ("s3", "wishlist_add"), (None, "page_view")]
    got = {r["event_type"]: r for r in marts.conversion_funnel(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {"page_view", "purchase"}
    assert got["purchase"]["session_conversion_rate"] == 200.0
    assert got["page_view"]["total_events"] == 2 and got["page_view"]["unique_sessions"] == 1


@pytest.mark.parametrize("keys,expected", [(["a", "a", None, None], 2), (["a", "b"], 0)])
def test_duplicate_counts_null_equal(spark, keys, expected):
    from shopflow.operators.quality import duplicate_counts

    df = spark.createDataFrame([(k,) for k in keys], "k string")
    assert duplicate_counts(df, "t", ["k"]).first()["violations"] == expected


def test_price_consistency_in_cents(spark):
    from shopflow.operators.quality import price_consistency

    df = spark.createDataFrame(
        [(0.1, 0.2, 0.0, 0.3), (10.0, 0.8, 4.99, 15.0), (None, 1.0, 1.0, 2.0)],
        "subtotal double, tax double, shipping_cost double, total_amount double",
    )
    row = price_consistency(df).first()
    assert (row["checked"], row["violations"], row["passed"]) == (2, 1, False)


def _events(spark, rows):
    schema = "session_id string, event_type string, event_timestamp timestamp, event_date date"
    data = [(s, t, ts, ts.date() if ts else None) for s, t, ts in rows]
    return spark.createDataFrame(data, schema)


def test_daily_session_statistics_split_at_midnight(spark):
    t = dt.datetime
    rows = [
        # S1 crosses midnight: one session on each date.
        ("S1", "page_view", t(2025, 12, 30, 23, 50)),
        ("S1", "add_to_cart", t(2025, 12, 30, 23, 56)),
        ("S1", "purchase", t(2025, 12, 31, 0, 10)),
        ("S2", "page_view", t(2025, 12, 31, 9, 0)),
        ("S2", "page_view", t(2025, 12, 31, 9, 0)),  # exact repeat
        (None, "purchase", t(2025, 12, 31, 10, 0)),
        (None, None, t(2025, 12, 31, 12, 0)),
        ("S3", "page_view", None),  # time that did not parse
    ]
    events = _events(spark, rows)
    out = {r["event_date"]: r.asDict() for r in er.session_statistics_daily(events).collect()}
    assert set(out) == {dt.date(2025, 12, 30), dt.date(2025, 12, 31), None}
    d30, d31, undated = out[dt.date(2025, 12, 30)], out[dt.date(2025, 12, 31)], out[None]
    assert (d30["total_sessions"], d30["avg_events_per_session"], d30["conversions"]) == (1, 2.0, 0)
    assert d30["avg_session_minutes"] == pytest.approx(6.0)
    # S1's purchase half, S2 and the null-id group (noon minus ten o'clock).
    assert (d31["total_sessions"], d31["conversions"], d31["conversion_rate"]) == (3, 2, 66.67)
    assert d31["avg_events_per_session"] == pytest.approx(5 / 3)
    assert d31["avg_session_minutes"] == pytest.approx((0 + 0 + 120) / 3)
    assert (undated["total_sessions"], undated["avg_session_minutes"]) == (1, None)
    for day in (dt.date(2025, 12, 30), dt.date(2025, 12, 31)):
        as_of = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        (one,) = er.session_analysis(events, as_of).collect()
        assert one.asDict() == {k: v for k, v in out[day].items() if k != "event_date"}


def test_customer_first_touch_without_join(spark):
    t = dt.datetime
    events = spark.createDataFrame(
        [
            ("C1", t(2025, 3, 1, 10, 0)),
            ("C1", t(2025, 3, 1, 9, 0)),
            ("C1", t(2025, 3, 1, 9, 0)),  # exact repeat
            ("C2", t(2025, 3, 5, 12, 0)),
            (None, t(2025, 1, 1, 0, 0)),
            ("C4", None),  # time that did not parse
        ],
        "customer_id string, event_timestamp timestamp_ntz",
    )
    orders = spark.createDataFrame(
        [
            ("C1", t(2025, 3, 3, 8, 59)),
            ("C1", t(2025, 3, 2, 9, 30)),
            ("C2", t(2025, 3, 4, 13, 0)),
            ("C3", t(2025, 2, 1, 0, 0)),
            (None, t(2025, 1, 1, 0, 0)),
        ],
        "customer_id string, order_date timestamp_ntz",
    )
    out = {r["customer_id"]: r.asDict() for r in er.customer_first_touch(events, orders).collect()}
    assert set(out) == {"C1", "C2", "C3", "C4"}
    assert (out["C1"]["first_event_at"], out["C1"]["first_order_at"]) == (t(2025, 3, 1, 9, 0), t(2025, 3, 2, 9, 30))
    assert (out["C1"]["days_to_first_order"], out["C1"]["events"], out["C1"]["orders"]) == (1, 3, 2)
    # The order came 23 hours before the first event: a negative partial day floors to -1.
    assert out["C2"]["days_to_first_order"] == -1
    assert (out["C3"]["first_event_at"], out["C3"]["days_to_first_order"], out["C3"]["events"]) == (None, None, 0)
    assert (out["C4"]["first_event_at"], out["C4"]["events"], out["C4"]["orders"]) == (None, 1, 0)


@pytest.mark.parametrize("nullable, expected", [(False, 2 + 3), (True, 2)])
def test_orphan_counts_hot_and_null_keys(spark, nullable, expected):
    from shopflow.operators import quality

    keys = ["C1"] * 50 + ["C9", "C9"] + [None] * 3 + ["C2"]
    child = spark.createDataFrame([(k,) for k in keys], "customer_id string")
    parent = spark.createDataFrame([("C1",), ("C2",), ("C2",), (None,)], "customer_id string")
    (row,) = quality.orphan_counts(child, {"customer_id": parent}, nullable=nullable).collect()
    assert row["orphans"] == expected


def test_orphan_counts_empty_child(spark):
    from shopflow.operators import quality

    child = spark.createDataFrame([], "customer_id string")
    parent = spark.createDataFrame([("C1",)], "customer_id string")
    (row,) = quality.orphan_counts(child, {"customer_id": parent}).collect()
    assert row["orphans"] == 0


def test_a_hot_customer_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }

    n = 120_000
    orders = spark.range(0, n, 1, 8).select(
        F.concat(F.lit("O"), "id").alias("order_id"),
        F.when(F.col("id") % 3 == 0, "C0").otherwise(F.concat(F.lit("C"), F.col("id") % 5000)).alias("customer_id"),
        F.concat(F.lit("P"), F.col("id") % 500).alias("product_id"),
        F.lit("2025-06-01").cast("timestamp_ntz").alias("order_date"),
        F.lit(2).alias("quantity"), F.lit(5.0).alias("shipping_cost"), F.rand(1).alias("total_amount"),
    )
    def latest(rows, key):
        # As cleaned tables are: deduplicated by a window, and so already partitioned by their key.
        return rows.withColumn("n", F.row_number().over(Window.partitionBy(key).orderBy("id"))).where("n = 1").drop("n", "id")

    active = F.lit(True).alias("is_active")
    customers = latest(spark.range(5000).select("id", F.concat(F.lit("C"), "id").alias("customer_id"), F.lit("CA").alias("state"), active), "customer_id")
    products = latest(
        spark.range(500).select("id", F.concat(F.lit("P"), "id").alias("product_id"), F.lit("toys").alias("category"), F.lit(10.0).alias("current_price"), active),
        "product_id",
    )
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        sales = marts.daily_sales_by_dimension(orders, products, customers)
        assert [r["orders"] for r in sales.collect()] == [n]
        priced = marts.price_orders(orders, customers, products)
        assert len(priced.collect()) == n
        for result in (sales, priced):
            assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_unit_price_is_derived_for_a_feed_without_it(spark):
    rows = [("O1", 3, 10.0), ("O2", 2, 0.0), ("O3", 1, None), ("O4", 1, float("nan"))]
    feed = spark.createDataFrame(rows, "order_id string, quantity long, subtotal double").select(
        "*", F.lit(1.0).alias("total_amount"), F.lit("2025-06-01").alias("order_date"), F.lit("C1").alias("customer_id"),
        F.lit("P1").alias("product_id"), F.lit("pending").alias("status"), F.lit("2025-06-01T00:00:00").alias("_ingestion_timestamp"),
        F.lit(1).alias("_batch_id"), F.lit(1).alias("_record_index"),
    )
    cleaned = cleaning.clean_orders(feed)
    assert cleaned.columns[1:4] == ["quantity", "unit_price", "subtotal"]
    assert {r["order_id"]: r["unit_price"] for r in cleaned.collect()} == {"O1": 3.33, "O2": 0.0, "O3": None, "O4": None}
