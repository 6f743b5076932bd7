"""Batch jobs: silver and gold writes, reruns, registration, the gate, exports, inventory."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from shopflow.operators.quality import QualityGateError
from shopflow.plans import checks, gold, jobs, silver
from shopflow.sources import layers


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_bronze_to_silver_rerun_replaces_snapshot(spark, small_dir, scratch):
    first = {r["entity"]: r for r in jobs.bronze_to_silver_at(spark, small_dir, scratch).collect()}
    jobs.bronze_to_silver_at(spark, small_dir, scratch)
    orders = layers.read_silver(spark, scratch, "order")
    assert orders.count() == first["order"]["output_rows"]
    assert sorted(orders.columns) == sorted(silver.clean_orders(spark, small_dir).columns)
    raw = spark.read.parquet(os.path.join(small_dir, "order_records.parquet")).count()
    assert first["order"]["input_rows"] == raw
    r = first["order"]
    assert r["removed_rows"] == r["input_rows"] - r["output_rows"]
    assert r["quality_score"] == round(r["output_rows"] / r["input_rows"] * 100, 1)


def test_silver_to_gold_counts_and_rerun(spark, small_dir, scratch):
    jobs.bronze_to_silver_at(spark, small_dir, scratch)
    report = {r["table_name"]: r["rows"] for r in jobs.build_gold(spark, scratch).collect()}
    again = {r["table_name"]: r["rows"] for r in jobs.build_gold(spark, scratch).collect()}
    assert report == again
    assert report["daily_sales_summary"] == gold.daily_sales_summary(spark, small_dir).count()
    assert report["product_performance"] == gold.product_performance(spark, small_dir).count()
    stored = layers.read_gold(spark, scratch, "daily_sales_summary")
    assert stored.count() == report["daily_sales_summary"]
    assert stored.where(F.col("year") != F.year("order_date")).count() == 0


def test_gold_requires_silver_orders(spark, scratch):
    with pytest.raises(FileNotFoundError):
        jobs.build_gold(spark, scratch)


def test_register_tables_reads_partitions(spark, small_dir, scratch):
    jobs.bronze_to_silver_at(spark, small_dir, scratch)
    jobs.build_gold(spark, scratch)
    counts = {r["table_name"]: r["rows"] for r in jobs.register(spark, scratch).collect()}
    assert counts["orders_silver"] == silver.clean_orders(spark, small_dir).count()
    assert counts["daily_sales_summary"] == gold.daily_sales_summary(spark, small_dir).count()
    assert spark.sql("SELECT count(*) FROM conversion_funnel").first()[0] == counts["conversion_funnel"]


def test_gate_raises_on_failed_check(spark):
    daily = spark.createDataFrame([("2025-01-01", -5.0)], "order_date string, total_revenue double").select(
        F.to_date("order_date").alias("order_date"), "total_revenue"
    )
    ltv = spark.createDataFrame([("C1", 10.0)], "customer_id string, lifetime_value double")
    perf = spark.createDataFrame([("P1", 1.0)], "product_id string, total_revenue double")
    gate = checks.gate_frame(daily, ltv, perf)
    verdicts = {r["table_name"]: r["passed"] for r in gate.collect()}
    assert verdicts == {"daily_sales_summary": False, "customer_lifetime_value": True, "product_performance": True}
    from shopflow.operators.quality import enforce_gate

    with pytest.raises(QualityGateError):
        enforce_gate(gate)


def test_export_csv_quotes_and_nulls(spark, scratch):
    df = spark.createDataFrame([("a", None, 'say "hi"'), ("b", 2.5, "")], "k string, v double, t string")
    path = os.path.join(scratch, "out")
    layers.export_csv(df, path)
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(part, newline="") as fh:
            lines.extend(fh.read().splitlines())
    data = [line for line in lines if line != '"k","v","t"']
    # Every field is quoted, so a null is written as an empty quoted field.
    assert '"a","","say ""hi"""' in data
    assert '"b","2.5",""' in data
    parsed = [row for row in csv.reader(data)]
    assert ["a", "", 'say "hi"'] in parsed


def test_layer_inventory_totals(spark, small_dir, scratch):
    jobs.bulk_load(spark, small_dir, scratch)
    jobs.bronze_to_silver_at(spark, small_dir, scratch)
    jobs.build_gold(spark, scratch)
    inv = {(r["layer"], r["table_name"]): r for r in jobs.inventory(spark, scratch).collect()}
    raw_orders = spark.read.parquet(os.path.join(small_dir, "order_records.parquet")).count()
    assert inv[("bronze", "orders")]["total_rows"] == raw_orders
    assert inv[("silver", "orders_clean")]["total_rows"] == silver.clean_orders(spark, small_dir).count()
    assert all(r["files"] >= 1 and r["bytes"] > 0 for r in inv.values())
    assert len(inv) == 12


def test_bucketed_orders_round_trip(spark, small_dir, scratch):
    orders = silver.clean_orders(spark, small_dir)
    jobs.write_bucketed(orders, os.path.join(scratch, "bucketed"), table="orders_bucketed_test")
    back = spark.table("orders_bucketed_test").select("order_id", "customer_id", "order_year", "order_month", "total_amount")
    want = orders.select("order_id", "customer_id", "order_year", "order_month", "total_amount")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    meta = spark.sql("DESCRIBE TABLE EXTENDED orders_bucketed_test").collect()
    assert any(r[0] == "Num Buckets" and r[1] == "10" for r in meta)


class _Conf:
    def __init__(self, values: dict):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _ClusterSession:
    """A stand-in for a session on a cluster: settings only, no SparkContext."""

    def __init__(self, values: dict):
        self.conf = _Conf(values)

    @property
    def sparkContext(self):
        raise RuntimeError("no SparkContext")


def test_checkpoint_root_is_required_on_a_cluster():
    from shopflow.session import checkpoint_root

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_ClusterSession({"spark.master": "spark://head:7077"}))
    shared = _ClusterSession({"spark.master": "yarn", "spark.checkpoint.dir": "hdfs://nn/shared/checkpoints/"})
    assert checkpoint_root(shared) == "hdfs://nn/shared/checkpoints"


def test_silver_reads_one_snapshot_and_an_empty_rerun_replaces_it(spark, scratch):
    first, second = dt.date(2025, 9, 30), dt.date(2025, 10, 2)
    rows = spark.createDataFrame([("O1", 2024), ("O2", 2024)], "order_id string, year int")
    assert layers.write_silver(rows.limit(1), scratch, "order", first) == 1
    assert layers.write_silver(rows, scratch, "order", second) == 2
    latest = layers.read_silver(spark, scratch, "order")
    assert sorted(map(tuple, latest.collect())) == [("O1", 2024), ("O2", 2024)]
    assert all("month=10/day=2" in f for f in latest.inputFiles())
    assert layers.write_silver(rows.where("false"), scratch, "order", second) == 0
    assert layers.read_silver(spark, scratch, "order").count() == 0


def test_inventory_has_a_row_for_an_empty_table(spark, scratch):
    rows = spark.createDataFrame([], "order_id string, year int, month int, day int")
    layers.write_partitioned(rows, layers.bronze_path(scratch, "order"), ["year", "month", "day"])
    layers.write_silver(rows, scratch, "order", dt.date(2025, 9, 30))
    got = {r["layer"]: (r["files"], r["total_rows"], r["is_empty"]) for r in jobs.inventory(spark, scratch).collect()}
    assert got == {"bronze": (0, 0, True), "silver": (1, 0, True)}


def test_register_never_drops_a_managed_table(spark, scratch):
    layers.write_gold(spark, {"conversion_funnel": spark.createDataFrame([(1, 2025, 9)], "a int, year int, month int")}, scratch)
    spark.sql("DROP TABLE IF EXISTS conversion_funnel")
    spark.range(3).write.saveAsTable("conversion_funnel")
    try:
        with pytest.raises(ValueError, match="managed"):
            jobs.register(spark, scratch)
        assert spark.table("conversion_funnel").count() == 3
    finally:
        spark.sql("DROP TABLE conversion_funnel")


def test_readers_never_see_a_part_of_a_rebuild(spark, scratch):
    rows = spark.createDataFrame([("O1",), ("O2",)], "order_id string")
    fails = rows.select(F.raise_error(F.lit("cut off")).cast("string").alias("order_id"))
    day = dt.date(2025, 9, 30)
    layers.write_silver(rows, scratch, "order", day)
    table = rows.withColumns({"year": F.lit(2025), "month": F.lit(9)})
    layers.write_gold(spark, {"a": table, "b": table}, scratch)
    old = layers.read_silver(spark, scratch, "order")
    with pytest.raises(Exception, match="cut off"):
        layers.write_silver(fails, scratch, "order", day)
    with pytest.raises(Exception, match="cut off"):
        layers.write_gold(spark, {"a": table.limit(1), "b": fails.withColumns({"year": F.lit(2025), "month": F.lit(9)})}, scratch)
    assert layers.read_silver(spark, scratch, "order").count() == 2
    assert layers.read_gold(spark, scratch, "a").count() == 2
    layers.write_silver(rows.limit(1), scratch, "order", day)
    layers.write_silver(rows.limit(0), scratch, "order", day - dt.timedelta(days=1))  # an earlier day, written later
    assert layers.read_silver(spark, scratch, "order").count() == 1 and old.count() == 2
