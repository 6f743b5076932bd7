"""Batch jobs that write the lakehouse layers, and the queries that run them.

Every job writes under a root folder. The ``(spark, data_dir)`` entry points
create a fresh root for the run under the session's shared checkpoint folder
(``spark.checkpoint.dir``), run the job end to end and return what it
reports. Jobs raise on failure instead of reporting success, and every write
is an idempotent overwrite or a keyed append, so a retried job or a rerun
leaves the tables as one run would.
"""

from __future__ import annotations

import datetime as _dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import AS_OF
from shopflow.operators import cleaning, marts, quality
from shopflow.operators import mart_reports as mr
from shopflow.plans import checks
from shopflow.session import new_workspace
from shopflow.sources import layers
from shopflow.sources.published import publish, published_folder
from shopflow.sources.tables import ENTITY_FOLDERS, RECORD_TABLES, path_exists, read_layer, read_table

_LOG = logging.getLogger(__name__)

RUN_DATE = AS_OF.date()

_CLEANERS = {
    "customer": cleaning.clean_customers,
    "product": cleaning.clean_products,
    "order": cleaning.clean_orders,
    "event": cleaning.clean_events,
}


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small report frame from job counters (one row per table or entity)."""
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------
# Bronze


def bulk_load(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Copy the raw record tables into ``root/bronze/<entity>/year=/month=/day=``.

    Rows are written as they are, exact repeats included. The write replaces
    only the arrival partitions present, so a rerun does not duplicate rows.
    Returns rows written per (entity, year, month, day), read back from the
    partition columns alone.
    """
    frames = []
    for entity, table in RECORD_TABLES.items():
        path = layers.bronze_path(root, entity)
        layers.write_partitioned(read_table(spark, data_dir, table), path, ["year", "month", "day"], spread=True)
        frames.append(
            read_layer(spark, path)
            .groupBy("year", "month", "day")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(entity).alias("entity"), "year", "month", "day", "rows")
        )
    return reduce(DataFrame.unionByName, frames)


def bulk_load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw record tables into the bronze folder layout; rows per partition."""
    return bulk_load(spark, data_dir, new_workspace(spark, "bulk_load_bronze"))


# ---------------------------------------------------------------------------
# Silver


def clean_to_silver(
    spark: SparkSession, sources: dict[str, DataFrame], root: str, run_date: _dt.date = RUN_DATE
) -> DataFrame:
    """Clean each entity's bronze rows and write its silver snapshot for ``run_date``.

    Entities without bronze rows are skipped. Returns entity, input_rows,
    output_rows, removed_rows and quality_score; output rows are counted by an
    observation during the write, not by a second pass.
    """
    report = []
    for entity, raw in sources.items():
        input_rows = raw.count()
        if input_rows == 0:
            _LOG.info("no bronze rows for %s; skipped", entity)
            continue
        report.append((entity, input_rows, layers.write_silver(_CLEANERS[entity](raw), root, entity, run_date)))
    if not report:
        return _rows(spark, [], "entity string, input_rows bigint, output_rows bigint, removed_rows bigint, quality_score double")
    base = _rows(spark, report, "entity string, input_rows bigint, output_rows bigint")
    return base.select(*cleaning.cleaning_summary_columns())


def publish_validated_orders(orders: DataFrame, customers: DataFrame, products: DataFrame, store: str) -> None:
    """Publish silver orders whose customer and product exist as ``valid``, the others as ``set_aside`` with what is missing.

    One pass writes both tables, and they are replaced together.
    """
    checked = quality.missing_references(orders, customers, products)
    table = F.when(F.size("missing") == 0, F.lit("valid")).otherwise(F.lit("set_aside"))
    publish(orders.sparkSession, store, lambda folder: checked.withColumn("table", table).write.partitionBy("table").parquet(folder))


def read_validated_orders(spark: SparkSession, store: str, valid: bool = True) -> DataFrame:
    """The current valid orders, or those set aside."""
    checked = spark.read.parquet(published_folder(spark, store)).where(F.col("table") == ("valid" if valid else "set_aside")).drop("table")
    return checked.drop("missing") if valid else checked


def validated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders whose customer and product exist, and set the others aside for repair; the valid ones."""
    store = f"{new_workspace(spark, 'validated_orders')}/silver/orders_validated"
    entities = [_CLEANERS[x](read_table(spark, data_dir, RECORD_TABLES[x])) for x in ("order", "customer", "product")]
    publish_validated_orders(*entities, store)
    return read_validated_orders(spark, store)


def bronze_to_silver_at(spark: SparkSession, data_dir: str, root: str, run_date: _dt.date = RUN_DATE) -> DataFrame:
    sources = {entity: read_table(spark, data_dir, table) for entity, table in RECORD_TABLES.items()}
    return clean_to_silver(spark, sources, root, run_date)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all four bronze entities into silver snapshots; input, output and quality per entity."""
    return bronze_to_silver_at(spark, data_dir, new_workspace(spark, "bronze_to_silver"))


# ---------------------------------------------------------------------------
# Gold


def build_gold(spark: SparkSession, root: str, run_date: _dt.date = RUN_DATE, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Build the gold marts from the latest silver snapshots and publish them together.

    Silver orders are required; products are optional (product_performance
    then has null catalog columns); without events the funnel is skipped.
    The daily summary is partitioned by order year and month, the other marts
    by run year and month. Returns (table_name, rows).
    """
    missing = {x for x in RECORD_TABLES if not layers.silver_folder(spark, root, x)}
    if "order" in missing:
        raise FileNotFoundError(f"silver orders are missing under {root}")
    orders, products, events = (None if x in missing else layers.read_silver(spark, root, x) for x in ("order", "product", "event"))
    this_run = {"year": F.lit(run_date.year), "month": F.lit(run_date.month)}
    tables = {
        "daily_sales_summary": marts.daily_sales_summary(orders).withColumns({"year": F.year("order_date"), "month": F.month("order_date")}),
        "customer_lifetime_value": marts.customer_lifetime_value(orders, as_of).withColumns(this_run),
        "product_performance": marts.product_performance(orders, products).withColumns(this_run),
    }
    if events is not None:
        tables["conversion_funnel"] = marts.conversion_funnel(events).withColumns(this_run)
    return _rows(spark, list(layers.write_gold(spark, tables, root).items()), "table_name string, rows bigint")


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bronze into silver, then build and write the four gold tables; rows per table."""
    root = new_workspace(spark, "silver_to_gold")
    bronze_to_silver_at(spark, data_dir, root)
    return build_gold(spark, root)


# ---------------------------------------------------------------------------
# Catalog registration

SILVER_VIEWS = {
    "customers_silver": "customer",
    "products_silver": "product",
    "orders_silver": "order",
    "events_silver": "event",
}


def register(spark: SparkSession, root: str) -> DataFrame:
    """Declare gold folders as external Parquet tables (partitions discovered) and the
    latest silver snapshots as views, so any SQL can query them. An external table
    of the same name is declared anew; one that owns its data is never dropped,
    and raises an error. Returns (table_name, rows) from a SQL count over each
    registered name."""
    names = []
    for view, entity in SILVER_VIEWS.items():
        if layers.silver_folder(spark, root, entity):
            columns = layers.read_silver(spark, root, entity).columns
            stored = [f"`_arrival_{x}` AS `{x}`" if x in ("year", "month", "day") else f"`{x}`" for x in columns]
            spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(stored)} FROM parquet.`{layers.silver_folder(spark, root, entity)}`")
            names.append(view)
    for table in layers.GOLD_TABLES:
        path = layers.gold_path(spark, root, table)
        if not path:
            continue
        if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType == "MANAGED":
            raise ValueError(f"{table} is a managed table with data of its own; drop or rename it first")
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        names.append(table)
    counts = [spark.sql(f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}") for n in names]
    return reduce(DataFrame.unionByName, counts)


def register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and gold, then register them for SQL; SQL row count per table."""
    root = new_workspace(spark, "register_tables")
    bronze_to_silver_at(spark, data_dir, root)
    build_gold(spark, root)
    return register(spark, root)


# ---------------------------------------------------------------------------
# End-to-end refresh


def daily_refresh(spark: SparkSession, data_dir: str, root: str, run_date: _dt.date = RUN_DATE) -> DataFrame:
    """Bronze to silver, silver to gold, registration, then the gold quality gate.

    A failure stops the later steps. The gate's rows are returned; when any
    table fails the gate, the job raises after everything is written.
    """
    bronze_to_silver_at(spark, data_dir, root, run_date)
    build_gold(spark, root, run_date)
    register(spark, root)
    gate = checks.gate_frame(
        spark.table("daily_sales_summary").drop("year", "month"),
        spark.table("customer_lifetime_value").drop("year", "month"),
        spark.table("product_performance").drop("year", "month"),
    )
    return quality.enforce_gate(gate)


def run_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily end-to-end refresh with the quality gate; one gate row per gold table."""
    return daily_refresh(spark, data_dir, new_workspace(spark, "run_daily_refresh"))


# ---------------------------------------------------------------------------
# Layer inventory


def inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per (layer, table folder): data files, bytes, rows, rows in the newest file, emptiness.

    Only the current versions of silver and gold tables count. The files of
    all tables are listed together, and their rows are counted by one scan of
    no columns. An empty table has a row too.
    """
    folders = [("bronze", ENTITY_FOLDERS[e], layers.bronze_path(root, e)) for e in RECORD_TABLES]
    folders = [x for x in folders if path_exists(spark, x[2])]
    folders += [("silver", f"{ENTITY_FOLDERS[e]}_clean", layers.silver_folder(spark, root, e)) for e in RECORD_TABLES]
    folders += [("gold", t, layers.gold_path(spark, root, t)) for t in layers.GOLD_TABLES]
    folders = [x for x in folders if x[2]]
    paths = [path for *_, path in folders]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
        .load(paths).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    )
    # Naming a schema spares its inference, which fails on a folder without files.
    scan = spark.read.schema("no_column int").option("recursiveFileLookup", True).parquet(*paths)
    rows = scan.groupBy("_metadata.file_path").agg(F.count(F.lit(1)).alias("rows"))
    number = F.coalesce(*(F.when(F.contains("file_path", F.lit(f"{path.removeprefix(root)}/")), i) for i, path in enumerate(paths)))
    totals = files.join(rows, "file_path", "left").fillna(0, ["rows"]).groupBy(number.alias("n")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"), F.sum("rows").alias("total_rows"),
        F.max_by("rows", F.struct("file_modification_time", "file_path")).alias("latest_file_rows"),
    )
    names = _rows(spark, [(i, layer, table) for i, (layer, table, _) in enumerate(folders)], "n int, layer string, table_name string")
    filled = names.join(totals, "n", "left").drop("n").fillna(0)
    return filled.withColumn("is_empty", F.col("total_rows") == 0)


def layer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load bronze, build silver and gold, then inventory every table folder."""
    root = new_workspace(spark, "layer_inventory")
    bulk_load(spark, data_dir, root)
    bronze_to_silver_at(spark, data_dir, root)
    build_gold(spark, root)
    return inventory(spark, root)


# ---------------------------------------------------------------------------
# Bucketed copy, exports and saved views


def write_bucketed(orders: DataFrame, path: str, table: str = "orders_bucketed", buckets: int = 10) -> None:
    """Save orders partitioned by order year and month and bucketed on customer_id.

    Later joins and aggregations on customer_id read the buckets already
    hash-partitioned, so they need no shuffle on that side. Rows of one month
    and bucket are brought together first, so each has few files; adaptive
    execution splits those that are too large for one task.
    """
    bucket = F.pmod(F.hash("customer_id"), F.lit(buckets))
    (
        orders.withColumn("_bucket", bucket).hint("rebalance", "order_year", "order_month", "_bucket").drop("_bucket")
        .write.mode("overwrite")
        .option("path", path)
        .partitionBy("order_year", "order_month")
        .bucketBy(buckets, "customer_id")
        .sortBy("customer_id")
        .saveAsTable(table)
    )


def write_bucketed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean orders as a bucketed, partitioned table and read it back."""
    root = new_workspace(spark, "write_bucketed_orders")
    orders = cleaning.clean_orders(read_table(spark, data_dir, RECORD_TABLES["order"]))
    write_bucketed(orders, f"{root}/orders_bucketed")
    return spark.table("orders_bucketed").select("order_id", "customer_id", "order_year", "order_month", "total_amount")


def _gold_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    orders = cleaning.clean_orders(read_table(spark, data_dir, RECORD_TABLES["order"]))
    products = cleaning.clean_products(read_table(spark, data_dir, RECORD_TABLES["product"]))
    return marts.daily_sales_summary(orders), marts.customer_lifetime_value(orders), marts.product_performance(orders, products)


def export_dashboards(spark: SparkSession, daily: DataFrame, ltv: DataFrame, perf: DataFrame, root: str) -> DataFrame:
    """Write the four dashboard datasets as quoted CSV, each a folder with one file; data lines written per dataset."""
    datasets = {
        "daily_sales": mr.latest_days(daily, 60),
        "customer_segments": mr.customer_segments(ltv),
        "top_products": mr.top_products(perf),
        "category_performance": mr.category_performance(perf),
    }
    counts = []
    for name, df in datasets.items():
        path = f"{root}/exports/{name}"
        layers.export_csv(df.coalesce(1), path)  # at most a few hundred rows
        counts.append(
            spark.read.option("header", True).option("multiLine", True).csv(path).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("dataset"), F.col("rows").cast("bigint"))
        )
    return reduce(DataFrame.unionByName, counts)


def export_dashboard_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export recent daily sales, segments, top products and categories as CSV."""
    daily, ltv, perf = _gold_inputs(spark, data_dir)
    return export_dashboards(spark, daily, ltv, perf, new_workspace(spark, "export_dashboard_csv"))


def publish_saved_views(spark: SparkSession, daily: DataFrame, ltv: DataFrame, perf: DataFrame) -> DataFrame:
    """Create three named report views and count their rows through SQL."""
    mr.revenue_trend(daily).drop("rolling_30day_revenue").createOrReplaceTempView("daily_revenue_30d")
    mr.top_customers(ltv).createOrReplaceTempView("top_customers_report")
    mr.top_products(perf).createOrReplaceTempView("top_products_report")
    names = ["daily_revenue_30d", "top_customers_report", "top_products_report"]
    return reduce(
        DataFrame.unionByName,
        [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS rows FROM {n}") for n in names],
    )


def saved_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the saved report views; rows per view."""
    daily, ltv, perf = _gold_inputs(spark, data_dir)
    return publish_saved_views(spark, daily, ltv, perf)
