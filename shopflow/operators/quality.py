"""Data-quality checks that return rows instead of printing text.

Every check over a large table is one pass: a single ``agg`` of conditional
counts, then ``unpivot`` (or ``stack``) into one row per check. Nothing is
collected to the driver; a failing gate raises only after its rows exist (the gate collects its few rows).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.marts import left_join_nullable
from shopflow.functions import AS_OF, as_of_timestamp, epoch_seconds, money_sum
from shopflow.operators.cleaning import EVENT_TYPES, ORDER_STATUSES
from shopflow.operators.marts import money_mean


class QualityGateError(RuntimeError):
    """Raised when a quality gate finds an error-severity failure."""


def _long(df_one_row: DataFrame, names: Sequence[str], key: str, value: str) -> DataFrame:
    """Unpivot a one-row frame of counts into (key, value) rows, in ``names`` order."""
    return df_one_row.unpivot([], list(names), key, value)


# ---------------------------------------------------------------------------
# Raw-table checks


def null_counts(df: DataFrame, table_name: str, allow_nulls: Sequence[str] = ()) -> DataFrame:
    """Nulls per column (NaN counts as missing in double columns), in one pass."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(f.name))
    counts = _long(df.agg(*exprs), df.columns, "column_name", "violations")
    allowed = F.col("column_name").isin(*allow_nulls) if allow_nulls else F.lit(False)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("violations").cast("bigint").alias("violations"),
        F.when(allowed, F.lit("info")).otherwise(F.lit("error")).alias("severity"),
        (allowed | (F.col("violations") == 0)).alias("passed"),
    )


def duplicate_counts(df: DataFrame, table_name: str, columns: Sequence[str], warn_only: Sequence[str] = ()) -> DataFrame:
    """Rows beyond the first per value of each column; nulls equal each other.

    Computed as rows minus distinct values (null counted once), one aggregate
    for all columns.
    """
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        exprs.append((F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).alias(c))
    agg = df.agg(*exprs)
    counts = agg.select(
        *[(F.col("_rows") - F.coalesce(F.col(c), F.lit(0))).alias(c) for c in columns]
    )
    long = _long(counts, columns, "column_name", "violations")
    warn = F.col("column_name").isin(*warn_only) if warn_only else F.lit(False)
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("violations").cast("bigint").alias("violations"),
        F.when(warn, F.lit("warning")).otherwise(F.lit("error")).alias("severity"),
        ((F.col("violations") == 0) | warn).alias("passed"),
    )


def validate_dataset(
    df: DataFrame,
    table_name: str,
    required_columns: Sequence[str],
    unique_column: str,
    allow_nulls: Sequence[str] = (),
) -> DataFrame:
    """One verdict: required columns present, no disallowed nulls, unique key."""
    missing = [c for c in required_columns if c not in df.columns]
    nulls = null_counts(df, table_name, allow_nulls).where(F.col("severity") == "error").agg(
        F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("null_violations")
    )
    if unique_column in df.columns:
        dups = duplicate_counts(df, table_name, [unique_column]).select(
            F.col("violations").alias("duplicate_violations")
        )
    else:
        dups = df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("duplicate_violations"))
    missing_col = F.array(*[F.lit(m) for m in missing]).cast("array<string>")
    return nulls.crossJoin(dups).select(
        F.lit(table_name).alias("table_name"),
        missing_col.alias("missing_columns"),
        "null_violations",
        "duplicate_violations",
        ((F.size(missing_col) == 0) & (F.col("null_violations") == 0) & (F.col("duplicate_violations") == 0)).alias(
            "passed"
        ),
    )


# ---------------------------------------------------------------------------
# Silver checks


def missing_references(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``missing`` to silver orders: which of ``customer`` and ``product`` does not exist, as an array.

    Ids match exactly; a null id refers to nothing.
    """
    missing = []
    for parent, key in ((customers, "customer_id"), (products, "product_id")):
        found = f"_{key}_found"
        orders = left_join_nullable(orders, parent.select(key, F.lit(True).alias(found)), key)
        missing.append(F.when(F.col(found).isNull(), F.lit(key.removesuffix("_id"))))
    return orders.withColumn("missing", F.array_compact(F.array(*missing))).drop("_customer_id_found", "_product_id_found")


def orphan_counts(child: DataFrame, parents: Mapping[str, DataFrame], nullable: bool = False) -> DataFrame:
    """Per key column of ``child``: rows that match no row of that key's table in ``parents``.

    Null keys are orphans unless ``nullable``. The child is read once for all
    its keys. Key values are counted first (a partial aggregate, so a hot or
    null key is one row per map task and one row after the shuffle), then
    joined to the distinct parent keys, and the counts of unmatched values are
    summed. Columns: column_name, orphans.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(k).alias("column_name"), F.col(k).alias("value")) for k in parents]))
    counted = child.select(keys.alias("_key")).groupBy("_key.column_name", "_key.value").agg(F.count(F.lit(1)).alias("_rows"))
    known = reduce(
        DataFrame.unionByName,
        [p.where(F.col(k).isNotNull()).select(F.lit(k).alias("column_name"), F.col(k).alias("value")).distinct() for k, p in parents.items()],
    ).withColumn("_matched", F.lit(True))
    orphan = F.col("_matched").isNull()
    if nullable:
        orphan = orphan & F.col("value").isNotNull()
    sums = [F.sum(F.when(orphan & (F.col("column_name") == k), F.col("_rows"))) for k in parents]
    counts = counted.join(known, ["column_name", "value"], "left").agg(
        *[F.coalesce(x, F.lit(0)).cast("bigint").alias(k) for k, x in zip(parents, sums)]
    )
    return _long(counts, list(parents), "column_name", "orphans")


def future_dates(df: DataFrame, table_name: str, column: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """One row: times after ``as_of`` (nulls are not violations)."""
    return df.agg(F.count_if(F.col(column) > as_of_timestamp(as_of)).alias("violations")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def _cents(col: str) -> Column:
    return F.round(F.col(col) * F.lit(100.0)).cast("bigint")


def price_consistency(orders: DataFrame) -> DataFrame:
    """One row: orders whose total differs from subtotal + tax + shipping in whole cents."""
    parts = ["subtotal", "tax", "shipping_cost", "total_amount"]
    checked = F.lit(True)
    for p in parts:
        checked = checked & F.col(p).isNotNull()
    differs = _cents("total_amount") != _cents("subtotal") + _cents("tax") + _cents("shipping_cost")
    return orders.agg(
        F.count_if(checked).alias("checked"), F.count_if(checked & differs).alias("violations")
    ).select(
        F.col("checked").cast("bigint"),
        F.col("violations").cast("bigint"),
        (F.col("violations") == 0).alias("passed"),
    )


def low_volume_days(orders: DataFrame, as_of: _dt.datetime = AS_OF, days: int = 7, minimum: int = 100) -> DataFrame:
    """Dates from ``as_of`` minus ``days`` on with fewer than ``minimum`` orders."""
    start = as_of_timestamp(as_of - _dt.timedelta(days=days))
    return (
        orders.where(F.col("order_date") >= start)
        .groupBy(F.to_date("order_date").alias("order_day"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") < minimum)
        .orderBy("order_day")
    )


def count_rules(df: DataFrame, entity: str, rules: Mapping[str, Column]) -> DataFrame:
    """Count violations of named predicates in one pass; a null predicate is no violation."""
    agg = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in rules.items()])
    long = _long(agg, list(rules), "check_name", "violations")
    return long.select(
        F.lit(entity).alias("entity"),
        "check_name",
        F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def _not_matching(col: str, pattern: str) -> Column:
    return ~F.col(col).rlike(pattern)


def customer_rules(customers: DataFrame, id_digits: int = 8) -> dict[str, Column]:
    return {
        "id_format": _not_matching("customer_id", rf"^CUST-[0-9]{{{id_digits}}}\z"),
        "email_format": _not_matching("email", r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\z"),
        "segment_valid": ~F.col("customer_segment").isin("Premium", "Regular", "New"),
    }


def product_rules(products: DataFrame, id_digits: int = 6) -> dict[str, Column]:
    return {
        "id_format": _not_matching("product_id", rf"^PROD-[0-9]{{{id_digits}}}\z"),
        "price_above_cost": F.col("current_price") < F.col("cost"),
        "stock_nonnegative": F.col("inventory_quantity") < 0,
        "rating_range": (F.col("rating") < 3) | (F.col("rating") > 5),
    }


def order_rules(orders: DataFrame, id_digits: int = 12) -> dict[str, Column]:
    return {
        "id_format": _not_matching("order_id", rf"^ORD-[0-9]{{{id_digits}}}\z"),
        "quantity_positive": F.col("quantity") <= 0,
        "status_valid": ~F.col("status").isin(*ORDER_STATUSES),
    }


def event_rules(events: DataFrame, id_digits: int = 13) -> dict[str, Column]:
    return {
        "id_format": _not_matching("event_id", rf"^EVT-[0-9]{{{id_digits}}}\z"),
        "event_type_valid": ~F.col("event_type").isin(*EVENT_TYPES),
        "device_valid": ~F.col("device_type").isin("mobile", "desktop", "tablet"),
    }


def rate_expectations(df: DataFrame, expected: Mapping[str, tuple[Column, float]], tolerance: float = 5.0) -> DataFrame:
    """One row per check: the observed share (percent) of rows matching its predicate against the expected one, in one pass."""
    shares = df.agg(
        *[(F.avg(F.coalesce(predicate, F.lit(False)).cast("double")) * F.lit(100.0)).alias(name) for name, (predicate, _) in expected.items()]
    )
    wanted = F.create_map(*[F.lit(x) for name, (_, share) in expected.items() for x in (name, float(share))])
    return (
        _long(shares, list(expected), "check_name", "observed")
        .select("check_name", F.element_at(wanted, F.col("check_name")).alias("expected"), "observed")
        .withColumn("passed", F.coalesce(F.abs(F.col("observed") - F.col("expected")) <= tolerance, F.lit(False)))
    )


# ---------------------------------------------------------------------------
# Gold checks


def _check_rows(df: DataFrame, checks: Sequence[tuple[str, Column, str]]) -> DataFrame:
    agg = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred, _ in checks])
    long = _long(agg, [n for n, _, _ in checks], "check_name", "violations")
    severity = None
    for name, _, sev in checks:
        severity = (F.when(F.col("check_name") == name, F.lit(sev)) if severity is None
                    else severity.when(F.col("check_name") == name, F.lit(sev)))
    return long.select(
        "check_name",
        F.col("violations").cast("bigint").alias("violations"),
        severity.alias("severity"),
        (F.col("violations") == 0).alias("passed"),
    )


def check_daily_sales(daily: DataFrame) -> DataFrame:
    """Revenue present and positive (errors); consecutive dates (warning).

    The gap test looks at the previous date in one window over the daily
    summary, which has one row per calendar day.
    """
    prev = F.lag("order_date").over(Window.orderBy("order_date"))
    staged = daily.withColumn("_gap", F.datediff(F.col("order_date"), prev) > 1)
    return _check_rows(
        staged,
        [
            ("revenue_present", F.col("total_revenue").isNull(), "error"),
            ("revenue_positive", F.col("total_revenue") <= 0, "error"),
            ("consecutive_dates", F.col("_gap"), "warning"),
        ],
    )


def check_customer_ltv(ltv: DataFrame) -> DataFrame:
    """Customer ids present and lifetime values positive (both errors)."""
    return _check_rows(
        ltv,
        [
            ("id_present", F.col("customer_id").isNull(), "error"),
            ("value_positive", F.col("lifetime_value").isNull() | (F.col("lifetime_value") <= 0), "error"),
        ],
    )


def check_products(perf: DataFrame) -> DataFrame:
    """Product ids present and revenue not negative (both errors)."""
    return _check_rows(
        perf,
        [
            ("id_present", F.col("product_id").isNull(), "error"),
            ("revenue_not_negative", F.col("total_revenue") < 0, "error"),
        ],
    )


def gate_rows(table_name: str, checks: DataFrame, table: DataFrame) -> DataFrame:
    """One gate row: the table passes when every error-severity check passed."""
    verdict = checks.agg(
        F.coalesce(F.bool_and(F.when(F.col("severity") == "error", F.col("passed"))), F.lit(True)).alias("passed")
    )
    rows = table.agg(F.count(F.lit(1)).alias("rows"))
    return verdict.crossJoin(rows).select(
        F.lit(table_name).alias("table_name"), "passed", F.col("rows").cast("bigint").alias("rows")
    )


def enforce_gate(gate: DataFrame) -> DataFrame:
    """Materialise the gate rows, then raise if any table failed; returns the rows."""
    rows = gate.collect()  # one row per gated table
    failed = [r["table_name"] for r in rows if not r["passed"]]
    result = gate.sparkSession.createDataFrame(rows, gate.schema)
    if failed:
        raise QualityGateError(f"quality gate failed for: {', '.join(sorted(failed))}")
    return result


# ---------------------------------------------------------------------------
# Profiling


def _metric_rows(df_one_row: DataFrame, entity: str) -> DataFrame:
    names = df_one_row.columns
    cast = df_one_row.select(*[F.col(c).cast("double").alias(c) for c in names])
    return _long(cast, names, "metric", "value").select(F.lit(entity).alias("entity"), "metric", "value")


def _null_cells(df: DataFrame) -> Column:
    total = F.lit(0)
    for c in df.columns:
        total = total + F.col(f"`{c}`").isNull().cast("bigint")
    return F.sum(total)


def profile_customers(customers: DataFrame) -> DataFrame:
    agg = customers.agg(
        F.count(F.lit(1)).alias("rows"),
        _null_cells(customers).alias("null_cells"),
        F.count_if(F.col("is_active") == F.lit(True)).alias("active"),
        F.min(epoch_seconds("signup_date")).alias("signup_min"),
        F.max(epoch_seconds("signup_date")).alias("signup_max"),
    )
    return _metric_rows(agg, "customers")


def profile_products(products: DataFrame) -> DataFrame:
    agg = products.agg(
        F.count(F.lit(1)).alias("rows"),
        _null_cells(products).alias("null_cells"),
        F.count_distinct("category").alias("categories"),
        F.min("current_price").alias("price_min"),
        F.max("current_price").alias("price_max"),
    )
    return _metric_rows(agg, "products")


def _value_counts(df: DataFrame, column: str, entity: str, prefix: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .select(F.lit(entity).alias("entity"), F.concat(F.lit(prefix), F.col(column)).alias("metric"), "value")
    )


def profile_orders(orders: DataFrame) -> DataFrame:
    agg = orders.agg(
        F.count(F.lit(1)).alias("rows"),
        _null_cells(orders).alias("null_cells"),
        money_sum("total_amount").alias("revenue"),
        money_mean("total_amount").alias("mean_order_value"),
        F.min(epoch_seconds("order_date")).alias("date_min"),
        F.max(epoch_seconds("order_date")).alias("date_max"),
    )
    return _metric_rows(agg, "orders").unionByName(_value_counts(orders, "status", "orders", "status_"))


def profile_events(events: DataFrame) -> DataFrame:
    agg = events.agg(
        F.count(F.lit(1)).alias("rows"),
        _null_cells(events).alias("null_cells"),
        F.count_if(F.col("is_anonymous") == F.lit(True)).alias("anonymous"),
    )
    return _metric_rows(agg, "events").unionByName(_value_counts(events, "event_type", "events", "type_"))
