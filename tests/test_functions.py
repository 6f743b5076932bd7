"""Column helpers: time parsing, rounding, elapsed days, ranks and quantiles."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.functions import (
    elapsed_days_floor,
    elapsed_days_trunc,
    parse_time,
    round_half_away,
    round_half_even,
)
from shopflow.operators.ranking import exact_quantiles, with_average_rank

TIME_CASES = [
    ("2025-01-15", dt.datetime(2025, 1, 15)),
    ("  2025-01-15 14:30:00 ", dt.datetime(2025, 1, 15, 14, 30)),
    ("2025-01-15T14:30:00.123456", dt.datetime(2025, 1, 15, 14, 30, 0, 123456)),
    ("2025-01-15T14:30:00Z", dt.datetime(2025, 1, 15, 14, 30)),
    ("2025-01-15T01:30:00+02:00", dt.datetime(2025, 1, 14, 23, 30)),
    ("2025-01-15T23:30:00-02:30", dt.datetime(2025, 1, 16, 2, 0)),
    ("01/27/2025 10:00:00", dt.datetime(2025, 1, 27, 10)),
    ("\t2025-01-15\n", dt.datetime(2025, 1, 15)),
    ("not-a-date", None),
    ("N/A", None),
    ("", None),
    ("0000-00-00 00:00:00", None),
    ("2025-02-30", None),
    ("2025-01-15 14:30", None),
    ("01/27/2025", None),
    (None, None),
]


def test_parse_time(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TIME_CASES)], "i int, s string")
    got = {r["i"]: r["t"] for r in df.select("i", parse_time("s").alias("t")).collect()}
    for i, (raw, want) in enumerate(TIME_CASES):
        assert got[i] == want, raw


def test_parse_time_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.range(1).select(parse_time(F.lit("2025-06-01T10:00:00+02:00")).alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["t"] == dt.datetime(2025, 6, 1, 8, 0)


def test_rounding_rules(spark):
    row = spark.range(1).select(
        round_half_even(F.lit(0.125)).alias("even"),
        round_half_away(F.lit(0.125)).alias("away"),
        round_half_away(F.lit(-0.125)).alias("neg"),
        round_half_away(F.lit(-0.001)).alias("zero"),
        round_half_away(F.lit(2.5), 0).alias("whole"),
    ).first()
    assert row["even"] == 0.12
    assert row["away"] == 0.13
    assert row["neg"] == -0.13
    assert row["zero"] == 0.0 and str(row["zero"]) == "0.0"
    assert row["whole"] == 3.0


def _ts(text: str):
    return F.lit(text).cast("timestamp_ntz")


def test_elapsed_days(spark):
    ts = _ts
    row = spark.range(1).select(
        elapsed_days_floor(ts("2025-01-01 23:00:00"), ts("2025-01-02 01:00:00")).alias("short"),
        elapsed_days_floor(ts("2026-01-01 12:00:00"), ts("2026-01-01 00:00:00")).alias("future"),
        elapsed_days_trunc(ts("2026-01-01 12:00:00"), ts("2026-01-01 00:00:00")).alias("trunc"),
        elapsed_days_floor(ts("2025-01-01 00:00:00"), ts("2025-01-03 00:00:00")).alias("two"),
    ).first()
    assert (row["short"], row["future"], row["trunc"], row["two"]) == (0, -1, 0, 2)


def test_average_rank_ties(spark):
    df = spark.createDataFrame([("a", 30.0), ("b", 20.0), ("c", 20.0), ("d", 10.0), ("e", None)], "k string, v double")
    got = {r["k"]: r["r"] for r in with_average_rank(df, "v", "r", ranges=3).collect()}
    assert got == {"a": 1.0, "b": 2.5, "c": 2.5, "d": 4.0, "e": None}


def test_average_rank_matches_brute_force(spark):
    rng = random.Random(7)
    values = [float(rng.randint(0, 40)) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r["i"]: r["r"] for r in with_average_rank(df, "v", "r", ranges=7).collect()}
    for i, v in enumerate(values):
        greater = sum(1 for x in values if x > v)
        equal = sum(1 for x in values if x == v)
        assert got[i] == greater + (equal + 1) / 2


@pytest.mark.parametrize("ranges", [1, 4])
def test_exact_quantiles_match_numpy(spark, ranges):
    rng = random.Random(11)
    values = [float(rng.randint(-50, 200)) for _ in range(333)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
    got = {r["p"]: r["q"] for r in exact_quantiles(df, "v", probs, ranges=ranges).collect()}
    present = np.array([v for v in values if v is not None])
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(present, p)))


def test_impossible_clock_times_and_offsets_are_null(spark):
    texts = ["2025-01-01 10:00:60", "2025-01-01 24:00:00", "2025-01-01 10:60:00", "2025-01-01T10:00:00+99:99"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_time("t").alias("t")).collect()
    assert [r.t for r in rows] == [None] * 4
