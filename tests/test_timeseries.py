"""Day-split window operators against brute force on rows with ties and a busy key."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import timeseries as ts

UTC = dt.timezone.utc


def _rows(n=600, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = []
    for i in range(n):
        key = "busy" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        t = base + dt.timedelta(seconds=rnd.randrange(0, 90 * 86400, 3600))
        rows.append((f"id{i:04d}", key, t, float(rnd.randint(-50, 50))))
    # Exact boundaries: a row at t, one at exactly t - 7 days and one just before.
    t0 = base + dt.timedelta(days=40, hours=5)
    rows += [("edge0", "edge", t0, 1.0), ("edge1", "edge", t0 - dt.timedelta(days=7), 2.0),
             ("edge2", "edge", t0 - dt.timedelta(days=7, microseconds=1), 4.0), ("edge3", "edge", t0, 8.0)]
    return rows


SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("k", T.StringType()),
                       T.StructField("ts", T.TimestampType()), T.StructField("v", T.DoubleType())])


@pytest.mark.parametrize("split", [True, False])
def test_range_totals_matches_brute_force(spark, split):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    q = df.select(F.col("id").alias("qid"), "k", "ts")
    out = ts.range_totals(q, df, ["k"], 7, {"s": F.col("v"), "c": F.lit(1)}, split=split)
    got = {r["qid"]: (r["s"], r["c"]) for r in out.collect()}
    for i, k, t, _ in rows:
        inside = [v for (_, k2, t2, v) in rows if k2 == k and t - dt.timedelta(days=7) <= t2 <= t]
        assert got[i] == (sum(inside), len(inside)), i
    assert got["edge0"] == (1.0 + 2.0 + 8.0, 3)


@pytest.mark.parametrize("split", [True, False])
def test_running_totals_matches_brute_force(spark, split):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["id"]: r["n"] for r in ts.running_totals(df, ["k"], ["ts", "id"], {"n": F.lit(1)}, split=split).collect()}
    for i, k, t, _ in rows:
        assert got[i] == sum(1 for (i2, k2, t2, _) in rows if k2 == k and (t2, i2) <= (t, i))


@pytest.mark.parametrize("split", [True, False])
def test_latest_before_matches_brute_force(spark, split):
    rows = _rows()
    events = spark.createDataFrame(rows[::3], SCHEMA)
    queries = spark.createDataFrame(rows, SCHEMA).select(F.col("id").alias("qid"), "k", "ts")
    got = {r["qid"]: r["eid"] for r in ts.latest_before(queries, events, ["k"], {"eid": F.col("id")}, split=split).collect()}
    evs = rows[::3]
    for i, k, t, _ in rows:
        cands = [(t2, i2) for (i2, k2, t2, _) in evs if k2 == k and t2 <= t]
        assert got[i] == (max(cands)[1] if cands else None), i


@pytest.mark.parametrize("split", [True, False])
def test_latest_before_by_rank(spark, split):
    rows = [("q1", "k", dt.datetime(2025, 1, 5, tzinfo=UTC)), ("q2", "k", dt.datetime(2025, 1, 1, tzinfo=UTC))]
    ev = [("e1", "k", dt.datetime(2025, 1, 2, tzinfo=UTC), 30.0), ("e2", "k", dt.datetime(2025, 1, 4, tzinfo=UTC), 10.0),
          ("e0", "k", dt.datetime(2024, 12, 1, tzinfo=UTC), 5.0)]
    q = spark.createDataFrame(rows, "qid string, k string, ts timestamp")
    e = spark.createDataFrame(ev, SCHEMA)
    got = {r["qid"]: r["eid"] for r in ts.latest_before(q, e, ["k"], {"eid": F.col("id")}, rank="v", split=split).collect()}
    # The greatest rank among events at or before the query wins, not the latest one.
    assert got == {"q1": "e1", "q2": "e0"}


@pytest.mark.parametrize("split", [True, False])
def test_range_totals_self_matches_brute_force(spark, split):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("id", "qid")
    out = ts.range_totals_self(df, ["k"], 7, {"s": F.col("v"), "c": F.lit(1)}, split=split)
    got = {r["qid"]: (r["s"], r["c"]) for r in out.collect()}
    for i, k, t, _ in rows:
        inside = [v for (_, k2, t2, v) in rows if k2 == k and t - dt.timedelta(days=7) <= t2 <= t]
        assert got[i] == (sum(inside), len(inside)), i


def _shuffles(df) -> int:
    """How often the plan deals rows out by a key."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(")


def test_range_totals_shuffle_rows_once(spark):
    df = spark.createDataFrame(_rows(50), SCHEMA).withColumnRenamed("id", "qid")
    # One for the rows, and three for the small table of blocks.
    assert _shuffles(ts.range_totals_self(df, ["k"], 7, {"s": F.col("v")})) <= 4
    assert _shuffles(ts.range_totals(df.drop("v"), df, ["k"], 7, {"s": F.col("v")})) <= 4


@pytest.mark.parametrize("split", [True, False])
def test_rows_without_a_key_form_one_series(spark, split):
    t0 = dt.datetime(2025, 1, 31, tzinfo=UTC)
    df = spark.createDataFrame([(f"r{i}", None, t0 + dt.timedelta(days=i), 1.0) for i in range(5)], SCHEMA)
    out = ts.range_totals_self(df, ["k"], 3, {"s": F.col("v")}, split=split)
    assert {r["id"]: r["s"] for r in out.collect()} == {"r0": 1, "r1": 2, "r2": 3, "r3": 4, "r4": 4}


def test_range_totals_carry_nothing_between_blocks(spark):
    """Rows are shuffled once, and totals reach over the ends of several blocks."""
    start = dt.datetime(2025, 1, 1, tzinfo=UTC)
    df = spark.createDataFrame([(f"id{i}", "a", start + dt.timedelta(days=20 * i), 1.0) for i in range(20)], SCHEMA)
    totals = lambda: ts.range_totals_self(df, ["k"], 200, {"s": F.col("v")})
    assert {r["id"]: r["s"] for r in totals().collect()} == {f"id{i}": min(i + 1, 11) for i in range(20)}
    assert _shuffles(totals()) == _shuffles(ts.range_totals(df.drop("v"), df, ["k"], 200, {"s": F.col("v")})) == 1
