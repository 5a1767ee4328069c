"""Edges that rounding, text order, time zones or a table's files must not move."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.stats import whole_quotient
from ledgerline.operators import features
from ledgerline.plans.changes import transaction_raw_log
from ledgerline.streaming.rollups import daily_state_rollup


def test_whole_quotient_does_not_round_up(spark):
    rows = [(Decimal("2999999.99"), Decimal("1000000.00"), 2), (Decimal("3000000.00"), Decimal("1000000.00"), 3), (Decimal("-0.01"), Decimal("5.00"), -1)]
    df = spark.createDataFrame(rows, "a decimal(15,2), b decimal(15,2), n long")
    assert all(r["got"] == r["n"] for r in df.select("n", whole_quotient(F.col("a"), F.col("b")).alias("got")).collect())


def test_app_origin_ends_at_exactly_thirty_seconds(spark):
    """Made-up wires 30 s and 30.0005 s after an app event."""
    start = dt.datetime(2025, 5, 1, 12, tzinfo=dt.timezone.utc)
    tx = [(k, k, "wire", Decimal("-5.00"), start + dt.timedelta(microseconds=us)) for k, us in (("at", 30_000_000), ("past", 30_000_500))]
    txs = spark.createDataFrame(tx, "transaction_id string, customer_id string, channel string, amount decimal(15,2), transaction_date timestamp")
    apps = spark.createDataFrame([(k, k, start) for k in ("at", "past")], "event_id string, customer_id string, event_timestamp timestamp")
    got = {r["transaction_id"]: r["from_app"] for r in features.wire_app_origin(txs, apps).collect()}
    assert got == {"at": True, "past": False}


def test_streak_takes_the_later_change_of_one_moment(spark):
    """Made-up CRM changes with equal times and positions 9 and 10."""
    at = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
    apps = spark.createDataFrame(
        [("e", "c", at + dt.timedelta(hours=1), "login", None)],
        "event_id string, customer_id string, event_timestamp timestamp, event_type string, is_push_opened boolean",
    )
    crm = spark.createDataFrame([("c", 1)], "customer_id string, push_ignore_streak int")
    ms = int(at.timestamp() * 1000)
    changes = spark.createDataFrame([("c", ms, 7, 9), ("c", ms, 8, 10)], "customer_id string, ts_ms long, push_ignore_streak int, lsn long")
    streak = features.push_ignore_streak(apps, crm, changes, F.lit("2025-06-01").cast("timestamp"))
    assert [r["push_ignore_streak"] for r in streak.collect()] == [8]


def test_raw_log_month_does_not_follow_the_session_zone(spark, sf001):
    months = lambda: sorted(tuple(r) for r in transaction_raw_log(spark, sf001, keep_days=60).select("transaction_id", "lsn", "month").collect())
    want = months()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert months() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_streams_read_tables_of_several_files(spark, sf0001, tmp_path):
    for name in ("bank_transactions", "change_log"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = lambda folder: sorted(map(str, daily_state_rollup(spark, folder).collect()))
    assert rows(str(tmp_path)) == rows(sf0001)
