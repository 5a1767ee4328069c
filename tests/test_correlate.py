"""Interval correlation around midnight."""

from __future__ import annotations

import datetime as dt

from ledgerline.operators import joins as jn

MIDNIGHT = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)


def test_correlation_crosses_midnight_and_shuffles_once(spark):
    at = lambda s: MIDNIGHT + dt.timedelta(seconds=s)
    tx = spark.createDataFrame([("t1", "c", at(-2)), ("t2", "c", at(60)), ("t3", None, at(0))], "transaction_id string, customer_id string, transaction_date timestamp")
    apps = spark.createDataFrame([("e1", "c", at(3)), ("e2", "c", at(4)), ("e3", None, at(0))], "event_id string, customer_id string, event_timestamp timestamp")
    out = jn.correlate(tx, apps)
    got = {(r["transaction_id"], r["event_id"], r["kind"], r["gap_ms"]) for r in out.collect()}
    assert got == {("t1", "e1", "joined", 5000), ("t2", None, "txn_only", None), ("t3", None, "txn_only", None), (None, "e2", "app_only", None), (None, "e3", "app_only", None)}
    assert jn.correlate(tx, apps)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(") == 1
