"""Constraint counts agree with the violating rows and with a hand count on built rows."""

from __future__ import annotations

from ledgerline.operators import quality
from ledgerline.plans import reports as R
from ledgerline.sources import tables as tb


def _counts(df):
    return {(r["table_name"], r["rule"], r["column_name"]): r["violations"] for r in df.collect()}


def test_counts_match_violating_rows(spark, sf001):
    tables = {n: tb.read(spark, sf001, n) for n in tb.SOURCE_TABLES}
    fast = _counts(R.constraint_violations(spark, sf001))
    rows = _counts(quality.violation_counts(quality.violations(tables)))
    assert fast == rows and fast


def test_built_rows(spark):
    # Made-up rows: a repeated key, a null, an unknown channel and a dangling customer.
    cust = spark.createDataFrame([("c1", "retail"), ("c2", "vip")], "customer_id string, segment string")
    tx = spark.createDataFrame(
        [("t1", "c1", "wire"), ("t1", "c1", "wire"), ("t2", None, "pos"), ("t3", "c9", "fax")],
        "transaction_id string, customer_id string, channel string",
    )
    got = _counts(quality.violation_counts_by_table({"bank_customers": cust, "bank_transactions": tx}))
    assert got == {
        ("bank_customers", "allowed_value", "segment"): 1,
        ("bank_transactions", "duplicate_key", "transaction_id"): 2,
        ("bank_transactions", "not_null", "customer_id"): 1,
        ("bank_transactions", "allowed_value", "channel"): 1,
        ("bank_transactions", "foreign_key", "customer_id"): 1,
    }
