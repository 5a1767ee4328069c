"""Rolling features of payments: right at the edges of their windows, and found without joins on payment ids."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.operators import features as ft

T0 = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
TX = "transaction_id string, customer_id string, merchant_category string, channel string, amount decimal(15,2), transaction_date timestamp"
APPS = "event_id string, customer_id string, event_timestamp timestamp"


def _payments(spark, rows):
    return spark.createDataFrame([(i, "c", kind, "wire", Decimal(amount), T0 + dt.timedelta(days=day)) for i, kind, amount, day in rows], TX)


def _shuffled_by_payment(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(f"hashpartitioning({name}#" in plan for name in ("transaction_id", "qid", "_qid"))


def test_category_totals_reach_back_over_blocks(spark):
    tx = _payments(spark, [("a", "food", "-1", 0), ("b", "food", "-2", 30), ("c", "fuel", "-4", 30), ("d", "food", "8", 31)])
    out = ft.category_rolling_30d(tx)
    assert {r["transaction_id"]: (r["amount_30d"], r["count_30d"]) for r in out.collect()} == {"a": (1, 1), "b": (3, 2), "c": (4, 1), "d": (10, 2)}
    assert not _shuffled_by_payment(out)


def test_wires_from_the_app(spark):
    tx = _payments(spark, [("a", "rent", "-1", 0), ("b", "rent", "-1", 29), ("c", "rent", "-1", 40)])
    seen = spark.createDataFrame([("e1", "c", T0 - dt.timedelta(seconds=30)), ("e2", "c", T0 + dt.timedelta(days=29, seconds=-31))], APPS)
    out = ft.wire_app_origin(tx, seen)
    got = {r["transaction_id"]: (r["wires_30d"], r["from_app_30d"], r["from_app"]) for r in out.collect()}
    assert got == {"a": (1, 1, True), "b": (2, 1, False), "c": (2, 0, False)}
    assert not _shuffled_by_payment(out)
