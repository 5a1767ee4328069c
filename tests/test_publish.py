"""Published baseline messages round-trip to the flat baseline figures."""

from __future__ import annotations

import json

from ledgerline.plans import baselines as B


def test_messages_match_baseline(spark, sf0001):
    flat = {r["customer_id"]: r for r in B.baseline_refresh(spark, sf0001).collect()}
    msgs = B.baseline_messages(spark, sf0001).collect()
    assert {m["key"] for m in msgs} == set(flat)
    for m in msgs:
        v = json.loads(m["value"])
        f = flat[m["key"]]
        assert v["customerId"] == m["key"] and isinstance(v["computedAt"], str)
        assert v["isColdStart"] == f["is_cold_start"]
        assert float(v["w30SumAmt"]) == float(f["w30_sum"]) and v["w30Count"] == f["w30_count"]
        assert float(v["w90MinAmt"]) == float(f["w90_min"]) and v["w365Count"] == f["w365_count"]
        assert v["w90MonthlySlope"] == f["w90_monthly_slope"] and v["w180MonthlySlope"] == f["w180_monthly_slope"]
        assert float(v["estimatedMonthlyIncome"]) == float(f["monthly_income"])
        assert len(v["counterparts"]) == f["profiles_n"]
        assert sum(1 for p in v["counterparts"].values() if p["is_recurring"]) == f["recurring_n"]
        assert all("w30AvgAmt" in v and k in v for k in ("w30StdDev", "merchantCatAmounts30d", "distinctCounterparts30d"))


def test_read_back_equals_baseline(spark, sf0001):
    flat = {r["customer_id"]: r for r in B.baseline_refresh(spark, sf0001).collect()}
    back = B.read_back_baselines(spark, sf0001).collect()
    assert [r["customerId"] for r in back] == sorted(flat)[:10]
    for r in back:
        f = flat[r["customerId"]]
        assert (r["w30SumAmt"], r["w30Count"], r["w90MinAmt"], r["w365Count"]) == (f["w30_sum"], f["w30_count"], f["w90_min"], f["w365_count"])
        assert r["n_counterparts"] == f["profiles_n"]
