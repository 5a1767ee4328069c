"""Jobs without a SQL statement against plain pandas versions at the smallest scale."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pandas as pd

from ledgerline.functions.hashing import hmac_hex
from ledgerline.plans import baselines as B
from ledgerline.plans import features as FT
from ledgerline.plans import reports as R
from ledgerline.streaming import rollups as SR

SECRET = "test-secret"


def _tx(sf0001):
    df = pd.read_parquet(os.path.join(sf0001, "bank_transactions.parquet")).drop_duplicates("transaction_id")
    df["ts"] = pd.to_datetime(df["transaction_date"], utc=True)
    df["day"] = df["ts"].dt.date
    return df


def test_mask_transactions(spark, sf0001):
    got = {r["transaction_id"]: r for r in R.mask_transactions(spark, sf0001).collect()}
    tx = _tx(sf0001)
    assert len(got) == len(tx)
    for row in tx.itertuples():
        g = got[row.transaction_id]
        want = None if row.counterpart is None else hmac_hex(row.counterpart, SECRET)
        assert g["counterpart_token"] == want
        assert "description" not in g and "pattern_phase" not in g and "counterpart" not in g


def test_weekly_and_monthly_trend(spark, sf0001):
    tx = _tx(sf0001)
    as_of = dt.date(2025, 5, 31)
    tx["age"] = tx["day"].map(lambda d: (as_of - d).days)
    weekly = {r["customer_id"]: r for r in B.weekly_trend(spark, sf0001).collect()}
    monthly = {r["customer_id"]: r for r in B.monthly_trend(spark, sf0001).collect()}
    for cid, g in tx[tx["age"] >= 0].groupby("customer_id"):
        def bucket(lo, hi):
            return sum((Decimal(str(a)) for a, age in zip(g["amount"], g["age"]) if lo <= age <= hi), Decimal("0"))

        weeks = [bucket(22, 30), bucket(15, 21), bucket(8, 14), bucket(0, 7)]
        months = [bucket(151, 180), bucket(121, 150), bucket(91, 120), bucket(61, 90), bucket(31, 60), bucket(0, 30)]
        assert list(weekly[cid]["weekly_sums"]) == weeks
        assert weekly[cid]["weekly_slope"] == weeks[-1] - weeks[0]
        assert list(monthly[cid]["m180_sums"]) == months
        xs = range(6)
        slope = sum((x - 2.5) * float(y) for x, y in zip(xs, months)) / 17.5
        assert abs(monthly[cid]["m180_slope"] - slope) <= 0.005 + 1e-9
        assert abs(monthly[cid]["m90_slope"] - float(months[-1] - months[-3]) / 2) <= 0.005 + 1e-9


def test_push_ignore_streak(spark, sf0001):
    ev = pd.read_parquet(os.path.join(sf0001, "app_events.parquet")).drop_duplicates("event_id")
    crm = pd.read_parquet(os.path.join(sf0001, "crm_profiles.parquet"))
    log = pd.read_parquet(os.path.join(sf0001, "change_log.parquet"))
    export = pd.Timestamp("2025-06-01", tz="UTC")
    marks = [(r.customer_id, export, int(r.push_ignore_streak), "0") for r in crm.itertuples()]
    seen = set()
    for r in log.itertuples():
        if not r.topic.endswith("crm_profiles") or r.msg_value is None:
            continue
        try:
            env = json.loads(r.msg_value)
        except ValueError:
            continue
        key = (r.msg_key, env["source"]["lsn"])
        if env.get("op") not in ("c", "u", "r") or key in seen:
            continue
        seen.add(key)
        a = env["after"]
        marks.append((a["customer_id"], pd.Timestamp(env["ts_ms"], unit="ms", tz="UTC"), int(a["push_ignore_streak"]), str(env["source"]["lsn"])))
    for r in ev.itertuples():
        if r.event_type == "push_open" or r.is_push_opened is True:
            marks.append((r.customer_id, pd.Timestamp(r.event_timestamp).tz_convert("UTC"), 0, r.event_id))
    got = {r["event_id"]: r["push_ignore_streak"] for r in FT.push_ignore_streak(spark, sf0001).collect()}
    for r in ev.itertuples():
        t = pd.Timestamp(r.event_timestamp).tz_convert("UTC")
        cands = [(mt, mid, v) for (c, mt, v, mid) in marks if c == r.customer_id and mt <= t]
        want = max(cands)[2] if cands else None
        assert got[r.event_id] == want, r.event_id


def test_counterpart_daily_rollup(spark, sf0001):
    got = {(r["customer_id"], r["counterpart_token"], r["day"]): r for r in SR.counterpart_daily_rollup(spark, sf0001).collect()}
    tx = _tx(sf0001)
    log = pd.read_parquet(os.path.join(sf0001, "change_log.parquet"))
    rows = [(r.customer_id, r.counterpart, Decimal(str(r.amount)), r.merchant_category, r.channel, r.ts, r.transaction_id) for r in tx.itertuples()]
    seen = set()
    for r in log.itertuples():
        if not r.topic.endswith(".transactions") or r.msg_value is None:
            continue
        try:
            env = json.loads(r.msg_value)
        except ValueError:
            continue
        key = (r.topic, r.msg_key, env["source"]["lsn"])
        if env.get("op") not in ("c", "u", "r") or key in seen:
            continue
        seen.add(key)
        a = env["after"]
        rows.append((a["customer_id"], a["counterpart"], Decimal(str(a["amount"])), a["merchant_category"], a["channel"], pd.Timestamp(a["transaction_date"]), a["transaction_id"]))
    want: dict = {}
    for c, cp, amt, cat, ch, ts, tid in rows:
        if cp is None or cp == "":
            continue
        k = (c, hmac_hex(cp, SECRET), ts.tz_convert("UTC").date())
        want.setdefault(k, []).append((amt, cat, ch, ts, tid))
    assert set(got) == set(want)
    for k, items in want.items():
        g = got[k]
        assert g["n"] == len(items) and g["sum_amount"] == sum(i[0] for i in items)
        last = max(items, key=lambda i: (i[3], i[4]))
        assert (g["last_category"], g["last_channel"]) == (last[1], last[2])
