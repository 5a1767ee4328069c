"""The replay of payment rules, and the one pass that judges events by all rules together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from ledgerline.plans import detection as D

TX = "transaction_id string, customer_id string, amount decimal(15,2), merchant_category string, channel string, counterpart string, transaction_date timestamp"
APPS = "event_id string, customer_id string, event_timestamp timestamp"


def test_one_pass_gives_the_codes_of_every_single_rule(spark, sf0001):
    ix = D.Inputs(spark, sf0001, materialize=True)
    want = {tuple(r) for rule in (*D.TX_RULES, *D.APP_RULES) for r in rule(ix).collect()}
    events = D.event_detection(spark, sf0001)
    rows = events.select("event_id", "customer_id", F.explode("detected_patterns")).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) > 0


def payment(k, day, amount, category="subscriptions", counterpart="Gym"):
    at = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    return (f"t{k:02}", "c", amount, category, "sepa_dd", counterpart, at)
