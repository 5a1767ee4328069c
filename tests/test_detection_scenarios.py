"""Every detection rule on invented customers, with firing and non-firing triggers."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest

from ledgerline.functions.hashing import hmac_hex
from ledgerline.plans import detection as D
from tests.scenario_data import TRIGGER_AT, Bank, at_age

SECRET = "test-secret"


def _grocery(bank, cid, ages=(25, 15, 8, 6, 3)):
    for a in ages:
        bank.tx(cid, a, "-40.00")


def _saving_steadily(b, c):
    for age in (165, 135, 105, 75, 45, 15):
        b.tx(c, age, "3000", "salary_income", "wire", "Datore Tre")
    for age in (163, 133, 103, 73, 43, 13):
        b.tx(c, age, "-850", "utilities", "sepa_dd", "Energia")
    for age, amt in ((160, "-680"), (130, "-600"), (100, "-650"), (70, "-500"), (38, "-350"), (5, "-50"), (0, "-0.10")):
        b.tx(c, age, amt)
    for age, amt in ((157, "-420"), (96, "-400")):
        b.tx(c, age, amt, "restaurant_cafe")
    for age in (153, 122, 92):
        b.tx(c, age, "-800", "transport")
    b.tx(c, 65, "-450", "transport")
    b.tx(c, 126, "-430", "ecommerce", "online")


@pytest.fixture(scope="module")
def world(tmp_path_factory, sf0001):
    b = Bank(sf0001)
    w = {}
    # Counterpart amount shifts: a supplier paid about 500 every month.
    c = b.customer()
    for age, amt in zip((240, 210, 180, 150, 120, 90), ("-490", "-505", "-495", "-510", "-498", "-502")):
        b.tx(c, age, amt, "b2b_transfer", "wire", "Fornitore Uno")
    for age, amt in ((25, "-60"), (15, "-55"), (8, "-70")):
        b.tx(c, age, amt)
    w["i01"] = b.live_tx(c, "-650", "b2b_transfer", "wire", "Fornitore Uno")
    w["i02"] = b.live_tx(c, "-350", "b2b_transfer", "wire", "Fornitore Uno")
    w["i0x_none"] = b.live_tx(c, "-500", "b2b_transfer", "wire", "Fornitore Uno")
    w["i0x_refund"] = b.live_tx(c, "650", "b2b_transfer", "wire", "Fornitore Uno")
    # Salary credits of about 2000.
    c = b.customer()
    for age, amt in zip((240, 210, 180, 150, 120, 90), ("1980", "2020", "1995", "2010", "1990", "2005")):
        b.tx(c, age, amt, "salary_income", "wire", "Datore Spa")
    for age, amt in ((20, "-65"), (12, "-50"), (5, "-75")):
        b.tx(c, age, amt)
    w["i03"] = b.live_tx(c, "2600", "salary_income", "wire", "Datore Spa")
    w["i04"] = b.live_tx(c, "1400", "salary_income", "wire", "Datore Spa")
    # Unusual expense: largest expense of 90 days is 200.
    c = b.customer()
    for age, amt, cat in ((75, "-80", "grocery"), (60, "-50", "grocery"), (50, "-90", "grocery"), (20, "-75", "grocery"),
                          (68, "-120", "dining"), (10, "-100", "dining"), (40, "-150", "electronics"), (35, "-200", "electronics")):
        b.tx(c, age, amt, cat)
    w["i18"] = b.live_tx(c, "-350", "electronics")
    w["i18_edge"] = b.live_tx(c, "-300", "electronics")
    w["i18_above"] = b.live_tx(c, "-300.01", "electronics")
    # Card near its limit and running out.
    c = b.customer()
    w["card_hot"] = b.card(c, "2000.00", "1700.00")
    w["card_edge"] = b.card(c, "2000.00", "1600.00")
    b.card(c, "2000.00", "1900.00", status="blocked")
    for age, amt, cat in ((25, "-60", "grocery"), (20, "-55", "grocery"), (15, "-70", "grocery"), (10, "-50", "grocery"),
                          (8, "-65", "grocery"), (6, "-140", "shopping"), (2, "-150", "shopping"), (4, "-130", "dining"), (1, "-140", "dining")):
        b.tx(c, age, amt, cat)
    w["i16"] = b.live_tx(c, "-20", "grocery")
    # Category spend increase and share of income.
    c = b.customer()
    for age, amt in ((80, "-65"), (72, "-70"), (65, "-60"), (55, "-68"), (45, "-72"), (35, "-60"), (20, "-95"), (10, "-100")):
        b.tx(c, age, amt)
    w["i07"] = b.live_tx(c, "-195", "grocery")
    c = b.customer()
    b.tx(c, 25, "2000", "salary_income", "wire", "Datore Due")
    for age, amt in ((20, "-200"), (12, "-150"), (11, "-50"), (10, "-50")):
        b.tx(c, age, amt, "dining")
    w["i12"] = b.live_tx(c, "-250", "dining")
    # A new subscription and a subscription price rise.
    c = b.customer()
    # Three payments in three calendar months (March, April, May).
    for age in (62, 31, 2):
        b.tx(c, age, "-14.99", "subscriptions", "sepa_dd", "Streaming Uno")
    b.tx(c, 22, "-55")
    b.tx(c, 10, "-60")
    w["i13"] = b.live_tx(c, "-14.99", "subscriptions", "sepa_dd", "Streaming Uno")
    c = b.customer()
    for age in (240, 210, 180, 150, 120, 90):
        b.tx(c, age, "-9.99", "subscriptions", "sepa_dd", "Musica Due")
    b.tx(c, 18, "-58")
    b.tx(c, 7, "-62")
    w["i14"] = b.live_tx(c, "-12.99", "subscriptions", "sepa_dd", "Musica Due")
    # Small businesses with a heavily used credit line.
    c = b.customer(segment="pmi")
    b.loan(c, "78.00", 0)
    _grocery(b, c)
    w["p02a"] = b.live_tx(c, "-5500", "b2b_transfer", "wire", "Fornitore Tre")
    c = b.customer(segment="pmi")
    b.loan(c, "82.00", 3)
    _grocery(b, c)
    w["p02b"] = b.live_tx(c, "-2100", "b2b_transfer", "wire", "Fornitore Quattro")
    c = b.customer(segment="retail")
    b.loan(c, "90.00", 0)
    _grocery(b, c)
    w["p02_retail"] = b.live_tx(c, "-100", "b2b_transfer", "wire", "Fornitore Cinque")
    # Wires that normally start in the app: four app-started wires, then one outside.
    for name, pairs in (("p05", 4), ("p05_three", 3)):
        c = b.customer()
        for age, amt in ((20, "-60"), (15, "-55"), (10, "-70"), (8, "-50"), (5, "-65")):
            b.tx(c, age, amt)
        for i in range(pairs):
            t = at_age(12 - i * 2)
            b.app(c, t, "bonifici/conferma", event_type="tap")
            b.tx(c, 12 - i * 2, "-100", "p2p_transfer", "wire", "Amico", seconds=5)
        b.app(c, TRIGGER_AT - dt.timedelta(seconds=60), "conti/saldo")
        w[name] = b.live_tx(c, "-1200", "p2p_transfer", "wire", "Sconosciuto")
    # Early churn: only essential features, ignored pushes, a much shorter session.
    c = b.customer(streak=4, session_mean=320)
    _grocery(b, c)
    for age, dur in ((42, 380), (35, 340), (22, 310), (12, 185), (9, 170), (6, 175), (3, 190)):
        b.app(c, at_age(age), "conti/saldo", "essential", dur)
    w["p03"] = b.app(c, TRIGGER_AT, "conti/saldo", "essential", 175)
    # Saving steadily for a house while browsing mortgage screens.
    c = b.customer()
    _saving_steadily(b, c)
    b.app(c, at_age(5), "mutui/simulazione", "commercial")
    b.app(c, at_age(2), "mutui/simulazione", "commercial")
    w["p01"] = b.app(c, TRIGGER_AT, "conti/saldo", "essential")
    w["p01_customer"] = c
    # The same savings while browsing investment screens, without and with investments.
    for name, invested in (("p04", False), ("p04_invested", True)):
        c = b.customer(has_investments=invested)
        _saving_steadily(b, c)
        b.app(c, at_age(5), "investimenti/fondi", "commercial")
        w[name] = b.app(c, TRIGGER_AT, "conti/saldo", "essential")
    # A cold customer never fires, however large the expense.
    c = b.customer()
    b.tx(c, 10, "-10")
    w["cold"] = b.live_tx(c, "-5000", "electronics")
    folder = b.write(str(tmp_path_factory.mktemp("bank")))
    w["dir"] = folder
    return w


def codes(df, id_col="transaction_id"):
    out: dict[str, set[str]] = {}
    for r in df.collect():
        out.setdefault(r[id_col], set()).add(r["code"])
    return out


def tok(text: str) -> str:
    return hmac_hex(text, SECRET)


def test_counterpart_amount_shift(spark, world):
    got = codes(D.counterpart_amount_shift(spark, world["dir"]))
    assert got[world["i01"]] == {f"I-01:{tok('Fornitore Uno')}"}
    assert got[world["i02"]] == {f"I-02:{tok('Fornitore Uno')}"}
    assert got[world["i03"]] == {f"I-03:{tok('Datore Spa')}"}
    assert got[world["i04"]] == {f"I-04:{tok('Datore Spa')}"}
    assert world["i0x_none"] not in got and world["i0x_refund"] not in got


def test_unusual_expense(spark, world):
    got = codes(D.unusual_expense(spark, world["dir"]))
    assert got.get(world["i18"]) == {"I-18"}
    assert world["i18_edge"] not in got
    assert got.get(world["i18_above"]) == {"I-18"}
    assert world["cold"] not in got


def test_card_rules(spark, world):
    high = codes(D.card_limit_high(spark, world["dir"]))
    assert high[world["i16"]] == {f"I-16:{world['card_hot']}"}
    exhaust = codes(D.card_exhaustion(spark, world["dir"]))
    assert f"I-17:{world['card_hot']}:3d" in exhaust[world["i16"]]


def test_category_rules(spark, world):
    inc = codes(D.category_spend_increase(spark, world["dir"]))
    assert "I-07:grocery" in inc[world["i07"]]
    share = codes(D.category_income_share(spark, world["dir"]))
    assert share[world["i12"]] == {"I-12:dining:35pct"}


def test_subscription_rules(spark, world):
    new = codes(D.new_subscription(spark, world["dir"]))
    assert new[world["i13"]] == {f"I-13:{tok('Streaming Uno')}"}
    assert world["i14"] not in new
    rise = codes(D.subscription_price_rise(spark, world["dir"]))
    assert rise[world["i14"]] == {f"I-14:{tok('Musica Due')}"}


def test_business_stress(spark, world):
    got = codes(D.business_stress(spark, world["dir"]))
    assert got[world["p02a"]] == {"P-02-PHASE1"}
    assert got[world["p02b"]] == {"P-02-PHASE2"}
    assert world["p02_retail"] not in got


def test_anomalous_wire(spark, world):
    got = codes(D.anomalous_wire(spark, world["dir"]))
    assert got.get(world["p05"]) == {"P-05"}
    assert world["p05_three"] not in got


def test_pre_churn(spark, world):
    got = codes(D.pre_churn(spark, world["dir"]), "event_id")
    assert got.get(world["p03"]) == {"P-03-PHASE1"}


def test_real_estate_intent(spark, world):
    got = codes(D.real_estate_intent(spark, world["dir"]), "event_id")
    assert got.get(world["p01"]) == {"P-01"}


def test_investment_opportunity(spark, world):
    got = codes(D.investment_opportunity(spark, world["dir"]), "event_id")
    assert got.get(world["p04"]) == {"P-04"}
    assert not {world["p01"], world["p04_invested"]} & set(got)


def test_p01_baseline_figures(spark, world):
    from ledgerline.plans import baselines as B

    row = [r for r in B.baseline_refresh(spark, world["dir"]).collect() if r["customer_id"] == world["p01_customer"]][0]
    assert row["w365_count"] == 26
    assert row["w180_monthly_slope"] == pytest.approx(416.84)
    assert row["w90_monthly_slope"] == pytest.approx(449.95)
    assert float(row["monthly_income"]) == 3000.0
    assert float(row["w90_min"]) == -850.0
    assert row["w30_count"] == 4 and float(row["w30_sum"]) == pytest.approx(2099.90)


def test_messages_carry_codes_and_profile(spark, world):
    from ledgerline.operators import publish

    messages = D.enriched_messages(spark, world["dir"])
    folder = f"{world['dir']}/messages-{uuid.uuid4().hex}"
    publish.write_messages(messages.select("key", "value"), folder)
    sent = {v["eventId"]: (r["key"], v) for r in spark.read.json(folder).collect() for v in [json.loads(r["value"])]}
    key, value = sent[world["p01"]]
    assert key == value["customerId"] == world["p01_customer"]
    assert value["detectedPatterns"] == ["P-01"]
    profile = value["profileSnapshot"]
    assert (profile["activePattern"], profile["isColdStart"], profile["w180MonthlySlope"]) == ("ordinary", 0, pytest.approx(416.84))
    assert sent[world["cold"]][1]["detectedPatterns"] == []
    assert f"I-01:{tok('Fornitore Uno')}" in sent[world["i01"]][1]["detectedPatterns"]


def test_event_detection_collects_all_codes(spark, world):
    rows = {r["event_id"]: r for r in D.event_detection(spark, world["dir"]).collect()}
    assert f"I-01:{tok('Fornitore Uno')}" in rows[world["i01"]]["detected_patterns"]
    assert rows[world["p03"]]["detected_patterns"] == ["P-03-PHASE1"]
    assert rows[world["cold"]]["detected_patterns"] == []
    assert os.path.isdir(world["dir"])


def test_rule_quality_counts_customers_once(spark):
    """Invented codes and labels: one right, one wrong, one missed, one unknown customer, one code that never fires."""
    codes = [("a", "P-01"), ("a", "P-01"), ("b", "P-01"), ("x", "P-01"), ("b", "P-04"), ("b", "I-18")]
    labels = [("a", "real_estate"), ("b", "ordinary"), ("c", "real_estate"), ("d", "pre_churn")]
    got = D.rule_quality(spark.createDataFrame(codes, "customer_id string, code string"), spark.createDataFrame(labels, "customer_id string, pattern_type string"))
    assert {r["code"]: tuple(r)[2:] for r in got.collect()} == {
        "P-01": (2, 2, 1, 0.5, 0.5),
        "P-02-PHASE1": (0, 0, 0, None, None),
        "P-02-PHASE2": (0, 0, 0, None, None),
        "P-03-PHASE1": (0, 1, 0, None, 0.0),
        "P-04": (1, 0, 0, 0.0, None),
    }
