"""Pattern and insight detection against the prior baseline and the live profile.

A trigger is a live transaction or app event. Every rule receives the
trigger joined with what it needs (baseline figures, counterpart profile,
rolling features, dimension state at the trigger's time) and returns rows
``(id, customer_id, code)``; one trigger may fire several codes. Customers
without a baseline, or whose baseline is a cold start, never fire.

Thresholds come from ``Settings``; comparisons that decide ties are done on
exact decimals (for instance ``100 * from_app >= 80 * wires``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.config import DEFAULTS, Settings
from ledgerline.functions.dates import utc_day
from ledgerline.functions.hashing import hmac_sha256
from ledgerline.functions.stats import whole_quotient

TX_OUT = ["transaction_id", "customer_id", "code"]
APP_OUT = ["event_id", "customer_id", "code"]


def dec(x: float) -> Column:
    return F.lit(Decimal(str(x)))


def gate(triggers: DataFrame, baseline: DataFrame, owner: str = "customer_id") -> DataFrame:
    """Keep triggers whose customer (or other ``owner``) has a warm baseline; attach the baseline columns."""
    return triggers.join(baseline, owner, "inner").filter(F.col("is_cold_start") == 0)


#: What a rule says about a row: a condition and the code that it gives, any number of them.
Codes = list[tuple[Column, Column]]


def codes_of(*rules: Codes) -> Column:
    """The codes of several rules on one wide row, as an array without gaps.

    All rules then share one pass over the triggers. A figure that is null
    (no profile, no wire, no history) fires nothing.
    """
    return F.array_compact(F.array(*[F.when(cond, code) for rule in rules for cond, code in rule]))


def _emit(df: DataFrame, codes: Codes, id_col: str = "transaction_id") -> DataFrame:
    return df.select(id_col, "customer_id", F.explode(codes_of(codes)).alias("code"))


def amount_shift_codes(settings: Settings = DEFAULTS) -> Codes:
    """I-01..I-04 from the relation's profile (``direction``, ``n``, ``avg_amount``)."""
    amt, avg = F.col("amount"), F.col("avg_amount")
    token = hmac_sha256("counterpart", settings.secret)
    known = F.col("n") >= settings.amount_shift_min_n
    out_ = known & (F.col("direction") == "OUTBOUND") & (amt < 0)
    in_ = known & (F.col("direction") == "INBOUND") & (amt > 0)
    hi, lo = dec(settings.amount_shift_high), dec(settings.amount_shift_low)
    return [
        (out_ & (F.abs(amt) > hi * F.abs(avg)), F.concat(F.lit("I-01:"), token)),
        (out_ & (F.abs(amt) < lo * F.abs(avg)), F.concat(F.lit("I-02:"), token)),
        (in_ & (amt > hi * avg), F.concat(F.lit("I-03:"), token)),
        (in_ & (amt < lo * avg), F.concat(F.lit("I-04:"), token)),
    ]


def new_subscription_codes(settings: Settings = DEFAULTS) -> Codes:
    """I-13 when a recurring relation was first seen within ``new_subscription_days``."""
    age = F.datediff(utc_day("transaction_date"), F.col("first_day"))
    cond = F.col("is_recurring") & (F.col("n") >= 3) & (age <= settings.new_subscription_days)
    return [(cond, F.concat(F.lit("I-13:"), hmac_sha256("counterpart", settings.secret)))]


def price_rise_codes(settings: Settings = DEFAULTS) -> Codes:
    """I-14 when a subscription payment is more than 15% above its usual amount."""
    cond = F.col("is_subscription") & (F.col("n") >= 3) & (
        F.abs(F.col("amount")) > dec(settings.subscription_rise_ratio) * F.abs(F.col("avg_amount"))
    )
    return [(cond, F.concat(F.lit("I-14:"), hmac_sha256("counterpart", settings.secret)))]


def not_excluded(settings: Settings) -> Column:
    return ~F.col("merchant_category").isin(*settings.excluded_categories)


def category_increase_codes(settings: Settings = DEFAULTS) -> Codes:
    """I-07:<category> from rolling ``amount_30d``/``count_30d`` and the baseline ``avg_ticket_90d``."""
    cond = (
        not_excluded(settings)
        & (F.col("count_30d") >= settings.category_increase_min_n)
        & F.col("avg_ticket_90d").isNotNull()
        & (F.col("amount_30d") > dec(settings.category_increase_ratio) * F.col("avg_ticket_90d"))
    )
    return [(cond, F.concat(F.lit("I-07:"), F.col("merchant_category")))]


def income_share_codes(settings: Settings = DEFAULTS) -> Codes:
    """I-12:<category>:<n>pct when the rolling category amount exceeds 30% of income."""
    a, i = F.col("amount_30d"), F.col("income_30d")
    share = F.lit(100) * dec(settings.category_income_share)
    cond = not_excluded(settings) & (a > 0) & (i > 0) & (a * F.lit(100) > share * i)
    pct = whole_quotient(a * F.lit(100), i)
    return [(cond, F.concat(F.lit("I-12:"), F.col("merchant_category"), F.lit(":"), pct.cast("string"), F.lit("pct")))]


def unusual_expense_codes(settings: Settings = DEFAULTS) -> Codes:
    """I-18 when an expense exceeds 1.5 times the largest expense of the last 90 days."""
    amt, mn = F.col("amount"), F.col("w90_min")
    return [((amt < 0) & (mn != 0) & (F.abs(amt) > dec(settings.unusual_expense_ratio) * F.abs(mn)), F.lit("I-18"))]


def anomalous_wire_codes(settings: Settings = DEFAULTS) -> Codes:
    """P-05 for an outgoing wire outside the app by a customer whose wires start in the app."""
    cond = (
        (F.col("wires_30d") >= settings.wire_min_count)
        & (F.lit(100) * F.col("from_app_30d") >= F.lit(settings.wire_app_share_pct) * F.col("wires_30d"))
        & ~F.col("from_app")
    )
    return [(cond, F.lit("P-05"))]


def payment_codes(settings: Settings = DEFAULTS) -> Column:
    """Codes of every rule that judges a payment by baseline, relation, category and wire figures on its own row."""
    rules = (
        amount_shift_codes,
        new_subscription_codes,
        price_rise_codes,
        category_increase_codes,
        income_share_codes,
        unusual_expense_codes,
        anomalous_wire_codes,
    )
    return codes_of(*[rule(settings) for rule in rules])


def counterpart_amount_shift(tx: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return _emit(tx, amount_shift_codes(settings))


def new_subscription(tx: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return _emit(tx, new_subscription_codes(settings))


def subscription_price_rise(tx: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return _emit(tx, price_rise_codes(settings))


def category_spend_increase(tx: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return _emit(tx, category_increase_codes(settings))


def category_income_share(tx: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return _emit(tx, income_share_codes(settings))


def unusual_expense(tx: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return _emit(tx, unusual_expense_codes(settings))


def anomalous_wire(wires: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return _emit(wires, anomalous_wire_codes(settings))


def active_credit() -> Column:
    return (F.col("card_type") == "credit") & (F.col("status") == "active")


def card_limit_codes(settings: Settings = DEFAULTS) -> Codes:
    """I-16:<card_id> for each active credit card used above 80% of its limit."""
    lim, used = F.col("plafond_limit"), F.col("plafond_used")
    cond = active_credit() & (lim > 0) & (used > dec(settings.card_usage_ratio) * lim)
    return [(cond, F.concat(F.lit("I-16:"), F.col("card_id")))]


def card_exhaustion_codes(settings: Settings = DEFAULTS) -> Codes:
    """I-17:<card_id>:<n>d when the remaining limit lasts at most four days of ``spend_7d / 7``."""
    lim, used, s = F.col("plafond_limit"), F.col("plafond_used"), F.col("spend_7d")
    left = (lim - used) * F.lit(7)
    cond = active_credit() & lim.isNotNull() & (s > 0) & (left <= dec(settings.card_exhaustion_days) * s)
    return [(cond, F.concat(F.lit("I-17:"), F.col("card_id"), F.lit(":"), whole_quotient(left, s).cast("string"), F.lit("d")))]


def card_limit_high(cards_at: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return _emit(cards_at, card_limit_codes(settings))


def card_exhaustion(cards_at: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return _emit(cards_at, card_exhaustion_codes(settings))


def card_codes(cards_at: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Codes of both card rules from one pass over the cards of each trigger, with ``spend_7d``."""
    return _emit(cards_at, card_limit_codes(settings) + card_exhaustion_codes(settings))


def business_stress(loans_at: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """P-02-PHASE1/2 from active credit lines of small-business customers at the trigger."""
    line = (
        (F.col("segment") == "pmi")
        & (F.col("loan_type") == "credit_line")
        & (F.col("status") == "active")
        & (F.col("credit_line_usage_pct") >= dec(settings.credit_line_usage_pct))
    )
    arrears = F.col("days_past_due")
    return _emit(loans_at, [(line & (arrears == 0), F.lit("P-02-PHASE1")), (line & (arrears > 0), F.lit("P-02-PHASE2"))]).distinct()


def real_estate_codes() -> Codes:
    """P-01: sustained six-month savings, no mortgage, mortgage screens in the last 30 days."""
    return [(F.col("six_ok") & (F.col("has_mortgage") == F.lit(False)) & (F.col("mortgage_views_30d") >= 1), F.lit("P-01"))]


def investment_codes() -> Codes:
    """P-04: sustained three-month savings, no investments, investment screens in 30 days."""
    return [(F.col("three_ok") & (F.col("has_investments") == F.lit(False)) & (F.col("investment_views_30d") >= 1), F.lit("P-04"))]


def pre_churn_codes(settings: Settings = DEFAULTS) -> Codes:
    """P-03-PHASE1 when at least two of narrowing, ignored pushes and session drop hold."""
    sig = [
        F.coalesce(F.col("only_essential"), F.lit(False)),
        F.coalesce(F.col("push_ignore_streak") >= settings.push_streak_min, F.lit(False)),
        F.coalesce(F.col("drop_ratio") > settings.session_drop_min, F.lit(False)),
    ]
    n = sig[0].cast("int") + sig[1].cast("int") + sig[2].cast("int")
    return [(n >= 2, F.lit("P-03-PHASE1"))]


def app_codes(settings: Settings = DEFAULTS) -> Column:
    """Codes of every rule that judges an app event."""
    return codes_of(real_estate_codes(), investment_codes(), pre_churn_codes(settings))


def real_estate_intent(apps: DataFrame) -> DataFrame:
    return _emit(apps, real_estate_codes(), "event_id")


def investment_opportunity(apps: DataFrame) -> DataFrame:
    return _emit(apps, investment_codes(), "event_id")


def pre_churn(apps: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return _emit(apps, pre_churn_codes(settings), "event_id")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_codes(parts: list[DataFrame]) -> DataFrame:
    return _union(parts)
