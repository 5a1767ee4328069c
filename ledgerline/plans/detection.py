"""Detection jobs: each rule over live triggers, and the combined enriched events.

Transaction triggers are the transactions created in the change log after the
export; app-event triggers are the app events from the export time on. Each
is compared with the baseline computed from the exported transactions as of
``AS_OF`` (before every trigger) and with rolling features over the full
history (exported plus live transactions), the trigger itself included.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULTS, Settings
from ledgerline.functions.dates import ts_lit, utc_day
from ledgerline.operators import baselines as bl
from ledgerline.operators import detection as dt_
from ledgerline.operators import dimensions as dm
from ledgerline.operators import features as ft
from ledgerline.operators import rollups
from ledgerline.operators import rules
from ledgerline.plans import changes as pc
from ledgerline.plans import inputs
from ledgerline.plans.features import apps as app_events
from ledgerline.plans.sqlfrag import round_div2
from ledgerline.session import ensure_checkpoint_dir, materialize
from ledgerline.sources import changes as ch
from ledgerline.sources import tables as tb

AS_OF = dt.date(2025, 5, 31)
APP_TRIGGERS_FROM = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
S = DEFAULTS.with_(as_of=AS_OF)
#: The longest window of the rolling features.
FEATURE_DAYS = 30
#: What the rolling features read of a transaction.
FEATURE_COLUMNS = ["transaction_id", "customer_id", "amount", "merchant_category", "channel", "transaction_date"]
#: Days of a customer's history that are looked up at once.
REACH_DAYS = 32


class Inputs:
    """Shared inputs of the rules of one job, each built once.

    Rules that read the same input then share one sub-plan, so Spark reuses
    its shuffles instead of recomputing them for every rule. With
    ``materialize`` every shared input is written once as a table under the
    cluster's checkpoint directory, which cuts the lineage of a job that runs
    all rules and lets a lost executor's work be read back instead of
    recomputed.
    """

    #: The column that tells which baseline a trigger is judged by.
    owner = "customer_id"

    def __init__(self, spark: SparkSession, data_dir: str, materialize: bool = False):
        self.spark, self.data_dir, self.materialize = spark, data_dir, materialize
        self._memo: dict[str, DataFrame] = {}
        if materialize:
            ensure_checkpoint_dir(spark)

    def get(self, name: str, build):
        if name not in self._memo:
            df = build()
            self._memo[name] = materialize(self.spark, df, f"detect-{name}") if self.materialize else df
        return self._memo[name]

    def baseline(self) -> DataFrame:
        return self.get("baseline", lambda: baseline(self.spark, self.data_dir))

    def changes(self) -> DataFrame:
        def build():
            # The row after the change is all that rules read of a message.
            parsed = inputs.parsed_changes(self.spark, self.data_dir).withColumn("env", F.struct("env.after"))
            return ch.distinct_changes(parsed.drop("msg_value", "kafka_partition", "kafka_offset", "tombstone", "domain"))

        return self.get("changes", build)

    def live(self) -> DataFrame:
        return self.get("live", lambda: ch.live_transactions(self.changes()))

    def tx_triggers(self) -> DataFrame:
        def build():
            live = self.live().select(*inputs.TX_COLUMNS, "ts_ms", F.timestamp_millis("ts_ms").alias("trigger_ts"))
            return dt_.gate(live, self.baseline())

        return self.get("tx_triggers", build)

    def history(self) -> DataFrame:
        """Each customer's transactions of the days that the rolling features of their triggers reach back to.

        One late trigger reaches back for its own customer only. In between two triggers of
        the same ``REACH_DAYS`` days, further days may be kept.
        """

        def build():
            live = self.live().select(*FEATURE_COLUMNS)
            day = utc_day("transaction_date")
            part = lambda d: F.floor(F.unix_date(d) / REACH_DAYS)
            first = F.date_sub(day, FEATURE_DAYS)
            asked = live.select("customer_id", first.alias("_first"), day.alias("_last"), F.explode(F.sequence(part(first), part(day))).alias("_part"))
            reached = asked.groupBy("customer_id", "_part").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
            booked = tb.read(self.spark, self.data_dir, tb.TRANSACTIONS, FEATURE_COLUMNS).withColumns({"_day": day, "_part": part(day)})
            same = [booked[c] == reached[c] for c in ("customer_id", "_part")]
            booked = booked.join(reached.hint("shuffle_hash"), [*same, F.col("_day").between(F.col("_first"), F.col("_last"))], "left_semi")
            return booked.select(*FEATURE_COLUMNS).unionByName(live).dropDuplicates(["transaction_id"])

        return self.get("history", build)

    def profiles(self) -> DataFrame:
        return self.get("profiles", lambda: pc._profiles(self.spark, self.data_dir, AS_OF))

    def events(self) -> DataFrame:
        return self.get("events", lambda: app_events(self.spark, self.data_dir))

    def app_triggers(self) -> DataFrame:
        def build():
            trig = self.events().filter(F.col("event_timestamp") >= ts_lit(APP_TRIGGERS_FROM))
            return dt_.gate(trig, self.baseline())

        return self.get("app_triggers", build)

    def tickets(self) -> DataFrame:
        """The usual ticket of each category, part of the baseline."""
        columns = ["customer_id", "amount", "merchant_category", "channel", "transaction_date"]
        near = inputs.together("customer_id", "merchant_category")
        return usual_tickets(inputs.history(self.spark, self.data_dir, columns, inputs.last_days(AS_OF, 90), near=near), AS_OF)

    def rolling(self) -> DataFrame:
        def build():
            return ft.category_rolling_30d(self.history(), queries=self.tx_triggers()).select("transaction_id", "amount_30d", "count_30d")

        return self.get("rolling", build)

    def spend(self) -> DataFrame:
        return ft.spend_7d(self.history(), queries=self.tx_triggers()).select("transaction_id", "spend_7d")

    def wire_origin(self) -> DataFrame:
        trig = ft.wires(self.tx_triggers())
        feats = ft.wire_app_origin(self.history(), self.events(), S, queries=trig)
        return feats.join(trig.select("transaction_id"), "transaction_id", "inner")


def _inputs(spark_or_inputs, data_dir: str | None = None) -> Inputs:
    return spark_or_inputs if isinstance(spark_or_inputs, Inputs) else Inputs(spark_or_inputs, data_dir)


def baseline(spark: SparkSession, data_dir: str, settings: Settings = S) -> DataFrame:
    """Baseline figures per customer from the exported transactions."""
    figs = bl.baseline_figures(inputs.daily(spark, data_dir, settings), settings.as_of, settings)
    return figs.select("customer_id", "is_cold_start", "w90_min", "income_30d", "m180_sums", "m180_slope", "m90_sums", "m90_slope")


def usual_tickets(tx: DataFrame, as_of) -> DataFrame:
    mix = bl.category_mix(rollups.daily_categories(tx), rollups.daily_channels(tx), as_of)
    return bl.category_avg_ticket(mix).select("customer_id", "merchant_category", "avg_ticket_90d")


def _with_profile(ix: Inputs, trig: DataFrame) -> DataFrame:
    prof = ix.profiles().select(
        ix.owner, "counterpart", "direction", "n", "avg_amount", "first_day", "is_recurring", "is_subscription"
    )
    c = F.col("counterpart")
    return trig.filter(c.isNotNull() & (c != "")).join(prof, [ix.owner, "counterpart"], "inner")


def counterpart_amount_shift(spark, data_dir: str | None = None) -> DataFrame:
    """I-01..I-04: a payment or credit far above or below its relation's usual amount."""
    ix = _inputs(spark, data_dir)
    return dt_.counterpart_amount_shift(_with_profile(ix, ix.tx_triggers()), S)


def new_subscription(spark, data_dir: str | None = None) -> DataFrame:
    """I-13: a payment to a recurring counterpart first seen within 180 days."""
    ix = _inputs(spark, data_dir)
    return dt_.new_subscription(_with_profile(ix, ix.tx_triggers()), S)


def subscription_price_rise(spark, data_dir: str | None = None) -> DataFrame:
    """I-14: a subscription payment more than 15% above its usual amount."""
    ix = _inputs(spark, data_dir)
    return dt_.subscription_price_rise(_with_profile(ix, ix.tx_triggers()), S)


def _with_category(ix: Inputs, trig: DataFrame) -> DataFrame:
    return trig.join(ix.rolling(), "transaction_id", "inner").join(ix.tickets(), [ix.owner, "merchant_category"], "left")


def category_spend_increase(spark, data_dir: str | None = None) -> DataFrame:
    """I-07:<category>: last-30-day spend in a category above 1.2 times its usual ticket."""
    ix = _inputs(spark, data_dir)
    return dt_.category_spend_increase(_with_category(ix, ix.tx_triggers()), S)


def category_income_share(spark, data_dir: str | None = None) -> DataFrame:
    """I-12:<category>:<n>pct: last-30-day spend in a category above 30% of monthly income."""
    ix = _inputs(spark, data_dir)
    return dt_.category_income_share(ix.tx_triggers().join(ix.rolling(), "transaction_id", "inner"), S)


CARD_STATE_COLUMNS = ["card_id", "customer_id", "card_type", "plafond_limit", "plafond_used", "status"]


def _cards_at(ix: Inputs) -> DataFrame:
    def build():
        cards = tb.read(ix.spark, ix.data_dir, tb.CARDS, CARD_STATE_COLUMNS)
        q = ix.tx_triggers().select(F.col("transaction_id").alias("qid"), "customer_id", "trigger_ts")
        st = dm.state_at(q, cards, ix.changes(), "cards", "card_id", CARD_STATE_COLUMNS)
        return st.withColumnRenamed("qid", "transaction_id")

    return ix.get("cards_at", build)


def card_limit_high(spark, data_dir: str | None = None) -> DataFrame:
    """I-16:<card_id>: each active credit card of the customer used above 80% of its limit."""
    return dt_.card_limit_high(_cards_at(_inputs(spark, data_dir)), S)


def card_exhaustion(spark, data_dir: str | None = None) -> DataFrame:
    """I-17:<card_id>:<n>d: remaining limit lasting four days or less at the 7-day pace."""
    ix = _inputs(spark, data_dir)
    return dt_.card_exhaustion(_cards_at(ix).join(ix.spend(), "transaction_id", "inner"), S)


def unusual_expense(spark, data_dir: str | None = None) -> DataFrame:
    """I-18: an expense above 1.5 times the largest expense of the last 90 days."""
    return dt_.unusual_expense(_inputs(spark, data_dir).tx_triggers(), S)


LOAN_STATE_COLUMNS = ["loan_id", "customer_id", "loan_type", "status", "credit_line_usage_pct", "days_past_due"]


def business_stress(spark, data_dir: str | None = None) -> DataFrame:
    """P-02-PHASE1/2: a small business with a heavily used credit line, silent or in arrears."""
    ix = _inputs(spark, data_dir)
    trig = ix.tx_triggers()
    seg = tb.read(ix.spark, ix.data_dir, tb.CUSTOMERS, ["customer_id", "segment"])
    loans = tb.read(ix.spark, ix.data_dir, tb.LOANS, LOAN_STATE_COLUMNS)
    q = trig.join(seg, "customer_id", "inner").filter(F.col("segment") == "pmi").select(
        F.col("transaction_id").alias("qid"), "customer_id", "trigger_ts"
    )
    st = dm.state_at(q, loans, ix.changes(), "loans", "loan_id", LOAN_STATE_COLUMNS)
    st = st.withColumnRenamed("qid", "transaction_id").withColumn("segment", F.lit("pmi"))
    return dt_.business_stress(st, S)


def anomalous_wire(spark, data_dir: str | None = None) -> DataFrame:
    """P-05: an outgoing wire outside the app by a customer whose wires start in the app."""
    return dt_.anomalous_wire(_inputs(spark, data_dir).wire_origin(), S)


TREND_FIGURES = ["income_30d", "m180_sums", "m180_slope", "m90_sums", "m90_slope"]


def _trend_flags(ix: Inputs) -> DataFrame:
    flags = rules.sustained_trend_flags(ix.baseline().select(F.col(ix.owner).alias("customer_id"), *TREND_FIGURES), S)
    return flags.withColumnRenamed("customer_id", ix.owner)


def _interest(ix: Inputs) -> DataFrame:
    """Mortgage and investment screens of the 30 days before each app trigger."""
    seen = ft.product_interest(ix.events(), None, queries=ix.app_triggers())
    return seen.select("event_id", "mortgage_views_30d", "investment_views_30d")


def _trend_triggers(ix: Inputs) -> DataFrame:
    def build():
        crm = tb.read(ix.spark, ix.data_dir, tb.CRM, ["customer_id", "has_mortgage", "has_investments"])
        return (
            ix.app_triggers()
            .select("event_id", *dict.fromkeys(["customer_id", ix.owner]))
            .join(_trend_flags(ix), ix.owner, "inner")
            .join(crm, "customer_id", "inner")
            .join(_interest(ix), "event_id", "inner")
        )

    return ix.get("trend_triggers", build)


def real_estate_intent(spark, data_dir: str | None = None) -> DataFrame:
    """P-01: six months of rising net savings against income while browsing mortgage screens."""
    return dt_.real_estate_intent(_trend_triggers(_inputs(spark, data_dir)))


def investment_opportunity(spark, data_dir: str | None = None) -> DataFrame:
    """P-04: three months of cash build-up, no investments, browsing investment screens."""
    return dt_.investment_opportunity(_trend_triggers(_inputs(spark, data_dir)))


def pre_churn(spark, data_dir: str | None = None) -> DataFrame:
    """P-03-PHASE1: at least two of feature narrowing, ignored pushes and shorter sessions."""
    ix = _inputs(spark, data_dir)
    trig, events = ix.app_triggers(), ix.events()
    crm = tb.read(ix.spark, ix.data_dir, tb.CRM, ["customer_id", "push_ignore_streak", "avg_session_duration_30d"])
    narrow = ft.feature_narrowing(events).select("event_id", "only_essential")
    drop = ft.session_drop(trig, crm).select("event_id", "drop_ratio")
    j = (
        trig.select("event_id", "customer_id")
        .join(narrow, "event_id", "left")
        .join(drop, "event_id", "left")
        .join(crm.select("customer_id", "push_ignore_streak"), "customer_id", "left")
    )
    return dt_.pre_churn(j, S)


TX_RULES = (
    counterpart_amount_shift,
    new_subscription,
    subscription_price_rise,
    category_spend_increase,
    category_income_share,
    card_limit_high,
    card_exhaustion,
    unusual_expense,
    business_stress,
    anomalous_wire,
)
APP_RULES = (real_estate_intent, investment_opportunity, pre_churn)


def payment_verdicts(ix: Inputs) -> DataFrame:
    """Every payment of a warm customer with the codes of all payment rules: ``event_id``, ``customer_id``, ``codes``.

    Each kind of context is joined to a payment once, and all rules then read
    the same row. Cards and credit lines, of which a customer has several, are
    judged on rows of their own and brought back as one array.
    """
    trig = ix.tx_triggers()
    profiles = ix.profiles().select(
        ix.owner, "counterpart", "direction", "n", "avg_amount", "first_day", "is_recurring", "is_subscription"
    )
    owned = dt_.card_codes(_cards_at(ix).join(ix.spend(), "transaction_id", "left"), S).unionByName(business_stress(ix))
    owned = owned.groupBy("transaction_id").agg(F.collect_set("code").alias("owned"))
    row = (
        trig.join(profiles, [ix.owner, "counterpart"], "left")
        .join(ix.tickets(), [ix.owner, "merchant_category"], "left")
        .join(ix.rolling().select("transaction_id", "amount_30d", "count_30d"), "transaction_id", "left")
        .join(ix.wire_origin().select("transaction_id", "wires_30d", "from_app_30d", "from_app"), "transaction_id", "left")
        .join(owned, "transaction_id", "left")
    )
    codes = F.concat(dt_.payment_codes(S), F.coalesce("owned", F.array().cast("array<string>")))
    return row.select(F.col("transaction_id").alias("event_id"), "customer_id", F.array_sort(codes).alias("codes"))


def app_verdicts(ix: Inputs) -> DataFrame:
    """Every app event of a warm customer with the codes of all app rules: ``event_id``, ``customer_id``, ``codes``."""
    trig = ix.app_triggers()
    wanted = ["customer_id", "has_mortgage", "has_investments", "push_ignore_streak", "avg_session_duration_30d"]
    crm = tb.read(ix.spark, ix.data_dir, tb.CRM, wanted)
    row = (
        trig.select("event_id", *dict.fromkeys(["customer_id", ix.owner]))
        .join(_trend_flags(ix), ix.owner, "left")
        .join(crm.drop("avg_session_duration_30d"), "customer_id", "left")
        .join(_interest(ix), "event_id", "left")
        .join(ft.feature_narrowing(ix.events()).select("event_id", "only_essential"), "event_id", "left")
        .join(ft.session_drop(trig, crm).select("event_id", "drop_ratio"), "event_id", "left")
    )
    return row.select("event_id", "customer_id", F.array_sort(dt_.app_codes(S)).alias("codes"))


def event_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live transaction and app event with the sorted codes that fired on it.

    One row per trigger (``event_kind`` transaction or app_event), codes
    empty when nothing fired, and a profile snapshot of the baseline used.
    """
    ix = Inputs(spark, data_dir, materialize=True)
    codes = payment_verdicts(ix).unionByName(app_verdicts(ix)).select("event_id", F.col("codes").alias("detected_patterns"))
    live = ix.live().select(
        F.col("transaction_id").alias("event_id"), "customer_id", F.col("transaction_date").alias("event_ts"), F.lit("transaction").alias("event_kind")
    )
    apps = ix.events().filter(F.col("event_timestamp") >= ts_lit(APP_TRIGGERS_FROM)).select(
        "event_id", "customer_id", F.col("event_timestamp").alias("event_ts"), F.lit("app_event").alias("event_kind")
    )
    base = ix.baseline()
    cust = tb.read(spark, data_dir, tb.CUSTOMERS, ["customer_id", "active_pattern"]).dropDuplicates(["customer_id"])
    events = live.unionByName(apps).join(codes, "event_id", "left").join(base, "customer_id", "left").join(cust, "customer_id", "left")
    empty = F.array().cast("array<string>")
    return events.select(
        "event_id",
        "event_kind",
        "customer_id",
        "event_ts",
        F.coalesce(F.col("detected_patterns"), empty).alias("detected_patterns"),
        F.struct(
            F.col("is_cold_start").alias("isColdStart"),
            F.col("m90_slope").alias("w90MonthlySlope"),
            F.col("m180_slope").alias("w180MonthlySlope"),
            F.col("income_30d").alias("estimatedMonthlyIncome"),
            F.col("active_pattern").alias("activePattern"),
        ).alias("profile_snapshot"),
    )


def enriched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live transaction and app event as a message keyed by customer, with its codes and a profile snapshot."""
    events = event_detection(spark, data_dir)
    value = F.struct(
        F.col("customer_id").alias("customerId"),
        F.col("event_id").alias("eventId"),
        F.col("event_kind").alias("eventKind"),
        F.col("event_ts").alias("eventTs"),
        F.col("detected_patterns").alias("detectedPatterns"),
        F.col("profile_snapshot").alias("profileSnapshot"),
    )
    message = F.to_json(value, {"ignoreNullFields": "false"}).alias("value")
    return events.select("event_kind", "event_id", F.col("customer_id").alias("key"), "detected_patterns", message)


#: The pattern in the bank's labels that each code stands for.
PATTERNS = {
    "P-01": "real_estate",
    "P-02-PHASE1": "pmi_deterioration",
    "P-02-PHASE2": "pmi_deterioration",
    "P-03-PHASE1": "pre_churn",
    "P-04": "investment_opportunity",
}


def rule_quality(codes: DataFrame, labels: DataFrame) -> DataFrame:
    """Precision and recall of each pattern code. ``codes``: customer_id and code; ``labels``: customer_id and pattern_type."""
    wanted = codes.sparkSession.createDataFrame(list(PATTERNS.items()), "code string, pattern string")
    flagged = codes.select("customer_id", "code").distinct().join(labels, "customer_id").join(wanted, "code")
    flags = flagged.groupBy("code").agg(F.count(F.lit(1)).alias("flagged"), F.count_if(F.col("pattern_type") == F.col("pattern")).alias("hits"))
    labelled = labels.groupBy(F.col("pattern_type").alias("pattern")).agg(F.count(F.lit(1)).alias("labelled"))
    n = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    counts = wanted.join(flags, "code", "left").join(labelled, "pattern", "left")
    counts = counts.select("code", "pattern", n("flagged").alias("flagged_n"), n("labelled").alias("labelled_n"), n("hits").alias("hit_n"))
    return counts.select("*", F.try_divide("hit_n", "flagged_n").alias("precision"), F.try_divide("hit_n", "labelled_n").alias("recall"))


def pattern_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers that the pattern rules flag are labelled so by the bank, and how many labelled ones are flagged."""
    ix = Inputs(spark, data_dir, materialize=True)
    codes = [rule(ix).select("customer_id", "code") for rule in (real_estate_intent, business_stress, pre_churn, investment_opportunity)]
    labels = tb.read(spark, data_dir, tb.CUSTOMERS, ["customer_id", "pattern_type"])
    return rule_quality(materialize(spark, reduce(DataFrame.union, codes).distinct(), "pattern-codes"), labels)


# DuckDB statements of the rules that need no keyed token or dimension state.
_RULE_CTE = (
    pc.LIVE_CTE
    + """, t AS (SELECT DISTINCT * FROM bank_transactions),
a AS (SELECT *, CAST(timezone('UTC', transaction_date) AS DATE) AS day,
             DATE '2025-05-31' - CAST(timezone('UTC', transaction_date) AS DATE) AS age FROM t),
base AS (SELECT customer_id,
                COUNT(*) FILTER (WHERE day >= DATE '2025-05-31' - INTERVAL 15 MONTH) AS n_kept,
                CAST(COALESCE(MIN(amount) FILTER (WHERE age <= 90 AND day >= DATE '2025-05-31' - INTERVAL 15 MONTH), 0) AS DECIMAL(15,2)) AS w90_min,
                CAST(COALESCE(SUM(amount) FILTER (WHERE age <= 30 AND amount > 0 AND channel IN ('wire', 'instant')), 0) AS DECIMAL(25,2)) AS income
         FROM a WHERE age >= 0 GROUP BY 1),
trig AS (SELECT l.* , b.w90_min, b.income FROM live l JOIN base b USING (customer_id) WHERE b.n_kept >= 5),
h AS (SELECT transaction_id, customer_id, merchant_category, amount, transaction_date FROM t
      UNION SELECT transaction_id, customer_id, merchant_category, amount, transaction_date FROM live),
roll AS (SELECT g.transaction_id, CAST(SUM(ABS(h.amount)) AS DECIMAL(25,2)) AS amount_30d, COUNT(*) AS count_30d
         FROM trig g JOIN h ON h.customer_id = g.customer_id AND h.merchant_category = g.merchant_category
          AND h.transaction_date BETWEEN g.transaction_date - INTERVAL 30 DAY AND g.transaction_date
         WHERE g.merchant_category NOT IN ('internal_transfer', 'salary_income', 'b2b_transfer', 'investment')
         GROUP BY 1)
"""
)

UNUSUAL_EXPENSE_SQL = (
    "WITH "
    + _RULE_CTE
    + """SELECT transaction_id, customer_id, 'I-18' AS code FROM trig
WHERE amount < 0 AND w90_min <> 0 AND ABS(amount) > 1.5 * ABS(w90_min)"""
)

CATEGORY_INCOME_SHARE_SQL = (
    "WITH "
    + _RULE_CTE
    + """SELECT g.transaction_id, g.customer_id,
       'I-12:' || g.merchant_category || ':' ||
       CAST((CAST(r.amount_30d * 100 AS BIGINT) * 100) // CAST(g.income * 100 AS BIGINT) AS VARCHAR) || 'pct' AS code
FROM trig g JOIN roll r USING (transaction_id)
WHERE r.amount_30d > 0 AND g.income > 0 AND r.amount_30d * 100 > 30 * g.income"""
)

CATEGORY_SPEND_INCREASE_SQL = (
    "WITH "
    + _RULE_CTE
    + """, ticket AS (SELECT customer_id, merchant_category, SUM(ABS(amount)) AS s, COUNT(*) AS n FROM a
                WHERE age BETWEEN 0 AND 90 GROUP BY 1, 2)
SELECT g.transaction_id, g.customer_id, 'I-07:' || g.merchant_category AS code
FROM trig g JOIN roll r USING (transaction_id) JOIN ticket k ON k.customer_id = g.customer_id AND k.merchant_category = g.merchant_category
WHERE r.count_30d >= 3 AND r.amount_30d * 100 > 120 * """
    + round_div2("CAST(round(k.s * 100) AS HUGEINT)", "k.n")
)
