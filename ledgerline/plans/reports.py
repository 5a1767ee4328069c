"""Inspection reports, masking, data-quality and table-level jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.config import DEFAULTS
from ledgerline.functions.dates import date_lit, months_before, utc_month_start
from ledgerline.functions.stats import MONEY, mean_money, pop_std_round2
from ledgerline.operators import baselines as bl
from ledgerline.operators import privacy, quality, rollups
from ledgerline.plans import inputs
from ledgerline.plans.features import apps as app_events
from ledgerline.plans.sqlfrag import agg_mean2, agg_std2
from ledgerline.sources import tables as tb

AS_OF = dt.date(2025, 5, 31)

_TXD = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
a AS (SELECT *, CAST(timezone('UTC', transaction_date) AS DATE) AS day FROM t)
"""


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, distinct customers and first and last day of the daily state."""
    d = inputs.daily(spark, data_dir)
    return d.agg(
        F.count(F.lit(1)).alias("state_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


STATE_SUMMARY_SQL = (
    _TXD
    + """, d AS (SELECT customer_id, day FROM a GROUP BY 1, 2)
SELECT COUNT(*) AS state_rows, COUNT(DISTINCT customer_id) AS customers, MIN(day) AS first_day, MAX(day) AS last_day FROM d"""
)


def daily_report(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` daily states by customer ascending, newest day first, with category amounts."""
    tx = inputs.history(spark, data_dir, ["customer_id", "amount", "merchant_category", "channel", "transaction_date"])
    state = rollups.daily_state(tx)
    top = state.orderBy(F.col("customer_id").asc(), F.col("day").desc()).limit(n)
    cats = rollups.daily_categories(tx).join(top.select("customer_id", "day"), ["customer_id", "day"], "left_semi")
    cmap = cats.groupBy("customer_id", "day").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("merchant_category", "abs_amount")))).alias("category_amounts")
    )
    w = Window.orderBy(F.col("customer_id").asc(), F.col("day").desc())
    return top.join(cmap, ["customer_id", "day"], "left").select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "day",
        "n",
        "sum_amount",
        mean_money("n", "sum_amount").alias("avg_amount"),
        pop_std_round2("n", "sum_amount", "sum_sq").alias("std_amount"),
        "min_amount",
        "max_amount",
        "category_amounts",
    )


def baseline_preview(spark: SparkSession, data_dir: str, as_of=AS_OF, n: int = 20) -> DataFrame:
    """A reduced baseline of the first ``n`` customers; both trends as newest minus oldest."""
    daily = inputs.daily(spark, data_dir, days=inputs.last_months(as_of, DEFAULTS.retention_months))
    figs = bl.retained_customers(bl.baseline_figures(daily, as_of, DEFAULTS.with_(as_of=as_of)))
    return figs.orderBy("customer_id").limit(n).select(
        "customer_id",
        "w30_sum",
        "w30_count",
        "w90_sum",
        "w90_count",
        F.col("weekly_slope").alias("weekly_diff"),
        F.col("m90_diff").alias("monthly_diff"),
        "income_30d",
        "is_cold_start",
    )


def history_coverage(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` customers with the lowest share of active days over the days they span."""
    d = inputs.daily(spark, data_dir)
    g = d.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("days_present"), (F.datediff(F.max("day"), F.min("day")) + 1).cast("int").alias("days_spanned")
    )
    g = g.withColumn("coverage", F.col("days_present") / F.col("days_spanned"))
    return g.orderBy(F.col("coverage").asc(), F.col("customer_id").asc()).limit(n)


HISTORY_COVERAGE_SQL = (
    _TXD
    + """, g AS (SELECT customer_id, COUNT(DISTINCT day) AS days_present, CAST(MAX(day) - MIN(day) + 1 AS INTEGER) AS days_spanned
          FROM a GROUP BY 1)
SELECT *, days_present / days_spanned AS coverage FROM g ORDER BY coverage, customer_id LIMIT 20"""
)


def top_net_inflow_customers(spark: SparkSession, data_dir: str, as_of=AS_OF, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest signed 30-day net flow (net savers)."""
    figs = bl.baseline_figures(
        inputs.daily(spark, data_dir, days=inputs.last_days(as_of, 30)), as_of, DEFAULTS.with_(as_of=as_of)
    ).filter(F.col("w30_count") > 0)
    top = figs.orderBy(F.col("w30_sum").desc(), F.col("customer_id").asc()).limit(n)
    w = Window.orderBy(F.col("w30_sum").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "w30_sum", "w30_count")


TOP_NET_INFLOW_CUSTOMERS_SQL = (
    _TXD
    + """, g AS (SELECT customer_id, CAST(SUM(amount) AS DECIMAL(25,2)) AS w30_sum, COUNT(*) AS w30_count FROM a
          WHERE DATE '2025-05-31' - day BETWEEN 0 AND 30 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY w30_sum DESC, customer_id) AS INTEGER) AS rank, * FROM g
ORDER BY w30_sum DESC, customer_id LIMIT 10"""
)


def monthly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net flow, count, inflow and outflow per customer and calendar month."""
    tx = inputs.history(spark, data_dir, ["customer_id", "amount", "transaction_date"])
    amt = F.col("amount")
    return (
        tx.withColumn("month", utc_month_start("transaction_date"))
        .groupBy("customer_id", "month")
        .agg(
            F.sum(amt).cast(MONEY).alias("net_flow"),
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast(MONEY).alias("inflow"),
            F.coalesce(F.sum(F.when(amt < 0, amt)), F.lit(0)).cast(MONEY).alias("outflow"),
        )
    )


MONTHLY_NET_FLOW_SQL = (
    _TXD
    + """SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month, CAST(SUM(amount) AS DECIMAL(25,2)) AS net_flow, COUNT(*) AS n,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(25,2)) AS inflow,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(25,2)) AS outflow
FROM a GROUP BY 1, 2"""
)


def feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, mean session length (rounded half away from zero) and last use per feature category."""
    e = app_events(spark, data_dir)
    return e.groupBy("customer_id", "feature_category").agg(
        F.count(F.lit(1)).alias("events"),
        F.round(F.sum("session_duration_s").cast("decimal(30,0)") / F.count(F.lit(1)), 0).cast("int").alias("avg_duration_s"),
        F.max("event_timestamp").alias("last_use"),
    )


FEATURE_USAGE_SQL = """
WITH e AS (SELECT DISTINCT * FROM app_events)
SELECT customer_id, feature_category, COUNT(*) AS events,
       CAST(round(SUM(session_duration_s)::DECIMAL(30,0) / COUNT(*)::DECIMAL(30,0), 0) AS INTEGER) AS avg_duration_s,
       MAX(event_timestamp) AS last_use
FROM e GROUP BY 1, 2
"""


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows and distinct keys of every source table in one result."""
    out = None
    for name in (*tb.SOURCE_TABLES, tb.CHANGE_LOG):
        df = tb.read(spark, data_dir, name)
        if name == tb.CHANGE_LOG:
            distinct = F.count_distinct("topic", "kafka_partition", "kafka_offset")
        else:
            distinct = F.count_distinct(df.columns[0])
        agg = df.agg(F.count(F.lit(1)).alias("stored_rows"), distinct.alias("distinct_keys")).select(
            F.lit(name).alias("table_name"), "stored_rows", "distinct_keys"
        )
        out = agg if out is None else out.unionByName(agg)
    return out


TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS stored_rows, COUNT(DISTINCT {k}) AS distinct_keys FROM {t}"
    for t, k in [
        ("bank_customers", "customer_id"),
        ("accounts", "account_id"),
        ("cards", "card_id"),
        ("bank_transactions", "transaction_id"),
        ("loans", "loan_id"),
        ("crm_profiles", "profile_id"),
        ("app_events", "event_id"),
        ("market_data", "record_id"),
        ("change_log", "(topic, kafka_partition, kafka_offset)"),
    ]
)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, accounts, CRM profiles and loans as one union of text facts."""

    def rows(name, entity, key, a, b):
        df = tb.read(spark, data_dir, name)
        return df.select(
            F.lit(entity).alias("entity"), F.col(key).alias("id"), F.col("customer_id"), a.cast("string").alias("a"), b.cast("string").alias("b")
        )

    return (
        rows(tb.CUSTOMERS, "customer", "customer_id", F.col("segment"), F.col("active_pattern"))
        .unionByName(rows(tb.ACCOUNTS, "account", "account_id", F.col("account_type"), F.col("current_balance").cast("decimal(15,2)")))
        .unionByName(rows(tb.CRM, "crm", "profile_id", F.col("has_mortgage"), F.col("push_ignore_streak")))
        .unionByName(rows(tb.LOANS, "loan", "loan_id", F.col("loan_type"), F.col("days_past_due")))
    )


CUSTOMER_SUMMARY_SQL = """
SELECT 'customer' AS entity, customer_id AS id, customer_id, segment AS a, active_pattern AS b FROM bank_customers
UNION ALL SELECT 'account', account_id, customer_id, account_type, CAST(current_balance AS VARCHAR) FROM accounts
UNION ALL SELECT 'crm', profile_id, customer_id, CASE WHEN has_mortgage THEN 'true' WHEN NOT has_mortgage THEN 'false' END,
                 CAST(push_ignore_streak AS VARCHAR) FROM crm_profiles
UNION ALL SELECT 'loan', loan_id, customer_id, loan_type, CAST(days_past_due AS VARCHAR) FROM loans
"""


def churn_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three churn signals per customer with a CRM profile and app activity."""
    e = app_events(spark, data_dir)
    crm = tb.read(spark, data_dir, tb.CRM, ["customer_id", "push_ignore_streak", "avg_session_duration_30d"])
    cats = e.groupBy("customer_id").agg(
        F.count_distinct("feature_category").alias("n_cat"),
        F.max("feature_category").alias("any_cat"),
        F.max_by(F.struct("event_id", "session_duration_s"), F.struct("event_timestamp", "event_id")).alias("_last"),
    )
    j = cats.join(crm, "customer_id", "inner")
    mean = F.col("avg_session_duration_30d")
    drop = F.when(mean.isNotNull() & (mean != 0), (mean - F.col("_last.session_duration_s")).cast("double") / mean.cast("double"))
    j = j.withColumn("drop_ratio", drop)
    narrowing = j.select(
        "customer_id",
        F.lit("feature_narrowing").alias("signal"),
        F.col("n_cat").cast("double").alias("value"),
        ((F.col("n_cat") == 1) & (F.col("any_cat") == "essential")).alias("state"),
    )
    push = j.select(
        "customer_id",
        F.lit("push_streak").alias("signal"),
        F.col("push_ignore_streak").cast("double").alias("value"),
        F.coalesce(F.col("push_ignore_streak") >= 3, F.lit(False)).alias("state"),
    )
    sess = j.select(
        "customer_id",
        F.lit("session_drop").alias("signal"),
        F.col("drop_ratio").alias("value"),
        F.coalesce(F.col("drop_ratio") > 0.30, F.lit(False)).alias("state"),
    )
    return narrowing.unionByName(push).unionByName(sess)


CHURN_SIGNALS_SQL = """
WITH e AS (SELECT DISTINCT * FROM app_events),
g AS (SELECT customer_id, COUNT(DISTINCT feature_category) AS n_cat, MAX(feature_category) AS any_cat,
             arg_max(session_duration_s, (event_timestamp, event_id)) AS last_dur FROM e GROUP BY 1),
j AS (SELECT g.*, c.push_ignore_streak, c.avg_session_duration_30d,
             CASE WHEN c.avg_session_duration_30d <> 0 THEN (c.avg_session_duration_30d - last_dur) / CAST(c.avg_session_duration_30d AS DOUBLE) END AS drop_ratio
      FROM g JOIN crm_profiles c USING (customer_id))
SELECT customer_id, 'feature_narrowing' AS signal, CAST(n_cat AS DOUBLE) AS value, (n_cat = 1 AND any_cat = 'essential') AS state FROM j
UNION ALL SELECT customer_id, 'push_streak', CAST(push_ignore_streak AS DOUBLE), COALESCE(push_ignore_streak >= 3, FALSE) FROM j
UNION ALL SELECT customer_id, 'session_drop', drop_ratio, COALESCE(drop_ratio > 0.30, FALSE) FROM j
"""


RETENTION_CUT_SQL = (
    _TXD
    + """SELECT customer_id, day, COUNT(*) AS n, CAST(SUM(amount) AS DECIMAL(25,2)) AS sum_amount FROM a
WHERE day BETWEEN DATE '2025-08-31' - INTERVAL 15 MONTH AND DATE '2025-08-31' GROUP BY 1, 2"""
)


def mask_transactions(spark: SparkSession, data_dir: str, secret: str = DEFAULTS.secret) -> DataFrame:
    """Transactions with a keyed counterpart token, without description or labels."""
    cols = ["account_id", "customer_id", "amount", "currency", "merchant_category", "channel", "counterpart", "card_id", "transaction_date", "value_date", "is_recurring"]
    tx = tb.transactions(spark, data_dir, cols)
    m = privacy.mask_transactions(tx, secret)
    return m.select(
        "transaction_id", "account_id", "customer_id", "amount", "currency", "merchant_category", "channel", "counterpart_token", "card_id", "transaction_date", "value_date", "is_recurring"
    )


def mask_customers(spark: SparkSession, data_dir: str, secret: str = DEFAULTS.secret) -> DataFrame:
    """Customers with a keyed tax-code token, without names, birth data or labels."""
    m = privacy.mask_customers(tb.read(spark, data_dir, tb.CUSTOMERS), secret)
    return m.select(
        "customer_id", "tax_code_token", "segment", "active_pattern", "risk_class", "clv_score", "relationship_mgr", "onboarding_date", "is_active"
    )


def _all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: tb.read(spark, data_dir, name) for name in tb.SOURCE_TABLES}


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rows violating the schema's key, unique, not-null, value and reference rules."""
    return quality.violation_counts_by_table(_all_tables(spark, data_dir))


def write_quarantine(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write every violating row key with its rule to a new quarantine table."""
    quality.violations(_all_tables(spark, data_dir)).write.partitionBy("table_name").parquet(path)


DAILY_REPORT_SQL = (
    _TXD
    + f""", d AS (SELECT customer_id, day, COUNT(*) AS n, CAST(SUM(amount) AS DECIMAL(25,2)) AS sum_amount,
                {agg_mean2()} AS avg_amount, {agg_std2()} AS std_amount,
                MIN(amount) AS min_amount, MAX(amount) AS max_amount FROM a GROUP BY 1, 2),
top AS (SELECT * FROM d ORDER BY customer_id, day DESC LIMIT 50),
c AS (SELECT customer_id, day, merchant_category, CAST(SUM(ABS(amount)) AS DECIMAL(25,2)) AS v FROM a GROUP BY 1, 2, 3),
m AS (SELECT c.customer_id, c.day, map_from_entries(list((c.merchant_category, c.v) ORDER BY c.merchant_category)) AS category_amounts
      FROM c JOIN top USING (customer_id, day) GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY top.customer_id, top.day DESC) AS INTEGER) AS rank, top.*, m.category_amounts
FROM top LEFT JOIN m USING (customer_id, day)"""
)

BASELINE_PREVIEW_SQL = (
    _TXD
    + """, r AS (SELECT *, DATE '2025-05-31' - day AS age FROM a
          WHERE day <= DATE '2025-05-31' AND day >= DATE '2025-05-31' - INTERVAL 15 MONTH),
g AS (SELECT customer_id,
        CAST(COALESCE(SUM(amount) FILTER (WHERE age <= 30), 0) AS DECIMAL(25,2)) AS w30_sum, COUNT(*) FILTER (WHERE age <= 30) AS w30_count,
        CAST(COALESCE(SUM(amount) FILTER (WHERE age <= 90), 0) AS DECIMAL(25,2)) AS w90_sum, COUNT(*) FILTER (WHERE age <= 90) AS w90_count,
        CAST(COALESCE(SUM(amount) FILTER (WHERE age <= 7), 0) - COALESCE(SUM(amount) FILTER (WHERE age BETWEEN 22 AND 30), 0) AS DECIMAL(25,2)) AS weekly_diff,
        CAST(COALESCE(SUM(amount) FILTER (WHERE age <= 30), 0) - COALESCE(SUM(amount) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS DECIMAL(25,2)) AS monthly_diff,
        CAST(COALESCE(SUM(amount) FILTER (WHERE age <= 30 AND amount > 0 AND channel IN ('wire', 'instant')), 0) AS DECIMAL(25,2)) AS income_30d,
        CAST(CASE WHEN COUNT(*) < 5 THEN 1 ELSE 0 END AS INTEGER) AS is_cold_start
      FROM r GROUP BY 1)
SELECT * FROM g ORDER BY customer_id LIMIT 20"""
)
