"""Per-event feature and join jobs over exported transactions and app events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import features as ft
from ledgerline.operators import joins as jn
from ledgerline.plans import inputs
from ledgerline.sources import tables as tb

APP_COLUMNS = [
    "event_id",
    "customer_id",
    "event_type",
    "screen_name",
    "session_duration_s",
    "event_timestamp",
    "is_push_opened",
    "feature_category",
]


def apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.app_events(spark, data_dir, APP_COLUMNS)


def correlate_transactions_app_events(spark: SparkSession, data_dir: str, before_s: int = 5, after_s: int = 5) -> DataFrame:
    """Transactions and app events of one customer within ``before_s``/``after_s`` seconds."""
    tx = inputs.history(spark, data_dir, ["customer_id", "transaction_date"])
    return jn.correlate(tx, apps(spark, data_dir), before_s, after_s)


_GAP = "CAST(trunc((epoch_us({a}) - epoch_us({b})) / 1000.0) AS BIGINT)"

CORRELATE_TRANSACTIONS_APP_EVENTS_SQL = f"""
WITH t AS (SELECT DISTINCT transaction_id, customer_id, transaction_date FROM bank_transactions),
e AS (SELECT DISTINCT event_id, customer_id, event_timestamp FROM app_events),
p AS (SELECT t.customer_id, t.transaction_id, e.event_id, 'joined' AS kind,
             {_GAP.format(a='e.event_timestamp', b='t.transaction_date')} AS gap_ms
      FROM t JOIN e ON t.customer_id = e.customer_id
       AND e.event_timestamp BETWEEN t.transaction_date - INTERVAL 5 SECOND AND t.transaction_date + INTERVAL 5 SECOND)
SELECT * FROM p
UNION ALL SELECT customer_id, transaction_id, NULL, 'txn_only', NULL FROM t
  WHERE transaction_id NOT IN (SELECT transaction_id FROM p)
UNION ALL SELECT customer_id, NULL, event_id, 'app_only', NULL FROM e
  WHERE event_id NOT IN (SELECT event_id FROM p)
"""


def last_app_event_before_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with the customer's latest app event at or before it."""
    tx = inputs.history(spark, data_dir, ["customer_id", "transaction_date"])
    return ft.last_app_event(tx, apps(spark, data_dir))


LAST_APP_EVENT_BEFORE_TRANSACTION_SQL = f"""
WITH t AS (SELECT DISTINCT transaction_id, customer_id, transaction_date FROM bank_transactions),
e AS (SELECT DISTINCT event_id, customer_id, event_timestamp FROM app_events),
j AS (SELECT t.transaction_id, t.customer_id, t.transaction_date, max(e.event_timestamp) AS last_event_ts,
             arg_max(e.event_id, (e.event_timestamp, e.event_id)) AS last_event_id
      FROM t LEFT JOIN e ON e.customer_id = t.customer_id AND e.event_timestamp <= t.transaction_date
      GROUP BY 1, 2, 3)
SELECT transaction_id, customer_id, last_event_ts, last_event_id,
       {_GAP.format(a='transaction_date', b='last_event_ts')} AS gap_ms
FROM j
"""


def card_spend_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing spend of the customer over the seven days up to each transaction."""
    tx = inputs.history(spark, data_dir, ["customer_id", "amount", "transaction_date"])
    return ft.spend_7d(tx)


CARD_SPEND_7D_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, customer_id, amount, transaction_date FROM bank_transactions)
SELECT a.transaction_id, a.customer_id,
       CAST(COALESCE(SUM(CASE WHEN b.amount < 0 THEN -b.amount ELSE 0 END), 0) AS DECIMAL(25,2)) AS spend_7d
FROM t a JOIN t b ON a.customer_id = b.customer_id
 AND b.transaction_date BETWEEN a.transaction_date - INTERVAL 7 DAY AND a.transaction_date
GROUP BY 1, 2
"""


def category_rolling_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 30-day absolute amount and count in each transaction's category."""
    tx = inputs.history(spark, data_dir, ["customer_id", "amount", "merchant_category", "transaction_date"])
    return ft.category_rolling_30d(tx)


CATEGORY_ROLLING_30D_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, customer_id, merchant_category, amount, transaction_date FROM bank_transactions)
SELECT a.transaction_id, a.customer_id, a.merchant_category,
       CAST(SUM(ABS(b.amount)) AS DECIMAL(25,2)) AS amount_30d, COUNT(*) AS count_30d
FROM t a JOIN t b ON a.customer_id = b.customer_id AND a.merchant_category = b.merchant_category
 AND b.transaction_date BETWEEN a.transaction_date - INTERVAL 30 DAY AND a.transaction_date
GROUP BY 1, 2, 3
"""


def wire_app_origin_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each outgoing wire: 30-day wire count and how many started in the app."""
    tx = inputs.history(spark, data_dir, ["customer_id", "amount", "channel", "transaction_date"])
    return ft.wire_app_origin(tx, apps(spark, data_dir))


WIRE_APP_ORIGIN_30D_SQL = f"""
WITH t AS (SELECT DISTINCT transaction_id, customer_id, amount, channel, transaction_date FROM bank_transactions),
e AS (SELECT DISTINCT event_id, customer_id, event_timestamp FROM app_events),
w AS (SELECT transaction_id, customer_id, transaction_date FROM t WHERE channel = 'wire' AND amount < 0),
l AS (SELECT w.transaction_id, w.customer_id, w.transaction_date, max(e.event_timestamp) AS last_ts
      FROM w LEFT JOIN e ON e.customer_id = w.customer_id AND e.event_timestamp <= w.transaction_date GROUP BY 1, 2, 3),
f AS (SELECT *, {_GAP.format(a='transaction_date', b='last_ts')} AS gap_ms FROM l),
g AS (SELECT *, COALESCE(gap_ms <= 30000, FALSE) AS from_app FROM f)
SELECT a.transaction_id, a.customer_id, COUNT(*) AS wires_30d, COUNT(*) FILTER (WHERE b.from_app) AS from_app_30d,
       a.from_app, a.gap_ms
FROM g a JOIN g b ON a.customer_id = b.customer_id
 AND b.transaction_date BETWEEN a.transaction_date - INTERVAL 30 DAY AND a.transaction_date
GROUP BY a.transaction_id, a.customer_id, a.from_app, a.gap_ms
"""


def feature_narrowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-category app usage and whether only essential features were used."""
    return ft.feature_narrowing(apps(spark, data_dir))


FEATURE_NARROWING_SQL = """
WITH e AS (SELECT DISTINCT event_id, customer_id, event_timestamp, feature_category FROM app_events),
r AS (SELECT event_id, customer_id,
             COUNT(*) FILTER (WHERE feature_category = 'essential') OVER w AS essential_n,
             COUNT(*) FILTER (WHERE feature_category = 'exploratory') OVER w AS exploratory_n,
             COUNT(*) FILTER (WHERE feature_category = 'commercial') OVER w AS commercial_n
      FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_timestamp, event_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *, essential_n > 0 AND exploratory_n = 0 AND commercial_n = 0 AS only_essential FROM r
"""


def session_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative drop of each session's length against the CRM 30-day mean."""
    crm = tb.read(spark, data_dir, tb.CRM, ["customer_id", "avg_session_duration_30d"])
    return ft.session_drop(apps(spark, data_dir), crm)


SESSION_DROP_SQL = """
WITH e AS (SELECT DISTINCT event_id, customer_id, session_duration_s FROM app_events)
SELECT e.event_id, e.customer_id,
       CASE WHEN c.avg_session_duration_30d IS NOT NULL AND c.avg_session_duration_30d <> 0
            THEN (c.avg_session_duration_30d - e.session_duration_s) / CAST(c.avg_session_duration_30d AS DOUBLE) END AS drop_ratio
FROM e LEFT JOIN crm_profiles c USING (customer_id)
"""


def product_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortgage and investment screen views and investment transactions over 30 days at each app event."""
    tx = inputs.history(spark, data_dir, ["customer_id", "merchant_category", "transaction_date"])
    return ft.product_interest(apps(spark, data_dir), tx)


PRODUCT_INTEREST_SQL = """
WITH e AS (SELECT DISTINCT event_id, customer_id, event_timestamp, screen_name FROM app_events),
t AS (SELECT DISTINCT transaction_id, customer_id, merchant_category, transaction_date FROM bank_transactions),
v AS (SELECT a.event_id, COUNT(*) FILTER (WHERE starts_with(b.screen_name, 'mutui/')) AS m,
             COUNT(*) FILTER (WHERE starts_with(b.screen_name, 'investimenti/')) AS i
      FROM e a JOIN e b ON a.customer_id = b.customer_id
       AND b.event_timestamp BETWEEN a.event_timestamp - INTERVAL 30 DAY AND a.event_timestamp GROUP BY 1),
x AS (SELECT a.event_id, COUNT(*) AS n
      FROM e a JOIN t ON a.customer_id = t.customer_id AND t.merchant_category = 'investment'
       AND t.transaction_date BETWEEN a.event_timestamp - INTERVAL 30 DAY AND a.event_timestamp GROUP BY 1)
SELECT e.event_id, e.customer_id, COALESCE(v.m, 0) AS mortgage_views_30d, COALESCE(v.i, 0) AS investment_views_30d,
       COALESCE(x.n, 0) AS investment_tx_30d
FROM e LEFT JOIN v USING (event_id) LEFT JOIN x USING (event_id)
"""


def first_payment_to_counterpart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each transaction is the customer's first with its counterpart."""
    tx = inputs.history(spark, data_dir, ["customer_id", "counterpart", "transaction_date"])
    return ft.first_payment(tx)


FIRST_PAYMENT_TO_COUNTERPART_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, customer_id, counterpart, transaction_date FROM bank_transactions
           WHERE counterpart IS NOT NULL AND counterpart <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id, counterpart ORDER BY transaction_date, transaction_id) AS k FROM t)
SELECT transaction_id, customer_id, counterpart, k = 1 AS is_first, k - 1 AS prior_count FROM r
"""


def customer_statement(spark: SparkSession, data_dir: str, ids: list[str] | None = None) -> DataFrame:
    """Transactions of the requested customers in time order with a running position."""
    cols = ["customer_id", "transaction_date", "amount", "merchant_category", "channel", "counterpart", "description"]
    tx = inputs.history(spark, data_dir, cols)
    if ids is not None:
        tx = tx.filter(F.col("customer_id").isin(list(ids)))
    out = ft.statement(tx)
    return out.select("customer_id", "position", "transaction_id", *cols[1:])


CUSTOMER_STATEMENT_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id) AS position,
       transaction_id, transaction_date, amount, merchant_category, channel, counterpart, description
FROM t
"""


def market_context(spark: SparkSession, data_dir: str, metric: str = "irs_10y") -> DataFrame:
    """Latest value and change of a market metric at each transaction's time."""
    tx = inputs.history(spark, data_dir, ["transaction_date"])
    market = tb.read(spark, data_dir, tb.MARKET)
    return jn.market_context(tx, market, metric)


MARKET_CONTEXT_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, transaction_date FROM bank_transactions),
m AS (SELECT DISTINCT data_type, metric_name, value, previous_value, recorded_at, source FROM market_data
      WHERE metric_name = 'irs_10y')
SELECT t.transaction_id, arg_max(m.value, (m.recorded_at, m.value)) AS metric_value,
       CAST(arg_max(m.value - m.previous_value, (m.recorded_at, m.value)) AS DECIMAL(11,5)) AS metric_change,
       max(m.recorded_at) AS recorded_at
FROM t LEFT JOIN m ON m.recorded_at <= t.transaction_date GROUP BY t.transaction_id
"""


def customer_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """One context row per customer from accounts, cards, loans and CRM."""
    return jn.customer_context(
        tb.read(spark, data_dir, tb.CUSTOMERS),
        tb.read(spark, data_dir, tb.ACCOUNTS),
        tb.read(spark, data_dir, tb.CARDS),
        tb.read(spark, data_dir, tb.LOANS),
        tb.read(spark, data_dir, tb.CRM),
    )


CUSTOMER_CONTEXT_SQL = """
WITH a AS (SELECT customer_id, COUNT(*) AS n_accounts, CAST(SUM(current_balance) AS DECIMAL(25,2)) AS total_balance
           FROM accounts GROUP BY 1),
c AS (SELECT customer_id, COUNT(*) AS n_credit_active,
             MAX(CASE WHEN plafond_limit IS NOT NULL AND plafond_limit <> 0 THEN CAST(plafond_used AS DOUBLE) / CAST(plafond_limit AS DOUBLE) END) AS max_card_usage
      FROM cards WHERE card_type = 'credit' AND status = 'active' GROUP BY 1),
l AS (SELECT customer_id, COUNT(*) AS n_loans,
             MAX(credit_line_usage_pct) FILTER (WHERE status = 'active' AND loan_type = 'credit_line') AS max_credit_line_usage,
             MAX(days_past_due) FILTER (WHERE status = 'active') AS max_days_past_due
      FROM loans GROUP BY 1)
SELECT b.customer_id, b.segment, b.active_pattern, COALESCE(a.n_accounts, 0) AS n_accounts,
       COALESCE(a.total_balance, 0) AS total_balance, COALESCE(c.n_credit_active, 0) AS n_credit_active, c.max_card_usage,
       COALESCE(l.n_loans, 0) AS n_loans, l.max_credit_line_usage, l.max_days_past_due,
       p.has_mortgage, p.push_ignore_streak, p.avg_session_duration_30d
FROM bank_customers b LEFT JOIN a USING (customer_id) LEFT JOIN c USING (customer_id)
LEFT JOIN l USING (customer_id) LEFT JOIN crm_profiles p USING (customer_id)
"""


def push_ignore_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live count of consecutively ignored pushes at each app event."""
    from ledgerline.functions.dates import ts_lit
    from ledgerline.sources import changes as ch

    events = tb.app_events(spark, data_dir, ["customer_id", "event_type", "event_timestamp", "is_push_opened"])
    crm = tb.read(spark, data_dir, tb.CRM, ["customer_id", "push_ignore_streak"])
    changes = ch.table_changes(inputs.distinct_changes(spark, data_dir), "crm_profiles").filter(F.col("op").isin("c", "u", "r"))
    return ft.push_ignore_streak(events, crm, changes, ts_lit("2025-06-01T00:00:00Z"))
