"""Daily rollup and baseline jobs over exported transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULTS, Settings
from ledgerline.operators import baselines as bl
from ledgerline.operators import counterparts as cp
from ledgerline.operators import rollups
from ledgerline.plans import inputs
from ledgerline.plans.sqlfrag import agg_mean2, agg_std2

AS_OF = dt.date(2025, 5, 31)


def _settings(as_of=AS_OF, **kw):
    return DEFAULTS.with_(as_of=as_of, **kw)


def daily_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily absolute amount and count per customer and merchant category."""
    tx = inputs.history(spark, data_dir, ["customer_id", "amount", "merchant_category", "transaction_date"])
    return rollups.daily_categories(tx)


DAILY_CATEGORIES_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions)
SELECT customer_id, CAST(timezone('UTC', transaction_date) AS DATE) AS day, merchant_category,
       CAST(SUM(ABS(amount)) AS DECIMAL(25,2)) AS abs_amount, COUNT(*) AS n
FROM t GROUP BY 1, 2, 3
"""


def daily_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transaction count per customer and channel."""
    tx = inputs.history(spark, data_dir, ["customer_id", "channel", "transaction_date"])
    return rollups.daily_channels(tx)


DAILY_CHANNELS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions)
SELECT customer_id, CAST(timezone('UTC', transaction_date) AS DATE) AS day, channel, COUNT(*) AS n
FROM t GROUP BY 1, 2, 3
"""


def daily_counterpart_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct-counterpart estimate per customer from a mergeable HLL sketch."""
    tx = inputs.history(spark, data_dir, ["customer_id", "counterpart", "transaction_date"])
    sk = rollups.daily_counterpart_sketch(tx)
    return sk.select("customer_id", "day", rollups.sketch_estimate().cast("long").alias("distinct_counterparts"))


DAILY_COUNTERPART_SKETCH_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions)
SELECT customer_id, CAST(timezone('UTC', transaction_date) AS DATE) AS day,
       COUNT(DISTINCT COALESCE(NULLIF(counterpart, ''), chr(0))) AS distinct_counterparts
FROM t GROUP BY 1, 2
"""


def merge_daily_states(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Split transactions into ``k`` batches, roll each up, then merge the partial states.

    The batch of a row is a hash of its transaction id. All ``k`` partial
    states come from one grouped pass (the batch is part of the key), exactly
    as if each batch had been rolled up by a separate run; the merge then
    combines them per ``(customer_id, day)``.
    """
    tx = inputs.history(spark, data_dir, ["customer_id", "amount", "channel", "transaction_date"])
    batched = tx.withColumn("batch", F.pmod(F.xxhash64("transaction_id"), F.lit(k)))
    parts = rollups.daily_state(batched, keys=["batch"])
    merged = rollups.finalize_daily_state(rollups.merge_daily_state(parts.drop("batch")))
    return merged.select(
        "customer_id", "day", "n", "sum_amount", "min_amount", "max_amount", "avg_amount", "stddev_amount"
    )


MERGE_DAILY_STATES_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions)
SELECT customer_id, CAST(timezone('UTC', transaction_date) AS DATE) AS day, COUNT(*) AS n,
       CAST(SUM(amount) AS DECIMAL(25,2)) AS sum_amount, MIN(amount) AS min_amount, MAX(amount) AS max_amount,
       AVG(CAST(amount AS DOUBLE)) AS avg_amount, STDDEV_POP(CAST(amount AS DOUBLE)) AS stddev_amount
FROM t GROUP BY 1, 2
"""


def _figures(spark: SparkSession, data_dir: str, as_of, **settings) -> DataFrame:
    """Figures of the customers with a transaction in the retained months. Only those months are read."""
    s = _settings(as_of, **settings)
    return bl.baseline_figures(inputs.daily(spark, data_dir, days=inputs.last_months(as_of, s.retention_months)), as_of, s)


def window_stats(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """30/90/180-day and retained-history statistics of the signed amount per customer."""
    return bl.window_stats(_figures(spark, data_dir, as_of))


def _window_sql(name: str, cond: str, full: bool = True) -> str:
    parts = [
        f"CAST(COALESCE(SUM(amount) FILTER (WHERE {cond}), 0) AS DECIMAL(25,2)) AS {name}_sum",
        f"COUNT(*) FILTER (WHERE {cond}) AS {name}_count",
    ]
    if full:
        parts += [
            f"{agg_mean2('amount', cond)} AS {name}_avg",
            f"CAST(COALESCE(MAX(amount) FILTER (WHERE {cond}), 0) AS DECIMAL(15,2)) AS {name}_max",
            f"CAST(COALESCE(MIN(amount) FILTER (WHERE {cond}), 0) AS DECIMAL(15,2)) AS {name}_min",
            f"{agg_std2('amount', cond)} AS {name}_std",
        ]
    return ",\n       ".join(parts)


_AGED = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
a AS (SELECT *, CAST(timezone('UTC', transaction_date) AS DATE) AS day,
             DATE '2025-05-31' - CAST(timezone('UTC', transaction_date) AS DATE) AS age FROM t),
r AS (SELECT * FROM a WHERE age >= 0 AND day >= DATE '2025-05-31' - INTERVAL 15 MONTH)
"""

WINDOW_STATS_SQL = (
    _AGED
    + "SELECT customer_id,\n       "
    + _window_sql("w30", "age <= 30")
    + ",\n       "
    + _window_sql("w90", "age <= 90")
    + ",\n       "
    + _window_sql("w180", "age <= 180", full=False)
    + ",\n       "
    + _window_sql("w365", "TRUE")
    + "\nFROM r GROUP BY customer_id"
)


def weekly_trend(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Net signed sums of four weekly buckets of the last 30 days and newest minus oldest."""
    return bl.weekly_trend(_figures(spark, data_dir, as_of))


def monthly_trend(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Six 30-day net buckets with least-squares slopes over six and the last three."""
    return bl.monthly_trend(_figures(spark, data_dir, as_of))


def monthly_income(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Inflows by wire or instant payment over the last 30 days per customer."""
    return bl.monthly_income(_figures(spark, data_dir, as_of))


MONTHLY_INCOME_SQL = (
    _AGED
    + """SELECT customer_id,
       CAST(COALESCE(SUM(amount) FILTER (WHERE age <= 30 AND amount > 0 AND channel IN ('wire', 'instant')), 0)
            AS DECIMAL(25,2)) AS income_30d
FROM r GROUP BY customer_id"""
)


def cold_start_customers(spark: SparkSession, data_dir: str, as_of=AS_OF, threshold: int = 5) -> DataFrame:
    """Customers whose retained history has fewer than ``threshold`` transactions."""
    return bl.cold_start(_figures(spark, data_dir, as_of, cold_start_threshold=threshold))


COLD_START_CUSTOMERS_SQL = (
    _AGED
    + """SELECT customer_id, COUNT(*) AS n, CAST(CASE WHEN COUNT(*) < 5 THEN 1 ELSE 0 END AS INTEGER) AS is_cold_start
FROM r GROUP BY customer_id"""
)


def _mix(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    columns = ["customer_id", "amount", "merchant_category", "channel", "transaction_date"]
    tx = inputs.history(spark, data_dir, columns, inputs.last_days(as_of, 90))
    return bl.category_mix(rollups.daily_categories(tx), rollups.daily_channels(tx), as_of)


def category_mix(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Per-customer absolute amount and count by category (30/90 days) and count by channel (30 days)."""
    return _mix(spark, data_dir, as_of)


CATEGORY_MIX_SQL = (
    _AGED
    + """SELECT customer_id, 'category' AS dimension, merchant_category AS value,
       CAST(COALESCE(SUM(ABS(amount)) FILTER (WHERE age <= 30), 0) AS DECIMAL(25,2)) AS amount_30d,
       COUNT(*) FILTER (WHERE age <= 30) AS count_30d,
       CAST(SUM(ABS(amount)) AS DECIMAL(25,2)) AS amount_90d, COUNT(*) AS count_90d
FROM a WHERE age BETWEEN 0 AND 90 GROUP BY 1, 2, 3
UNION ALL
SELECT customer_id, 'channel', channel, NULL, COUNT(*), NULL, NULL
FROM a WHERE age BETWEEN 0 AND 30 GROUP BY 1, 2, 3"""
)


def category_avg_ticket(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Mean absolute amount per transaction by category over the last 90 days."""
    return bl.category_avg_ticket(_mix(spark, data_dir, as_of))


CATEGORY_AVG_TICKET_SQL = (
    _AGED
    + f"""SELECT customer_id, merchant_category,
       {agg_mean2('ABS(amount)')} AS avg_ticket_90d,
       COUNT(*) AS count_90d
FROM a WHERE age BETWEEN 0 AND 90 GROUP BY 1, 2"""
)


def distinct_counterparts_30d(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Estimated distinct counterparts per customer over 30 days, merged from daily sketches."""
    tx = inputs.history(spark, data_dir, ["customer_id", "counterpart", "transaction_date"], inputs.last_days(as_of, 30))
    return bl.distinct_counterparts(rollups.daily_counterpart_sketch(tx), as_of, 30)


DISTINCT_COUNTERPARTS_30D_SQL = (
    _AGED
    + """SELECT customer_id, COUNT(DISTINCT COALESCE(NULLIF(counterpart, ''), chr(0))) AS distinct_counterparts
FROM a WHERE age BETWEEN 0 AND 30 GROUP BY 1"""
)


def _stats(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    s = _settings(as_of)
    return cp.counterpart_stats(inputs.counterpart_daily(spark, data_dir, inputs.last_months(as_of, s.counterpart_months)), as_of, s)


def counterpart_stats(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Twelve-month statistics per customer and exact counterpart text."""
    return _stats(spark, data_dir, as_of).drop("last_ts")


COUNTERPART_STATS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM bank_transactions WHERE counterpart IS NOT NULL AND counterpart <> ''),
a AS (SELECT *, CAST(timezone('UTC', transaction_date) AS DATE) AS day FROM t),
r AS (SELECT * FROM a WHERE day BETWEEN DATE '2025-05-31' - INTERVAL 12 MONTH AND DATE '2025-05-31')
SELECT customer_id, counterpart, COUNT(*) AS n, CAST(SUM(amount) AS DECIMAL(25,2)) AS sum_amount,
       MIN(amount) AS min_amount, MAX(amount) AS max_amount,
       {agg_mean2()} AS avg_amount,
       {agg_std2()} AS std_amount,
       MIN(day) AS first_day, MAX(day) AS last_day,
       CAST(COUNT(DISTINCT strftime(day, '%Y%m')) AS INTEGER) AS active_months,
       arg_max(merchant_category, (transaction_date, transaction_id)) AS last_category,
       arg_max(channel, (transaction_date, transaction_id)) AS last_channel
FROM r GROUP BY 1, 2
"""


def _profiles(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    return cp.counterpart_profiles(_stats(spark, data_dir, as_of))


def counterpart_profiles(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Direction, variability, cadence, recurrence and subscription likeness per relation."""
    return _profiles(spark, data_dir, as_of).select(
        "customer_id", "counterpart", "direction", "cv", "avg_interval_days", "is_recurring", "is_subscription"
    )


_PROFILE_SQL = (
    "WITH s AS ("
    + COUNTERPART_STATS_SQL
    + """),
p AS (SELECT *, CASE WHEN avg_amount > 0 THEN 'INBOUND' ELSE 'OUTBOUND' END AS direction,
        CASE WHEN ABS(avg_amount) <= 0.01 THEN 999.0 ELSE std_amount / ABS(CAST(avg_amount AS DOUBLE)) END AS cv,
        CAST(CASE WHEN active_months >= 2 AND n >= 2
             THEN round_even(CAST(30 * active_months AS DECIMAL(38,10)) / n, 1) ELSE 0 END AS DOUBLE) AS avg_interval_days
      FROM s),
q AS (SELECT *, (n >= 3 AND active_months >= 3 AND avg_interval_days > 0 AND avg_interval_days <= 45) AS is_recurring FROM p)
"""
)

COUNTERPART_PROFILES_SQL = (
    _PROFILE_SQL
    + """SELECT customer_id, counterpart, direction, cv, avg_interval_days, is_recurring,
       (is_recurring AND cv < 0.15 AND COALESCE(last_channel IN ('sepa_dd', 'wire', 'instant'), FALSE)) AS is_subscription,
       n, avg_amount, first_day
FROM q"""
)


def expected_next_payment(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Next expected payment date (epoch ms) and reference amount per relation."""
    return _profiles(spark, data_dir, as_of).select(
        "customer_id", "counterpart", "expected_next_ms", "last_day_ms", "first_day_ms", "last_amount"
    )


EXPECTED_NEXT_PAYMENT_SQL = (
    _PROFILE_SQL
    + """SELECT customer_id, counterpart,
       CAST(CASE WHEN avg_interval_days = 0 THEN 0
            ELSE (epoch(last_day) / 86400 + round_even(avg_interval_days, 0)) * 86400000 END AS BIGINT) AS expected_next_ms,
       CAST(epoch(last_day) * 1000 AS BIGINT) AS last_day_ms,
       CAST(epoch(first_day) * 1000 AS BIGINT) AS first_day_ms,
       CASE WHEN direction = 'INBOUND' THEN max_amount ELSE min_amount END AS last_amount
FROM q"""
)


def sustained_trend_flags(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Whether six-month and three-month net savings rise steadily against income."""
    from ledgerline.operators import rules

    figs = _figures(spark, data_dir, as_of)
    return rules.sustained_trend_flags(bl.retained_customers(figs), _settings(as_of))


def baseline_refresh(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """One behavioural baseline row per customer as of ``as_of``."""
    from ledgerline.operators import publish

    # All days are read, as customers without a recent transaction have a baseline too.
    figs = bl.baseline_figures(inputs.daily(spark, data_dir), as_of, _settings(as_of))
    return publish.baseline_summary(figs, _profiles(spark, data_dir, as_of), as_of)


#: The daily states that a baseline is built from, in the order of ``daily_states``.
STATES = ("daily", "categories", "channels", "sketches", "counterparts")


def daily_states(tx: DataFrame, settings: Settings = DEFAULTS) -> dict[str, DataFrame]:
    """The daily states that a baseline is built from. States of several sets of rows add up when put together."""
    return {
        "daily": rollups.daily_state(tx, settings),
        "categories": rollups.daily_categories(tx),
        "channels": rollups.daily_channels(tx),
        "sketches": rollups.daily_counterpart_sketch(tx),
        "counterparts": rollups.counterpart_daily(rollups.tokenized_counterparts(tx, settings), key="counterpart_token"),
    }


def records_of(states: dict[str, DataFrame], as_of, settings: Settings = DEFAULTS) -> DataFrame:
    """The full baseline record of every customer in the daily states.

    ``as_of`` is one day, or a table of ``customer_id`` and ``as_of`` with a day for each customer.
    """
    from ledgerline.operators import publish

    days = as_of if isinstance(as_of, DataFrame) else None
    if days is not None:
        states, as_of = {name: state.join(days, "customer_id") for name, state in states.items()}, F.col("as_of")
    figs = bl.baseline_figures(states["daily"], as_of, settings)
    figs = figs if days is None else figs.join(days, "customer_id")
    mix = bl.category_mix(states["categories"], states["channels"], as_of)
    distinct = bl.distinct_counterparts(states["sketches"], as_of, 30)
    profiles = cp.counterpart_profiles(cp.counterpart_stats(states["counterparts"], as_of, settings, key="counterpart_token"), settings)
    return publish.baseline_records(figs, mix, distinct, profiles, as_of)


def baseline_records(spark: SparkSession, data_dir: str, as_of=AS_OF, customers: DataFrame | None = None) -> DataFrame:
    """The full nested 36-field baseline record per customer.

    ``customers`` (a frame with ``customer_id``) restricts the work to those
    customers with a semi-join before any shuffle of the transactions.
    """
    s = _settings(as_of)
    tx = inputs.history(spark, data_dir, customers=None if customers is None else customers.select("customer_id"))
    return records_of(daily_states(tx, s), as_of, s)


def baseline_messages(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each baseline as one JSON message keyed by customer id."""
    from ledgerline.operators import publish

    return publish.to_messages(baseline_records(spark, data_dir, as_of))


def read_back_baselines(spark: SparkSession, data_dir: str, as_of=AS_OF, n: int = 10) -> DataFrame:
    """Parse the published baseline messages back into typed columns, first ``n`` by key."""
    from ledgerline.operators import publish

    return publish.read_back(baseline_messages(spark, data_dir, as_of), n)
