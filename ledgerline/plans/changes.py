"""Jobs over the raw change log: decoding, routing, history, state, erasure, raw log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULTS
from ledgerline.functions.dates import ts_lit, utc_day, yyyymm
from ledgerline.functions.hashing import hmac_sha256
from ledgerline.functions.stats import MONEY
from ledgerline.operators import counterparts as cp
from ledgerline.operators import dimensions as dm
from ledgerline.operators import features as ft
from ledgerline.operators import joins as jn
from ledgerline.operators import rollups
from ledgerline.plans import inputs
from ledgerline.plans.baselines import COUNTERPART_PROFILES_SQL
from ledgerline.sources import changes as ch
from ledgerline.sources import tables as tb

EXPORT_TS = "2025-06-01T00:00:00Z"

# DuckDB: the envelope fields of every readable change, one row per (topic, key, lsn).
CHANGES_CTE = """
raw AS (SELECT *, CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value) THEN msg_value END AS v FROM change_log),
p AS (SELECT topic, kafka_partition, kafka_offset, msg_key, kafka_ts, v,
             json_extract_string(v, '$.op') AS op,
             CAST(json_extract(v, '$.source.lsn') AS BIGINT) AS lsn,
             CAST(json_extract(v, '$.ts_ms') AS BIGINT) AS ts_ms,
             json_extract_string(v, '$.source.table') AS source_table,
             json_extract_string(msg_key, '$.*')[1] AS entity_id
      FROM raw),
c AS (SELECT topic, msg_key, lsn, min(kafka_ts) AS ingested_at, any_value(v) AS v, any_value(op) AS op,
             any_value(ts_ms) AS ts_ms, any_value(source_table) AS source_table, any_value(entity_id) AS entity_id
      FROM p WHERE v IS NOT NULL AND op IN ('c', 'u', 'r', 'd') GROUP BY topic, msg_key, lsn)
"""


def decode_transaction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction change rows with their operation; deletes keep only the key."""
    tx = ch.table_changes(inputs.distinct_changes(spark, data_dir), "transactions")
    is_del = F.col("op") == "d"

    def keep(c: str):
        return F.when(~is_del, F.col(c)).alias(c)

    return tx.select(
        F.when(is_del, F.col("entity_id")).otherwise(F.col("transaction_id")).alias("transaction_id"),
        "lsn",
        "op",
        keep("customer_id"),
        keep("amount"),
        keep("merchant_category"),
        keep("channel"),
        keep("transaction_date"),
        keep("value_date"),
        keep("is_recurring"),
    )


DECODE_TRANSACTION_CHANGES_SQL = (
    "WITH "
    + CHANGES_CTE
    + """SELECT CASE WHEN op = 'd' THEN entity_id ELSE json_extract_string(v, '$.after.transaction_id') END AS transaction_id,
       lsn, op,
       CASE WHEN op <> 'd' THEN json_extract_string(v, '$.after.customer_id') END AS customer_id,
       CASE WHEN op <> 'd' THEN CAST(json_extract_string(v, '$.after.amount') AS DECIMAL(15,2)) END AS amount,
       CASE WHEN op <> 'd' THEN json_extract_string(v, '$.after.merchant_category') END AS merchant_category,
       CASE WHEN op <> 'd' THEN json_extract_string(v, '$.after.channel') END AS channel,
       CASE WHEN op <> 'd' THEN CAST(json_extract_string(v, '$.after.transaction_date') AS TIMESTAMPTZ) END AS transaction_date,
       CASE WHEN op <> 'd' THEN DATE '1970-01-01' + CAST(json_extract(v, '$.after.value_date') AS INTEGER) END AS value_date,
       CASE WHEN op <> 'd' THEN CAST(json_extract(v, '$.after.is_recurring') AS BOOLEAN) END AS is_recurring
FROM c WHERE source_table = 'transactions'"""
)


def transaction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable transaction messages with their position and raw text."""
    p = inputs.parsed_changes(spark, data_dir)
    bad = p.filter(~F.col("tombstone") & ~ch.valid_change(p) & F.col("topic").endswith(".transactions"))
    return bad.select("topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value", "kafka_ts")


def write_transaction_rejects(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the unreadable transaction messages to a new table. It holds raw text, so keep it where few can read it."""
    transaction_rejects(spark, data_dir).write.parquet(path)


def route_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message, tombstone, unreadable and distinct-change counts per domain and table."""
    p = inputs.parsed_changes(spark, data_dir).withColumn("source_table", F.substring_index(F.col("topic"), ".", -1))
    readable = F.col("readable")
    return p.groupBy("domain", "source_table").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("tombstone")).alias("tombstones"),
        F.count_if(~F.col("tombstone") & ~readable).alias("unreadable"),
        F.count_distinct(F.when(readable, F.struct("msg_key", "lsn"))).alias("distinct_changes"),
    )


ROUTE_BY_DOMAIN_SQL = """
WITH raw AS (SELECT *, CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value) THEN msg_value END AS v FROM change_log)
SELECT split_part(topic, '.', 1) AS domain, reverse(split_part(reverse(topic), '.', 1)) AS source_table,
       COUNT(*) AS messages, COUNT(*) FILTER (WHERE msg_value IS NULL) AS tombstones,
       COUNT(*) FILTER (WHERE msg_value IS NOT NULL AND v IS NULL) AS unreadable,
       COUNT(DISTINCT CASE WHEN v IS NOT NULL THEN (msg_key, CAST(json_extract(v, '$.source.lsn') AS BIGINT)) END) AS distinct_changes
FROM raw GROUP BY 1, 2
"""


def write_by_domain(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write every message into its domain's folder (``domain=<name>``) below a new folder."""
    p = inputs.parsed_changes(spark, data_dir)
    p.select("domain", "topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value", "kafka_ts").write.partitionBy("domain").parquet(out_dir)


SNAPSHOT_TABLES = {
    tb.CUSTOMERS: "customers",
    tb.ACCOUNTS: "accounts",
    tb.CARDS: "cards",
    tb.LOANS: "loans",
    tb.CRM: "crm_profiles",
}


def snapshot_then_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported rows (op r, lsn 0) then every later change, numbered per entity by lsn."""
    snap = None
    for name, stream in SNAPSHOT_TABLES.items():
        df = tb.read(spark, data_dir, name, [tb.KEY[name]]).select(
            F.lit(stream).alias("source_table"),
            F.col(tb.KEY[name]).alias("entity_id"),
            F.lit(0).cast("long").alias("lsn"),
            F.lit("r").alias("op"),
            ts_lit(EXPORT_TS).alias("change_ts"),
        )
        snap = df if snap is None else snap.unionByName(df)
    chg = inputs.distinct_changes(spark, data_dir).filter(F.col("source_table").isin(*SNAPSHOT_TABLES.values()))
    chg = chg.select("source_table", "entity_id", "lsn", "op", F.timestamp_millis("ts_ms").alias("change_ts"))
    from pyspark.sql import Window

    w = Window.partitionBy("source_table", "entity_id").orderBy("lsn")
    return snap.unionByName(chg).withColumn("seq", F.row_number().over(w).cast("int"))


SNAPSHOT_THEN_CHANGES_SQL = (
    "WITH "
    + CHANGES_CTE
    + """, u AS (
  SELECT 'customers' AS source_table, customer_id AS entity_id, CAST(0 AS BIGINT) AS lsn, 'r' AS op, TIMESTAMPTZ '2025-06-01 00:00:00+00' AS change_ts FROM bank_customers
  UNION ALL SELECT 'accounts', account_id, 0, 'r', TIMESTAMPTZ '2025-06-01 00:00:00+00' FROM accounts
  UNION ALL SELECT 'cards', card_id, 0, 'r', TIMESTAMPTZ '2025-06-01 00:00:00+00' FROM cards
  UNION ALL SELECT 'loans', loan_id, 0, 'r', TIMESTAMPTZ '2025-06-01 00:00:00+00' FROM loans
  UNION ALL SELECT 'crm_profiles', profile_id, 0, 'r', TIMESTAMPTZ '2025-06-01 00:00:00+00' FROM crm_profiles
  UNION ALL SELECT source_table, entity_id, lsn, op, make_timestamptz(ts_ms * 1000) FROM c
   WHERE source_table IN ('customers', 'accounts', 'cards', 'loans', 'crm_profiles'))
SELECT *, CAST(row_number() OVER (PARTITION BY source_table, entity_id ORDER BY lsn) AS INTEGER) AS seq FROM u"""
)

NOW = dt.datetime(2025, 6, 20, 12, 0, tzinfo=dt.timezone.utc)


def changed_customers(spark: SparkSession, data_dir: str, now: dt.datetime = NOW, minutes: int = 5) -> DataFrame:
    """Customers with transaction changes ingested in the ``minutes`` before ``now``."""
    tx = ch.table_changes(inputs.distinct_changes(spark, data_dir), "transactions").filter(F.col("op").isin("c", "u", "r"))
    start = now - dt.timedelta(minutes=minutes)
    return (
        tx.filter((F.col("ingested_at") >= ts_lit(start)) & (F.col("ingested_at") <= ts_lit(now)))
        .select("customer_id")
        .filter(F.col("customer_id").isNotNull())
        .distinct()
    )


CHANGED_CUSTOMERS_SQL = (
    "WITH "
    + CHANGES_CTE
    + """SELECT DISTINCT json_extract_string(v, '$.after.customer_id') AS customer_id FROM c
WHERE source_table = 'transactions' AND op IN ('c', 'u', 'r')
  AND ingested_at BETWEEN TIMESTAMPTZ '2025-06-20 11:55:00+00' AND TIMESTAMPTZ '2025-06-20 12:00:00+00'
  AND json_extract_string(v, '$.after.customer_id') IS NOT NULL"""
)

CARD_COLUMNS = ["card_id", "customer_id", "card_type", "plafond_limit", "plafond_used", "status"]


def current_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card's state after applying its changes in lsn order."""
    cards = tb.read(spark, data_dir, tb.CARDS, CARD_COLUMNS)
    return dm.current_state(cards, inputs.distinct_changes(spark, data_dir), "cards", "card_id", CARD_COLUMNS)


CURRENT_CARDS_SQL = (
    "WITH "
    + CHANGES_CTE
    + """, v AS (
  SELECT card_id AS entity_id, 0 AS lsn, FALSE AS deleted, customer_id, card_type, plafond_limit, plafond_used, status FROM cards
  UNION ALL
  SELECT entity_id, lsn, op = 'd',
         CASE WHEN op <> 'd' THEN json_extract_string(v, '$.after.customer_id') END,
         CASE WHEN op <> 'd' THEN json_extract_string(v, '$.after.card_type') END,
         CASE WHEN op <> 'd' THEN CAST(json_extract_string(v, '$.after.plafond_limit') AS DECIMAL(10,2)) END,
         CASE WHEN op <> 'd' THEN CAST(json_extract_string(v, '$.after.plafond_used') AS DECIMAL(10,2)) END,
         CASE WHEN op <> 'd' THEN json_extract_string(v, '$.after.status') END
  FROM c WHERE source_table = 'cards'),
l AS (SELECT entity_id, arg_max(v, lsn) AS r, max(lsn) AS mx FROM v GROUP BY entity_id)
SELECT entity_id AS card_id, r.customer_id, r.card_type, r.plafond_limit, r.plafond_used, r.status, mx > 0 AS changed
FROM l WHERE NOT r.deleted"""
)

CUSTOMER_TABLES = (tb.CUSTOMERS, tb.ACCOUNTS, tb.CARDS, tb.TRANSACTIONS, tb.LOANS, tb.CRM, tb.APP_EVENTS)
# Child tables come first so that no child row outlives its customer.
ERASURE_ORDER = (tb.TRANSACTIONS, tb.APP_EVENTS, tb.CARDS, tb.LOANS, tb.CRM, tb.ACCOUNTS, tb.CUSTOMERS)


def erased_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    chg = inputs.distinct_changes(spark, data_dir)
    return chg.filter((F.col("source_table") == "customers") & (F.col("op") == "d")).select(
        F.col("entity_id").alias("customer_id")
    ).distinct()


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed and kept per customer table for customers erased in the change log."""
    gone = erased_customers(spark, data_dir).withColumn("_erased", F.lit(True))
    out = None
    for name in CUSTOMER_TABLES:
        df = tb.read(spark, data_dir, name, ["customer_id"]).join(gone, "customer_id", "left")
        agg = df.agg(
            F.count_if(F.coalesce(F.col("_erased"), F.lit(False))).alias("rows_removed"),
            F.count_if(F.col("_erased").isNull()).alias("rows_kept"),
        ).select(F.lit(name).alias("table_name"), "rows_removed", "rows_kept")
        out = agg if out is None else out.unionByName(agg)
    return out


CUSTOMER_ERASURE_SQL = (
    "WITH "
    + CHANGES_CTE
    + """, g AS (SELECT DISTINCT entity_id AS customer_id FROM c WHERE source_table = 'customers' AND op = 'd')
"""
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, COUNT(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM g)) AS rows_removed, "
        f"COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM g)) AS rows_kept FROM {t}"
        for t in CUSTOMER_TABLES
    )
)


def erase_customers(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each customer table into the new folder ``out_dir``, without the erased customers.

    Child tables are written first, then ``bank_customers``. The input folder
    is never modified. Returns the removal counts.
    """
    gone = erased_customers(spark, data_dir)
    for name in ERASURE_ORDER:
        kept = tb.read(spark, data_dir, name).join(gone, "customer_id", "left_anti")
        kept.write.parquet(tb.path_of(out_dir, name))
    return customer_erasure(spark, data_dir)


RAW_LOG_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def raw_log_rows(changes: DataFrame, secret: str = DEFAULTS.secret) -> DataFrame:
    """Every non-delete transaction change as a raw-log row with a masked counterpart."""
    tx = ch.table_changes(changes, "transactions").filter(F.col("op").isin("c", "u", "r"))
    t = F.date_trunc("second", F.col("transaction_date"))
    return tx.select(
        "transaction_id",
        "lsn",
        "customer_id",
        "amount",
        F.col("merchant_category").alias("merchant_cat"),
        "channel",
        hmac_sha256("counterpart", secret).alias("counterpart_token"),
        t.alias("transaction_date"),
        "ingested_at",
        yyyymm(utc_day(t)).alias("month"),
    )


def transaction_raw_log(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = RAW_LOG_AS_OF, keep_days: int = 14, secret: str = DEFAULTS.secret
) -> DataFrame:
    """Raw transaction log rows that are still within retention at ``as_of``."""
    rows = raw_log_rows(inputs.distinct_changes(spark, data_dir), secret)
    return rows.filter(F.col("ingested_at") >= ts_lit(as_of - dt.timedelta(days=keep_days)))


def write_raw_log(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write raw-log rows as Parquet partitioned by month, sorted by customer and time.

    Rows are spread by ``(month, customer_id)`` so one busy month is written by
    many tasks, each file sorted by customer and time.
    """
    (
        rows.repartition("month", "customer_id")
        .sortWithinPartitions("month", "customer_id", "transaction_date")
        .write.mode(mode)
        .partitionBy("month")
        .parquet(path)
    )


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account balance after each live transaction, in processing (lsn) order."""
    accounts = tb.read(spark, data_dir, tb.ACCOUNTS, ["account_id", "current_balance"])
    return ft.running_balance(inputs.live_transactions(spark, data_dir), accounts)


LIVE_CTE = (
    CHANGES_CTE
    + """, lt AS (SELECT json_extract_string(v, '$.after.transaction_id') AS transaction_id, arg_min(v, lsn) AS v, min(lsn) AS lsn
       FROM c WHERE source_table = 'transactions' AND op = 'c' GROUP BY 1),
live AS (SELECT transaction_id, lsn, json_extract_string(v, '$.after.account_id') AS account_id,
                json_extract_string(v, '$.after.customer_id') AS customer_id,
                CAST(json_extract_string(v, '$.after.amount') AS DECIMAL(15,2)) AS amount,
                json_extract_string(v, '$.after.merchant_category') AS merchant_category,
                json_extract_string(v, '$.after.channel') AS channel,
                json_extract_string(v, '$.after.counterpart') AS counterpart,
                CAST(json_extract_string(v, '$.after.transaction_date') AS TIMESTAMPTZ) AS transaction_date
         FROM lt)
"""
)

RUNNING_BALANCE_SQL = (
    "WITH "
    + LIVE_CTE
    + """SELECT l.transaction_id, l.account_id,
       CAST(a.current_balance + SUM(l.amount) OVER (PARTITION BY l.account_id ORDER BY l.lsn, l.transaction_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS balance_after
FROM live l JOIN accounts a ON a.account_id = l.account_id"""
)


def history_with_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported transactions plus live ones, one row per transaction id."""
    cols = inputs.TX_COLUMNS
    hist = inputs.history(spark, data_dir, cols)
    live = inputs.live_transactions(spark, data_dir).select(*cols)
    return hist.unionByName(live).dropDuplicates(["transaction_id"])


def reconcile_daily_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily customer state of the transactions as they are now, beside the append-only state.

    The append-only state counts an updated transaction again and never takes
    a deleted one back. Here the change with the greatest lsn decides what a
    transaction is; ``drifted`` marks the days where both states differ.
    """
    cols = ["customer_id", "amount", "channel", "transaction_date"]
    exported = inputs.history(spark, data_dir, cols)
    changes = ch.table_changes(inputs.distinct_changes(spark, data_dir), "transactions")
    key = F.when(F.col("op") == "d", F.col("entity_id")).otherwise(F.col("transaction_id"))
    newest = changes.groupBy(key.alias("transaction_id")).agg(F.max_by(F.struct("op", *cols), "lsn").alias("last"))
    untouched = exported.join(newest, "transaction_id", "left_anti").select(*cols)
    current = untouched.unionByName(newest.select("last.*").where("op != 'd'").select(*cols))
    appended = exported.select(*cols).unionByName(changes.where("op != 'd'").select(*cols))
    both = current.withColumn("now", F.lit(True)).unionByName(appended.withColumn("now", F.lit(False)))
    figures = ["n", "sum_amount", "min_amount", "max_amount", "income_amount"]
    days = (
        rollups.daily_state(both, keys=["now"])
        .groupBy("customer_id", "day")
        .agg(F.max(F.when(F.col("now"), F.struct(*figures))).alias("now"), F.max(F.when(~F.col("now"), F.struct("n", "sum_amount"))).alias("was"))
    )
    none = {"n": F.lit(0).cast("long"), "sum_amount": F.lit(0).cast(MONEY), "income_amount": F.lit(0).cast(MONEY)}
    value = {c: F.coalesce(F.col(f"now.{c}"), none[c]) if c in none else F.col(f"now.{c}") for c in figures}
    return days.select(
        "customer_id",
        "day",
        *[v.alias(c) for c, v in value.items()],
        F.col("was.n").alias("appended_n"),
        F.col("was.sum_amount").alias("appended_sum"),
        ((value["n"] != F.col("was.n")) | ~value["sum_amount"].eqNullSafe(F.col("was.sum_amount"))).alias("drifted"),
    )


def write_corrected_days(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the corrected state of the days that drifted to a new table; all other days stand as they are."""
    reconcile_daily_state(spark, data_dir).where("drifted").write.parquet(path)


RECONCILE_DAILY_STATE_SQL = (
    "WITH "
    + CHANGES_CTE
    + """, t AS (SELECT CASE WHEN op = 'd' THEN entity_id ELSE json_extract_string(v, '$.after.transaction_id') END AS transaction_id, op, lsn,
              json_extract_string(v, '$.after.customer_id') AS customer_id,
              CAST(json_extract_string(v, '$.after.amount') AS DECIMAL(15,2)) AS amount,
              json_extract_string(v, '$.after.channel') AS channel,
              CAST(json_extract_string(v, '$.after.transaction_date') AS TIMESTAMPTZ) AS transaction_date
       FROM c WHERE source_table = 'transactions'),
b AS (SELECT DISTINCT transaction_id, customer_id, amount, channel, transaction_date FROM bank_transactions),
l AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY lsn DESC) = 1),
cur AS (SELECT customer_id, amount, channel, transaction_date FROM b WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.transaction_id = b.transaction_id)
        UNION ALL SELECT customer_id, amount, channel, transaction_date FROM l WHERE op <> 'd'),
app AS (SELECT customer_id, amount, transaction_date FROM b UNION ALL SELECT customer_id, amount, transaction_date FROM t WHERE op <> 'd'),
was AS (SELECT customer_id, CAST(timezone('UTC', transaction_date) AS DATE) AS day, COUNT(*) AS n, CAST(SUM(amount) AS DECIMAL(25,2)) AS s FROM app GROUP BY 1, 2),
now AS (SELECT customer_id, CAST(timezone('UTC', transaction_date) AS DATE) AS day, COUNT(*) AS n, CAST(SUM(amount) AS DECIMAL(25,2)) AS s,
               MIN(amount) AS lo, MAX(amount) AS hi, SUM(amount) FILTER (WHERE amount > 0 AND channel IN ('wire', 'instant')) AS income FROM cur GROUP BY 1, 2)
SELECT was.customer_id, was.day, COALESCE(now.n, 0) AS n, CAST(COALESCE(now.s, 0) AS DECIMAL(25,2)) AS sum_amount, now.lo AS min_amount, now.hi AS max_amount,
       CAST(COALESCE(now.income, 0) AS DECIMAL(25,2)) AS income_amount, was.n AS appended_n, was.s AS appended_sum,
       COALESCE(now.n, 0) <> was.n OR COALESCE(now.s, 0) <> was.s AS drifted
FROM was LEFT JOIN now ON now.customer_id IS NOT DISTINCT FROM was.customer_id AND now.day IS NOT DISTINCT FROM was.day"""
)


def prior_day_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each live transaction, 30/90-day figures from history up to the previous day."""
    live = inputs.live_transactions(spark, data_dir)
    daily = rollups.daily_state(history_with_live(spark, data_dir))
    return jn.prior_day_baseline(daily, live)


PRIOR_DAY_BASELINE_SQL = (
    "WITH "
    + LIVE_CTE
    + """, h AS (SELECT DISTINCT transaction_id, customer_id, amount, transaction_date FROM bank_transactions
           UNION SELECT transaction_id, customer_id, amount, transaction_date FROM live),
hd AS (SELECT *, CAST(timezone('UTC', transaction_date) AS DATE) AS day FROM h),
q AS (SELECT transaction_id, customer_id, CAST(timezone('UTC', transaction_date) AS DATE) - 1 AS as_of FROM live)
SELECT q.transaction_id, q.customer_id, q.as_of,
       COUNT(hd.transaction_id) FILTER (WHERE hd.day >= q.as_of - 30) AS w30_count,
       CAST(COALESCE(MIN(hd.amount), 0) AS DECIMAL(15,2)) AS w90_min,
       COUNT(hd.transaction_id) AS w90_count
FROM q LEFT JOIN hd ON hd.customer_id = q.customer_id AND hd.day BETWEEN q.as_of - 90 AND q.as_of
GROUP BY 1, 2, 3"""
)


def _profiles(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    s = DEFAULTS.with_(as_of=as_of)
    return cp.counterpart_profiles(cp.counterpart_stats(inputs.counterpart_daily(spark, data_dir, inputs.last_months(as_of, s.counterpart_months)), as_of, s), s)


def attach_counterpart_profile(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 5, 31)) -> DataFrame:
    """Each live transaction with a counterpart and the profile of that relation."""
    live = inputs.live_transactions(spark, data_dir)
    j = jn.attach_profile(live, _profiles(spark, data_dir, as_of))
    return j.select(
        "transaction_id", "customer_id", "counterpart", "amount", "has_profile", "direction", "n", "avg_amount", "is_recurring", "is_subscription"
    )


def incremental_baseline_refresh(
    spark: SparkSession,
    data_dir: str,
    refresh_at: dt.datetime = dt.datetime(2025, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc),
    previous_at: dt.datetime | None = None,
) -> DataFrame:
    """Baselines of the customers whose transactions changed in ``(previous_at, refresh_at]``."""
    from ledgerline.operators import refresh

    prev = previous_at or refresh_at - dt.timedelta(minutes=5)
    changes = inputs.distinct_changes(spark, data_dir)
    changed = refresh.changed_ids(refresh.transaction_changes(changes), prev, refresh_at)
    hist = inputs.history(spark, data_dir, customers=changed)
    return refresh.refresh_changed(hist, changes, prev, refresh_at)


ATTACH_COUNTERPART_PROFILE_SQL = (
    "WITH "
    + LIVE_CTE
    + ", s AS ("
    + COUNTERPART_PROFILES_SQL
    + """)
SELECT l.transaction_id, l.customer_id, l.counterpart, l.amount, s.customer_id IS NOT NULL AS has_profile,
       s.direction, s.n, s.avg_amount, s.is_recurring, s.is_subscription
FROM live l LEFT JOIN (SELECT * FROM s) s ON s.customer_id = l.customer_id AND s.counterpart = l.counterpart
WHERE l.counterpart IS NOT NULL AND l.counterpart <> ''"""
)
