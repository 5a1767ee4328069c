"""One live profile per customer: balance, spending, cards, loans, pushes and last app use.

The profile starts from the exported tables. Micro-batches of the change
stream add the newest version of each changed customer, card, loan and CRM
profile and the live transactions; micro-batches of app events add the last
event and the last opened push of each customer and day. All of this is
stored so that batches combine by key in any order: versions by log position,
transactions by id, events by their maxima. Reading joins what is stored with
the exported rows, one row per customer on each side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import ts_lit, utc_day
from ledgerline.functions.stats import MONEY
from ledgerline.operators import joins
from ledgerline.plans import inputs
from ledgerline.plans.changes import CHANGES_CTE
from ledgerline.sources import changes as ch
from ledgerline.sources import tables as tb
from ledgerline.streaming.runner import new_run_dir, read_batches, run_available, stream_table, write_batch

EXPORTED_AT = "2025-06-01T00:00:00Z"
AT = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
#: Source table, exported table and the columns that a profile needs, the key first.
DIMENSIONS = {
    "customers": (tb.CUSTOMERS, ["customer_id", "segment", "active_pattern"]),
    "cards": (tb.CARDS, ["card_id", "customer_id", "card_type", "status", "plafond_limit", "plafond_used"]),
    "loans": (tb.LOANS, ["loan_id", "customer_id", "loan_type", "status", "credit_line_usage_pct", "days_past_due"]),
    "crm_profiles": (tb.CRM, ["profile_id", "customer_id", "has_mortgage", "push_ignore_streak", "avg_session_duration_30d"]),
}
LIVE_COLUMNS = ["transaction_id", "account_id", "customer_id", "amount", "transaction_date"]
EVENTS = "event_id string, customer_id string, event_timestamp timestamp, is_push_opened boolean"


def _newest(versions: DataFrame, key: str) -> DataFrame:
    rest = [c for c in versions.columns if c != key]
    return versions.groupBy(key).agg(F.max_by(F.struct(*rest), "lsn").alias("v")).select(key, "v.*")


def store_changes(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store what a micro-batch of the change log changes in the profiles."""
    parsed = ch.parse_envelopes(batch)
    changes = parsed.where(ch.valid_change(parsed)).withColumn("ingested_at", F.col("kafka_ts")).persist()
    try:
        for table, (_, (key, *columns)) in DIMENSIONS.items():
            # A delete carries only the key.
            rows = ch.table_changes(changes, table).withColumn(key, F.col("entity_id")).select(key, "lsn", F.timestamp_millis("ts_ms").alias("changed_at"), (F.col("op") == "d").alias("deleted"), *columns)
            write_batch(_newest(rows, key), f"{out_dir}/{table}", batch_id)
        write_batch(ch.live_transactions(changes).select("lsn", *LIVE_COLUMNS), f"{out_dir}/transactions", batch_id)
    finally:
        changes.unpersist()


def store_events(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store the last event and the last opened push of each customer and day. A day begins after midnight, so that one at midnight ends the day before."""
    day = utc_day(F.col("event_timestamp") - F.expr("interval 1 microsecond")).alias("day")
    opened = F.when(F.col("is_push_opened"), F.col("event_timestamp"))
    write_batch(batch.groupBy("customer_id", day).agg(F.max("event_timestamp").alias("last_app_ts"), F.max(opened).alias("last_opened")), f"{out_dir}/app_use", batch_id)


def run_profiles(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str, files: int | None = None) -> None:
    """Take up everything that arrived since the last run."""
    changes = stream_table(spark, data_dir, "change_log", ch.CHANGE_LOG_SCHEMA, files)
    run_available(changes.writeStream.foreachBatch(lambda df, batch_id: store_changes(df, batch_id, out_dir)), f"{checkpoint}/changes")
    events = stream_table(spark, data_dir, "app_events", EVENTS, files)
    run_available(events.writeStream.foreachBatch(lambda df, batch_id: store_events(df, batch_id, out_dir)), f"{checkpoint}/events")


def _current(spark: SparkSession, data_dir: str, out_dir: str, table: str) -> DataFrame:
    """The rows of a table with all stored changes."""
    name, columns = DIMENSIONS[table]
    exported = tb.read(spark, data_dir, name, columns).withColumns({"lsn": F.lit(0).cast("long"), "changed_at": ts_lit(EXPORTED_AT), "deleted": F.lit(False)})
    stored = read_batches(spark, f"{out_dir}/{table}").drop("batch_id")
    return _newest(exported.unionByName(stored), columns[0]).where(~F.col("deleted"))


def read_profiles(spark: SparkSession, data_dir: str, out_dir: str, at: dt.datetime = AT) -> DataFrame:
    """The profile of every current customer at a midnight (UTC)."""
    now = {table: _current(spark, data_dir, out_dir, table) for table in DIMENSIONS}
    live = _newest(read_batches(spark, f"{out_dir}/transactions").drop("batch_id"), "transaction_id")
    accounts = tb.read(spark, data_dir, tb.ACCOUNTS, ["account_id", "customer_id", "current_balance"])
    added = live.groupBy("account_id").agg(F.sum("amount").alias("added"))
    accounts = accounts.join(added, "account_id", "left").withColumn("current_balance", F.col("current_balance") + F.coalesce("added", F.lit(0)))
    context = joins.customer_context(now["customers"], accounts, now["cards"], now["loans"], now["crm_profiles"])

    since = lambda days: F.col("transaction_date") >= ts_lit(at - dt.timedelta(days=days))
    columns = ["customer_id", "amount", "transaction_date"]
    recent = inputs.history(spark, data_dir, columns, inputs.last_days(at.date(), 30)).select(*columns).unionByName(live.select(*columns))
    spent = F.sum(F.when(since(7) & (F.col("amount") < 0), -F.col("amount")))
    spending = recent.where(since(30) & (F.col("transaction_date") <= ts_lit(at))).groupBy("customer_id").agg(spent.alias("spend_7d"), F.count(F.lit(1)).alias("tx_count_30d"))

    use = read_batches(spark, f"{out_dir}/app_use").where(F.col("day") < F.lit(at.date())).groupBy("customer_id").agg(F.max("last_app_ts").alias("last_app_ts"), F.max("last_opened").alias("last_opened"))
    crm = now["crm_profiles"].select("customer_id", F.col("changed_at").alias("crm_changed_at"))
    joined = context.join(spending, "customer_id", "left").join(use, "customer_id", "left").join(crm, "customer_id", "left")
    streak = F.when(F.col("last_opened") >= F.col("crm_changed_at"), F.lit(0).cast("short")).otherwise(F.col("push_ignore_streak"))
    return joined.select(
        "customer_id",
        F.col("total_balance").alias("balance"),
        F.coalesce("spend_7d", F.lit(0)).cast(MONEY).alias("spend_7d"),
        F.coalesce("tx_count_30d", F.lit(0)).cast("long").alias("tx_count_30d"),
        "max_card_usage",
        "max_credit_line_usage",
        "max_days_past_due",
        streak.alias("push_ignore_streak"),
        "last_app_ts",
    )


def live_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current customer's profile after the exported tables, the change log and the app events."""
    run = new_run_dir(spark, "live-profile")
    run_profiles(spark, data_dir, f"{run}/out", f"{run}/checkpoint")
    return read_profiles(spark, data_dir, f"{run}/out")


def _current_sql(table: str, name: str, key: str, fields: dict[str, str]) -> str:
    """A common table expression with the rows of one table after all changes."""
    after = ", ".join(f"CAST(json_extract_string(v, '$.after.{c}') AS {kind}) AS {c}" for c, kind in fields.items())
    return f"""now_{table} AS (SELECT * FROM (
  SELECT {key} AS id, 0 AS lsn, 'r' AS op, TIMESTAMPTZ '2025-06-01 00:00:00+00' AS changed_at, {", ".join(fields)} FROM {name}
  UNION ALL
  SELECT entity_id, lsn, op, make_timestamptz(CAST(json_extract_string(v, '$.ts_ms') AS BIGINT) * 1000), {after} FROM c WHERE source_table = '{table}')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1 AND op <> 'd')"""


LIVE_CUSTOMER_PROFILE_SQL = f"""WITH {CHANGES_CTE},
{_current_sql("customers", "bank_customers", "customer_id", {"segment": "VARCHAR"})},
{_current_sql("cards", "cards", "card_id", {"customer_id": "VARCHAR", "card_type": "VARCHAR", "status": "VARCHAR", "plafond_limit": "DECIMAL(10,2)", "plafond_used": "DECIMAL(10,2)"})},
{_current_sql("loans", "loans", "loan_id", {"customer_id": "VARCHAR", "loan_type": "VARCHAR", "status": "VARCHAR", "credit_line_usage_pct": "DECIMAL(5,2)", "days_past_due": "INTEGER"})},
{_current_sql("crm_profiles", "crm_profiles", "profile_id", {"customer_id": "VARCHAR", "push_ignore_streak": "SMALLINT"})},
live AS (SELECT DISTINCT ON (id) json_extract_string(v, '$.after.transaction_id') AS id, json_extract_string(v, '$.after.account_id') AS account_id,
                json_extract_string(v, '$.after.customer_id') AS customer_id, CAST(json_extract_string(v, '$.after.amount') AS DECIMAL(15,2)) AS amount,
                CAST(json_extract_string(v, '$.after.transaction_date') AS TIMESTAMPTZ) AS booked_at
         FROM c WHERE source_table = 'transactions' AND op = 'c' ORDER BY id, lsn),
tx AS (SELECT customer_id, amount, booked_at FROM live UNION ALL SELECT customer_id, amount, transaction_date FROM (SELECT DISTINCT * FROM bank_transactions)),
moment AS (SELECT TIMESTAMPTZ '2025-07-01 00:00:00+00' AS t)
SELECT u.id AS customer_id,
  CAST(COALESCE((SELECT SUM(current_balance) FROM accounts a WHERE a.customer_id = u.id), 0)
     + COALESCE((SELECT SUM(l.amount) FROM live l JOIN accounts a USING (account_id) WHERE a.customer_id = u.id), 0) AS DECIMAL(25,2)) AS balance,
  CAST(COALESCE((SELECT -SUM(amount) FROM tx, moment WHERE tx.customer_id = u.id AND amount < 0 AND booked_at BETWEEN t - INTERVAL 7 DAY AND t), 0) AS DECIMAL(25,2)) AS spend_7d,
  (SELECT COUNT(*) FROM tx, moment WHERE tx.customer_id = u.id AND booked_at BETWEEN t - INTERVAL 30 DAY AND t) AS tx_count_30d,
  (SELECT MAX(CAST(plafond_used AS DOUBLE) / CAST(NULLIF(plafond_limit, 0) AS DOUBLE)) FROM now_cards k WHERE k.customer_id = u.id AND card_type = 'credit' AND status = 'active') AS max_card_usage,
  (SELECT MAX(credit_line_usage_pct) FROM now_loans l WHERE l.customer_id = u.id AND status = 'active' AND loan_type = 'credit_line') AS max_credit_line_usage,
  (SELECT MAX(days_past_due) FROM now_loans l WHERE l.customer_id = u.id AND status = 'active') AS max_days_past_due,
  (SELECT MAX(CASE WHEN EXISTS (SELECT 1 FROM app_events e, moment WHERE e.customer_id = r.customer_id AND is_push_opened AND event_timestamp BETWEEN r.changed_at AND t)
                   THEN 0 ELSE push_ignore_streak END) FROM now_crm_profiles r WHERE r.customer_id = u.id) AS push_ignore_streak,
  (SELECT MAX(event_timestamp) FROM app_events e, moment WHERE e.customer_id = u.id AND event_timestamp <= t) AS last_app_ts
FROM now_customers u"""
