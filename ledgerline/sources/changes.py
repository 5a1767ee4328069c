"""Decoding of change-data-capture envelopes.

Each message of the change log carries a JSON envelope with ``op`` (c create,
u update, d delete, r snapshot read), ``before``, ``after``, ``source``
(table, lsn, ts_ms) and ``ts_ms``. The envelope is parsed once with a declared
schema. Every field of ``after`` is read as text, which keeps JSON numbers
exact, and is typed per table afterwards. Unreadable messages are kept apart
with their topic, partition and offset, and tombstones (null values) are
recognised so that they never turn into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Typed columns of each table as they appear inside ``after``.
# Kinds: s text, d epoch-day date, t ISO timestamp, b boolean, i int, h short,
# l long, a JSON text list, or a decimal type name.
TABLE_FIELDS: dict[str, list[tuple[str, str]]] = {
    "customers": [
        ("customer_id", "s"), ("first_name", "s"), ("last_name", "s"), ("birth_date", "d"),
        ("birth_place", "s"), ("tax_code", "s"), ("segment", "s"), ("pattern_type", "s"),
        ("pattern_trigger_date", "d"), ("active_pattern", "s"), ("risk_class", "s"),
        ("clv_score", "decimal(5,2)"), ("relationship_mgr", "s"), ("onboarding_date", "d"),
        ("is_active", "b"), ("created_at", "t"),
    ],
    "accounts": [
        ("account_id", "s"), ("customer_id", "s"), ("account_type", "s"), ("iban", "s"),
        ("currency", "s"), ("current_balance", "decimal(15,2)"), ("opened_date", "d"),
        ("status", "s"), ("overdraft_limit", "decimal(10,2)"), ("updated_at", "t"),
    ],
    "cards": [
        ("card_id", "s"), ("customer_id", "s"), ("account_id", "s"), ("card_type", "s"),
        ("card_number", "s"), ("plafond_limit", "decimal(10,2)"), ("plafond_used", "decimal(10,2)"),
        ("billing_cycle_day", "h"), ("status", "s"), ("issued_date", "d"), ("expiry_date", "d"),
        ("updated_at", "t"),
    ],
    "transactions": [
        ("transaction_id", "s"), ("account_id", "s"), ("customer_id", "s"),
        ("amount", "decimal(15,2)"), ("currency", "s"), ("merchant_category", "s"),
        ("channel", "s"), ("counterpart", "s"), ("card_id", "s"), ("transaction_date", "t"),
        ("value_date", "d"), ("description", "s"), ("is_recurring", "b"), ("pattern_phase", "s"),
    ],
    "loans": [
        ("loan_id", "s"), ("customer_id", "s"), ("loan_type", "s"),
        ("principal_amount", "decimal(15,2)"), ("outstanding_balance", "decimal(15,2)"),
        ("interest_rate", "decimal(5,3)"), ("start_date", "d"), ("maturity_date", "d"),
        ("next_due_date", "d"), ("days_past_due", "i"), ("credit_line_usage_pct", "decimal(5,2)"),
        ("avg_payment_delay_days", "i"), ("status", "s"), ("collateral_type", "s"), ("updated_at", "t"),
    ],
    "crm_profiles": [
        ("profile_id", "s"), ("customer_id", "s"), ("segment", "s"), ("products_held", "a"),
        ("has_mortgage", "b"), ("has_investments", "b"), ("clv_score", "decimal(5,2)"),
        ("churn_risk_score", "decimal(4,3)"), ("relationship_mgr", "s"), ("last_contact_date", "d"),
        ("preferred_channel", "s"), ("push_opt_in", "b"), ("avg_session_duration_30d", "i"),
        ("push_ignore_streak", "h"), ("days_since_last_contact", "i"),
        ("product_usage_score", "decimal(4,3)"), ("updated_at", "t"),
    ],
}

OPS = ("c", "u", "r", "d")


def _after_schema() -> T.StructType:
    names: list[str] = []
    for fields in TABLE_FIELDS.values():
        for name, _ in fields:
            if name not in names:
                names.append(name)
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("connector", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("txId", T.LongType()),
        T.StructField("lsn", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("before", T.StringType()),
        T.StructField("after", _after_schema()),
        T.StructField("source", SOURCE_SCHEMA),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)

CHANGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("kafka_ts", T.TimestampType()),
    ]
)


def parse_envelopes(log: DataFrame) -> DataFrame:
    """Add the parsed envelope and its commonly used fields.

    Columns added: ``env`` (struct), ``tombstone``, ``readable`` (valid JSON
    object), ``op``, ``lsn``, ``ts_ms``, ``source_table``, ``entity_id``
    (the single value of the key object) and ``domain`` (topic text before
    the first dot).
    """
    env = F.from_json(
        F.col("msg_value"), ENVELOPE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    )
    key_map = F.from_json(F.col("msg_key"), T.MapType(T.StringType(), T.StringType()))
    out = log.withColumn("env", env)
    return out.select(
        "*",
        F.col("msg_value").isNull().alias("tombstone"),
        (F.col("msg_value").isNotNull() & F.col("env").isNotNull() & F.col("env._corrupt").isNull()).alias("readable"),
        F.col("env.op").alias("op"),
        F.col("env.source.lsn").alias("lsn"),
        F.col("env.ts_ms").alias("ts_ms"),
        F.col("env.source.table").alias("source_table"),
        F.element_at(F.map_values(key_map), 1).alias("entity_id"),
        F.substring_index(F.col("topic"), ".", 1).alias("domain"),
    )


def valid_change(parsed: DataFrame) -> Column:
    return F.col("readable") & F.col("op").isin(*OPS)


def distinct_changes(parsed: DataFrame) -> DataFrame:
    """One row per change: messages equal in topic, key and lsn count once.

    ``ingested_at`` is the earliest arrival time among the copies.
    """
    ok = parsed.filter(valid_change(parsed))
    keep = [c for c in ok.columns if c not in ("topic", "msg_key", "lsn")]
    return (
        ok.groupBy("topic", "msg_key", "lsn")
        .agg(
            F.min("kafka_ts").alias("ingested_at"),
            F.min_by(F.struct(*keep), F.col("kafka_ts")).alias("_m"),
        )
        .select("topic", "msg_key", "lsn", "ingested_at", "_m.*")
    )


def typed_after(table: str, prefix: str = "env.after") -> list[Column]:
    """Typed columns of one table taken from the text fields of ``after``."""
    cols = []
    for name, kind in TABLE_FIELDS[table]:
        raw = F.col(f"{prefix}.{name}")
        cols.append(_typed(raw, kind).alias(name))
    return cols


def _typed(raw: Column, kind: str) -> Column:
    if kind == "s":
        return raw
    if kind == "d":
        return F.date_from_unix_date(raw.try_cast("int"))
    if kind == "t":
        return raw.try_cast("timestamp")
    if kind == "b":
        return raw.try_cast("boolean")
    if kind == "i":
        return raw.try_cast("int")
    if kind == "h":
        return raw.try_cast("short")
    if kind == "l":
        return raw.try_cast("long")
    if kind == "a":
        return F.from_json(raw, T.ArrayType(T.StringType()))
    return raw.try_cast(kind)


def table_changes(changes: DataFrame, table: str) -> DataFrame:
    """Typed change rows of one source table from distinct changes."""
    return changes.filter(F.col("source_table") == table).select(
        "topic", "msg_key", "entity_id", "lsn", "op", "ts_ms", "ingested_at", *typed_after(table)
    )


def live_transactions(changes: DataFrame) -> DataFrame:
    """Transactions created after the export: one row per transaction id.

    Taken from create (``op = 'c'``) changes; ``ts_ms`` is the envelope time
    and ``lsn`` the processing position.
    """
    tx = table_changes(changes, "transactions").filter(F.col("op") == "c")
    first = tx.groupBy("transaction_id").agg(F.min_by(F.struct(*[c for c in tx.columns if c != "transaction_id"]), F.col("lsn")).alias("_t"))
    return first.select("transaction_id", "_t.*")
