"""Data-quality checks of the source schema's rules, run as Spark jobs.

Key, unique, not-null, allowed-value and reference rules of the operational
schema become counts of violating rows per table, rule and column, and the
violating rows themselves can be written to a quarantine table. Duplicate
and reference checks are aggregations and semi/anti joins, never pairwise
comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Allowed values of the enumerated columns, as declared in the source schema.
ALLOWED = {
    ("bank_customers", "segment"): ("retail", "affluent", "pmi"),
    ("bank_customers", "pattern_type"): ("real_estate", "pmi_deterioration", "investment_opportunity", "pre_churn", "ordinary"),
    ("bank_customers", "active_pattern"): ("real_estate", "pmi_deterioration", "investment_opportunity", "pre_churn", "ordinary"),
    ("bank_customers", "risk_class"): ("low", "medium", "high"),
    ("accounts", "account_type"): ("checking", "savings", "business"),
    ("accounts", "status"): ("active", "dormant", "closed"),
    ("cards", "card_type"): ("credit", "debit", "prepaid"),
    ("cards", "status"): ("active", "blocked", "expired", "cancelled"),
    ("bank_transactions", "channel"): ("wire", "pos", "atm", "online", "sepa_dd", "instant"),
    ("loans", "loan_type"): ("mortgage", "personal", "business", "credit_line"),
    ("loans", "status"): ("active", "closed", "defaulted", "restructured"),
    ("loans", "collateral_type"): ("property", "vehicle", "securities", "none"),
    ("crm_profiles", "segment"): ("retail", "affluent", "pmi"),
    ("crm_profiles", "preferred_channel"): ("app", "branch", "phone", "email"),
    ("app_events", "device_type"): ("ios", "android", "web"),
    ("app_events", "feature_category"): ("essential", "exploratory", "commercial"),
    ("market_data", "data_type"): ("ecb_rate", "irs_curve", "index", "inflation"),
}

# Columns that must never be null.
NOT_NULL = {
    "bank_customers": ("active_pattern", "birth_date", "birth_place", "clv_score", "created_at", "customer_id", "first_name", "is_active", "last_name", "onboarding_date", "pattern_type", "risk_class", "segment", "tax_code"),
    "accounts": ("account_id", "account_type", "currency", "current_balance", "customer_id", "iban", "opened_date", "overdraft_limit", "status", "updated_at"),
    "cards": ("account_id", "card_id", "card_number", "card_type", "customer_id", "issued_date", "plafond_used", "status", "updated_at"),
    "bank_transactions": ("account_id", "amount", "channel", "currency", "customer_id", "is_recurring", "merchant_category", "transaction_date", "transaction_id", "value_date"),
    "loans": ("avg_payment_delay_days", "collateral_type", "customer_id", "days_past_due", "interest_rate", "loan_id", "loan_type", "outstanding_balance", "principal_amount", "start_date", "status", "updated_at"),
    "crm_profiles": ("avg_session_duration_30d", "churn_risk_score", "clv_score", "customer_id", "days_since_last_contact", "has_investments", "has_mortgage", "preferred_channel", "product_usage_score", "products_held", "profile_id", "push_ignore_streak", "push_opt_in", "segment", "updated_at"),
    "app_events": ("customer_id", "device_type", "event_id", "event_timestamp", "event_type", "is_return_visit", "screens_visited_n", "session_duration_s", "session_id"),
    "market_data": ("data_type", "metric_name", "record_id", "recorded_at", "source", "value"),
}

UNIQUE = {
    "bank_customers": ("tax_code",),
    "accounts": ("iban",),
    "cards": ("card_number",),
    "crm_profiles": ("customer_id",),
}

# Reference rules: column -> (parent table, parent key).
FOREIGN = {
    "customer_id": ("bank_customers", "customer_id"),
    "account_id": ("accounts", "account_id"),
    "card_id": ("cards", "card_id"),
}


def _dup_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose non-null ``col`` value occurs more than once."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") > 1)
    return df.join(counts.select(col), col, "left_semi")


def violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violating rows as ``(table_name, rule, column_name, row_key)``."""
    parts: list[DataFrame] = []

    def add(df: DataFrame, table: str, rule: str, column: str, key: str):
        parts.append(
            df.select(
                F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.col(key).cast("string").alias("row_key")
            )
        )

    for name, df in tables.items():
        key = df.columns[0]
        add(_dup_rows(df, key), name, "duplicate_key", key, key)
        for col in UNIQUE.get(name, ()):
            if col in df.columns:
                add(_dup_rows(df, col), name, "unique", col, key)
        for col in NOT_NULL.get(name, ()):
            if col in df.columns:
                add(df.filter(F.col(col).isNull()), name, "not_null", col, key)
        for (t, col), values in ALLOWED.items():
            if t == name and col in df.columns:
                add(df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values)), name, "allowed_value", col, key)
        for col, (parent, pkey) in FOREIGN.items():
            if col in df.columns and parent in tables and not (parent == name and col == key):
                ref = tables[parent].select(F.col(pkey).alias(col)).distinct()
                add(df.filter(F.col(col).isNotNull()).join(ref, col, "left_anti"), name, "foreign_key", col, key)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violation_counts(viol: DataFrame) -> DataFrame:
    return viol.groupBy("table_name", "rule", "column_name").agg(F.count(F.lit(1)).alias("violations"))


def violation_counts_by_table(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per ``(table_name, rule, column_name)``, only those above 0.

    Not-null and allowed-value rules are counted in one conditional aggregate
    per table (one scan); duplicate and unique rules are a grouped count per
    column; reference rules an anti join against the parent's distinct keys.
    """
    parts: list[DataFrame] = []
    for name, df in tables.items():
        key = df.columns[0]
        conds: list[tuple[str, str, F.Column]] = []
        for col in NOT_NULL.get(name, ()):
            if col in df.columns:
                conds.append(("not_null", col, F.col(col).isNull()))
        for (t, col), values in ALLOWED.items():
            if t == name and col in df.columns:
                conds.append(("allowed_value", col, F.col(col).isNotNull() & ~F.col(col).isin(*values)))
        if conds:
            agg = df.agg(*[F.count_if(c).alias(f"_{i}") for i, (_, _, c) in enumerate(conds)])
            stack = ", ".join(f"'{rule}', '{col}', _{i}" for i, (rule, col, _) in enumerate(conds))
            parts.append(agg.selectExpr(f"'{name}' AS table_name", f"stack({len(conds)}, {stack}) AS (rule, column_name, violations)"))
        for rule, col in [("duplicate_key", key)] + [("unique", c) for c in UNIQUE.get(name, ()) if c in df.columns]:
            dup = (
                df.filter(F.col(col).isNotNull())
                .groupBy(col)
                .count()
                .filter(F.col("count") > 1)
                .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations"))
            )
            parts.append(dup.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), "violations"))
        for col, (parent, pkey) in FOREIGN.items():
            if col in df.columns and parent in tables and not (parent == name and col == key):
                ref = tables[parent].select(F.col(pkey).alias(col)).distinct()
                miss = df.select(col).filter(F.col(col).isNotNull()).join(ref, col, "left_anti").agg(F.count(F.lit(1)).alias("violations"))
                parts.append(miss.select(F.lit(name).alias("table_name"), F.lit("foreign_key").alias("rule"), F.lit(col).alias("column_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("violations") > 0).withColumn("violations", F.col("violations").cast("long"))
