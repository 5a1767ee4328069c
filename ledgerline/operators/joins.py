"""Joins: interval correlation, as-of market context, point-in-time baselines, context.

None of these joins compares every pair of a customer's rows. Interval joins
look only at rows close in time; the market lookup matches on
the day of each validity range; point-in-time baselines use day-granular
range windows over daily state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import MICROS_PER_DAY, utc_day
from ledgerline.functions.stats import AMOUNT, MONEY
from ledgerline.operators.features import millis_between, trunc_div


def correlate(tx: DataFrame, apps: DataFrame, before_s: int = 5, after_s: int = 5) -> DataFrame:
    """Interval join of transactions and app events of one customer, unmatched rows kept.

    Output kinds: ``joined``, ``txn_only`` and ``app_only``. Both sides are
    shuffled once, by customer and day. A row near midnight is also seen by the
    day next to it, so every transaction finds its events, and every event
    learns whether it has a transaction, among the rows of its own day.
    """
    none = F.lit(None).cast("string")
    before, after = before_s * 1_000_000, after_s * 1_000_000
    rows = tx.select("customer_id", "transaction_id", none.alias("event_id"), F.unix_micros("transaction_date").alias("at")).unionByName(
        apps.select("customer_id", none.alias("transaction_id"), "event_id", F.unix_micros("event_timestamp").alias("at"))
    )
    day_of = lambda at: F.floor(at / F.lit(MICROS_PER_DAY)).cast("long")
    at, margin, is_tx = F.col("at"), max(before, after), F.col("transaction_id").isNotNull()
    rows = rows.withColumn("day", F.explode(F.array_distinct(F.array(day_of(at), day_of(at - margin), day_of(at + margin)))))
    days = Window.partitionBy("customer_id", "day").orderBy("at")
    events = F.collect_list(F.when(F.col("event_id").isNotNull(), F.struct("event_id", "at"))).over(days.rangeBetween(-before, after))
    latest_tx = F.max(F.when(is_tx, at)).over(days.rangeBetween(Window.unboundedPreceding, before))
    known = F.col("customer_id").isNotNull() & at.isNotNull()
    seen = rows.select("*", F.when(known & is_tx, events).alias("events"), F.coalesce(known & (latest_tx >= at - after), F.lit(False)).alias("has_tx"))
    own = seen.where(F.col("day").eqNullSafe(day_of(at)) & (is_tx | ~F.col("has_tx")))
    out = own.select("customer_id", "transaction_id", "event_id", "at", F.explode_outer("events").alias("event"))
    joined = F.col("event").isNotNull()
    return out.select(
        "customer_id",
        "transaction_id",
        F.coalesce("event.event_id", "event_id").alias("event_id"),
        F.when(joined, "joined").when(is_tx, "txn_only").otherwise("app_only").alias("kind"),
        F.when(joined, trunc_div(F.col("event.at") - at, 1000)).alias("gap_ms"),
    )


def interval_pairs(tx: DataFrame, apps: DataFrame, before_s: int = 5, after_s: int = 5) -> DataFrame:
    """Pairs of one customer with ``t - before_s <= event time <= t + after_s`` (inclusive).

    Events are bucketed by time; each transaction looks only into the buckets
    its interval touches, so work per customer grows with the rows inside each
    interval, not with the product of all rows.
    """
    width_us = max(before_s + after_s, 1) * 1_000_000
    t = tx.select("transaction_id", "customer_id", "transaction_date")
    e = apps.select("event_id", F.col("customer_id").alias("e_customer_id"), "event_timestamp")
    lo = F.floor((F.unix_micros("transaction_date") - F.lit(before_s * 1_000_000)) / F.lit(width_us)).cast("long")
    hi = F.floor((F.unix_micros("transaction_date") + F.lit(after_s * 1_000_000)) / F.lit(width_us)).cast("long")
    tb = t.withColumn("bucket", F.explode(F.array_distinct(F.array(lo, hi))))
    eb = e.withColumn("e_bucket", F.floor(F.unix_micros("event_timestamp") / F.lit(width_us)).cast("long"))
    start = F.col("transaction_date") - F.make_dt_interval(secs=F.lit(before_s))
    end = F.col("transaction_date") + F.make_dt_interval(secs=F.lit(after_s))
    pairs = tb.join(eb, (F.col("customer_id") == F.col("e_customer_id")) & (F.col("bucket") == F.col("e_bucket"))).filter(
        (F.col("event_timestamp") >= start) & (F.col("event_timestamp") <= end)
    )
    return pairs.select(
        "customer_id",
        "transaction_id",
        "event_id",
        F.lit("joined").alias("kind"),
        millis_between(F.col("event_timestamp"), F.col("transaction_date")).alias("gap_ms"),
    )


def with_unmatched(joined: DataFrame, tx: DataFrame, apps: DataFrame) -> DataFrame:
    """The pairs, and every transaction and app event that is in none of them."""
    txn_only = tx.join(joined.select("transaction_id").distinct(), "transaction_id", "left_anti").select(
        "customer_id", "transaction_id", F.lit(None).cast("string").alias("event_id"), F.lit("txn_only").alias("kind"), F.lit(None).cast("long").alias("gap_ms")
    )
    app_only = apps.join(joined.select("event_id").distinct(), "event_id", "left_anti").select(
        "customer_id", F.lit(None).cast("string").alias("transaction_id"), "event_id", F.lit("app_only").alias("kind"), F.lit(None).cast("long").alias("gap_ms")
    )
    return joined.unionByName(txn_only).unionByName(app_only)


def market_context(tx: DataFrame, market: DataFrame, metric: str = "irs_10y") -> DataFrame:
    """Latest value and change of one market metric at each transaction's time.

    Records equal in everything but their id count once. Each record is valid
    from its time until the next record's time. Closed validity ranges are
    expanded to the days they touch and matched on day, then on time; the
    open-ended last record is matched on time alone, being a single row. Spark
    chooses the day join by the size of the series.
    """
    m = market.filter(F.col("metric_name") == metric).drop("record_id").dropDuplicates()
    w = Window.partitionBy("metric_name").orderBy("recorded_at", "value")
    rng = m.select(
        F.col("value").alias("metric_value"),
        (F.col("value") - F.col("previous_value")).cast("decimal(11,5)").alias("metric_change"),
        F.col("recorded_at"),
        F.lead("recorded_at").over(w).alias("valid_to"),
    ).filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("recorded_at")))
    closed = rng.filter(F.col("valid_to").isNotNull()).withColumn(
        "day", F.explode(F.sequence(utc_day("recorded_at"), utc_day("valid_to")))
    )
    last = rng.filter(F.col("valid_to").isNull()).drop("valid_to")
    t = tx.select("transaction_id", "transaction_date").withColumn("day", utc_day("transaction_date"))
    hit = t.join(closed, "day", "inner").filter(
        (F.col("recorded_at") <= F.col("transaction_date")) & (F.col("transaction_date") < F.col("valid_to"))
    )
    late = t.join(F.broadcast(last), F.col("recorded_at") <= F.col("transaction_date"), "inner")
    cols = ["transaction_id", "metric_value", "metric_change", "recorded_at"]
    found = hit.select(*cols).unionByName(late.select(*cols))
    return tx.select("transaction_id").join(found, "transaction_id", "left")


def prior_day_baseline(history_daily: DataFrame, live: DataFrame) -> DataFrame:
    """Baseline figures of each live transaction from history up to the previous day.

    ``history_daily`` is merged daily state of history. For a transaction on
    day ``d`` the baseline date is ``d - 1``: the 30-day window covers days
    ``d - 31 .. d - 1`` and the 90-day window ``d - 91 .. d - 1``. Empty
    windows give 0.
    """
    probes = live.select("transaction_id", "customer_id", utc_day("transaction_date").alias("day"))
    pdays = probes.select("customer_id", "day").distinct()
    d = history_daily.select("customer_id", "day", "n", "min_amount").withColumn("_k", F.lit(0))
    p = pdays.select("customer_id", "day", F.lit(None).cast("long").alias("n"), F.lit(None).cast(AMOUNT).alias("min_amount"), F.lit(1).alias("_k"))
    dnum = F.unix_date(F.col("day"))
    base = Window.partitionBy("customer_id").orderBy(dnum)
    w30 = base.rangeBetween(-31, -1)
    w90 = base.rangeBetween(-91, -1)
    u = d.unionByName(p).select(
        "customer_id",
        "day",
        "_k",
        F.coalesce(F.sum("n").over(w30), F.lit(0)).cast("long").alias("w30_count"),
        F.coalesce(F.min("min_amount").over(w90), F.lit(0)).cast(AMOUNT).alias("w90_min"),
        F.coalesce(F.sum("n").over(w90), F.lit(0)).cast("long").alias("w90_count"),
    ).filter(F.col("_k") == 1).drop("_k")
    return probes.join(u, ["customer_id", "day"], "left").select(
        "transaction_id",
        "customer_id",
        F.date_sub(F.col("day"), 1).alias("as_of"),
        F.coalesce(F.col("w30_count"), F.lit(0)).cast("long").alias("w30_count"),
        F.coalesce(F.col("w90_min"), F.lit(0)).cast(AMOUNT).alias("w90_min"),
        F.coalesce(F.col("w90_count"), F.lit(0)).cast("long").alias("w90_count"),
    )


def customer_context(customers: DataFrame, accounts: DataFrame, cards: DataFrame, loans: DataFrame, crm: DataFrame) -> DataFrame:
    """One wide row per customer: accounts, active credit cards, loans and CRM facts.

    Every one-to-many side is aggregated per customer before the join, so
    the joins are one-to-one.
    """
    acc = accounts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("current_balance").cast(MONEY).alias("total_balance")
    )
    credit = cards.filter((F.col("card_type") == "credit") & (F.col("status") == "active"))
    usage = F.when(F.col("plafond_limit").isNotNull() & (F.col("plafond_limit") != 0), (F.col("plafond_used") / F.col("plafond_limit")).cast("double"))
    crd = credit.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_credit_active"), F.max(usage).alias("max_card_usage"))
    active = F.col("status") == "active"
    ln = loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.max(F.when(active & (F.col("loan_type") == "credit_line"), F.col("credit_line_usage_pct"))).alias("max_credit_line_usage"),
        F.max(F.when(active, F.col("days_past_due"))).alias("max_days_past_due"),
    )
    c = crm.select("customer_id", "has_mortgage", "push_ignore_streak", "avg_session_duration_30d")
    out = (
        customers.select("customer_id", "segment", "active_pattern")
        .join(acc, "customer_id", "left")
        .join(crd, "customer_id", "left")
        .join(ln, "customer_id", "left")
        .join(c, "customer_id", "left")
    )
    return out.select(
        "customer_id",
        "segment",
        "active_pattern",
        F.coalesce(F.col("n_accounts"), F.lit(0)).cast("long").alias("n_accounts"),
        F.coalesce(F.col("total_balance"), F.lit(0)).cast(MONEY).alias("total_balance"),
        F.coalesce(F.col("n_credit_active"), F.lit(0)).cast("long").alias("n_credit_active"),
        "max_card_usage",
        F.coalesce(F.col("n_loans"), F.lit(0)).cast("long").alias("n_loans"),
        F.col("max_credit_line_usage").cast("decimal(5,2)").alias("max_credit_line_usage"),
        F.col("max_days_past_due").cast("int").alias("max_days_past_due"),
        "has_mortgage",
        F.col("push_ignore_streak").cast("short").alias("push_ignore_streak"),
        F.col("avg_session_duration_30d").cast("int").alias("avg_session_duration_30d"),
    )


def attach_profile(live: DataFrame, profiles: DataFrame, key: str = "counterpart") -> DataFrame:
    """Each live transaction with a counterpart, joined to its relation's profile."""
    c = F.col("counterpart")
    t = live.filter(c.isNotNull() & (c != "")).select("transaction_id", "customer_id", "counterpart", "amount", *( [key] if key != "counterpart" else []))
    p = profiles.select(
        "customer_id",
        F.col(key).alias("_pk"),
        "direction",
        "n",
        "avg_amount",
        "is_recurring",
        "is_subscription",
        F.lit(True).alias("has_profile"),
        *[x for x in ("first_day",) if x in profiles.columns],
    )
    j = t.join(p, (t["customer_id"] == p["customer_id"]) & (t[key] == p["_pk"]), "left").drop(p["customer_id"]).drop("_pk")
    return j.withColumn("has_profile", F.coalesce(F.col("has_profile"), F.lit(False)))
