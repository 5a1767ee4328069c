"""Per-event profile features: rolling spend, category activity, app origin, usage.

Features are computed for every event from the customer's own history, with
the event itself included. They use the balanced operators of
``timeseries`` so a customer with a very long history is split by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.config import DEFAULTS, Settings
from ledgerline.functions.stats import MONEY
from ledgerline.operators import timeseries as ts


def millis_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, truncated toward zero."""
    return trunc_div(F.unix_micros(later) - F.unix_micros(earlier), 1000)


def trunc_div(x: Column, d: int) -> Column:
    return F.when(x >= 0, F.floor(x / F.lit(d))).otherwise(-F.floor(-x / F.lit(d))).cast("long")


def spend_7d(tx: DataFrame, days: int = 7, queries: DataFrame | None = None) -> DataFrame:
    """Outgoing spend of the customer over ``[t - days, t]`` as a positive amount.

    ``queries`` (transactions) limits the output rows; by default every row of ``tx``.
    """
    spend = {"spend": F.when(F.col("amount") < 0, -F.col("amount")).otherwise(F.lit(0))}
    if queries is None:
        rows = tx.select(F.col("transaction_id").alias("qid"), "customer_id", F.col("transaction_date").alias("ts"), "amount")
        out = ts.range_totals_self(rows, ["customer_id"], days, spend)
        return out.select(F.col("qid").alias("transaction_id"), "customer_id", F.col("spend").cast(MONEY).alias("spend_7d"))
    q = queries.select(F.col("transaction_id").alias("qid"), "customer_id", F.col("transaction_date").alias("ts"))
    v = tx.select("customer_id", F.col("transaction_date").alias("ts"), "amount")
    out = ts.range_totals(q, v, ["customer_id"], days, spend)
    return out.select(F.col("qid").alias("transaction_id"), "customer_id", F.col("spend").cast(MONEY).alias("spend_7d"))


def category_rolling_30d(tx: DataFrame, days: int = 30, queries: DataFrame | None = None) -> DataFrame:
    """Rolling absolute amount and count in the row's own category over ``[t - days, t]``."""
    keys = ["customer_id", "merchant_category"]
    sums = {"amt": F.abs(F.col("amount")), "cnt": F.lit(1).cast("long")}
    if queries is None:
        rows = tx.select(F.col("transaction_id").alias("qid"), *keys, F.col("transaction_date").alias("ts"), "amount")
        out = ts.range_totals_self(rows, keys, days, sums)
    else:
        q = queries.select(F.col("transaction_id").alias("qid"), *keys, F.col("transaction_date").alias("ts"))
        v = tx.select(*keys, F.col("transaction_date").alias("ts"), "amount")
        out = ts.range_totals(q, v, keys, days, sums)
    return out.select(
        F.col("qid").alias("transaction_id"),
        *keys,
        F.col("amt").cast(MONEY).alias("amount_30d"),
        F.col("cnt").cast("long").alias("count_30d"),
    )


def last_app_event(tx: DataFrame, apps: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each transaction with the customer's latest app event at or before it.

    ``columns`` are those wanted beside the transaction's and customer's ids; ``ts`` is the transaction's time.
    """
    q = tx.select("transaction_id", "customer_id", F.col("transaction_date").alias("ts"))
    e = apps.select("customer_id", F.col("event_timestamp").alias("ts"), F.col("event_id").alias("id"))
    out = ts.latest_before(q, e, ["customer_id"], {"last_event_ts": F.col("ts"), "last_event_id": F.col("id")})
    out = out.withColumn("gap_ms", millis_between(F.col("ts"), F.col("last_event_ts")))
    return out.select("transaction_id", "customer_id", *columns or ["last_event_ts", "last_event_id", "gap_ms"])


def wires(tx: DataFrame) -> DataFrame:
    return tx.filter((F.col("channel") == "wire") & (F.col("amount") < 0))


def wire_app_origin(
    tx: DataFrame, apps: DataFrame, settings: Settings = DEFAULTS, days: int = 30, queries: DataFrame | None = None
) -> DataFrame:
    """For each outgoing wire: wires and app-started wires over ``[t - days, t]``.

    A wire is from the app when the latest app event at or before it is at
    most ``app_origin_s`` seconds earlier; with no earlier event it is not.
    """
    sent = last_app_event(wires(tx), apps, ["ts", "last_event_ts", "gap_ms"])
    gap_us = F.unix_micros("ts") - F.unix_micros("last_event_ts")
    flagged = sent.select("transaction_id", "customer_id", "ts", F.coalesce(gap_us <= F.lit(settings.app_origin_s * 1_000_000), F.lit(False)).alias("from_app"), "gap_ms")
    out = ts.range_totals_self(flagged, ["customer_id"], days, {"n": F.lit(1).cast("long"), "n_app": F.col("from_app").cast("long")})
    if queries is not None:
        out = out.join(queries.select("transaction_id"), "transaction_id", "left_semi")
    return out.select(
        "transaction_id",
        "customer_id",
        F.col("n").cast("long").alias("wires_30d"),
        F.col("n_app").cast("long").alias("from_app_30d"),
        "from_app",
        "gap_ms",
    )


FEATURE_CATEGORIES = ("essential", "exploratory", "commercial")


def feature_narrowing(apps: DataFrame) -> DataFrame:
    """Running count of the customer's events per feature category, in time then id order."""
    sums = {f"{c}_n": (F.col("feature_category") == c).cast("long") for c in FEATURE_CATEGORIES}
    sums = {k: F.coalesce(v, F.lit(0).cast("long")) for k, v in sums.items()}
    base = apps.select("event_id", "customer_id", "event_timestamp", "feature_category")
    out = ts.running_totals(base, ["customer_id"], ["event_timestamp", "event_id"], sums)
    return out.select(
        "event_id",
        "customer_id",
        *[F.col(f"{c}_n").cast("long").alias(f"{c}_n") for c in FEATURE_CATEGORIES],
        ((F.col("essential_n") > 0) & (F.col("exploratory_n") == 0) & (F.col("commercial_n") == 0)).alias("only_essential"),
    )


def session_drop(apps: DataFrame, crm: DataFrame) -> DataFrame:
    """Relative drop of each session against the customer's CRM 30-day session mean."""
    mean = crm.select("customer_id", F.col("avg_session_duration_30d").alias("_mean"))
    j = apps.select("event_id", "customer_id", "session_duration_s").join(mean, "customer_id", "left")
    ratio = F.when(
        F.col("_mean").isNotNull() & (F.col("_mean") != 0),
        (F.col("_mean") - F.col("session_duration_s")).cast("double") / F.col("_mean").cast("double"),
    )
    return j.select("event_id", "customer_id", ratio.alias("drop_ratio"))


def product_interest(apps: DataFrame, tx: DataFrame | None, days: int = 30, queries: DataFrame | None = None) -> DataFrame:
    """Mortgage and investment interest at each app event over ``[t - days, t]``. Without ``tx``, only screen views count."""
    screen = F.col("screen_name")
    av = apps.select(
        "customer_id",
        F.col("event_timestamp").alias("ts"),
        F.coalesce(screen.startswith("mutui/"), F.lit(False)).cast("long").alias("m"),
        F.coalesce(screen.startswith("investimenti/"), F.lit(False)).cast("long").alias("i"),
        F.lit(0).cast("long").alias("t"),
    )
    if tx is not None:
        tv = tx.select(
            "customer_id",
            F.col("transaction_date").alias("ts"),
            F.lit(0).cast("long").alias("m"),
            F.lit(0).cast("long").alias("i"),
            (F.col("merchant_category") == "investment").cast("long").alias("t"),
        )
        av = av.unionByName(tv)
    q = (apps if queries is None else queries).select(F.col("event_id").alias("qid"), "customer_id", F.col("event_timestamp").alias("ts"))
    out = ts.range_totals(q, av, ["customer_id"], days, {"m": F.col("m"), "i": F.col("i"), "t": F.col("t")})
    return out.select(
        F.col("qid").alias("event_id"),
        "customer_id",
        F.col("m").cast("long").alias("mortgage_views_30d"),
        F.col("i").cast("long").alias("investment_views_30d"),
        F.col("t").cast("long").alias("investment_tx_30d"),
    )


def first_payment(tx: DataFrame) -> DataFrame:
    """Whether each transaction is the customer's first with its counterpart (exact text)."""
    c = F.col("counterpart")
    rows = tx.filter(c.isNotNull() & (c != "")).select("transaction_id", "customer_id", "counterpart", "transaction_date")
    out = ts.running_totals(rows, ["customer_id", "counterpart"], ["transaction_date", "transaction_id"], {"k": F.lit(1).cast("long")})
    return out.select(
        "transaction_id",
        "customer_id",
        "counterpart",
        (F.col("k") == 1).alias("is_first"),
        (F.col("k") - 1).cast("long").alias("prior_count"),
    )


def statement(tx: DataFrame) -> DataFrame:
    """Each customer's transactions numbered from 1 in time, then id, order."""
    out = ts.running_totals(tx, ["customer_id"], ["transaction_date", "transaction_id"], {"position": F.lit(1).cast("long")})
    return out.withColumn("position", F.col("position").cast("long"))


LSN_BLOCK = 1 << 30


def running_balance(live: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balance after each live transaction: exported balance plus the running sum by lsn."""
    acc = accounts.select("account_id", "current_balance")
    rows = live.select("transaction_id", "account_id", "lsn", "amount").join(acc, "account_id", "inner")
    out = ts.running_totals(
        rows,
        ["account_id"],
        ["lsn", "transaction_id"],
        {"run": F.col("amount")},
        block=F.floor(F.col("lsn") / F.lit(LSN_BLOCK)).cast("long"),
    )
    return out.select("transaction_id", "account_id", (F.col("current_balance") + F.col("run")).cast(MONEY).alias("balance_after"))


def push_ignore_streak(apps: DataFrame, crm: DataFrame, crm_changes: DataFrame, export_ts: Column) -> DataFrame:
    """The live push-ignore streak at every app event.

    The streak is set by the exported CRM profile (at export time) and by each
    later CRM change, and reset to 0 by an opened push. Each app event gets
    the latest set or reset at or before it; null when none precedes it.
    """
    sets = crm.select("customer_id", export_ts.alias("ts"), F.col("push_ignore_streak").cast("int").alias("v"), F.lit("0").alias("id"))
    changed = crm_changes.select(
        "customer_id", F.timestamp_millis("ts_ms").alias("ts"), F.col("push_ignore_streak").cast("int").alias("v"), F.lpad(F.col("lsn").cast("string"), 20, "0").alias("id")
    )
    opened = (F.col("event_type") == "push_open") | F.coalesce(F.col("is_push_opened"), F.lit(False))
    resets = apps.filter(opened).select("customer_id", F.col("event_timestamp").alias("ts"), F.lit(0).alias("v"), F.col("event_id").alias("id"))
    marks = sets.unionByName(changed).unionByName(resets).filter(F.col("customer_id").isNotNull())
    q = apps.select(F.col("event_id").alias("qid"), "customer_id", F.col("event_timestamp").alias("ts"))
    out = ts.latest_before(q, marks, ["customer_id"], {"push_ignore_streak": F.col("v")})
    return out.select(F.col("qid").alias("event_id"), "customer_id", F.col("ts").alias("event_timestamp"), "push_ignore_streak")
