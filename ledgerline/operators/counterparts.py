"""Counterpart statistics and profiles per customer-counterpart relation.

Statistics are merged from daily counterpart state over twelve calendar
months, so a relation with many payments is pre-combined per day. Profiles
classify each relation: direction, cadence, recurrence and subscription
likeness, and predict the next payment date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import DEFAULTS, Settings
from ledgerline.functions.dates import MILLIS_PER_DAY, date_epoch_millis, date_lit, months_before, yyyymm
from ledgerline.functions.stats import AMOUNT, MONEY, pop_std_round2


def counterpart_stats(
    cp_daily: DataFrame, as_of: dt.date | str, settings: Settings = DEFAULTS, key: str = "counterpart"
) -> DataFrame:
    """Twelve-month statistics per (customer_id, key) from daily counterpart state."""
    d = cp_daily.filter(
        (F.col("day") >= months_before(as_of, settings.counterpart_months)) & (F.col("day") <= date_lit(as_of))
    )
    g = d.groupBy("customer_id", key).agg(
        F.sum("n").alias("n"),
        F.sum("sum_amount").cast(MONEY).alias("sum_amount"),
        F.sum("sum_sq").alias("sum_sq"),
        F.min("min_amount").cast(AMOUNT).alias("min_amount"),
        F.max("max_amount").cast(AMOUNT).alias("max_amount"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct(yyyymm(F.col("day"))).cast("int").alias("active_months"),
        F.max_by(
            F.struct("last_category", "last_channel", "last_ts"), F.struct("last_ts", "last_tid")
        ).alias("_last"),
    )
    return finish_stats(g, ["customer_id", key])


def finish_stats(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Rounded mean, deviation and latest attributes from merged daily state; relations without payments go."""
    return totals.filter(F.col("n") >= 1).select(
        *keys,
        F.col("n").cast("long").alias("n"),
        "sum_amount",
        "min_amount",
        "max_amount",
        F.bround(F.col("sum_amount") / F.col("n"), 2).cast(MONEY).alias("avg_amount"),
        pop_std_round2("n", "sum_amount", "sum_sq").alias("std_amount"),
        "first_day",
        "last_day",
        "active_months",
        F.col("_last.last_category").alias("last_category"),
        F.col("_last.last_channel").alias("last_channel"),
        F.col("_last.last_ts").alias("last_ts"),
    )


def counterpart_profiles(stats: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add direction, cv, cadence, recurrence, subscription and next-payment fields.

    Reads the rounded mean and deviation. ``avg_interval_days`` is
    ``30 * active_months / n`` rounded half-even to one place, and cannot
    exceed 30, so any relation active in three months with three payments is
    recurring. ``is_subscription`` ignores direction, so a steady salary by
    wire qualifies. ``last_amount`` is the extreme in the relation's
    direction, not the latest amount.
    """
    avg = F.col("avg_amount")
    months = F.col("active_months")
    n = F.col("n")
    interval = F.when(
        (months >= 2) & (n >= 2), F.bround((F.lit(30) * months).cast("decimal(20,0)") / n, 1)
    ).otherwise(F.lit(0)).cast("double")
    direction = F.when(avg > 0, F.lit("INBOUND")).otherwise(F.lit("OUTBOUND"))
    cv = F.when(F.abs(avg) <= F.lit(0.01), F.lit(999.0)).otherwise(
        F.col("std_amount") / F.abs(avg).cast("double")
    )
    out = stats.select("*", direction.alias("direction"), cv.alias("cv"), interval.alias("avg_interval_days"))
    recurring = (n >= 3) & (months >= 3) & (F.col("avg_interval_days") > 0) & (F.col("avg_interval_days") <= 45)
    out = out.withColumn("is_recurring", recurring)
    sub = (
        F.col("is_recurring")
        & (F.col("cv") < 0.15)
        & F.coalesce(F.col("last_channel").isin(*settings.subscription_channels), F.lit(False))
    )
    out = out.withColumn("is_subscription", sub)
    next_days = F.bround(F.col("avg_interval_days"), 0).cast("int")
    return out.select(
        "*",
        F.when(F.col("avg_interval_days") == 0, F.lit(0).cast("long"))
        .otherwise((F.unix_date("last_day").cast("long") + next_days) * F.lit(MILLIS_PER_DAY))
        .alias("expected_next_ms"),
        date_epoch_millis("last_day").alias("last_day_ms"),
        date_epoch_millis("first_day").alias("first_day_ms"),
        F.when(F.col("direction") == "INBOUND", F.col("max_amount")).otherwise(F.col("min_amount")).cast(AMOUNT).alias("last_amount"),
    )
