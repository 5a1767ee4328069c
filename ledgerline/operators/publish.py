"""Baseline records and their JSON messages.

A baseline is one nested record per customer: window statistics, trends,
spending mix maps, income, distinct counterparts and a map of counterpart
profiles keyed by counterpart token (empty when there are none). Messages are
``(key, value)`` pairs with the customer id as key and the record as JSON,
nulls written out, ready for a message topic or a folder sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import date_lit
from ledgerline.functions.stats import AMOUNT, MONEY


def baseline_summary(figures: DataFrame, profiles: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Flat baseline row per customer with counts of its counterpart profiles."""
    counts = profiles.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("profiles_n"), F.count_if(F.col("is_recurring")).alias("recurring_n")
    )
    return figures.join(counts, "customer_id", "left").select(
        "customer_id",
        date_lit(as_of).alias("computed_at"),
        "is_cold_start",
        "w30_sum",
        "w30_count",
        "w90_min",
        "w365_count",
        F.col("weekly_slope").cast("double").alias("w30_weekly_slope"),
        F.col("m90_slope").alias("w90_monthly_slope"),
        F.col("m180_slope").alias("w180_monthly_slope"),
        F.col("income_30d").alias("monthly_income"),
        F.coalesce(F.col("profiles_n"), F.lit(0)).cast("long").alias("profiles_n"),
        F.coalesce(F.col("recurring_n"), F.lit(0)).cast("long").alias("recurring_n"),
    )


def _entries(cond, key, value):
    return F.array_sort(F.collect_list(F.when(cond, F.struct(F.col(key).alias("k"), value.alias("v")))))


def _map(col):
    return F.map_from_entries(col)


def profile_struct() -> F.Column:
    """The published counterpart profile fields."""
    return F.struct(
        F.col("counterpart_token").alias("counterpartToken"),
        F.col("direction").alias("direction"),
        F.col("n").alias("paymentCount12m"),
        F.col("sum_amount").alias("sumAmount12m"),
        F.col("avg_amount").alias("avgAmount12m"),
        F.col("std_amount").alias("stdDev12m"),
        F.col("last_amount").alias("lastAmount"),
        F.col("min_amount").alias("minAmount12m"),
        F.col("max_amount").alias("maxAmount12m"),
        F.col("avg_interval_days").alias("avgIntervalDays"),
        F.col("is_recurring").alias("isRecurring"),
        F.col("is_subscription").alias("isSubscription"),
        F.col("expected_next_ms").alias("expectedNextDate"),
        F.col("last_day_ms").alias("lastDate"),
        F.col("first_day_ms").alias("firstSeenDate"),
        F.col("active_months").alias("monthsActive"),
        F.col("last_category").alias("merchantCategory"),
        F.col("last_channel").alias("channel"),
        F.unix_millis(F.col("last_ts")).alias("lastUpdateTs"),
        # The profile's classification under its table column names.
        F.col("cv").alias("cv"),
        F.col("avg_interval_days").alias("avg_interval_days"),
        F.col("is_recurring").alias("is_recurring"),
        F.col("is_subscription").alias("is_subscription"),
    )


def baseline_records(
    figures: DataFrame, mix: DataFrame, distinct: DataFrame, profiles: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """One nested baseline record per customer (column ``record``) plus ``customer_id``.

    The per-customer maps hold one entry per category, channel or
    counterpart of that customer, so their size is bounded by the customer's
    distinct values, not by its number of transactions.
    """
    is_cat = F.col("dimension") == "category"
    is_chan = F.col("dimension") == "channel"
    maps = mix.groupBy("customer_id").agg(
        _map(_entries(is_cat & (F.col("count_30d") > 0), "value", F.col("amount_30d").cast("double"))).alias("cat_amt"),
        _map(_entries(is_cat & (F.col("count_30d") > 0), "value", F.col("count_30d"))).alias("cat_cnt"),
        _map(
            _entries(
                is_cat & (F.col("count_90d") > 0),
                "value",
                F.bround(F.col("amount_90d") / F.col("count_90d"), 2).cast("double"),
            )
        ).alias("cat_avg"),
        _map(_entries(is_chan & (F.col("count_30d") > 0), "value", F.col("count_30d"))).alias("chan_cnt"),
    )
    cps = profiles.groupBy("customer_id").agg(
        _map(F.array_sort(F.collect_list(F.struct(F.col("counterpart_token").alias("k"), profile_struct().alias("v"))))).alias("cps")
    )
    empty_d = F.create_map().cast(T.MapType(T.StringType(), T.DoubleType()))
    empty_l = F.create_map().cast(T.MapType(T.StringType(), T.LongType()))
    joined = figures.join(maps, "customer_id", "left").join(distinct, "customer_id", "left").join(cps, "customer_id", "left")
    cp_type = cps.schema["cps"].dataType
    record = F.struct(
        F.col("customer_id").alias("customerId"),
        F.date_format(date_lit(as_of), "yyyy-MM-dd'T'00:00:00'Z'").alias("computedAt"),
        F.col("is_cold_start").alias("isColdStart"),
        *[
            F.col(f"{w}_{s}").alias(f"{w}{name}")
            for w in ("w30", "w90", "w365")
            for s, name in (("sum", "SumAmt"), ("count", "Count"), ("avg", "AvgAmt"), ("max", "MaxAmt"), ("min", "MinAmt"), ("std", "StdDev"))
        ],
        F.col("weekly_sums").alias("w30WeeklySums"),
        F.col("weekly_slope").cast("double").alias("w30WeeklySlope"),
        F.col("m90_sums").alias("w90MonthlySums"),
        F.col("m90_slope").alias("w90MonthlySlope"),
        F.col("w180_sum").alias("w180SumAmt"),
        F.col("w180_count").alias("w180Count"),
        F.col("m180_sums").alias("w180MonthlySums"),
        F.col("m180_slope").alias("w180MonthlySlope"),
        F.coalesce(F.col("cat_amt"), empty_d).alias("merchantCatAmounts30d"),
        F.coalesce(F.col("cat_cnt"), empty_l).alias("merchantCatCounts30d"),
        F.coalesce(F.col("cat_avg"), empty_d).alias("merchantCatAvgAmounts90d"),
        F.coalesce(F.col("chan_cnt"), empty_l).alias("channelCounts30d"),
        F.col("income_30d").alias("estimatedMonthlyIncome"),
        F.coalesce(F.col("distinct_counterparts"), F.lit(0)).cast("long").alias("distinctCounterparts30d"),
        F.coalesce(F.col("cps"), F.create_map().cast(cp_type)).alias("counterparts"),
    )
    return joined.select("customer_id", record.alias("record"))


def to_messages(records: DataFrame) -> DataFrame:
    """``(key, value)`` messages: customer id and the record as JSON with nulls kept."""
    return records.select(
        F.col("customer_id").alias("key"),
        F.to_json(F.col("record"), {"ignoreNullFields": "false"}).alias("value"),
    )


READ_BACK_SCHEMA = T.StructType(
    [
        T.StructField("customerId", T.StringType()),
        T.StructField("isColdStart", T.IntegerType()),
        T.StructField("w30SumAmt", T.DecimalType(25, 2)),
        T.StructField("w30Count", T.LongType()),
        T.StructField("w90MinAmt", T.DecimalType(15, 2)),
        T.StructField("w365Count", T.LongType()),
        T.StructField("w90MonthlySlope", T.DoubleType()),
        T.StructField("w180MonthlySlope", T.DoubleType()),
        T.StructField("estimatedMonthlyIncome", T.DecimalType(25, 2)),
        T.StructField("counterparts", T.MapType(T.StringType(), T.StringType())),
    ]
)


def read_back(messages: DataFrame, n: int | None = 10) -> DataFrame:
    """Typed fields of published baseline messages, ordered by key."""
    parsed = messages.select(F.col("key"), F.from_json(F.col("value"), READ_BACK_SCHEMA).alias("m"))
    if n is not None:
        parsed = parsed.orderBy("key").limit(n)
    return parsed.select(
        F.col("m.customerId").alias("customerId"),
        F.col("m.isColdStart").alias("isColdStart"),
        F.col("m.w30SumAmt").cast(MONEY).alias("w30SumAmt"),
        F.col("m.w30Count").alias("w30Count"),
        F.col("m.w90MinAmt").cast(AMOUNT).alias("w90MinAmt"),
        F.col("m.w365Count").alias("w365Count"),
        F.col("m.w90MonthlySlope").alias("w90MonthlySlope"),
        F.col("m.w180MonthlySlope").alias("w180MonthlySlope"),
        F.col("m.estimatedMonthlyIncome").cast(MONEY).alias("estimatedMonthlyIncome"),
        F.coalesce(F.size(F.col("m.counterparts")), F.lit(0)).cast("int").alias("n_counterparts"),
    )


def write_messages(messages: DataFrame, path: str) -> None:
    """Write messages to a new folder as JSON lines of ``{key, value}``."""
    messages.write.json(path)


def write_baseline_table(records: DataFrame, path: str) -> None:
    """Write the nested baseline records as a new Parquet table, one row per customer."""
    records.select("customer_id", "record").write.parquet(path)
