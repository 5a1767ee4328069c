"""Per-customer behavioural baselines built from daily state.

Every window statistic is a conditional aggregate over the customer's daily
rows, so one ``groupBy(customer_id)`` computes the 30/90/180-day and retained
windows, the weekly and monthly buckets, income and the cold-start count in
a single pass. Daily rows are bounded by the number of days kept, so a very
active customer costs no more here than a quiet one.

``age`` is ``as_of - day`` in days; rows with negative age (after ``as_of``)
are never read, so replays cannot see the future.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.config import DEFAULTS, Settings
from ledgerline.functions.dates import age_days, date_lit, months_before
from ledgerline.functions.stats import AMOUNT, MONEY, ls_slope_sql, pop_std_round2_sql
from ledgerline.operators.rollups import merge_sketches, sketch_estimate

# Weekly buckets of the last 30 days, oldest first: (oldest age, newest age).
WEEK_BUCKETS = ((30, 22), (21, 15), (14, 8), (7, 0))
# Monthly (30-day) buckets of the last 180 days, oldest first.
MONTH_BUCKETS = ((180, 151), (150, 121), (120, 91), (90, 61), (60, 31), (30, 0))
WINDOWS = {"w30": 30, "w90": 90, "w180": 180}


def _sum_if(cond: Column, value: str) -> Column:
    return F.sum(F.when(cond, F.col(value)))


def baseline_figures(daily: DataFrame, as_of: dt.date | str, settings: Settings = DEFAULTS) -> DataFrame:
    """All scalar baseline figures per customer from merged daily state.

    Customers with at least one day on or before ``as_of`` get a row.
    ``retained_n`` counts transactions in the retained period (the last
    ``retention_months`` calendar months); window statistics only read
    retained days. Expressions are written as SQL text so that building the
    plan costs one call per column.
    """
    d = daily.filter(F.col("day") <= date_lit(as_of)).select(
        "*",
        F.datediff(date_lit(as_of), F.col("day")).alias("age"),
        (F.col("day") >= months_before(as_of, settings.retention_months)).alias("kept"),
    )
    conds = {name: f"age <= {days} AND kept" for name, days in WINDOWS.items()}
    conds["w365"] = "kept"
    aggs = ["SUM(CASE WHEN kept THEN n END) AS retained_n"]
    for name, cond in conds.items():
        aggs += [
            f"SUM(CASE WHEN {cond} THEN n END) AS {name}_n",
            f"SUM(CASE WHEN {cond} THEN sum_amount END) AS {name}_s",
            f"SUM(CASE WHEN {cond} THEN sum_sq END) AS {name}_sq",
            f"MIN(CASE WHEN {cond} THEN min_amount END) AS {name}_mn",
            f"MAX(CASE WHEN {cond} THEN max_amount END) AS {name}_mx",
        ]
    for i, (hi, lo) in enumerate(WEEK_BUCKETS):
        aggs.append(f"SUM(CASE WHEN age BETWEEN {lo} AND {hi} THEN sum_amount END) AS wk{i}")
    for i, (hi, lo) in enumerate(MONTH_BUCKETS):
        aggs.append(f"SUM(CASE WHEN age BETWEEN {lo} AND {hi} THEN sum_amount END) AS mo{i}")
    aggs.append("SUM(CASE WHEN age <= 30 THEN income_amount END) AS income_raw")
    g = d.groupBy("customer_id").agg(*[F.expr(a) for a in aggs])

    out = ["customer_id", "CAST(COALESCE(retained_n, 0) AS BIGINT) AS retained_n"]
    for name in conds:
        n = f"CAST(COALESCE({name}_n, 0) AS BIGINT)"
        sm = f"CAST(COALESCE({name}_s, 0) AS {MONEY})"
        out += [f"{n} AS {name}_count", f"{sm} AS {name}_sum"]
        if name != "w180":
            out += [
                f"CASE WHEN {n} > 0 THEN CAST(bround({sm} / {n}, 2) AS {MONEY}) END AS {name}_avg",
                f"CAST(COALESCE({name}_mx, 0) AS {AMOUNT}) AS {name}_max",
                f"CAST(COALESCE({name}_mn, 0) AS {AMOUNT}) AS {name}_min",
                f"{pop_std_round2_sql(n, sm, f'{name}_sq')} AS {name}_std",
            ]
    weeks = [f"CAST(COALESCE(wk{i}, 0) AS {MONEY})" for i in range(len(WEEK_BUCKETS))]
    months = [f"CAST(COALESCE(mo{i}, 0) AS {MONEY})" for i in range(len(MONTH_BUCKETS))]
    out += [
        f"array({', '.join(weeks)}) AS weekly_sums",
        f"CAST({weeks[-1]} - {weeks[0]} AS {MONEY}) AS weekly_slope",
        f"array({', '.join(months)}) AS m180_sums",
        f"{ls_slope_sql(months)} AS m180_slope",
        f"array({', '.join(months[-3:])}) AS m90_sums",
        f"{ls_slope_sql(months[-3:])} AS m90_slope",
        f"CAST({months[-1]} - {months[-3]} AS {MONEY}) AS m90_diff",
        f"CAST(COALESCE(income_raw, 0) AS {MONEY}) AS income_30d",
        f"CAST(CASE WHEN COALESCE(retained_n, 0) < {settings.cold_start_threshold} THEN 1 ELSE 0 END AS INT) AS is_cold_start",
    ]
    return g.selectExpr(*out)


def retained_customers(figures: DataFrame) -> DataFrame:
    """Customers with a transaction in the retained period."""
    return figures.filter(F.col("retained_n") > 0)


WINDOW_STATS_COLUMNS = [
    "customer_id",
    *[f"w30_{s}" for s in ("sum", "count", "avg", "max", "min", "std")],
    *[f"w90_{s}" for s in ("sum", "count", "avg", "max", "min", "std")],
    "w180_sum",
    "w180_count",
    *[f"w365_{s}" for s in ("sum", "count", "avg", "max", "min", "std")],
]


def window_stats(figures: DataFrame) -> DataFrame:
    return retained_customers(figures).select(*WINDOW_STATS_COLUMNS)


def weekly_trend(figures: DataFrame) -> DataFrame:
    return retained_customers(figures).select("customer_id", "weekly_sums", "weekly_slope")


def monthly_trend(figures: DataFrame) -> DataFrame:
    return retained_customers(figures).select(
        "customer_id", "m180_sums", "m180_slope", "m90_sums", "m90_slope", "m90_diff"
    )


def monthly_income(figures: DataFrame) -> DataFrame:
    return retained_customers(figures).select("customer_id", "income_30d")


def cold_start(figures: DataFrame) -> DataFrame:
    return retained_customers(figures).select(F.col("customer_id"), F.col("retained_n").alias("n"), "is_cold_start")


def category_mix(daily_cats: DataFrame, daily_chans: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Spending mix per customer: one row per (customer, dimension, value).

    Category rows carry absolute amounts and counts over 30 and 90 days;
    channel rows carry only the 30-day count.
    """
    age = age_days(as_of, "day")
    cats = (
        daily_cats.filter((age >= 0) & (age <= 90))
        .withColumn("age", age)
        .groupBy("customer_id", "merchant_category")
        .agg(
            F.coalesce(_sum_if(F.col("age") <= 30, "abs_amount"), F.lit(0)).cast(MONEY).alias("amount_30d"),
            F.coalesce(_sum_if(F.col("age") <= 30, "n"), F.lit(0)).cast("long").alias("count_30d"),
            F.sum("abs_amount").cast(MONEY).alias("amount_90d"),
            F.sum("n").cast("long").alias("count_90d"),
        )
        .select(
            "customer_id",
            F.lit("category").alias("dimension"),
            F.col("merchant_category").alias("value"),
            "amount_30d",
            "count_30d",
            "amount_90d",
            "count_90d",
        )
    )
    chans = (
        daily_chans.filter((age >= 0) & (age <= 30))
        .groupBy("customer_id", "channel")
        .agg(F.sum("n").cast("long").alias("count_30d"))
        .select(
            "customer_id",
            F.lit("channel").alias("dimension"),
            F.col("channel").alias("value"),
            F.lit(None).cast(MONEY).alias("amount_30d"),
            "count_30d",
            F.lit(None).cast(MONEY).alias("amount_90d"),
            F.lit(None).cast("long").alias("count_90d"),
        )
    )
    return cats.unionByName(chans)


def category_avg_ticket(mix: DataFrame) -> DataFrame:
    """Mean absolute amount per transaction by category over 90 days."""
    cats = mix.filter((F.col("dimension") == "category") & (F.col("count_90d") > 0))
    return cats.select(
        "customer_id",
        F.col("value").alias("merchant_category"),
        F.bround(F.col("amount_90d") / F.col("count_90d"), 2).cast(MONEY).alias("avg_ticket_90d"),
        "count_90d",
    )


def distinct_counterparts(daily_sketch: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Estimated distinct counterparts per customer over the last ``days`` days."""
    age = age_days(as_of, "day")
    recent = daily_sketch.filter((age >= 0) & (age <= days))
    return merge_sketches(recent, ["customer_id"]).select(
        "customer_id", sketch_estimate().cast("long").alias("distinct_counterparts")
    )
