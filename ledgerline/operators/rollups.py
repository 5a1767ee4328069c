"""Daily partial aggregates per customer and per customer-counterpart pair.

Daily state holds only mergeable columns (count, sum, sum of squares, min,
max, income, distinct-count sketches, latest attributes). Two states with the
same key combine with ``merge_daily_state`` whatever batches they came from,
so the streaming rollup, a back-fill and a late row all end in the same rows.
Aggregations group by ``(customer_id, day)`` and use Spark's partial
aggregation, so a very active customer is pre-combined on every map task and
spread over its days rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import DEFAULTS, Settings
from ledgerline.functions.dates import utc_day
from ledgerline.functions.hashing import hmac_sha256
from ledgerline.functions.stats import AMOUNT, MONEY, SUM_SQ, mean_double, pop_std

# Stands for "no counterpart" (null or empty) in distinct counts; it cannot
# occur in real text, and the sketch would silently skip an empty string.
NO_COUNTERPART = "\u0000none"
HLL_LG_K = 16


def with_day(txns: DataFrame, ts: str = "transaction_date") -> DataFrame:
    return txns.withColumn("day", utc_day(ts))


def daily_state(txns: DataFrame, settings: Settings = DEFAULTS, keys: list[str] | None = None) -> DataFrame:
    """Mergeable cash-flow state per ``(customer_id, day)`` of signed amounts.

    ``keys`` adds grouping columns (for instance a batch id of partial states).
    """
    amt = F.col("amount")
    income = F.when((amt > 0) & F.col("channel").isin(*settings.income_channels), amt)
    return (
        with_day(txns)
        .groupBy(*(keys or []), "customer_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(amt).cast(MONEY).alias("sum_amount"),
            F.sum(amt * amt).cast(SUM_SQ).alias("sum_sq"),
            F.min(amt).cast(AMOUNT).alias("min_amount"),
            F.max(amt).cast(AMOUNT).alias("max_amount"),
            F.coalesce(F.sum(income), F.lit(0)).cast(MONEY).alias("income_amount"),
        )
    )


def merge_daily_state(states: DataFrame) -> DataFrame:
    """Combine partial daily states with the same key into one row per key."""
    return states.groupBy("customer_id", "day").agg(
        F.sum("n").alias("n"),
        F.sum("sum_amount").cast(MONEY).alias("sum_amount"),
        F.sum("sum_sq").cast(SUM_SQ).alias("sum_sq"),
        F.min("min_amount").cast(AMOUNT).alias("min_amount"),
        F.max("max_amount").cast(AMOUNT).alias("max_amount"),
        F.sum("income_amount").cast(MONEY).alias("income_amount"),
    )


def finalize_daily_state(state: DataFrame) -> DataFrame:
    """Add mean and population deviation to merged daily state."""
    return state.select(
        "customer_id",
        "day",
        "n",
        "sum_amount",
        "sum_sq",
        "min_amount",
        "max_amount",
        mean_double("n", "sum_amount").alias("avg_amount"),
        pop_std("n", "sum_amount", "sum_sq").alias("stddev_amount"),
        "income_amount",
    )


def daily_categories(txns: DataFrame) -> DataFrame:
    """Absolute amount and count per ``(customer_id, day, merchant_category)``."""
    return (
        with_day(txns)
        .groupBy("customer_id", "day", "merchant_category")
        .agg(F.sum(F.abs("amount")).cast(MONEY).alias("abs_amount"), F.count(F.lit(1)).alias("n"))
    )


def daily_channels(txns: DataFrame) -> DataFrame:
    """Transaction count per ``(customer_id, day, channel)``."""
    return with_day(txns).groupBy("customer_id", "day", "channel").agg(F.count(F.lit(1)).alias("n"))


def counterpart_value(col: str = "counterpart"):
    """Counterpart text for distinct counts: null and '' become one value."""
    c = F.col(col)
    return F.when(c.isNull() | (c == ""), F.lit(NO_COUNTERPART)).otherwise(c)


def daily_counterpart_sketch(txns: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Mergeable HLL sketch of distinct counterparts per ``(customer_id, day)``."""
    return (
        with_day(txns)
        .groupBy("customer_id", "day")
        .agg(F.hll_sketch_agg(counterpart_value(), lg_k).alias("counterpart_sketch"))
    )


def sketch_estimate(sketch_col: str = "counterpart_sketch"):
    return F.hll_sketch_estimate(F.col(sketch_col))


def merge_sketches(df: DataFrame, keys: list[str], sketch_col: str = "counterpart_sketch") -> DataFrame:
    return df.groupBy(*keys).agg(F.hll_union_agg(F.col(sketch_col), True).alias(sketch_col))


def counterpart_daily(txns: DataFrame, key: str = "counterpart") -> DataFrame:
    """Daily statistics per customer and counterpart key, with the latest attributes.

    ``key`` names the counterpart column to group by (clear text or token).
    Rows without a counterpart (null or '') are skipped. The latest row is
    the one with the greatest time, ties to the greatest transaction id.
    """
    amt = F.col("amount")
    order = F.struct(F.col("transaction_date"), F.col("transaction_id"))
    return (
        with_day(txns)
        .groupBy("customer_id", key, "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(amt).cast(MONEY).alias("sum_amount"),
            F.sum(amt * amt).cast(SUM_SQ).alias("sum_sq"),
            F.min(amt).cast(AMOUNT).alias("min_amount"),
            F.max(amt).cast(AMOUNT).alias("max_amount"),
            F.max_by(
                F.struct(
                    F.col("merchant_category").alias("last_category"),
                    F.col("channel").alias("last_channel"),
                    F.col("transaction_date").alias("last_ts"),
                    F.col("transaction_id").alias("last_tid"),
                ),
                order,
            ).alias("_last"),
        )
        .select("customer_id", key, "day", "n", "sum_amount", "sum_sq", "min_amount", "max_amount", "_last.*")
    )


def with_counterpart(txns: DataFrame) -> DataFrame:
    c = F.col("counterpart")
    return txns.filter(c.isNotNull() & (c != ""))


def tokenized_counterparts(txns: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return with_counterpart(txns).withColumn("counterpart_token", hmac_sha256("counterpart", settings.secret))


def merge_counterpart_daily(states: DataFrame, key: str = "counterpart_token") -> DataFrame:
    """Combine partial counterpart states; the latest attributes win by time, then id."""
    return (
        states.groupBy("customer_id", key, "day")
        .agg(
            F.sum("n").alias("n"),
            F.sum("sum_amount").cast(MONEY).alias("sum_amount"),
            F.sum("sum_sq").cast(SUM_SQ).alias("sum_sq"),
            F.min("min_amount").cast(AMOUNT).alias("min_amount"),
            F.max("max_amount").cast(AMOUNT).alias("max_amount"),
            F.max_by(
                F.struct("last_category", "last_channel", "last_ts", "last_tid"),
                F.struct("last_ts", "last_tid"),
            ).alias("_last"),
        )
        .select("customer_id", key, "day", "n", "sum_amount", "sum_sq", "min_amount", "max_amount", "_last.*")
    )


def finalize_counterpart_daily(state: DataFrame, key: str = "counterpart_token") -> DataFrame:
    return state.select(
        "customer_id",
        key,
        "day",
        "n",
        "sum_amount",
        "min_amount",
        "max_amount",
        mean_double("n", "sum_amount").alias("avg_amount"),
        pop_std("n", "sum_amount", "sum_sq").alias("stddev_amount"),
        "last_category",
        "last_channel",
        "last_ts",
    )
