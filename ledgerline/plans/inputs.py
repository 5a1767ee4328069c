"""Shared inputs of the jobs: de-duplicated facts and their daily state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULTS, Settings
from ledgerline.functions.dates import utc_day
from ledgerline.operators import rollups
from ledgerline.sources import changes as ch
from ledgerline.sources import tables as tb

TX_COLUMNS = [
    "transaction_id",
    "account_id",
    "customer_id",
    "amount",
    "merchant_category",
    "channel",
    "counterpart",
    "card_id",
    "transaction_date",
]


Days = tuple[dt.date, dt.date]


def last_days(as_of: dt.date | str, days: int) -> Days:
    """The first and last day of the ``days`` days before ``as_of`` and that day itself."""
    last = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return last - dt.timedelta(days=days), last


def last_months(as_of: dt.date | str, months: int) -> Days:
    """Days that hold the ``months`` calendar months before ``as_of``, and up to three days a month more."""
    return last_days(as_of, 31 * months)


def history(
    spark: SparkSession,
    data_dir: str,
    columns: list[str] | None = None,
    days: Days | None = None,
    customers: DataFrame | None = None,
    near: dict[str, Column] | None = None,
) -> DataFrame:
    """Exported transactions, one row per transaction id, of all or some days and customers, dealt out by ``near`` if given."""
    return tb.transactions(spark, data_dir, columns or TX_COLUMNS, days, customers, near)


def together(*columns: str) -> dict[str, Column]:
    return {c: F.col(c) for c in columns}


def daily(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, days: Days | None = None) -> DataFrame:
    """Merged daily customer state built from exported transactions.

    A customer's rows are together by quarter: figures over all days then merge a
    few rows per customer, and a very active customer still has several tasks.
    """
    near = together("customer_id") | {"quarter": F.trunc(utc_day("transaction_date"), "quarter")}
    tx = history(spark, data_dir, ["customer_id", "amount", "channel", "transaction_date"], days, near=near)
    return rollups.daily_state(tx, settings, ["quarter"]).drop("quarter")


def counterpart_daily(spark: SparkSession, data_dir: str, days: Days | None = None) -> DataFrame:
    """Daily state per customer and clear-text counterpart; the days of a relation are together."""
    tx = rollups.with_counterpart(history(spark, data_dir, days=days, near=together("customer_id", "counterpart")))
    return rollups.counterpart_daily(tx, key="counterpart")


def parsed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.parse_envelopes(tb.read(spark, data_dir, tb.CHANGE_LOG))


def distinct_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.distinct_changes(parsed_changes(spark, data_dir))


def live_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.live_transactions(distinct_changes(spark, data_dir))
