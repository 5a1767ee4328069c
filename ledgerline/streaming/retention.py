"""Stored daily customer state by month, from which expired days are cut.

Each month is a folder. To cut, the month in which the retained days begin is
written anew without the expired ones, and a line in a list of cuts says which
month is the first that counts. Whole months before it are no longer read;
months after it stay as they are. No file is removed or replaced, so a reader
that began before the cut goes on undisturbed, and files that no longer count
can be deleted by the storage's own rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_lit, months_before, yyyymm
from ledgerline.plans import inputs
from ledgerline.streaming.runner import new_run_dir, newest_parts, read_batches, write_batch


def store(state: DataFrame, path: str) -> None:
    """Store a table of daily state, which has a column ``day``, in month folders."""
    write_batch(state.withColumn("month", yyyymm("day").cast("int")).hint("rebalance", "month"), f"{path}/days", 0, ["month"])
    _keep_from(state.sparkSession, path, 0, 0)


def _keep_from(spark: SparkSession, path: str, month: int, number: int) -> None:
    write_batch(spark.createDataFrame([(month,)], "first_month int"), f"{path}/cuts", number)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The stored state without what was cut."""
    first_month = read_batches(spark, f"{path}/cuts").agg(F.max("first_month")).first()[0]
    return newest_parts(spark, f"{path}/days", "month").where(F.col("month") >= first_month).drop("month")


def cut(spark: SparkSession, path: str, as_of: dt.date, months: int = 15) -> None:
    """Expire the days more than ``months`` calendar months before ``as_of``. Cutting again, or for an earlier day, changes nothing."""
    first = spark.range(1).select(months_before(as_of, months)).first()[0]
    month = first.year * 100 + first.month
    days = newest_parts(spark, f"{path}/days", "month").where(F.col("month") == month)
    kept = days.where(F.col("day") >= date_lit(first))
    if kept.isEmpty():
        month += 1  # nothing of this month is left, and a month 13 is before the next January
    elif not days.where(F.col("day") < date_lit(first)).isEmpty():
        # Versions of a month rise with the day that they begin with.
        write_batch(kept, f"{path}/days", first.toordinal(), ["month"])
    _keep_from(spark, path, month, first.toordinal())


def retained_days(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 8, 31), months: int = 15) -> DataFrame:
    """Daily state of the exported transactions, stored and then cut to the retained days at ``as_of``."""
    path = new_run_dir(spark, "retention")
    store(inputs.daily(spark, data_dir), path)
    cut(spark, path, as_of, months)
    return read(spark, path).where(F.col("day") <= date_lit(as_of)).select("customer_id", "day", "n", "sum_amount")
