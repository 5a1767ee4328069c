"""Readers for the exported source tables.

Tables are Parquet files named ``<table>.parquet`` in one folder. Readers
select only the columns a job needs, so Parquet scans stay pruned, and remove
repeated copies of fact rows by their key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import ts_lit

CUSTOMERS = "bank_customers"
ACCOUNTS = "accounts"
CARDS = "cards"
TRANSACTIONS = "bank_transactions"
LOANS = "loans"
CRM = "crm_profiles"
APP_EVENTS = "app_events"
MARKET = "market_data"
CHANGE_LOG = "change_log"

SOURCE_TABLES = (CUSTOMERS, ACCOUNTS, CARDS, TRANSACTIONS, LOANS, CRM, APP_EVENTS, MARKET)

# Name of each table in the change stream's ``source.table`` field.
STREAM_NAME = {
    CUSTOMERS: "customers",
    ACCOUNTS: "accounts",
    CARDS: "cards",
    TRANSACTIONS: "transactions",
    LOANS: "loans",
    CRM: "crm_profiles",
}

# Key column of each table (its first column).
KEY = {
    CUSTOMERS: "customer_id",
    ACCOUNTS: "account_id",
    CARDS: "card_id",
    TRANSACTIONS: "transaction_id",
    LOANS: "loan_id",
    CRM: "profile_id",
    APP_EVENTS: "event_id",
    MARKET: "record_id",
}


def path_of(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_SCHEMAS: dict[tuple[str, int], object] = {}


def modified(spark: SparkSession, path: str) -> int:
    """When a file or folder was last changed, in milliseconds."""
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(there).getModificationTime()


def read(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table, selecting ``columns`` when given.

    The schema found on the first read is reused until the table changes, so
    later reads plan without another schema-inference job.
    """
    path = path_of(data_dir, name)
    version = path, modified(spark, path)
    schema = _SCHEMAS.get(version)
    if schema is None:
        df = spark.read.parquet(path)
        _SCHEMAS[version] = df.schema
    else:
        df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df


def transactions(
    spark: SparkSession,
    data_dir: str,
    columns: list[str] | None = None,
    days: tuple[dt.date, dt.date] | None = None,
    customers: DataFrame | None = None,
    near: dict[str, Column] | None = None,
) -> DataFrame:
    """Transactions with repeated copies removed.

    Rows that share a transaction id are copies of one booking, so keeping one
    row per id is the same as removing identical rows, and hashes one column.
    For the same reason ``days`` (first and last UTC day) and ``customers``
    (a frame of distinct ``customer_id``) apply before copies are removed: the
    dates reach the Parquet scan, and only wanted rows are shuffled.

    ``near`` names columns that are added where they are missing. Copies agree in
    them, so rows are brought together by them instead of by id, and whoever
    groups by all of them needs no other shuffle.
    """
    cols = None
    if columns:
        cols = ["transaction_id"] + [c for c in columns if c != "transaction_id"]
    rows = read(spark, data_dir, TRANSACTIONS, cols)
    if days:
        first, after = days[0].isoformat(), (days[1] + dt.timedelta(days=1)).isoformat()
        rows = rows.where((F.col("transaction_date") >= ts_lit(first)) & (F.col("transaction_date") < ts_lit(after)))
    if customers is not None:
        rows = rows.join(customers, "customer_id", "left_semi")
    if near:
        return rows.withColumns(near).repartition(*near).dropDuplicates([*near, "transaction_id"])
    return rows.dropDuplicates(["transaction_id"])


def app_events(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """App events with repeated copies removed (one row per event id)."""
    cols = None
    if columns:
        cols = ["event_id"] + [c for c in columns if c != "event_id"]
    return read(spark, data_dir, APP_EVENTS, cols).dropDuplicates(["event_id"])
