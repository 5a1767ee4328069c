"""Streaming interval join of transactions and app events of one customer.

Both tables are read as one stream. Every micro-batch stores its rows, then
joins its transactions with all events stored so far, and its events with the
transactions of earlier batches. A row may therefore arrive at any time after
its partner. Stored rows are sorted by time, so a batch reads only the part
that its own time range touches, and a backlog is one batch, so that a first
run over a long history reads every row once. Rows without a partner are known once the
inputs end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import joins as jn
from ledgerline.streaming.runner import WHOLE_BACKLOG, new_run_dir, read_batches, run_available, stream_table, write_batch

TX_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_date", T.TimestampType()),
    ]
)
APP_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
    ]
)
ROWS = "kind string, id string, customer_id string, at timestamp, batch_id long"
PAIRS = "customer_id string, transaction_id string, event_id string, kind string, gap_ms long, batch_id long"


def event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tables as rows of (kind, id, customer_id, at)."""
    tx = stream_table(spark, data_dir, "bank_transactions", TX_SCHEMA, WHOLE_BACKLOG)
    ev = stream_table(spark, data_dir, "app_events", APP_SCHEMA, WHOLE_BACKLOG)
    return tx.select(F.lit("transaction").alias("kind"), F.col("transaction_id").alias("id"), "customer_id", F.col("transaction_date").alias("at")).union(
        ev.select(F.lit("event"), "event_id", "customer_id", "event_timestamp")
    )


def _transactions(rows: DataFrame) -> DataFrame:
    return rows.where("kind = 'transaction'").select(F.col("id").alias("transaction_id"), "customer_id", F.col("at").alias("transaction_date"))


def _events(rows: DataFrame) -> DataFrame:
    return rows.where("kind = 'event'").select(F.col("id").alias("event_id"), "customer_id", F.col("at").alias("event_timestamp"))


def correlate_batch(batch: DataFrame, batch_id: int, out_dir: str, before_s: int = 5, after_s: int = 5) -> None:
    """Store a micro-batch and the pairs it completes."""
    spark = batch.sparkSession
    write_batch(batch.sortWithinPartitions("at"), f"{out_dir}/rows", batch_id)
    stored = read_batches(spark, f"{out_dir}/rows", ROWS)
    new = stored.where(F.col("batch_id") == batch_id)
    first, last = new.agg(*[F.coalesce(f(F.unix_micros("at")), F.lit(0)) for f in (F.min, F.max)]).first()
    margin = max(before_s, after_s) * 1_000_000
    near = stored.where(F.col("at").between(F.timestamp_micros(F.lit(first - margin)), F.timestamp_micros(F.lit(last + margin))))
    pairs = jn.interval_pairs(_transactions(new), _events(near.where(F.col("batch_id") <= batch_id)), before_s, after_s).union(
        jn.interval_pairs(_transactions(near.where(F.col("batch_id") < batch_id)), _events(new), before_s, after_s)
    )
    write_batch(pairs, f"{out_dir}/pairs", batch_id)


def run_correlation(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str, before_s: int = 5, after_s: int = 5) -> None:
    """Join everything that arrived since the last run."""
    writer = event_stream(spark, data_dir).writeStream.foreachBatch(lambda df, bid: correlate_batch(df, bid, out_dir, before_s, after_s))
    run_available(writer, checkpoint)


def finish(spark: SparkSession, out_dir: str) -> DataFrame:
    """All pairs, and the rows that found no partner; repeated copies of a row count once."""
    pairs = read_batches(spark, f"{out_dir}/pairs", PAIRS).select("customer_id", "transaction_id", "event_id", "kind", "gap_ms")
    rows = read_batches(spark, f"{out_dir}/rows", ROWS).dropDuplicates(["kind", "id"])
    return jn.with_unmatched(pairs.dropDuplicates(["transaction_id", "event_id"]), _transactions(rows), _events(rows))


def stream_event_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both tables through the interval join and return the finished result."""
    run = new_run_dir(spark, "correlation")
    run_correlation(spark, data_dir, run, f"{run}/checkpoint")
    return finish(spark, run)
