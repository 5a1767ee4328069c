"""Streaming daily rollups: the raw log and both daily states from one stream.

The exported transactions are rolled up once as a snapshot state. The change
stream then contributes every non-delete transaction change exactly once,
whatever its age, and each updates its own day. Each micro-batch writes
partial daily states under its batch id, of which one attempt counts;
readers merge snapshot and batches by key, so the result does
not depend on how the input was split into batches or in which order it came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULTS
from ledgerline.operators import rollups
from ledgerline.plans import inputs
from ledgerline.plans.changes import CHANGES_CTE, raw_log_rows
from ledgerline.sources import changes as ch
from ledgerline.streaming.runner import new_run_dir, read_batches, run_available, stream_table, write_batch


#: Change ids are dealt into so many folders.
ID_BUCKETS = 64


def transaction_messages(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Messages of the stream with a non-delete transaction change. Some changes are delivered more than once."""
    p = ch.parse_envelopes(stream_table(spark, data_dir, "change_log", ch.CHANGE_LOG_SCHEMA, files))
    ok = p.filter(ch.valid_change(p) & (F.col("source_table") == "transactions") & F.col("op").isin("c", "u", "r"))
    return ok.withColumn("ingested_at", F.col("kafka_ts"))


def new_changes(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The changes of a micro-batch that no earlier one had, each once with its first arrival.

    The ids of all changes are kept in a table of hash buckets, of which a
    batch reads those that it touches. So a change counts once even if it is
    delivered again after a year, and the stream itself keeps no state.
    """
    ids = ["topic", "msg_key", "lsn"]
    rest = [c for c in batch.columns if c not in ids]
    changes = batch.groupBy(*ids).agg(F.min_by(F.struct(*rest), "ingested_at").alias("first")).select(*ids, "first.*")
    changes = changes.withColumn("bucket", F.pmod(F.xxhash64(*ids), F.lit(ID_BUCKETS)).cast("int"))
    write_batch(changes.select(*ids, "bucket").hint("rebalance", "bucket"), path, batch_id, ["bucket"])
    stored = read_batches(batch.sparkSession, path)
    touched = [r["bucket"] for r in stored.where(F.col("batch_id") == batch_id).select("bucket").distinct().collect()]
    # A batch that runs again has its own ids in the table.
    seen = stored.where((F.col("batch_id") < batch_id) & F.col("bucket").isin(touched)).select("bucket", *ids)
    return changes.join(seen, ["bucket", *ids], "left_anti").drop("bucket")


def rollup_batch(batch: DataFrame, batch_id: int, out_dir: str, secret: str) -> None:
    rows = new_changes(batch, batch_id, f"{out_dir}/change_ids").persist()
    try:
        write_batch(raw_log_rows(rows, secret), f"{out_dir}/raw_log", batch_id, ["month"])
        tx = ch.table_changes(rows, "transactions")
        write_batch(rollups.daily_state(tx), f"{out_dir}/daily", batch_id)
        cp = rollups.counterpart_daily(rollups.tokenized_counterparts(tx, DEFAULTS.with_(secret=secret)), key="counterpart_token")
        write_batch(cp, f"{out_dir}/counterpart_daily", batch_id)
    finally:
        rows.unpersist()


def write_snapshot(spark: SparkSession, data_dir: str, out_dir: str, secret: str) -> None:
    """Daily states of the exported transactions, written once as the starting state."""
    tx = inputs.history(spark, data_dir)
    write_batch(rollups.daily_state(tx), f"{out_dir}/daily", "snapshot")
    cp = rollups.counterpart_daily(rollups.tokenized_counterparts(tx, DEFAULTS.with_(secret=secret)), key="counterpart_token")
    write_batch(cp, f"{out_dir}/counterpart_daily", "snapshot")


def run_rollups(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str, secret: str = DEFAULTS.secret, files: int | None = None) -> None:
    stream = transaction_messages(spark, data_dir, files)
    writer = stream.writeStream.foreachBatch(lambda df, bid: rollup_batch(df, bid, out_dir, secret))
    run_available(writer, checkpoint)


def read_daily_state(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_batches(spark, f"{out_dir}/daily").drop("batch_id")
    return rollups.finalize_daily_state(rollups.merge_daily_state(parts))


def read_counterpart_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_batches(spark, f"{out_dir}/counterpart_daily").drop("batch_id")
    return rollups.finalize_counterpart_daily(rollups.merge_counterpart_daily(parts))


def _run(spark: SparkSession, data_dir: str, secret: str) -> str:
    run = new_run_dir(spark, "rollups")
    write_snapshot(spark, data_dir, f"{run}/out", secret)
    run_rollups(spark, data_dir, f"{run}/out", f"{run}/checkpoint", secret)
    return f"{run}/out"


def daily_state_rollup(spark: SparkSession, data_dir: str, secret: str = DEFAULTS.secret) -> DataFrame:
    """Mergeable daily customer state from the snapshot and the change stream."""
    return read_daily_state(spark, _run(spark, data_dir, secret))


def counterpart_daily_rollup(spark: SparkSession, data_dir: str, secret: str = DEFAULTS.secret) -> DataFrame:
    """Mergeable daily state per customer and masked counterpart from snapshot and stream."""
    return read_counterpart_daily(spark, _run(spark, data_dir, secret))


DAILY_STATE_ROLLUP_SQL = (
    "WITH "
    + CHANGES_CTE
    + """, r AS (SELECT json_extract_string(v, '$.after.customer_id') AS customer_id,
              CAST(json_extract_string(v, '$.after.amount') AS DECIMAL(15,2)) AS amount,
              json_extract_string(v, '$.after.channel') AS channel,
              CAST(json_extract_string(v, '$.after.transaction_date') AS TIMESTAMPTZ) AS transaction_date
       FROM c WHERE source_table = 'transactions' AND op IN ('c', 'u', 'r')),
u AS (SELECT customer_id, amount, channel, transaction_date FROM (SELECT DISTINCT * FROM bank_transactions)
      UNION ALL SELECT * FROM r),
a AS (SELECT *, CAST(timezone('UTC', transaction_date) AS DATE) AS day FROM u)
SELECT customer_id, day, COUNT(*) AS n, CAST(SUM(amount) AS DECIMAL(25,2)) AS sum_amount,
       CAST(SUM(amount * amount) AS DECIMAL(38,4)) AS sum_sq, MIN(amount) AS min_amount, MAX(amount) AS max_amount,
       AVG(CAST(amount AS DOUBLE)) AS avg_amount, STDDEV_POP(CAST(amount AS DOUBLE)) AS stddev_amount,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount > 0 AND channel IN ('wire', 'instant')), 0) AS DECIMAL(25,2)) AS income_amount
FROM a GROUP BY 1, 2"""
)
