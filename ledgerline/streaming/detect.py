"""Detection per micro-batch of live transactions.

Live transactions arrive on the change stream. Each micro-batch stores its
transactions and runs the transaction rules with the batch as triggers: baselines come from the
exported history, rolling features from the exported history plus every live
transaction stored so far, dimension state from the change log at each
trigger's time. Codes are written under the batch id, so a replayed batch
counts once and a restart resumes from the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import detection as dt_
from ledgerline.plans import detection as D
from ledgerline.plans import inputs
from ledgerline.sources import changes as ch
from ledgerline.streaming.runner import new_run_dir, read_batches, run_available, stream_table, write_batch


class BatchInputs(D.Inputs):
    """Rule inputs whose triggers are one micro-batch of live transactions."""

    def __init__(self, spark: SparkSession, data_dir: str, batch_live: DataFrame, stored_live: DataFrame):
        super().__init__(spark, data_dir)
        self._memo["live"] = batch_live
        self._stored = stored_live

    def history(self) -> DataFrame:
        def build():
            hist = inputs.history(self.spark, self.data_dir, inputs.TX_COLUMNS)
            return hist.unionByName(self._stored.select(*inputs.TX_COLUMNS)).dropDuplicates(["transaction_id"])

        return self.get("history", build)


def live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction creates of the change stream, typed."""
    p = ch.parse_envelopes(stream_table(spark, data_dir, "change_log", ch.CHANGE_LOG_SCHEMA))
    ok = p.filter(ch.valid_change(p) & (F.col("source_table") == "transactions") & (F.col("op") == "c"))
    return ok.withColumn("ingested_at", F.col("kafka_ts"))


def detect_batch(batch: DataFrame, batch_id: int, data_dir: str, out_dir: str) -> None:
    spark = batch.sparkSession
    live = ch.live_transactions(batch).persist()
    try:
        write_batch(live, f"{out_dir}/live", batch_id)
        stored = read_batches(spark, f"{out_dir}/live").drop("batch_id")
        ix = BatchInputs(spark, data_dir, live, stored)
        codes = dt_.union_codes([rule(ix) for rule in D.TX_RULES])
        write_batch(codes, f"{out_dir}/codes", batch_id)
    finally:
        live.unpersist()


def run_detection(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str) -> None:
    stream = live_stream(spark, data_dir)
    run_available(stream.writeStream.foreachBatch(lambda df, bid: detect_batch(df, bid, data_dir, out_dir)), checkpoint)


def read_codes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Codes of all processed batches, one row per (transaction, code)."""
    return read_batches(spark, f"{out_dir}/codes").drop("batch_id").dropDuplicates(["transaction_id", "code"])


def stream_transaction_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection over the live transaction stream and return every fired code."""
    run = new_run_dir(spark, "detect")
    run_detection(spark, data_dir, f"{run}/out", f"{run}/checkpoint")
    return read_codes(spark, f"{run}/out")
