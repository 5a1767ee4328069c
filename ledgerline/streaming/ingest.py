"""Streaming change ingest: typed, masked per-table change records.

The change log is read as a stream with a declared schema. Each micro-batch
splits unreadable messages (invalid JSON or unknown operation) into a
quarantine table with their topic, partition and offset, but without their
text; tombstones give no row; readable changes are typed per source table, masked (identifiers
tokenised, names, birth data, free text and labels dropped) and written per
table, split by domain. A replayed batch counts once, and readers
collapse repeated deliveries of one change, so a restart from the
checkpoint neither loses nor doubles a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULTS
from ledgerline.functions.hashing import hmac_sha256
from ledgerline.operators import privacy
from ledgerline.sources import changes as ch
from ledgerline.streaming.runner import new_run_dir, read_batches, run_available, stream_table, write_batch

INDEX_COLUMNS = ["source_table", "entity_id", "lsn", "op", "change_ts", "domain"]


def masked_table_rows(changes: DataFrame, table: str, secret: str) -> DataFrame:
    typed = ch.table_changes(changes, table).withColumn("domain", F.substring_index(F.col("topic"), ".", 1))
    fields = [name for name, _ in ch.TABLE_FIELDS[table]]
    masked = privacy.drop_pii(privacy.pseudonymize(typed, tuple(f for f in fields if f in privacy.TOKENIZED), secret))
    return masked.drop("msg_key")


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str, secret: str) -> None:
    parsed = ch.parse_envelopes(batch).persist()
    try:
        bad = parsed.filter(~F.col("tombstone") & ~ch.valid_change(parsed))
        # The text may hold personal data in clear, so only its token is kept; the position finds the message again.
        position = ["topic", "kafka_partition", "kafka_offset", "kafka_ts"]
        write_batch(bad.select(*position, hmac_sha256("msg_value", secret).alias("value_token")), f"{out_dir}/quarantine", batch_id)
        changes = ch.distinct_changes(parsed).persist()
        index = changes.select(
            "source_table", "entity_id", "lsn", "op", F.timestamp_millis("ts_ms").alias("change_ts"), "domain", "ingested_at"
        )
        write_batch(index, f"{out_dir}/index", batch_id)
        for table in ch.TABLE_FIELDS:
            write_batch(masked_table_rows(changes, table, secret), f"{out_dir}/tables/{table}", batch_id, ["domain"])
        changes.unpersist()
    finally:
        parsed.unpersist()


def run_change_ingest(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str, secret: str = DEFAULTS.secret) -> None:
    """Ingest everything available from the change log (resumable from ``checkpoint``)."""
    src = stream_table(spark, data_dir, "change_log", ch.CHANGE_LOG_SCHEMA)
    writer = src.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, out_dir, secret))
    run_available(writer, checkpoint)


def read_change_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per distinct change across all ingested batches."""
    idx = read_batches(spark, f"{out_dir}/index")
    keep = ["op", "change_ts", "domain"]
    return (
        idx.groupBy("source_table", "entity_id", "lsn")
        .agg(F.min_by(F.struct(*keep), F.col("ingested_at")).alias("_c"))
        .select("source_table", "entity_id", "lsn", "_c.*")
    )


def read_table_changes(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Masked typed changes of one source table, one row per (entity, lsn)."""
    rows = read_batches(spark, f"{out_dir}/tables/{table}")
    return rows.dropDuplicates(["entity_id", "lsn"]).drop("batch_id")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/quarantine").dropDuplicates(["topic", "kafka_partition", "kafka_offset"]).drop("batch_id")


def change_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log into typed masked tables and return the change index."""
    run = new_run_dir(spark, "change-ingest")
    run_change_ingest(spark, data_dir, f"{run}/out", f"{run}/checkpoint")
    return read_change_index(spark, f"{run}/out").select(*INDEX_COLUMNS)
