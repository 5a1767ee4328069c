"""Streaming rollups equal the batch result, and a replay changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.streaming import ingest, rollups
from ledgerline.session import work_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rollup_restart_changes_nothing(spark, sf0001):
    run = work_dir(spark, "test-rollup")
    out, ckpt = f"{run}/out", f"{run}/ckpt"
    rollups.write_snapshot(spark, sf0001, out, "test-secret")
    rollups.run_rollups(spark, sf0001, out, ckpt)
    first = _rows(rollups.read_daily_state(spark, out))
    rollups.run_rollups(spark, sf0001, out, ckpt)
    assert _rows(rollups.read_daily_state(spark, out)) == first
    assert first == _rows(rollups.daily_state_rollup(spark, sf0001))


def test_ingest_masks_and_quarantines(spark, sf001):
    run = work_dir(spark, "test-ingest")
    ingest.run_change_ingest(spark, sf001, f"{run}/out", f"{run}/ckpt")
    tx = ingest.read_table_changes(spark, f"{run}/out", "transactions")
    assert "counterpart" not in tx.columns and "description" not in tx.columns and "pattern_phase" not in tx.columns
    assert "counterpart_token" in tx.columns
    cust = ingest.read_table_changes(spark, f"{run}/out", "customers")
    assert not {"first_name", "last_name", "birth_date", "birth_place", "tax_code"} & set(cust.columns)
    quarantine = ingest.read_quarantine(spark, f"{run}/out")
    assert quarantine.count() > 0 and "msg_value" not in quarantine.columns
    assert quarantine.where("length(value_token) != 64").isEmpty()
    idx = ingest.read_change_index(spark, f"{run}/out")
    assert idx.count() == idx.select("source_table", "entity_id", "lsn").distinct().count()


def test_a_change_sent_again_much_later_counts_once(spark, sf0001):
    """The change log in three files, the first of which is sent again at the end, one file per micro-batch."""
    run = work_dir(spark, "test-again")
    log = spark.read.parquet(f"{sf0001}/change_log.parquet")
    spark.read.parquet(f"{sf0001}/bank_transactions.parquet").write.parquet(f"{run}/data/bank_transactions.parquet")
    rollups.write_snapshot(spark, f"{run}/data", f"{run}/out", "test-secret")
    third = lambda k: log.where(F.crc32("msg_key") % 3 == k)
    for part in (third(0), third(1), third(2), third(0).withColumn("kafka_ts", F.col("kafka_ts") + F.expr("interval 1 year"))):
        part.coalesce(1).write.mode("append").parquet(f"{run}/data/change_log.parquet")
        rollups.run_rollups(spark, f"{run}/data", f"{run}/out", f"{run}/ckpt", files=1)
    assert _rows(rollups.read_daily_state(spark, f"{run}/out")) == _rows(rollups.daily_state_rollup(spark, sf0001))


def test_stream_detection_equals_batch_rules(spark, sf001):
    from ledgerline.operators import detection as dt_
    from ledgerline.plans import detection as D
    from ledgerline.streaming import detect

    got = _rows(detect.stream_transaction_codes(spark, sf001))
    ix = D.Inputs(spark, sf001)
    want = _rows(dt_.union_codes([rule(ix) for rule in D.TX_RULES]).distinct())
    assert got == want and got
