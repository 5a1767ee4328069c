"""Rows that arrive late in a stream still find their partners, and date bounds reach the scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans import baselines as B
from ledgerline.plans import features as FT
from ledgerline.plans import reports as R
from ledgerline.streaming import correlate as SC


def test_pairs_survive_any_order_of_files(spark, sf0001, tmp_path):
    # Files cut by a hash of the row's key hold rows of all times, so most partners come in another batch.
    for name, key, files in (("bank_transactions", "transaction_id", 3), ("app_events", "event_id", 2)):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(files, key).write.parquet(f"{tmp_path}/{name}.parquet")
    # Events 5 seconds after 50 transactions are made up for the test, as the tables have few pairs.
    tx = spark.read.parquet(f"{tmp_path}/bank_transactions.parquet")
    near = tx.select(F.concat(F.lit("near-"), "transaction_id").alias("event_id"), "customer_id", (F.col("transaction_date") + F.expr("interval 5 seconds")).alias("event_timestamp"))
    near.limit(50).coalesce(1).write.mode("append").parquet(f"{tmp_path}/app_events.parquet")
    got = [tuple(r) for r in SC.stream_event_correlation(spark, str(tmp_path)).collect()]
    apps = spark.read.schema(SC.APP_SCHEMA).parquet(f"{tmp_path}/app_events.parquet").dropDuplicates(["event_id"])
    want = [tuple(r) for r in FT.jn.correlate(tx.dropDuplicates(["transaction_id"]), apps).collect()]
    assert sum(r[3] == "joined" for r in want) >= 50
    assert sorted(got, key=str) == sorted(want, key=str)


def test_date_bounds_reach_the_scan(spark, sf0001):
    for job in (B.distinct_counterparts_30d, B.category_mix, B.counterpart_stats, R.baseline_preview, B.window_stats, B.sustained_trend_flags):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(transaction_date" in plan
