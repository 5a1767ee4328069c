"""Sinks write what their jobs promise: partitions, folders and rewritten tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline.operators import publish
from ledgerline.plans import baselines as B
from ledgerline.plans import changes as C
from ledgerline.plans import reports as R
from ledgerline.session import local_path, work_dir
from ledgerline.sources import tables as tb


def test_raw_log_is_partitioned_by_month(spark, sf0001):
    out = work_dir(spark, "test-raw-log")
    rows = C.transaction_raw_log(spark, sf0001)
    C.write_raw_log(rows, out)
    back = spark.read.parquet(out)
    assert back.count() == rows.count()
    months = {r["month"] for r in back.select(F.col("month").cast("string").alias("month")).distinct().collect()}
    assert months == {r["month"] for r in rows.select("month").distinct().collect()}
    assert all(d.startswith("month=") for d in os.listdir(local_path(out)) if not d.startswith(("_", ".")))


def test_erasure_rewrites_tables_without_erased_customers(spark, sf001):
    out = work_dir(spark, "test-erasure")
    counts = {r["table_name"]: r for r in C.erase_customers(spark, sf001, out).collect()}
    gone = {r["customer_id"] for r in C.erased_customers(spark, sf001).collect()}
    for name in C.ERASURE_ORDER:
        kept = spark.read.parquet(tb.path_of(out, name))
        assert kept.count() == counts[name]["rows_kept"]
        if gone:
            assert kept.filter(F.col("customer_id").isin(list(gone))).count() == 0


def test_domains_get_their_own_folders(spark, sf0001):
    out = work_dir(spark, "test-domains")
    C.write_by_domain(spark, sf0001, out)
    folders = {d for d in os.listdir(local_path(out)) if d.startswith("domain=")}
    assert folders == {f"domain={r['domain']}" for r in C.route_by_domain(spark, sf0001).select("domain").distinct().collect()}


def test_quarantine_and_baseline_sinks(spark, sf0001):
    q = work_dir(spark, "test-quarantine")
    R.write_quarantine(spark, sf0001, q)
    written = spark.read.parquet(q).groupBy("table_name", "rule", "column_name").count().collect()
    counts = {(r["table_name"], r["rule"], r["column_name"]): r["violations"] for r in R.constraint_violations(spark, sf0001).collect()}
    assert {(r["table_name"], r["rule"], r["column_name"]): r["count"] for r in written} == counts
    t = work_dir(spark, "test-baselines")
    records = B.baseline_records(spark, sf0001)
    publish.write_baseline_table(records, f"{t}/table")
    publish.write_messages(publish.to_messages(records), f"{t}/messages")
    assert spark.read.parquet(f"{t}/table").count() == records.count()
    assert spark.read.json(f"{t}/messages").select("key").distinct().count() == records.count()


def test_rejects_keep_position_and_raw_text(spark, sf001):
    out = work_dir(spark, "test-rejects")
    C.write_transaction_rejects(spark, sf001, out)
    log = tb.read(spark, sf001, tb.CHANGE_LOG).where(F.col("topic").endswith(".transactions") & F.col("msg_value").isNotNull())
    ops = [F.get_json_object("msg_value", "$.op") == op for op in "curd"]
    unreadable = log.where(~F.coalesce(ops[0] | ops[1] | ops[2] | ops[3], F.lit(False)))
    place = ["kafka_partition", "kafka_offset", "msg_value"]
    written = {tuple(r) for r in spark.read.parquet(out).select(*place).collect()}
    assert written == {tuple(r) for r in unreadable.select(*place).collect()} and written
