"""A long history costs each stream and rule job one pass, however many files hold it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.plans import baselines, detection, inputs
from ledgerline.session import work_dir
from ledgerline.streaming import correlate

T0 = dt.datetime(2025, 6, 10, 12, tzinfo=dt.timezone.utc)


def test_correlation_takes_a_backlog_as_one_batch(spark):
    path, n = work_dir(spark, "test-backlog"), 2 * spark.sparkContext.defaultParallelism
    times = [T0 + dt.timedelta(minutes=i) for i in range(n)]
    spark.createDataFrame([(f"t{i}", "c", t) for i, t in enumerate(times)], correlate.TX_SCHEMA).repartition(n).write.parquet(f"{path}/bank_transactions.parquet")
    spark.createDataFrame([(f"e{i}", "c", t) for i, t in enumerate(times)], correlate.APP_SCHEMA).repartition(n).write.parquet(f"{path}/app_events.parquet")
    correlate.run_correlation(spark, path, f"{path}/out", f"{path}/checkpoint")
    assert spark.read.parquet(f"{path}/out/rows").select("batch_id").distinct().count() == 1
    assert {(r["transaction_id"], r["event_id"]) for r in correlate.finish(spark, f"{path}/out").collect()} == {(f"t{i}", f"e{i}") for i in range(n)}


def test_rules_read_only_days_that_their_windows_reach(spark):
    path = work_dir(spark, "test-reach")
    row = lambda name, days: (name, "a", "c", Decimal(-1), "food", "wire", "shop", None, T0 - dt.timedelta(days=days))
    schema = "transaction_id string, account_id string, customer_id string, amount decimal(15,2), merchant_category string, channel string, counterpart string, card_id string, transaction_date timestamp"
    spark.createDataFrame([row("old", 32), row("edge", 30), row("edge", 30), row("late", 395), row("between", 200)], schema).write.parquet(f"{path}/bank_transactions.parquet")
    rules = detection.Inputs(spark, path)
    rules.get("live", lambda: spark.createDataFrame([row("now", 0), row("back-dated", 390)], schema).select(*inputs.TX_COLUMNS))
    assert sorted(r["transaction_id"] for r in rules.history().collect()) == ["back-dated", "edge", "late", "now"]


def test_a_late_payment_makes_rules_read_its_own_customer_only(spark):
    path = work_dir(spark, "test-reach")
    row = lambda name, customer, days: (name, "a", customer, Decimal(-1), "food", "wire", "shop", None, T0 - dt.timedelta(days=days))
    schema = "transaction_id string, account_id string, customer_id string, amount decimal(15,2), merchant_category string, channel string, counterpart string, card_id string, transaction_date timestamp"
    spark.createDataFrame([row("own", "c", 395), row("other", "d", 395), row("recent", "d", 5)], schema).write.parquet(f"{path}/bank_transactions.parquet")
    rules = detection.Inputs(spark, path)
    rules.get("live", lambda: spark.createDataFrame([row("back-dated", "c", 390), row("now", "d", 0)], schema))
    assert sorted(r["transaction_id"] for r in rules.history().collect()) == ["back-dated", "now", "own", "recent"]


def test_relations_are_summed_up_with_one_shuffle(spark, sf0001):
    stats = baselines.counterpart_stats(spark, sf0001)
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
