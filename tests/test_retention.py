"""Expired days leave the stored state; only the month in which the retained days begin is written anew."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.session import work_dir
from ledgerline.streaming import retention


def test_the_scan_skips_expired_months(spark, sf0001):
    path = work_dir(spark, "test-retention-scan")
    retention.store(spark.createDataFrame([("c", dt.date(2024, m, 9)) for m in range(1, 13)], "customer_id string, day date"), path)
    retention.cut(spark, path, dt.date(2025, 6, 9), 12)
    plan = retention.read(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan.split("PartitionFilters")[1].split("]")[0]
    assert retention.read(spark, path).count() == 7
