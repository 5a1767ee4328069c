"""Feature, change-log, report and streaming jobs against their DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest
from ledgerline.plans import changes as C


def test_changed_customers_window(spark, sf001, duck001):
    import datetime as dt

    # A wide window so that the comparison has rows.
    now = dt.datetime(2025, 6, 20, 12, tzinfo=dt.timezone.utc)
    got = {r["customer_id"] for r in C.changed_customers(spark, sf001, now=now, minutes=60 * 24 * 30).collect()}
    sql = C.CHANGED_CUSTOMERS_SQL.replace("TIMESTAMPTZ '2025-06-20 11:55:00+00'", "TIMESTAMPTZ '2025-05-21 12:00:00+00'")
    want = {r[0] for r in duck001.execute(sql).fetchall()}
    assert got == want and len(got) > 0
