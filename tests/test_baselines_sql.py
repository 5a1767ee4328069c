"""Baseline and rollup jobs against their DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from ledgerline.plans import baselines as B
from tests.oracle import compare

CASES = [
    (B.daily_categories, B.DAILY_CATEGORIES_SQL, ["customer_id", "day", "merchant_category"]),
    (B.daily_channels, B.DAILY_CHANNELS_SQL, ["customer_id", "day", "channel"]),
    (B.daily_counterpart_sketch, B.DAILY_COUNTERPART_SKETCH_SQL, ["customer_id", "day"]),
    (B.merge_daily_states, B.MERGE_DAILY_STATES_SQL, ["customer_id", "day"]),
    (B.window_stats, B.WINDOW_STATS_SQL, ["customer_id"]),
    (B.monthly_income, B.MONTHLY_INCOME_SQL, ["customer_id"]),
    (B.cold_start_customers, B.COLD_START_CUSTOMERS_SQL, ["customer_id"]),
    (B.category_mix, B.CATEGORY_MIX_SQL, ["customer_id", "dimension", "value"]),
    (B.category_avg_ticket, B.CATEGORY_AVG_TICKET_SQL, ["customer_id", "merchant_category"]),
    (B.distinct_counterparts_30d, B.DISTINCT_COUNTERPARTS_30D_SQL, ["customer_id"]),
    (B.counterpart_stats, B.COUNTERPART_STATS_SQL, ["customer_id", "counterpart"]),
    (B.counterpart_profiles, B.COUNTERPART_PROFILES_SQL, ["customer_id", "counterpart"]),
    (B.expected_next_payment, B.EXPECTED_NEXT_PAYMENT_SQL, ["customer_id", "counterpart"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql, key):
    assert compare(job(spark, sf001), duck001, sql, key) > 0
