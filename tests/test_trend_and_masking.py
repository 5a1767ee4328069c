"""Trend flags at their limits, and customers without personal data."""

from __future__ import annotations

import hashlib
import hmac
from ledgerline.plans import reports as R

# Six buckets against a slope of 100: a bucket below 70 is a deviation.
CASES = {
    "steady": ([100] * 6, 1000, (0, True, 0, True)),
    "edge of a deviation": ([70, 100, 70, 100, 70, 100], 1000, (0, True, 0, True)),
    "three apart": ([69, 100, 69, 100, 69, 100], 1000, (3, True, 1, True)),
    "two adjacent": ([69, 69, 100, 100, 100, 100], 1000, (2, False, 0, True)),
    "two in the last three": ([100, 100, 100, 69, 100, 69], 1000, (2, True, 2, False)),
    "slope under a tenth of income": ([100] * 6, 1001, (0, False, 0, True)),
    "no income": ([100] * 6, 0, (0, False, 0, False)),
}


def test_masked_customers(spark, sf0001):
    masked = R.mask_customers(spark, sf0001, secret="test-secret")
    assert not {"tax_code", "first_name", "last_name", "birth_date", "birth_place", "pattern_type", "pattern_trigger_date"} & set(masked.columns)
    plain = {r["customer_id"]: r["tax_code"] for r in spark.read.parquet(f"{sf0001}/bank_customers.parquet").collect()}
    token = lambda v: None if v is None else hmac.new(b"test-secret", v.encode(), hashlib.sha256).hexdigest()
    assert {r["customer_id"]: r["tax_code_token"] for r in masked.collect()} == {k: token(v) for k, v in plain.items()}
