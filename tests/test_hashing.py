"""Keyed tokens equal Python's HMAC-SHA256 and keep nulls null."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import types as T

from ledgerline.functions.hashing import hmac_sha256, hmac_sha256_udf


def test_matches_python_hmac(spark):
    values = ["Mario Rossi", "", " trailing ", "ÀÉÎ ünïcode", None, "x" * 500]
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.StringType())]))
    for secret in ("test-secret", "k" * 100):
        got = [r[0] for r in df.select(hmac_sha256("v", secret)).collect()]
        udf = [r[0] for r in df.select(hmac_sha256_udf("v", secret)).collect()]
        want = [None if v is None else hmac.new(secret.encode(), v.encode(), hashlib.sha256).hexdigest() for v in values]
        assert got == want
        assert udf == want
