"""Days and instants do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans import baselines as B
from ledgerline.plans import changes as C
from ledgerline.plans import reports as R


def _rows(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in df.schema.fields]
    return sorted(map(str, df.select(*cols).collect()))


def test_results_equal_under_another_zone(spark, sf0001):
    jobs = (B.daily_categories, R.monthly_net_flow, C.transaction_raw_log, C.prior_day_baseline)
    before = [_rows(j(spark, sf0001)) for j in jobs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
        after = [_rows(j(spark, sf0001)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
