"""Merge laws: any split of the input merges to the same daily state and sketch."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators import baselines as bl
from ledgerline.operators import rollups
from ledgerline.plans import baselines as B
from ledgerline.plans import inputs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_any_split_merges_to_the_same_state(spark, sf0001):
    a = _rows(B.merge_daily_states(spark, sf0001, k=1))
    assert a == _rows(B.merge_daily_states(spark, sf0001, k=3))
    assert a == _rows(B.merge_daily_states(spark, sf0001, k=11))


def test_sketch_from_rows_equals_merged_days(spark, sf001):
    tx = inputs.history(spark, sf001, ["customer_id", "counterpart", "transaction_date"])
    merged = bl.distinct_counterparts(rollups.daily_counterpart_sketch(tx), "2025-05-31", 30)
    recent = rollups.with_day(tx).filter(F.datediff(F.lit("2025-05-31").cast("date"), F.col("day")).between(0, 30))
    direct = recent.groupBy("customer_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(rollups.counterpart_value(), rollups.HLL_LG_K)).alias("distinct_counterparts")
    )
    assert _rows(merged) == _rows(direct)
