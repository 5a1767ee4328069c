from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import mixing, sharding
from ledgerline.llm.expressions import word_count


def planned(docs):
    sized = docs.withColumn("size", word_count(F.col("text")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    goals = mixing.targets(mixing.cyclic_weights(totals))
    return goals, mixing.plan_repeats(sized, goals)


def water_level(sizes: list[int], weights: list[int]) -> list[float]:
    """Targets by handing out the words in small steps of the common level."""
    low, high = 0.0, float(3 * sum(sizes) + 1)
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if sum(min(3 * s, mid * w) for s, w in zip(sizes, weights)) < sum(sizes) else (low, mid)
    return [min(3 * s, high * w) for s, w in zip(sizes, weights)]


def test_targets_stop_at_three_times_and_reshare(spark):
    sizes = {"B": 1000, "a": 10, "é": 5, "z": 0, None: 700}
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    rows = {r["source"]: r for r in mixing.targets(mixing.cyclic_weights(totals)).collect()}
    order = ["B", "a", "z", "é", None]
    assert [rows[s]["weight"] for s in order] == [1, 2, 3, 1, 2]
    want = water_level([sizes[s] for s in order], [1, 2, 3, 1, 2])
    assert [rows[s]["target"] for s in order] == pytest.approx(want)


def test_mix_takes_about_the_target_and_repeats_exactly(documents, odd_docs, no_docs):
    goals, plan = planned(documents)
    rows = plan.collect()
    assert sorted(rows) == sorted(planned(documents)[1].collect()) and len(rows) == documents.count()
    assert {r["repeats"] for r in rows} <= {0, 1, 2, 3}
    words = sum(r["size"] for r in rows)
    assert sum(r["size"] * r["repeats"] for r in rows) == pytest.approx(words, rel=0.1)
    assert mixing.emit(plan).count() == sum(r["repeats"] for r in rows)
    assert mixing.emit(plan).columns == [c for c in plan.columns if c != "repeats"]
    assert planned(odd_docs)[1].count() == odd_docs.count()
    assert planned(no_docs)[1].count() == 0


def shards(docs, n):
    items = sharding.with_coordinates(docs)
    return sharding.assign(items, sharding.build_tree(items, n)).collect()


def test_shards_are_even_and_slots_have_no_gaps(documents, odd_docs, no_docs):
    rows = shards(documents, 12)
    size, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == documents.count() and set(size) == set(range(12))
    assert max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(shards(odd_docs, 5)) == odd_docs.count()
    assert shards(no_docs, 4) == []
    assert {r["shard"] for r in shards(odd_docs, 1)} == {0}


def test_shard_count_follows_the_target_bytes(odd_docs, no_docs):
    items = sharding.with_coordinates(odd_docs)
    total = items.agg(F.sum("size")).first()[0]
    assert [sharding.shards_for(items, b) for b in (total, total - 1, 1)] == [1, 2, total]
    assert sharding.shards_for(sharding.with_coordinates(no_docs), 100) == 1
