from __future__ import annotations

import random

import corpus_pipeline
from ledgerline.llm.near_duplicates import near_duplicate_classes
from tests.llm.conftest import sentences


def test_every_stage_takes_odd_and_empty_documents(spark, sf001, documents, odd_docs, no_docs):
    wide = odd_docs.unionByName(odd_docs)
    for name, stage in corpus_pipeline.STAGES:
        for docs in (wide, no_docs):
            got = stage(spark, docs, sf001)
            if name != corpus_pipeline.STAGES[-1][0]:
                assert got.columns == docs.columns, name
            assert got.count() <= 3 * docs.count()


def test_decisions_take_effect(spark, sf001, documents):
    stages = dict(corpus_pipeline.STAGES)
    docs = stages["language"](spark, documents, sf001)
    assert docs.count() > 0.98 * documents.count()
    single = stages["near duplicates"](spark, documents, sf001)
    assert single.count() == near_duplicate_classes(spark, documents).select("class_id").distinct().count() < documents.count()


def test_whole_run(spark, sf001, documents):
    out = corpus_pipeline.run(spark, sf001)
    assert {"doc_id", "text", "shard", "slot"} <= set(out.columns)
    assert 0 < out.count() < 3 * documents.count()
    assert out.select("shard", "slot").distinct().count() == out.count()


def test_documents_with_null_or_shared_ids_stay(spark, tmp_path):
    """Invented texts: five different ones without an id or with a shared one, a copy, and a benchmark item."""
    rng = random.Random(8)
    a, b, c, d, leak = (" ".join(sentences(rng, 9)) for _ in range(5))
    docs = spark.createDataFrame([(None, a), (None, b), (7, c), (7, d), (9, c), (None, leak), (7, leak + " End.")], "doc_id long, text string")
    spark.createDataFrame([("item", leak)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    single = stages["near duplicates"](spark, docs, str(tmp_path))
    assert {(r["doc_id"], r["text"]) for r in single.collect()} == {(None, a), (None, b), (7, c), (7, d), (7, leak + " End.")}
    assert single.count() == 5
    clean = stages["benchmark passages"](spark, docs, str(tmp_path))
    assert sorted(r["text"] for r in clean.collect()) == sorted([a, b, c, c, d])
