from __future__ import annotations

import re

from pyspark.sql import functions as F

from ledgerline.llm.decontamination import benchmark_hits, covered_words


def words(text: str | None) -> list[str]:
    folded = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1) if n else ():
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    sizes = {len(x) for x in windows}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (key := tuple(w[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[key]
        yield doc, len(w), len(hit), sorted(found)


def check(spark, docs, items):
    rows = lambda df, c: [tuple(r) for r in df.select(c, "text").collect()]
    got = benchmark_hits(spark, docs, items).select("doc_id", "n_words", covered_words(), F.coalesce("items", F.array()))
    assert sorted(tuple(r) for r in got.collect()) == sorted(brute_force(rows(docs, "doc_id"), rows(items, "item_id")))


def test_odd_texts_and_short_items(spark, odd_docs, odd_texts):
    texts = [None, "", "...", "two words", "WORD", " ".join(odd_texts[11].split()[3:30]), odd_texts[17], odd_texts[17], "same same same", "漢字"]
    check(spark, odd_docs, spark.createDataFrame(list(enumerate(texts)), "item_id long, text string"))


def test_corpus(spark, documents, sf001):
    check(spark, documents, spark.read.parquet(f"{sf001}/benchmark.parquet"))


def test_empty_tables(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    check(spark, odd_docs, none)
    check(spark, no_docs, none)
