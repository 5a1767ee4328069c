from __future__ import annotations

import re

from ledgerline.llm.near_duplicates import near_duplicate_classes


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    """Classes from comparing every two texts that share a shingle."""
    sets, first, owners = {}, {}, {}
    parent = {d: d for d, _ in rows}

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    def link(a: int, b: int) -> None:
        a, b = sorted((root(a), root(b)))
        parent[b] = a

    for d, text in rows:
        if text is None:
            continue
        if text in first:
            link(first[text], d)
            continue
        first[text] = d
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in re.findall(r"[^\x20\x09-\x0D]+", text)]
        sets[d] = {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
        for s in sets[d]:
            owners.setdefault(s, []).append(d)
    pairs = {(a, b) for ds in owners.values() for a in ds for b in ds if a < b}
    for a, b in pairs:
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            link(a, b)
    return {d: root(d) for d, _ in rows}


def check(spark, docs):
    want = brute_force([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()])
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(spark, docs).collect()}
    assert got == want


def test_odd_texts(spark, odd_docs):
    check(spark, odd_docs)


def test_corpus_has_the_classes_of_a_full_comparison(spark, documents):
    check(spark, documents)


def test_every_link_among_pages_of_one_template(spark):
    """Made-up pages that share most of their text; a few pairs of them are near duplicates."""
    template = [f"t{k}" for k in range(850)]
    page = lambda own, n: " ".join(template + [f"{own}-{k}" for k in range(n)])
    rows = [(k, page(f"p{k}", 150)) for k in range(2000)]
    for k in range(100):
        rows += [(10_000 + k, page(f"q{k}", 150)), (20_000 + k, page(f"q{k}", 75) + " " + " ".join(f"r{k}-{j}" for j in range(75)))]
    got = near_duplicate_classes(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {d: d - 10_000 if d >= 20_000 else d for d, _ in rows}


def test_empty_table(spark, no_docs):
    assert near_duplicate_classes(spark, no_docs).count() == 0
