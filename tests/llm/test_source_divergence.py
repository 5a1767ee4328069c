from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from ledgerline.llm import source_divergence as S


def brute_force(rows):
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    docs = [(lang or "", source or "", re.findall(S.TERM, (text or "").translate(fold))) for lang, source, text in rows]
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        in_docs = Counter(t for d in own for t in set(d[2]))
        kept = {t for t, n in in_docs.items() if n >= S.LEAST_DOCUMENTS}
        counts = defaultdict(Counter)
        for _, source, terms in own:
            counts[source].update(t for t in terms if t in kept)
            counts[None].update(t for t in terms if t in kept)
        p = {g: {t: 1 + S.ALL * (c[t] + 2) // (c.total() + 2 * len(kept)) for t in kept} for g, c in counts.items()}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for source in counts.keys() - {None}:
            pairs = [(-sum(f(p[source][t], p[o][t]) for t in kept), o.encode()) for o in counts if o not in (source, None)]
            terms = [(-f(p[source][t], p[None][t]), t.encode()) for t in kept if counts[source][t] and p[source][t] > p[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[: S.TOP_TERMS])):
                for rank, (value, item) in enumerate(found, 1):
                    yield lang, source, part, item.decode(), -value, rank


def check(spark, docs):
    got = [tuple(r) for r in S.source_divergence(spark, docs).collect()]
    assert sorted(got) == sorted(brute_force([tuple(r) for r in docs.select("lang", "source", "text").collect()]))
    return got


def test_odd_texts(spark, odd_docs, no_docs):
    assert check(spark, odd_docs)
    assert check(spark, no_docs) == []


def test_corpus(spark, documents):
    assert len(check(spark, documents)) > 1000


def test_terms_near_the_least_number_of_documents(spark, monkeypatch):
    """Invented texts in which a word has many spellings, so that its documents can't be summed, and tasks hand on early."""
    monkeypatch.setattr(S, "HELD", 20)
    rng = random.Random(3)
    words = [f"{w}{end}" for w in ("Ab", "aB", "cd", "é", "漢　字", "x-ab", "ab-ab") for end in ("", ".", ",", "1", "!?")]
    rows = [(k, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "", None]), " ".join(rng.choices(words, k=rng.randint(0, 5)))) for k in range(120)]
    rows += [(k, "xx", source, "alone") for k, source in enumerate(["a", "b", "b"])]
    assert check(spark, spark.createDataFrame(rows, "doc_id long, lang string, source string, text string").repartition(3))
