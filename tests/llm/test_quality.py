from __future__ import annotations

import re
from collections import Counter

from ledgerline.llm.quality import judge, measure

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def brute_force(text: str | None) -> tuple:
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    twice = Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if twice[x] > 1 for k in range(8)}
    failed = len(w) < 20 or 100 * len(repeated) > 30 * len(w)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def check(docs):
    for r in measure(docs).select("text", *COUNTS).collect():
        assert tuple(r)[1:] == brute_force(r["text"])


def test_counts(odd_docs, documents):
    check(odd_docs)
    check(documents)


def test_limits_follow_each_group(spark, documents, odd_docs, no_docs):
    measured = measure(documents)
    judged = judge(measured).select("doc_id", "text", "base_failed", "kept").collect()
    assert len(judged) == documents.count()
    assert not any(r["kept"] for r in judged if r["base_failed"])
    assert len(judge(measure(odd_docs)).collect()) == odd_docs.count()
    assert judge(measure(no_docs)).count() == 0


def test_a_sources_own_habit_passes_there_only(spark):
    """Invented texts: one source writes symbols all the time, another never."""
    words = " ".join(f"word{k}" for k in range(60))
    marked = words.replace(" word", " # word")
    rows = [(k, f"{marked} a{k}", "en", "marked") for k in range(80)] + [(100 + k, f"{words} b{k}", "en", "plain") for k in range(80)]
    rows += [(900, marked + " c", "en", "plain"), (901, None, None, None)]
    kept = {r["doc_id"] for r in judge(measure(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))).where("kept").collect()}
    assert kept == {*range(80), *range(100, 180)}
