from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ledgerline.llm.automata import build, parse
from ledgerline.llm.secret_scan import RULES, find_secrets, listed, masked, scanner

ORDER = {r.kind: k for k, r in enumerate(RULES)}


def brute_force(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) by regular expressions of the standard library, one rule after another."""
    found = []
    for r in RULES:
        flags = re.ASCII | (re.IGNORECASE if r.any_case else 0)
        found += [(*m.span(), r.kind) for m in re.finditer(r.pattern, text or "", flags) if not r.least or re.fullmatch(r.least, m[0], flags)]
    return sorted(found, key=lambda s: (s[0], ORDER[s[2]]))


def check(docs):
    got = find_secrets(docs).select("text", "secrets", listed(F.col("secrets")).alias("listed"), masked(F.col("text"), F.col("secrets")).alias("masked")).collect()
    for r in got:
        want = brute_force(r["text"])
        assert [(s["start"], s["end"], s["kind"]) for s in r["secrets"]] == want
        assert r["listed"] == ",".join(f"{kind}:{start}:{end}" for start, end, kind in want)
        left, upto = "", 0
        for start, end, kind in want:
            left += (r["text"][upto:start] + f"[{kind}]") if start >= upto else ""
            upto = max(upto, end)
        assert r["masked"] == (None if r["text"] is None else left + r["text"][upto:])
    return got


def test_odd_texts(spark, odd_docs, no_docs):
    assert len(check(odd_docs)) == odd_docs.count()
    assert check(no_docs) == []


def test_corpus(spark, documents):
    assert any(r["secrets"] for r in check(documents))


def test_made_up_secrets(spark):
    """Keys and passwords made up for this test, at the edges of the rules."""
    run = "ABCDEFGHIJ0123"
    texts = [
        f"AKIA{run} AKIA{run[1:]} xAKIA{run}9", "token=abcdefghijkl token=abcdefghijk", "é API_KEY'  :  \"abcdefghijkl\" é", "password=token = abcdefghijkl",
        "0123456789abcdef 0123456789abcde g0123456789abcdefa", "toKen=abcdefghijkl", "-----BEGIN RSA PRIVATE KEY-----", "漢 https://me:pass@host", "eyJh.eyJi.sig", "ghp_" + "a1" * 10,
        "token==" + "0" * 16, "passwtoken:0123456789abcdefghi",
    ]
    got = {r["text"]: r["listed"] for r in check(spark.createDataFrame([(t,) for t in texts], "text string"))}
    assert list(map(got.get, texts[:5])) == ["access:0:18,access:38:57", "assign:0:18", "assign:2:28", "", "hex:0:16,hex:34:51"]


def test_random_pieces_of_secrets():
    """Invented texts of parts of the rules, which overlap and break off in many ways."""
    rng = random.Random(1)
    parts = ["token", "secret", "passw", "passwd", "api_key", " ", "=", ":", "'", '"', "AKIA", "ABCDEF01234567", "01234567", "abcdef", "eyJ", ".", "://", "u:p@", "ghp_", "x" * 15, "é", "\n", "-----BEGIN ", "PRIVATE KEY-----"]
    scan = scanner(RULES)
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        data = text.encode()
        assert [(len(data[:a].decode()), len(data[:b].decode()), RULES[k].kind) for a, k, b in scan(data)] == brute_force(text)


def test_automata_are_minimal():
    """One state is where texts end up that can no longer match."""
    assert len(build([parse("(a|b)*abb")]).ends) == 5
    assert len(build([parse("abc|xbc")]).ends) == 5
    assert build([parse("a{2,3}"), parse("a+")]).ends.count((0, 1)) == 2
