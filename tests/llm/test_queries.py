"""The columns that the queries add to what the operators return, each computed again in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from ledgerline.llm import queries
from tests.llm import test_manifest, test_secret_scan

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet").collect()


def test_document_secrets(spark, sf0001, rows):
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.document_secrets(spark, sf0001).collect()}
    assert len(got) == len(rows)
    for r in rows:
        found = test_secret_scan.brute_force(r["text"])
        text = lambda kinds: ",".join(f"{kind}:{start}:{end}" for start, end, kind in found if kind in kinds)
        base = ("assign", "access", "hex")
        assert got[r["doc_id"]] == (*(sum(s[2] == kind for s in found) for kind in base), sha(text(base)), text(test_secret_scan.ORDER))


def test_document_proofs(spark, sf0001, rows):
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: sha("".join(map(part, (r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"]))))
    root, leaves = test_manifest.brute_force([(r["lang"], r["doc_id"], leaf(r)) for r in rows])
    want = {doc_id: (digest, subroot, root, sha(proof)) for _, doc_id, digest, subroot, proof in leaves}
    got = queries.document_proofs(spark, sf0001).collect()
    assert {r["doc_id"]: tuple(r)[1:5] for r in got} == want
    whole = {r["doc_id"] for r in rows if r["n_chars"] is None or zlib.crc32(str(r["doc_id"]).encode()) % 7}
    assert {r["doc_id"] for r in got if r["verified"]} == {r["doc_id"] for r in got if r["folded_root"] == root} == whole
    assert 0 < len(whole) < len(rows)
